"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, the remainder first;
every other document stays whole. Which pieces share a sequence depends only on
their lengths, so the packing is planned on a table of counts by length, which
has at most as many rows as a sequence has tokens, however many pieces there are.

The planner is bin completion. Around the largest piece left it looks for the
filling that wastes least, and repeats it while its lengths last, so the number of
planning steps does not grow with the corpus. If the outcome needs more sequences
than a lower bound, a branch-and-bound search revises the choices: it skips
fillings that another one dominates and leaves branches that waste too much.

Pieces are numbered within their length as they are tokenised, and the numbers of
earlier tasks are added later. Token ids are therefore never sorted or shuffled.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, new_work_dir
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: The tokenizer's own rule for splitting text before it merges bytes.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Tokens that a task holds before it hands them on.
PORTION_TOKENS = 1 << 19
#: Choices tried to save sequences after the first packing; the best packing found so far counts.
SEARCH_STEPS = 20_000
#: Open choices whose reachable sums are held. Earlier ones are seldom taken back and work theirs out again.
SUMS_HELD = 32
#: Counts by task and length up to this number go to every task; more of them are joined by shuffling.
MAX_BROADCAST_COUNTS = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, number long"


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file with one ``token rank`` line for each token."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def tokenized_pieces(documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces ``(doc_id, piece, start, length, ids, task, number)`` of every document.

    ``ids`` holds little-endian unsigned 32-bit integers. Each document ends with
    one ``END_OF_DOCUMENT`` id. A null text counts as empty. ``number`` counts the
    pieces of one length within a ``task``.
    """
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def portion(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        task = TaskContext.get().partitionId()
        seen = [0] * (sequence_tokens + 1)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                start = 0
                until = len(ids) % sequence_tokens or sequence_tokens
                piece = 0
                while start < len(ids):
                    length = until - start
                    rows.append((doc_id.as_py(), piece, start, length, ids[start:until].tobytes(), task, seen[length]))
                    seen[length] += 1
                    held += length
                    start, until, piece = until, until + sequence_tokens, piece + 1
                    if held >= PORTION_TOKENS:
                        yield portion(rows)
                        rows, held = [], 0
        if rows:
            yield portion(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def reachable_sums(room: int, left: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """The lengths that fit ``room``, how many of each, and what they add up to.

    Bit s of ``sums[i]`` is set if the i shortest lengths can fill exactly s tokens.
    """
    return _reachable_sums(room, left[: room + 1].tobytes())


@lru_cache(SUMS_HELD)
def _reachable_sums(room: int, counts: bytes) -> tuple[list[int], list[int], list[int]]:
    left = np.frombuffer(counts, dtype=np.int64)
    lengths = np.flatnonzero(left).tolist()
    copies = np.minimum(left[lengths], room // np.maximum(lengths, 1)).tolist()
    sums, within = [1], (1 << (room + 1)) - 1
    for length, most in zip(lengths, copies):
        reached, step = sums[-1], 1
        while most:
            step = min(step, most)
            reached |= reached << (length * step)
            most -= step
            step *= 2
        sums.append(reached & within)
    return lengths, copies, sums


def complete_bin(room: int, left: np.ndarray) -> list[int]:
    """Lengths that fill ``room`` with least waste, longest first; ``left[n]`` pieces of length n are left.

    Best fit, the longest piece that still fits each time, wins if it wastes
    nothing. Otherwise lengths are decided from the longest down, as many of each
    as possible, and only where they end in a best filling.
    """
    fits = np.flatnonzero(left[: room + 1]).tolist()
    filling, rest, i = [], room, len(fits) - 1
    while i >= 0 and rest:
        n = min(int(left[fits[i]]), rest // fits[i])
        filling += [fits[i]] * n
        rest -= n * fits[i]
        i = min(i, bisect_right(fits, rest)) - 1
    if not rest:
        return filling
    return next(fillings(room, left, room))[0]


def fillings(room: int, left: np.ndarray, most_waste: int) -> Iterator[tuple[list[int], int]]:
    """Every filling of ``room`` that wastes at most ``most_waste``, with its waste, the least first.

    ``left`` may change between fillings if it is as before whenever the next one is asked for.
    """
    lengths, copies, sums = reachable_sums(room, left)
    for waste in range(min(room, most_waste) + 1):
        if not sums[-1] >> (room - waste) & 1:
            continue
        branches = [(len(lengths) - 1, room - waste, [])]
        while branches:
            i, rest, filling = branches.pop()
            if not rest:
                # Thousands of searches can wait here at once, so none of them holds its sums meanwhile.
                del lengths, copies, sums
                yield filling, waste
                lengths, copies, sums = reachable_sums(room, left)
                continue
            length = lengths[i]
            for n in range(min(copies[i], rest // length) + 1):
                if sums[i] >> (rest - n * length) & 1:
                    branches.append((i - 1, rest - n * length, filling + [length] * n))


def is_dominated(filling: list[int], waste: int, left: np.ndarray) -> bool:
    """Whether one piece that is left could take the place of some pieces, or of none, and fill no less.

    Those pieces would fit wherever the other one goes, so such a filling is never needed.
    """
    single, several = 1, 0
    for length in filling:
        several |= (several | single & ~1) << length
        single |= 1 << length
    lengths, counts = np.unique(np.array(filling, dtype=np.int64), return_counts=True)
    spare = left > 0
    spare[lengths] = left[lengths] > counts
    free = int.from_bytes(np.packbits(spare, bitorder="little").tobytes(), "little")
    return bool(free & several) or any(free & (single | several) << more for more in range(1, waste + 1))


def least_sequences(left: np.ndarray) -> int:
    """A number of sequences that no packing of the pieces can undercut.

    Pieces over half a sequence need one each. Pieces of at least k tokens can't
    join those that leave less room than k; the best k counts.
    """
    tokens = len(left) - 1
    half, k = tokens // 2, np.arange(1, tokens // 2 + 1)
    number, total = np.cumsum(left), np.cumsum(left * np.arange(tokens + 1))
    large = number[-1] - number[half]
    room = (number[tokens - k] - number[half]) * tokens - (total[tokens - k] - total[half])
    beyond = np.maximum(total[half] - total[k - 1] - room, 0)
    return int(large + np.max(-(-beyond // tokens), initial=0))


def _needs(left: np.ndarray, filling: list[int]) -> tuple[np.ndarray, np.ndarray, int]:
    """The lengths in ``filling``, how many it has of each, and how often the pieces left suffice for it."""
    lengths, needed = np.unique(filling, return_counts=True)
    return lengths, needed, int((left[lengths] // needed).min())


def first_packing(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings and how often to use each, always the one with least waste around the largest piece left."""
    chosen, left = [], left.copy()
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        filling = [largest, *complete_bin(len(left) - 1 - largest, left)]
        left[largest] += 1
        lengths, needed, times = _needs(left, filling)
        left[lengths] -= needed * times
        chosen.append((filling, times))
    return chosen


def packing_within(left: np.ndarray, n_sequences: int, steps: Iterator[int]) -> list[tuple[list[int], int]] | None:
    """Fillings that need at most ``n_sequences``, or None if there are none or ``steps`` run out.

    Earlier choices are taken back when the waste that is still allowed can't
    suffice for the pieces left.
    """
    tokens, left = len(left) - 1, left.copy()

    def choices(n: int) -> Iterator[tuple[list[int], int, int]]:
        """Takes the pieces of each choice from ``left`` and puts them back when asked for the next one."""
        if least_sequences(left) > n:
            return
        largest = int(np.flatnonzero(left)[-1])
        allowed = n * tokens - int(left @ np.arange(tokens + 1))
        left[largest] -= 1
        for filling, waste in fillings(tokens - largest, left, allowed):
            if next(steps, None) is None:
                return
            if is_dominated(filling, waste, left):
                continue
            left[largest] += 1
            lengths, needed, most = _needs(left, [largest, *filling])
            for times in range(min(most, allowed // waste if waste else most), 0, -1):
                left[lengths] -= needed * times
                yield [largest, *filling], times, n - times
                left[lengths] += needed * times
            left[largest] -= 1
        left[largest] += 1

    path, chosen = [choices(n_sequences)], []
    while path and next(steps, None) is not None:
        found = next(path[-1], None)
        if found is None:
            path.pop()
            chosen = chosen[:-1]
            continue
        filling, times, n = found
        chosen.append((filling, times))
        if not left.any():
            return chosen
        path.append(choices(n))
    return None


def plan_sequences(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go: ``(length, first, until, sequence, place)``.

    Pieces numbered ``first`` to ``until - 1`` of their length go to the
    sequences from ``sequence`` on, one each, at token ``place``. If the first
    packing needs more sequences than the least possible number, others are tried.
    """
    left = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    chosen = first_packing(left)
    least, steps = least_sequences(left), iter(range(SEARCH_STEPS))
    while (n := sum(times for _, times in chosen)) > least and (better := packing_within(left, n - 1, steps)):
        chosen = better
    used = np.zeros_like(left)
    rows, sequence = [], 0
    for filling, times in chosen:
        place = 0
        for length in filling:
            rows.append((length, used[length], used[length] + times, sequence, place))
            used[length] += times
            place += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "until", "sequence", "place"]).astype("int64")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` of ``tokenized_pieces`` with ``sequence_id`` and ``offset`` in place of ``task`` and ``number``.

    ``pieces`` should be stored: they are read twice, and their numbers must stay the same.
    """
    counts = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    before = before.checkpoint()
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # The plan has some rows for each possible length, however many pieces there are.
    plan = plan_sequences(totals, sequence_tokens)
    plan = pieces.sparkSession.createDataFrame(plan, "length long, first long, until long, sequence long, place long")
    if before.count() <= MAX_BROADCAST_COUNTS:
        before = F.broadcast(before)
    own = pieces.join(before, ["length", "task"]).withColumn("_own", F.col("_before") + F.col("number"))
    seat = (own["length"] == plan["length"]) & (F.col("_own") >= plan["first"]) & (F.col("_own") < plan["until"])
    kept = [own[c] for c in pieces.columns if c not in ("task", "number")]
    sequence = F.col("sequence") + F.col("_own") - F.col("first")
    return own.join(F.broadcast(plan), seat).select(*kept, sequence.alias("sequence_id"), F.col("place").alias("offset"))


def pack_documents(documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their token ids and places; texts are tokenised once.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``. The ids
    of one ``sequence_id``, in the order of ``offset``, are a training sequence;
    they are little-endian unsigned 32-bit integers. Repeated rows are packed each
    on their own, and other columns are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # The planner reads the lengths alone.
    path = new_work_dir(spark, "packing")
    tokenized_pieces(documents, vocabulary, sequence_tokens).write.parquet(path)
    return pack(spark.read.parquet(path), sequence_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a digest in place of the ids.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    """
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
