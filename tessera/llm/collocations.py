"""Phrases whose words stand together far more often than their frequencies explain.

Tasks count phrases in buffers of half a million words. A buffer ranks its words by
frequency, which splits the table of all pairs into square tiles: the tiles of
frequent words fill up and are counted by address in a dense array; in the rest
few cells are used, and those are sorted and run-length coded. For longer
phrases the pairs are ranked in turn and take the place of the first word, and so
on. Spark then only sums the counts of buffers.

A phrase can't be more frequent than its parts. Phrases of three words are
therefore counted only where both pairs may be frequent; a table of bits tells,
which now and then lets a rare pair pass but never misses a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bit_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

MIN_COUNT = 10
MAX_WORDS = 3
#: A phrase is dropped if a longer one accounts for this percentage of its places.
SHARE_OF_LONGER = 50
BEST = 2000
UNKNOWN_LANGUAGE = "und"

BUFFER_WORDS = 500_000
#: Side of a tile, and how many pairs for each of its cells make it worth a dense array.
TILE, DENSE = 1024, 1 / 8
#: Bits for each frequent phrase, up to the largest table that goes to every task. A fuller table costs work, no result.
BITS_EACH, MAX_TABLE_BITS = 16, 27
#: Seed of Spark's xxhash64.
SEED = 42

#: Ends a piece of text; this byte never occurs in UTF-8.
BREAK = b"\xff"
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, with ``BREAK`` at the end of each piece and of the text."""
    return ((text or "").encode().lower().translate(BREAKS) + BREAK).replace(BREAK, b" \xff ").split()


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs."""
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    dense = np.flatnonzero(np.bincount(tile) >= DENSE * TILE * TILE)
    found = []
    for full in dense:
        own = tile == full
        n = np.bincount(left[own] % TILE * TILE + right[own] % TILE)
        cell = np.flatnonzero(n)
        found.append((full // across * TILE + cell // TILE, full % across * TILE + cell % TILE, n[cell]))
    rest = ~np.isin(tile, dense)
    pairs, n = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(map(np.concatenate, zip(*found)))


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequency rank of each key, from 0, and one place of each rank's key."""
    _, place, own, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[own], place[order]


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row; equals :func:`phrase_hash`."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size):
        own = hashes[k : n + k]
        total ^= own << np.uint64(k) | own >> np.uint64(64 - k) if k else own
    return total


def phrase_hash(phrase: Column, size: int) -> Column:
    """The hash that :func:`rolled` gives to the space-joined ``phrase``."""
    total = None
    for k in range(size):
        own = F.xxhash64(F.split_part(phrase, F.lit(" "), F.lit(k + 1)))
        own = F.shiftleft(own, k).bitwiseOR(F.shiftrightunsigned(own, 64 - k)) if k else own
        total = own if total is None else total.bitwiseXOR(own)
    return total


def phrases_in(words: list[bytes], ids: np.ndarray, size: int, table: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words and their counts; ``ids`` numbers ``words``, 0 being ``BREAK``.

    ``table`` marks the shorter phrases that both ends of a phrase must be among.
    """
    n = len(ids) - size + 1
    whole = np.ones(max(n, 0), bool)
    for k in range(size):
        whole &= ids[k : n + k] > 0
    if table is not None:
        hashes = np.array([xxhash.xxh64_intdigest(w, SEED) for w in words], np.uint64)
        frequent = bit_table.marked(table, rolled(hashes[ids], size - 1))
        whole &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(whole)
    text = pa.array(words, pa.binary())
    written = lambda own: text.take(pa.array(own)).cast(pa.string())
    rank, place = ranked(ids)
    if size == 1:
        seen = np.bincount(ids[at], minlength=1)
        own = np.flatnonzero(seen)
        return written(own), seen[own]
    left, first = rank[at], place
    for k in range(1, size - 1):
        left, own = ranked(left << 32 | rank[at + k])
        first = at[own]
    left, right, n = pair_counts(left, rank[at + size - 1])
    parts = [written(ids[first[left] + k]) for k in range(size - 1)]
    return pc.binary_join_element_wise(*parts, written(ids[place[right]]), " "), n


def phrase_counts(documents: DataFrame, sizes: tuple[int, ...], table: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, a)`` for phrases of the given sizes; the phrase ``''`` counts all words of a language."""

    def counted(buffers: dict) -> Iterator[pa.RecordBatch]:
        for lang, (known, parts) in buffers.items():
            words, ids = list(known), np.concatenate(parts)
            for size in sizes:
                phrases, n = phrases_in(words, ids, size, table)
                if size == 1:
                    phrases, n = pa.concat_arrays([phrases, pa.array([""])]), np.append(n, n.sum())
                names = pa.repeat(pa.scalar(lang), len(n))
                yield pa.RecordBatch.from_arrays([names, phrases, pa.array(n, pa.int64())], ["lang", "phrase", "a"])

    def new_buffer() -> tuple:
        known = defaultdict(count().__next__)
        known[BREAK]
        return known, []

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, held = defaultdict(new_buffer), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                known, parts = buffers[lang]
                words = words_of(text)
                parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                held += len(words)
                if held >= BUFFER_WORDS:
                    yield from counted(buffers)
                    buffers, held = defaultdict(new_buffer), 0
        yield from counted(buffers)

    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    found = texts.mapInArrow(search, "lang string, phrase string, a bigint")
    found = found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return found.where((F.col("a") >= MIN_COUNT) | (F.col("phrase") == ""))


def frequent_phrases(documents: DataFrame) -> DataFrame:
    """``(lang, phrase, a)`` for all phrases of up to ``MAX_WORDS`` words that occur ``MIN_COUNT`` times in a language."""
    checkpoint_root(documents.sparkSession)
    found = phrase_counts(documents, (1, 2)).checkpoint()
    newest = found.where("phrase like '% %'")
    for size in range(3, MAX_WORDS + 1):
        hashes = newest.select(phrase_hash(F.col("phrase"), size - 1).alias("hash"))
        bits = min(MAX_TABLE_BITS, max(16, (BITS_EACH * newest.count()).bit_length()))
        newest = phrase_counts(documents, (size,), bit_table.build(hashes, "hash", bits)).checkpoint()
        found = found.union(newest)
    return found


def collocations(documents: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of every language, ranked by how much more often they occur than their parts explain.

    ``documents`` needs ``lang`` and ``text``; a null language is called ``und``
    and a null text holds no words. Repeated rows count each time. A phrase of
    ``a`` places is cut in two where that gives the lowest
    ``1000000 * a * a / (l * r)``, rounded down; ``l`` and ``r`` are the counts of
    the parts. Phrases that mostly occur within a longer one are left out. Ties go
    to the more frequent, then to the first in the order of bytes. Returns
    ``(lang, rank, phrase, a, l, r, n, score)`` with the language's words as ``n``.
    """
    found = frequent_phrases(documents)
    words = F.split("phrase", " ")
    joined = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    candidates = found.where("phrase like '% %'").select("lang", "phrase", "a", F.size(words).alias("size"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("_l"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("_r"))
    part = lambda name: found.select("lang", F.col("phrase").alias(f"_{name}"), F.col("a").alias(name))
    cuts = cuts.join(part("l"), ["lang", "_l"]).join(part("r"), ["lang", "_r"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.select("*", (exact["a"] * exact["a"] * 1_000_000).alias("_above"), (exact["l"] * exact["r"]).alias("_below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("_above div _below").alias("score"), "k", "l", "r")).alias("cut"))

    shorter = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("n")
    inner = candidates.where("size > 2").select("lang", "phrase", "a", "size", shorter)
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    inner = inner.select("lang", "a", joined(F.col("first"), F.col("n")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    alone = F.coalesce(100 * F.col("_longer") < SHARE_OF_LONGER * F.col("a"), F.lit(True))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(alone)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    total = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return kept.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``; see :func:`collocations`."""
    return collocations(read_table(spark, data_dir, "documents"))
