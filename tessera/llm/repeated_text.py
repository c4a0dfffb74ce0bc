"""Exact removal of long repeated passages across a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in
the corpus is removed. Repeats are found on an enhanced suffix array that is
sparse and split by content:

* Each window of ``LENGTH`` bytes picks an anchor, the 32-byte string in it of
  least hash. Equal windows pick the same anchor, so repeats can be found among
  the places that share one, each with the bytes around it.
* The places of an anchor are sorted by what follows it, which gives a suffix
  array with its common-prefix lengths. A stack scan walks the tree of
  common-prefix intervals. An interval is a repeat as far left as its members
  agree: its members are told apart by what stands before the anchor, and each
  group that agrees far enough is one repeat with all its places. The same scan
  on what precedes the anchor finds how far repeats reach to the left.

Anchors that occur once are dropped early by a bit table, and places of the same
document that look alike are settled where the document is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bit_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
CHOICES = LENGTH - ANCHOR + 1
TABLE_BITS = 26
Place = tuple[int, int, int]


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows in an array of bytes."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    hashes = bit_table.mixed(hashes)
    least, at, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        later = least[step:] < least[:-step]  # of equal hashes the first counts
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    at = at[np.append(True, at[1:] != at[:-1])]
    return at, hashes[at]


def agreed(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def intervals(texts: list[bytes], order: list[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals ``(length, first, last)`` of sorted texts, inner ones first."""
    stack = [(0, 0)]
    for i in range(1, len(order) + 1):
        length = agreed(texts[order[i - 1]], texts[order[i]]) if i < len(order) else -1
        first = i - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if i - first > 1:
                yield depth, first, i - 1
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def reach(places: list[Place], side: list[bytes], other: list[bytes]) -> list[int]:
    """How far each place agrees on one ``side`` with an earlier place that agrees on a whole window; -1 for none."""
    order = sorted(range(len(places)), key=side.__getitem__)
    far = [-1] * len(places)
    for length, first, last in intervals(side, order):
        needed = max(0, LENGTH - length)
        repeats: dict[bytes, list[int]] = {}
        for i in order[first : last + 1]:
            if len(other[i]) >= needed:
                repeats.setdefault(other[i][:needed], []).append(i)
        for members in repeats.values():
            if len(members) > 1:
                earliest = min(members, key=places.__getitem__)
                for i in members:
                    if i != earliest and far[i] < length:
                        far[i] = length
    return far


def repeats_at(places: list[Place], before: list[bytes], after: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(row, start, end)`` of the bytes around one anchor that also occur earlier.

    ``places (doc_id, row, position)`` order the occurrences; ``before`` holds
    the bytes that precede the anchor, last one first.
    """
    first: dict[tuple[bytes, bytes], Place] = {}
    for place, b, a in zip(places, before, after):
        known = first.get((b, a))
        first[b, a] = place if known is None else min(known, place)
    for place, b, a in zip(places, before, after):
        if first[b, a] != place and len(b) + len(a) >= LENGTH:
            yield place[1], place[2] - len(b), place[2] + len(a)
    if len(first) > 1:
        places, before, after = list(first.values()), [b for b, _ in first], [a for _, a in first]
        right = reach(places, after, before)
        left = reach(places, before, after)
        for place, to_left, to_right in zip(places, left, right):
            if to_right > 0:
                yield place[1], place[2] - max(0, to_left), place[2] + to_right


def repeated_spans(documents: DataFrame, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(row, start, end)`` byte spans that also start earlier, of ``documents (doc_id, row, text)``.

    Spans of one row may overlap.
    """

    def bytes_of(text: str | None) -> bytes:
        return (text or "").encode("utf-8", "replace")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(bytes_of(t), np.uint8))[1] for t in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate([*found, np.empty(0, np.uint64)]).astype(np.int64)})

    counts = documents.select("text").mapInPandas(hashes, "anchor long").groupBy("anchor").count()
    table = documents.sparkSession.sparkContext.broadcast(bit_table.build(counts.where("count > 1"), "anchor", table_bits))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "doc_id", "row", "at", "end", "before", "after"]
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                data = bytes_of(text)
                at, own = anchors(np.frombuffer(data, np.uint8))
                shared = bit_table.marked(table.value, own)
                seen = set()
                for p, anchor in zip(at[shared].tolist(), own[shared].astype(np.int64).tolist()):
                    before, after = data[max(0, p - CHOICES + 1) : p][::-1], data[p : p + LENGTH]
                    if len(before) + len(after) < LENGTH:
                        continue
                    if (before, after) in seen:  # repeats an earlier place of this document: a finished span
                        rows.append((anchor, doc_id, row, p - len(before), p + len(after), None, None))
                    else:
                        seen.add((before, after))
                        rows.append((anchor, doc_id, row, p, None, before, after))
            yield pd.DataFrame(rows, columns=columns).astype({"end": "Int32"})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, group = None, []
        for batch in batches:
            found = []
            for anchor, doc_id, row, at, end, before, after in zip(*(batch[c] for c in batch.columns)):
                if before is None:
                    found.append((row, at, int(end)))
                    continue
                if anchor != current:
                    if len(group) > 1:
                        found.extend(repeats_at(*map(list, zip(*group))))
                    current, group = anchor, []
                group.append(((doc_id, row, at), before, after))
            yield pd.DataFrame(found, columns=["row", "start", "end"])
        if len(group) > 1:
            yield pd.DataFrame(list(repeats_at(*map(list, zip(*group)))), columns=["row", "start", "end"])

    schema = "anchor long, doc_id long, row long, at int, end int, before binary, after binary"
    places = documents.select("doc_id", "row", "text").mapInPandas(contexts, schema)
    return places.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(scan, "row long, start int, end int")


def joined_spans(spans: np.ndarray | None) -> list[tuple[int, int]]:
    """Maximal runs of the union of ``spans``, packed as start * 2**32 + end."""
    runs: list[tuple[int, int]] = []
    for packed in np.sort(spans).tolist() if spans is not None else ():
        start, end = packed >> 32, packed & 0xFFFFFFFF
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts count as UTF-8, null texts as empty. Strings are judged on the input,
    not on what is left, and never cross documents. Of documents that share a
    ``doc_id``, those with equal texts count as one, the others by a hash of
    their text; a null ``doc_id`` comes first. The new columns replace columns of
    the same names.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    spans = repeated_spans(rows.select(order.alias("doc_id"), F.col("_row").alias("row"), "text"))
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(packed).alias("_spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, own in zip(texts, spans):
            data = (text or "").encode("utf-8", "replace")
            runs = joined_spans(own)
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            found.append((kept, len(data), len(data) - len(kept), len(runs)))
        return pd.DataFrame(found, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    cut_rows = rows.join(spans, "_row", "left").withColumn("_cut", cut("text", "_spans"))
    others = [c for c in documents.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    return cut_rows.select(*others, "_cut.*")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document: ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``."""
    found = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
