"""Finding benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, names and units of measure turn into typed
placeholders. Windows of template words are hashed and joined with those of the
benchmark items. Matched windows that follow each other as in the item form a passage. Its
windows count if the values behind all their placeholders can be translated one
to one: where the item repeats a value, the passage must repeat its own. A
document holds an item if such passages have a large enough share of the item's
windows.

Windows of documents are first tested against a bit table of the benchmark's
hashes. Its size is fixed, so it can go to every task, and only likely matches
are shuffled for the join.

Items that are too short for a window, or hold little but numbers, have no
template that tells them from other texts. They are found by their words as written.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bit_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

WINDOW = 8
MIN_SHARE = 0.25
TABLE_BITS = 24
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: Capitalised words inside a sentence; several in a row are one name.
_NAMES = re.compile(r"(?:(?<=[a-zß-ÿ] )|(?<=[a-zß-ÿ], ))[A-ZÀ-Þ][a-zß-ÿ]+(?: [A-ZÀ-Þ][a-zß-ÿ]+)*")
_NUMBERS = re.compile(r"\d+(?:[.,:/]\d+)*")
_UNITS = re.compile(
    NUMBER + r" \s*(mm|cm|m|km|inch(?:es)?|feet|foot|miles?|g|kg|mg|pounds?|tons?|ml|l|lit(?:er|re)s?|ms|s|seconds?|"
    r"min|minutes?|h|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|%|°c|°f|degrees?)(?!\w)"
)
_TOKENS = re.compile(rf"[^\W_]+|[{NAME}{NUMBER}{UNIT}]")
#: Words as written; signs of arithmetic count as words.
_WRITTEN = re.compile(r"[^\W_]+|[-+*/=<>^%×÷]")
_POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(WINDOW, dtype=np.uint64)


def template(text: str | None) -> tuple[list[str], dict[str, list[str]]]:
    """Template words of ``text``, and the values behind the placeholders of each type in order."""
    text = text or ""
    for mark in (NAME, NUMBER, UNIT):
        text = text.replace(mark, " ")
    names = _NAMES.findall(text)
    text = (_NAMES.sub(f" {NAME} ", text) if names else text).lower()
    numbers = _NUMBERS.findall(text)
    text = _NUMBERS.sub(f" {NUMBER} ", text) if numbers else text
    units = _UNITS.findall(text) if numbers else []
    text = _UNITS.sub(f"{NUMBER} {UNIT} ", text) if units else text
    return _TOKENS.findall(text), {NAME: names, NUMBER: numbers, UNIT: units}


def hashed(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` word codes."""
    hashes = np.zeros(max(0, len(codes) - width + 1), dtype=np.uint64)
    for i, power in enumerate(_POWERS[:width]):
        hashes += codes[i : i + len(hashes)] * power
    return hashes ^ (hashes >> np.uint64(31))


def windows(rows: DataFrame, key: str, table: np.ndarray | None = None) -> DataFrame:
    """Windows ``(key, hash, place, slots)`` of the texts in ``rows``, each at every place.

    ``place`` counts words from a start that differs between texts, and ``slots``
    holds the values of the window's placeholders. Windows with more
    placeholders than words are left out, as are those absent from the bit ``table``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for own, text in zip(batch[key], batch["text"]):
                tokens, values = template(text)
                if len(tokens) < WINDOW:
                    continue
                hashes = hashed(pd.util.hash_array(np.array(tokens, dtype=object), categorize=False), WINDOW)
                at = np.arange(len(hashes)) if table is None else np.flatnonzero(bit_table.marked(table, hashes))
                if not len(at):
                    continue
                held = {kind: iter(v) for kind, v in values.items()}
                slots = [next(held[t]).lower() if t in held else None for t in tokens]
                start = zlib.crc32(text.encode("utf-8", "replace")) << 30
                for i in at:
                    own_slots = [s for s in slots[i : i + WINDOW] if s is not None]
                    if 2 * len(own_slots) <= WINDOW:
                        found.append((own, hashes[i].astype(np.int64), start + int(i), own_slots))
            yield pd.DataFrame(found, columns=[key, "hash", "place", "slots"])

    kept = rows.select(key, "text").where(F.col(key).isNotNull())
    return kept.mapInPandas(cut, f"{key} long, hash long, place long, slots array<string>")


def written_windows(rows: DataFrame, key: str, widths: list[int] | None = None, table: np.ndarray | None = None) -> DataFrame:
    """Distinct windows ``(key, hash, width)`` of the texts' words as written.

    Without ``widths``, windows have ``WINDOW`` words, or all words of a text that
    has fewer. Windows absent from the bit ``table`` are left out.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for own, text in zip(batch[key], batch["text"]):
                words = _WRITTEN.findall((text or "").lower())
                if not words:
                    continue
                codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
                for width in widths or [min(WINDOW, len(words))]:
                    hashes = bit_table.mixed(hashed(codes, width) + np.uint64(width))
                    hashes = np.unique(hashes if table is None else hashes[bit_table.marked(table, hashes)])
                    found.extend((own, h, width) for h in hashes.astype(np.int64).tolist())
            yield pd.DataFrame(found, columns=[key, "hash", "width"])

    kept = rows.select(key, "text").where(F.col(key).isNotNull())
    return kept.mapInPandas(cut, f"{key} long, hash long, width int").distinct()


def find_as_written(documents: DataFrame, benchmark: DataFrame, min_share: float) -> DataFrame | None:
    """Items of which documents hold enough windows word by word, as :func:`find_items` returns them.

    None if no item has a word.
    """
    items = written_windows(benchmark, "item_id").checkpoint()
    widths = [row["width"] for row in items.select("width").distinct().collect()]  # at most WINDOW different ones
    if not widths:
        return None
    sizes = items.groupBy("item_id").agg(F.count("hash").alias("_all"))
    found = written_windows(documents, "doc_id", widths, bit_table.build(items, "hash", TABLE_BITS))
    counts = found.join(items, ["hash", "width"]).groupBy("doc_id", "item_id").agg(F.count("hash").alias("n_windows"))
    shares = counts.join(sizes, "item_id").withColumn("share", F.col("n_windows") / F.col("_all"))
    return shares.where(F.col("share") >= min_share).select("doc_id", "item_id", "n_windows", "share")


def translates(pairs: set[tuple[str, str]]) -> bool:
    """Whether pairs of values map one to one. A name that runs on beyond the copied part is the same name."""
    pairs = {(a, a if f"{b} ".startswith(f"{a} ") or f"{a} ".startswith(f"{b} ") else b) for a, b in pairs}
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def consistent_windows(matches: list[tuple[int, int, int, list[str], list[str]]], item_windows: int) -> int:
    """How many different windows of an item stand in passages whose values translate one to one.

    ``matches`` holds ``(place, item_place, hash, slots, item_slots)``. A window
    that the item repeats is taken where most of its neighbours match, and a
    passage ends where the text leaves the item's order by half its length.
    """
    common = Counter(place - there for place, there, *_ in matches)
    best: dict[int, tuple] = {}
    for match in matches:
        rank = (common[match[0] - match[1]], match[1])
        if match[0] not in best or rank > best[match[0]][0]:
            best[match[0]] = (rank, match)
    passages, last = [], None
    for place in sorted(best):
        _, there, code, slots, item_slots = best[place][1]
        if last is None or abs(place - there - last) > max(WINDOW, item_windows // 2):
            passages.append((set(), set()))
        last = place - there
        passages[-1][0].add(code)
        passages[-1][1].update(zip(item_slots, slots))
    return len(set().union(*(codes for codes, pairs in passages if translates(pairs))))


def find_items(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Items held by documents: ``(doc_id, item_id, n_windows, share)``.

    ``documents (doc_id, text)`` and ``benchmark (item_id, text)`` may hold null
    or empty texts, which match nothing. Rows that repeat an id add to the same
    windows. An item without a window of at least half words, such as a short
    question or bare arithmetic, is found by its words and numbers as written: an
    item of one word is held by every text with that word. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    items = windows(benchmark, "item_id").dropDuplicates(["item_id", "place"]).checkpoint()
    sizes = items.groupBy("item_id").agg(F.countDistinct("hash").alias("_all"))
    found = windows(documents, "doc_id", bit_table.build(items, "hash", TABLE_BITS))
    there = items.select("item_id", "hash", F.col("place").alias("_there"), F.col("slots").alias("_values"))
    match = F.struct("place", "_there", "hash", "slots", "_values")
    pairs = found.join(there, "hash").groupBy("doc_id", "item_id").agg(F.collect_list(match).alias("_matches")).join(sizes, "item_id")

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matches = [[(m["place"], m["_there"], m["hash"], m["slots"], m["_values"]) for m in own] for own in batch["_matches"]]
            n = [consistent_windows(own, size) for own, size in zip(matches, batch["_all"])]
            yield batch[["doc_id", "item_id"]].assign(n_windows=n, share=np.array(n, dtype=float) / batch["_all"])

    # Only items with enough matched windows, consistent or not, are looked at more closely.
    likely = pairs.where(F.size(F.array_distinct("_matches.hash")) / F.col("_all") >= min_share)
    judged = likely.mapInPandas(judge, "doc_id long, item_id long, n_windows long, share double")
    reworded = judged.where(F.col("share") >= min_share)
    bare = benchmark.select("item_id", "text").join(sizes.select("item_id"), "item_id", "left_anti")
    as_written = find_as_written(documents, bare, min_share)
    return reworded if as_written is None else reworded.unionByName(as_written)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: ``(doc_id, item_id, n_windows, share)``."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
