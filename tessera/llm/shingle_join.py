"""Similarity join of documents on shared word shingles.

Documents and shingles form a sparse incidence matrix; its product with itself
holds how many shingles two documents share. Only a part of that product is
ever needed:

* Documents with equal shingle sets are one row of the matrix.
* Two sets can only be similar enough if they share one of their rarest
  shingles; how many must be looked at follows from the set's size. These few
  cells are grouped into columns, and columns with one document fall away.
* A pair is skipped in a column if so little of either set follows there that it
  could not be similar, were this its first common column.
* The result asks for connected documents, not for all pairs. So each column
  first links its documents to the first one and to their neighbour. After the
  components are known, only pairs that would join two components are left.

Overlaps are first counted on the rarest shingles, which bounds the whole
overlap; the few pairs within the bound are counted on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bit_table
from tessera.llm.bit_table import mixed
from tessera.llm.components import connected_components
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80
FREQUENCY_BITS = 20
ID_BITS = 24
CELL = ("shingle", "doc_id", "n", "place")
CELL_SCHEMA = "shingle long, doc_id long, n int, place int"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, A-Z taken as a-z."""
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        width = min(len(words), SHINGLE_WORDS)
        if not width:
            yield np.empty(0, np.uint64)
            continue
        codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        hashes = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            hashes = hashes * _FACTOR + codes[i : i + len(hashes)]
        yield np.unique(mixed(hashes))


def summaries(documents: DataFrame) -> DataFrame:
    """One row ``(doc_id, n, a, b)`` for each document and, besides, how common shingles are.

    ``a`` and ``b`` are the same for equal sets. Rows without a ``b`` hold, for
    hash bucket ``a``, the number ``n`` of shingles that a task saw there, if several.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, own in zip(batch["doc_id"], shingle_sets(batch["text"])):
                np.add.at(seen, own >> np.uint64(64 - FREQUENCY_BITS), 1)
                a, b = own.sum(dtype=np.uint64), np.bitwise_xor.reduce(own * _FACTOR, initial=np.uint64(0))
                rows.append((doc_id, len(own), a.astype(np.int64), b.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "a", "b"]).astype({"doc_id": "Int64", "b": "Int64"})
        common = np.flatnonzero(seen > 2 * seen.mean() + 8)
        yield pd.DataFrame({"doc_id": None, "n": seen[common], "a": common, "b": None}).astype({"doc_id": "Int64", "b": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(summarise, "doc_id long, n long, a long, b long")


def rare_cells(documents: DataFrame, keep: np.ndarray, common: np.ndarray, similarity: int) -> DataFrame:
    """The cells ``(shingle, doc_id, n, place)`` of each kept document's rarest shingles, the rarest at place 0."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _kept(batches, keep):
            shingles, ids, sizes, places = [], [], [], []
            for doc_id, own in zip(batch["doc_id"], shingle_sets(batch["text"])):
                n = len(own)
                needed = -(-n * similarity // 100)
                order = np.argsort(common[own >> np.uint64(64 - FREQUENCY_BITS)], kind="stable")
                rarest = own[order[: n - needed + 1]] if n else own
                shingles.append(rarest)
                ids.append(np.full(len(rarest), doc_id))
                sizes.append(np.full(len(rarest), n))
                places.append(np.arange(len(rarest)))
            if ids:
                columns = dict(zip(CELL, map(np.concatenate, (shingles, ids, sizes, places))))
                yield pd.DataFrame(columns).astype({"shingle": "uint64"}).astype({"shingle": "int64"})

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(cut, CELL_SCHEMA)


def _kept(batches: Iterator[pd.DataFrame], keep: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[bit_table.marked(keep, mixed(batch["doc_id"].to_numpy(np.uint64)))]


def _id_table(ids: DataFrame) -> np.ndarray:
    """A bit table of ``doc_id``, for :func:`_kept`."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hash": mixed(batch["doc_id"].to_numpy(np.uint64)).astype(np.int64)})

    return bit_table.build(ids.select("doc_id").mapInPandas(hashed, "hash long"), "hash", ID_BITS)


def promising(pairs: DataFrame, cells: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs (a, b)`` that share enough of their rarest shingles.

    What two sets share lies among the rarest shingles of both, or else among
    the other shingles of the set whose rarest ones end first. So the overlap of
    the ``cells`` and the size of the rest bound the whole overlap.
    """
    rows = cells.groupBy(F.col("doc_id").alias("id")).agg(F.first("n").alias("n"), F.collect_list("shingle").alias("own"))
    rest = F.ceil(F.col("n") * similarity / 100) - 1
    a = rows.select(F.col("id").alias("a"), F.col("n").alias("_m"), rest.alias("_r"), F.col("own").alias("_a"))
    b = rows.select(F.col("id").alias("b"), F.col("n").alias("_n"), rest.alias("_s"), F.col("own").alias("_b"))
    most = F.size(F.array_intersect("_a", "_b")) + F.greatest("_r", "_s")
    enough = (100 + similarity) * most >= similarity * (F.col("_m") + F.col("_n"))
    return pairs.join(a, "a").join(b, "b").where(enough).select("a", "b")


def overlapping(pairs: DataFrame, documents: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    keep = _id_table(ids)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _kept(batches, keep):
            own = [s.astype(np.int64) for s in shingle_sets(batch["text"])]
            yield pd.DataFrame({"id": batch["doc_id"].to_numpy(), "own": pd.Series(own, dtype=object)})

    rows = documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(sets, "id long, own array<long>")
    left, right = (rows.select(F.col("id").alias(side), F.col("own").alias(f"_{side}")) for side in "ab")

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    both = pairs.join(left, "a").join(right, "b")
    both = both.select("a", "b", F.size("_a").alias("m"), F.size("_b").alias("n"), shared("_a", "_b").alias("both"))
    return both.where(100 * F.col("both") >= similarity * (F.col("m") + F.col("n") - F.col("both"))).select("a", "b")


def first_pairs(cells: DataFrame, similarity: int) -> DataFrame:
    """In each column of sorted cells, every document with the first one and with the one before it."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = before = None
        for batch in batches:
            found = set()
            for cell in zip(*(batch[c].tolist() for c in CELL)):
                if first is None or first[0] != cell[0]:
                    first = before = cell
                    continue
                for other in {first, before}:
                    (_, a, m, i), (_, b, n, j) = other, cell
                    if a != b and (100 + similarity) * min(m - i, n - j) >= similarity * (m + n):
                        found.add((a, b))
                before = cell
            yield pd.DataFrame(list(found), columns=["a", "b"])

    return cells.mapInPandas(link, "a long, b long").distinct()


def pairs_between(cells: DataFrame, similarity: int) -> DataFrame:
    """In each column, every pair of documents that lie in different components and could be similar."""
    several = cells.groupBy("shingle").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).where("_x != _y")
    left = cells.join(several.select("shingle"), "shingle", "left_semi").withColumn("rest", F.col("n") - F.col("place"))
    a = left.select("shingle", F.col("doc_id").alias("a"), F.col("n").alias("m"), F.col("rest").alias("r"), F.col("component").alias("_p"))
    b = left.select("shingle", F.col("doc_id").alias("b"), "n", "rest", F.col("component").alias("_q"))
    similar = (100 + similarity) * F.least("r", "rest") >= similarity * (F.col("m") + F.col("n"))
    return a.join(b, "shingle").where((F.col("a") < F.col("b")) & (F.col("_p") != F.col("_q")) & similar).select("a", "b").distinct()


def similar_documents(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Components of documents linked by similar shingle sets: ``(doc_id, n_shingles, component_id)``.

    Two documents link if the size of their sets' intersection is at least
    ``similarity`` percent of that of their union. ``component_id`` is the
    smallest ``doc_id`` reachable. Null texts and texts without words have no
    shingles and link with nothing. Rows without a ``doc_id`` are returned
    unlinked, with a null component.
    """
    checkpoint_root(documents.sparkSession)
    found = summaries(documents).checkpoint()
    rows = found.where("b is not null")
    common = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n")).toPandas()  # one row for each bucket at most
    common[counts["a"]] = counts["n"]

    kinds = rows.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first")).checkpoint()
    cells = rare_cells(documents, _id_table(kinds.select(F.col("first").alias("doc_id"))), common, similarity)
    order = ["shingle", "doc_id"]
    dealt = cells.repartition("shingle").sortWithinPartitions(*order)
    cells = dealt.mapInPandas(_shared_columns, CELL_SCHEMA).checkpoint()
    pairs = promising(first_pairs(cells, similarity), cells, similarity).checkpoint()
    links = overlapping(pairs, documents, similarity).checkpoint()
    groups = connected_components(links)

    placed = cells.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    rest = promising(pairs_between(placed, similarity), cells, similarity).checkpoint()
    if not rest.isEmpty():
        groups = connected_components(links.union(overlapping(rest, documents, similarity)))

    own = rows.join(kinds, ["n", "a", "b"], "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return own.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def _shared_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of cells sorted by column, those whose column has another cell."""
    last = None
    for batch in batches:
        cells = batch if last is None else pd.concat([last, batch], ignore_index=True)
        if not len(cells):
            continue
        column = cells["shingle"].to_numpy()
        with_next = np.append(column[1:] == column[:-1], False)
        with_last = np.append(False, with_next[:-1])
        if last is not None:
            with_last[0] = last_shared
        last, last_shared = cells.iloc[-1:], bool(with_last[-1])
        yield cells.iloc[:-1][(with_next | with_last)[:-1]]
    if last is not None and last_shared:
        yield last


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of five-word shingles and its component at 80 percent similarity."""
    return similar_documents(read_table(spark, data_dir, "documents"))
