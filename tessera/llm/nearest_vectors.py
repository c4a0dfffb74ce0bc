"""Nearest neighbours by cosine through multi-index hashing.

Vectors become binary codes: each is rotated by matrices learned on a bounded
sample, so that the signs of its coordinates lose as little as possible, and
every sign gives one bit. A code is split into bytes, and each byte position
has its own index. Two codes within a Hamming radius r must agree to within
r / positions bits in at least one position, so probing each index with the
bytes that near finds every code in the radius. Those codes' vectors are then
compared exactly.

The radius is chosen on the sample so that it covers true neighbours, and grows
for a query that finds too few. Queries and vectors meet in pairs of blocks of
bounded size, so no task sees more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

ROTATIONS = 4
SAMPLE_ROWS = 4000
LEARNING_ROUNDS = 20
COVERED = 0.99
VECTOR_BLOCK = 16384
QUERY_BLOCK = 2048
_BITS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)[None, :]]


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, seed: int = 7) -> np.ndarray:
    """Orthogonal matrices side by side, each turned to bring the sample near the corners of a cube."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    found = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(LEARNING_ROUNDS if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(turn)
    return np.hstack(found)


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One row of bytes for each vector."""
    return np.packbits(vectors @ rotations > 0, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def covering_radius(sample: np.ndarray, rotations: np.ndarray, k: int, covered: float = COVERED) -> int:
    """A Hamming radius that holds the share ``covered`` of the sample's own nearest neighbours."""
    queries = min(len(sample), 500)
    if queries < 2:
        return 8 * (rotations.shape[1] // 8)
    cosines = sample[:queries] @ sample.T
    cosines[np.arange(queries), np.arange(queries)] = -np.inf
    near = np.argsort(-cosines, axis=1)[:, : min(k, len(sample) - 1)]
    codes = codes_of(sample, rotations)
    return int(np.quantile(_BITS[codes[:queries, None] ^ codes[near]].sum(axis=2), covered))


class CodeIndex:
    """For each byte position, the rows in order of their byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.array([np.searchsorted(c[r], np.arange(257)) for c, r in zip(codes.T, self.rows.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        positions = len(code)
        each, extra = divmod(radius, positions)
        seen = np.zeros(len(self.codes), dtype=bool)
        for p in range(positions):
            # If the first extra + 1 positions all differ by more than `each` bits and the others by `each` at
            # least, the codes differ by more than the radius; so the others are probed one bit less far.
            reach = each if p <= extra else each - 1
            for byte in np.flatnonzero(_APART[code[p]] <= reach):
                seen[self.rows[self.starts[p, byte] : self.starts[p, byte + 1], p]] = True
        rows = np.flatnonzero(seen)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors (vec_id, embedding)`` for each of ``queries``, by cosine.

    A query's own row (the same ``vec_id``) is no candidate. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those
    shorter or longer than most of the sample. Ties go to the smaller id.
    Returns ``(query_id, rank, vec_id, score)``.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    asked = queries.select("vec_id", "embedding").where(usable(F.col("embedding")))
    order = F.xxhash64("vec_id")
    sample = rows.orderBy(order, "vec_id").limit(SAMPLE_ROWS).toPandas()["embedding"]
    if not len(sample):
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    width = int(sample.str.len().mode()[0])
    known = unit(np.array([v for v in sample if len(v) == width], dtype=float))
    rotations = learn_rotations(known)
    radius = covering_radius(known, rotations, k)
    rows, asked = (d.where(F.size("embedding") == width) for d in (rows, asked))
    row_blocks = -(-rows.count() // VECTOR_BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return side.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(block):
            block = block.sort_values("vec_id")
            ids = block["vec_id"].to_numpy()
            exact = np.array(block["embedding"].to_list(), dtype=float)
            lengths = np.linalg.norm(exact, axis=1)
            index = CodeIndex(codes_of(exact, rotations))
            wanted = np.array(some["embedding"].to_list(), dtype=float)
            for query, vector, code in zip(some["vec_id"], wanted, codes_of(wanted, rotations)):
                reach = radius
                while True:
                    at = index.within(code, reach)
                    at = at[ids[at] != query]
                    if len(at) >= k or reach >= 8 * len(code):
                        break
                    reach = min(8 * len(code), reach + len(code) // 2)
                score = np.einsum("ij,j->i", exact[at], vector) / (lengths[at] * np.sqrt(vector @ vector))
                best = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    left = dealt(asked, "_q", query_blocks, "_v", row_blocks).groupBy("_q", "_v")
    right = dealt(rows, "_v", row_blocks, "_q", query_blocks).groupBy("_q", "_v")
    local = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_fiftieth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of each embedding whose id is divisible by 50.

    Returns ``(query_id, rank, vec_id, score)``.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
