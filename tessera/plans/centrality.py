"""Power iteration over a link graph: eigenvector centrality and its relatives.

A round maps a score vector ``x`` to ``y(s) = sum of w(s, d) * x(d)`` over the
edges ``s -> d`` whose ``d`` holds a score (``w`` is the edge multiplicity);
nodes with no such edge drop out. Normalised iteration then divides by the
Euclidean norm. There is no damping and no degree division, so this is
eigenvector centrality, not PageRank.

Plan, per graph
---------------
The edge multiset is collapsed once to ``(src, dst, weight)`` and written as a
table bucketed by ``(dst, salt)`` in the shared checkpoint folder. Each round
then joins the bucketed edges with the current vector without shuffling the
edges: only the vector (one row per node) is hash-partitioned to match the
buckets, and the grouped sum shuffles one partial row per task and source.

Destinations that receive more edges than one bucket's fair share are hot.
Their edges are spread over several salt values by a hash of the source, and
the vector row of a hot node is replicated once per salt, so no join task
holds more than about one bucket's share of edges even when a single page
receives a third of all links. The hot-key table has at most ``buckets``
rows by construction, which is the bound that makes broadcasting it safe.

Lineage is cut with reliable ``checkpoint()`` after every round, or after a
chunk of unnormalised rounds when only the final vector is needed: the
scale of ``y`` grows by at most the largest row sum per round, and chunks
are sized so that growth stays far below the double range.

In a graph that loses nodes, edges to nodes without a score are dropped: when
at most half of the stored edges' sources still hold a score, the edges that
can matter are stored anew and later rounds read only those.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import weighted_edges
from tessera.session import checkpoint_root, new_work_dir, shuffle_partitions

# A destination is hot when it has more distinct in-edges than this many,
# or than one bucket's fair share of all edges, whichever is larger.
MIN_HOT_EDGES = 50_000

# Largest magnitude unnormalised scores may reach inside a chunk of rounds.
_GROWTH_LIMIT_LOG10 = 250.0

# Rounds per checkpoint when only the final vector matters.
DEFAULT_CHUNK = 5

# Target size of one partition of stored edges, in rows.
EDGES_PER_PARTITION = 2_000_000

# Vectors proven to have at most this many rows (about 16 MB of id and value)
# are broadcast to the edge scan instead of being shuffled to its buckets.
VECTOR_BROADCAST_ROWS = 1_000_000


@dataclass
class LinkMatrix:
    """The collapsed edges ``(src, dst, salt, weight)`` of one graph, ready for rounds.

    Two layouts exist. When the number of edge sources is within
    :data:`VECTOR_BROADCAST_ROWS`, every vector after the first round is
    small enough to broadcast, so the edges are simply checkpointed
    (``table`` is None). Otherwise they are written as a table bucketed by
    ``(dst, salt)`` with hot destinations salted.

    ``n_sources`` bounds the size of every vector after the first round (only
    edge sources can hold a score); ``max_row_sum`` bounds per-round growth.
    """

    spark: SparkSession
    buckets: int
    hot: DataFrame  # (dst, n_salts), at most `buckets` rows
    n_sources: int
    max_row_sum: float
    min_hot_edges: int
    broadcast_limit: int
    table: str | None = None
    stored: DataFrame | None = None

    @property
    def bucketed(self) -> bool:
        return self.table is not None

    @property
    def edges(self) -> DataFrame:
        return self.spark.table(self.table) if self.bucketed else self.stored

    def close(self) -> None:
        """Forget the catalog entry; the files stay in the checkpoint folder."""
        if self.bucketed:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def __enter__(self) -> "LinkMatrix":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def build_link_matrix(
    spark: SparkSession,
    edges: DataFrame,
    buckets: int | None = None,
    min_hot_edges: int = MIN_HOT_EDGES,
    broadcast_limit: int | None = None,
) -> LinkMatrix:
    """Collapse ``(src, dst)`` edges and store them in the layout the rounds will need."""
    limit = VECTOR_BROADCAST_ROWS if broadcast_limit is None else broadcast_limit
    return store_links(spark, weighted_edges(edges), buckets or shuffle_partitions(spark), min_hot_edges, limit)


def store_links(spark: SparkSession, weighted: DataFrame, buckets: int, min_hot_edges: int, limit: int) -> LinkMatrix:
    """Store collapsed edges ``(src, dst, weight)``; vectors of up to ``limit`` rows will be broadcast."""
    checkpoint_root(spark)
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_source = weighted.groupBy("src").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n"))
        stats = per_source.agg(
            F.count(F.lit(1)).alias("n_sources"), F.max("w").alias("max_w"), F.sum("n").alias("total")
        ).first()
        n_sources, max_w = int(stats.n_sources or 0), float(stats.max_w or 0.0)
        if n_sources <= limit:
            # Sized by row count: coalescing never shuffles, and a cached
            # aggregate otherwise keeps every shuffle partition, however empty.
            parts = max(1, math.ceil(int(stats.total or 0) / EDGES_PER_PARTITION))
            stored = weighted.coalesce(parts).withColumn("salt", F.lit(0).cast("bigint")).checkpoint(eager=True)
            no_hot = spark.createDataFrame([], "dst bigint, n_salts bigint")
            return LinkMatrix(spark, buckets, no_hot, n_sources, max_w, min_hot_edges, limit, stored=stored)
        total = int(stats.total or 0)
        threshold = max(min_hot_edges, math.ceil(total / buckets))
        load = weighted.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
        hot = (
            load.where(F.col("n") > threshold)
            .select("dst", F.least(F.ceil(F.col("n") / threshold), F.lit(buckets)).cast("bigint").alias("n_salts"))
            .checkpoint(eager=True)
        )
        salted = weighted.join(F.broadcast(hot), "dst", "left").select(
            "src",
            "dst",
            F.when(F.col("n_salts").isNull(), F.lit(0).cast("bigint"))
            .otherwise(F.pmod(F.xxhash64("src"), F.col("n_salts")))
            .alias("salt"),
            "weight",
        )
        table = f"tessera_links_{uuid.uuid4().hex}"
        (
            salted.repartition(buckets, "dst", "salt")
            .write.bucketBy(buckets, "dst", "salt")
            .sortBy("dst", "salt")
            .option("path", new_work_dir(spark, "links"))
            .saveAsTable(table)
        )
    finally:
        weighted.unpersist()
    return LinkMatrix(spark, buckets, hot, n_sources, max_w, min_hot_edges, limit, table=table)


def edges_with_values(m: LinkMatrix, x: DataFrame, broadcast_vector: bool = False) -> DataFrame:
    """The edges whose destination has a value in ``x``, which may be of any type: ``(src, weight, _x)``.

    With ``broadcast_vector`` (only for vectors whose row count is known to
    be within :data:`VECTOR_BROADCAST_ROWS`) every task joins its edges with
    a broadcast copy of ``x``, leaving one shuffle per round. On bucketed
    edges the vector is instead hash-partitioned to the buckets, with hot
    entries replicated per salt, so the edges never move. On checkpointed
    edges a larger first vector falls back to a shuffle join, split by
    adaptive skew handling.
    """
    if broadcast_vector:
        xs = F.broadcast(x.select(F.col("id").alias("dst"), F.col("value").alias("_x")))
        joined = m.edges.join(xs, "dst")
    elif m.bucketed:
        salts = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("n_salts"), F.lit(1).cast("bigint")) - 1)
        xs = (
            x.join(F.broadcast(m.hot.withColumnRenamed("dst", "id")), "id", "left")
            .select(F.col("id").alias("dst"), F.explode(salts).alias("salt"), F.col("value").alias("_x"))
            .repartition(m.buckets, "dst", "salt")
        )
        joined = m.edges.join(xs, ["dst", "salt"])
    else:
        joined = m.edges.join(x.select(F.col("id").alias("dst"), F.col("value").alias("_x")), "dst")
    return joined.select("src", "weight", "_x")


def propagate(m: LinkMatrix, x: DataFrame, exact: bool = False, broadcast_vector: bool = False) -> DataFrame:
    """One product ``y = A x``: ``(id, value)``, joined as :func:`edges_with_values` describes.

    With ``exact`` the values are ``decimal(38,0)`` integers (walk counts); otherwise doubles.
    """
    joined = edges_with_values(m, x, broadcast_vector)
    weight = F.col("weight").cast("decimal(38,0)") if exact else F.col("weight")
    product = weight * F.col("_x")
    if exact:
        product = product.cast("decimal(38,0)")
    return joined.groupBy(F.col("src").alias("id")).agg(F.sum(product).alias("value"))


def broadcast_plan(m: LinkMatrix, x0: DataFrame, limit: int | None = None) -> tuple[bool, bool]:
    """Whether the first round, and the later rounds, may broadcast the vector.

    Later vectors hold only edge sources, so ``n_sources`` bounds them; the
    start vector is counted once.
    """
    limit = VECTOR_BROADCAST_ROWS if limit is None else limit
    later = m.n_sources <= limit and not m.bucketed
    first = later and x0.count() <= limit
    return first, later


def _size(y: DataFrame) -> tuple[int, float | None]:
    """Number of entries, and the sum of their squares."""
    return tuple(y.agg(F.count(F.lit(1)), F.sum(F.col("value") * F.col("value"))).first())


def _normalised(y: DataFrame, sum_sq: float | None) -> DataFrame | None:
    if not sum_sq or sum_sq <= 0:
        return None
    return y.select("id", (F.col("value") / F.lit(math.sqrt(sum_sq))).alias("value"))


def _empty_vector(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id bigint, value double")


class ActiveLinks:
    """The links of ``m`` that can still pass on a score, for rounds that start from ``x0``.

    If every edge source holds a score in ``x0``, a node that drops out never
    comes back, so edges to it can go. Otherwise all edges stay.
    """

    def __init__(self, m: LinkMatrix, x0: DataFrame, broadcast_limit: int | None = None):
        self.whole = self.links = m
        self.x0, self.limit = x0, broadcast_limit
        self.first, self.later = broadcast_plan(m, x0, broadcast_limit)
        self.never_return: bool | None = None

    def propagate(self, x: DataFrame, is_first: bool) -> DataFrame:
        """One round's product."""
        return propagate(self.links, x, broadcast_vector=self.first if is_first else self.later)

    def drop_lost(self, y: DataFrame, n_scored: int) -> None:
        """Store the edges to nodes of ``y`` anew if at most half of the stored edges' sources are among them."""
        if not n_scored or 2 * n_scored > self.links.n_sources:
            return
        if self.never_return is None:
            outside = self.whole.edges.select(F.col("src").alias("id")).join(self.x0.select("id"), "id", "left_anti")
            self.never_return = outside.isEmpty()
        if self.never_return:
            old, targets = self.links, y.select(F.col("id").alias("dst"))
            live = old.edges.select("src", "dst", "weight").join(F.broadcast(targets) if self.later else targets, "dst", "left_semi")
            self.links = store_links(old.spark, live, old.buckets, old.min_hot_edges, old.broadcast_limit)
            limit = VECTOR_BROADCAST_ROWS if self.limit is None else self.limit
            self.later = n_scored <= limit and not self.links.bucketed
            if old is not self.whole:
                old.close()

    def __enter__(self) -> "ActiveLinks":
        return self

    def __exit__(self, *exc) -> None:
        if self.links is not self.whole:
            self.links.close()


def power_rounds(
    m: LinkMatrix, x0: DataFrame, rounds: int, broadcast_limit: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(r, x_r)`` after each normalised round, each x_r backed by a checkpoint.

    Once every node has dropped out, the remaining rounds yield an empty
    vector without running any Spark job.
    """
    x = x0
    with ActiveLinks(m, x0, broadcast_limit) as active:
        for r in range(1, rounds + 1):
            y = active.propagate(x, r == 1).checkpoint(eager=True)
            n_scored, sum_sq = _size(y)
            x = _normalised(y, sum_sq)
            if x is None:
                empty = _empty_vector(m.spark)
                for rest in range(r, rounds + 1):
                    yield rest, empty
                return
            yield r, x
            if r < rounds:
                active.drop_lost(y, n_scored)


def _chunk_size(m: LinkMatrix, requested: int) -> int:
    growth = m.max_row_sum
    if growth <= 1.0:
        return requested
    return max(1, min(requested, int(_GROWTH_LIMIT_LOG10 / math.log10(growth))))


def power_iteration(
    m: LinkMatrix, x0: DataFrame, rounds: int, chunk: int = DEFAULT_CHUNK, broadcast_limit: int | None = None
) -> DataFrame:
    """The normalised vector after exactly ``rounds`` rounds, ``(id, value)``.

    Normalising only rescales, so up to ``chunk`` rounds run as one plan and
    are normalised together; the chunk shrinks when the largest row sum
    could otherwise push values out of the double range. ``broadcast_limit``
    overrides :data:`VECTOR_BROADCAST_ROWS`.
    """
    if rounds <= 0:
        return x0
    if chunk <= 1:
        result = x0
        for _, result in power_rounds(m, x0, rounds, broadcast_limit):
            pass
        return result
    step = _chunk_size(m, chunk)
    x, done = x0, 0
    with ActiveLinks(m, x0, broadcast_limit) as active:
        while done < rounds:
            k = min(step, rounds - done)
            y = x
            for i in range(k):
                y = active.propagate(y, done + i == 0)
            y = y.checkpoint(eager=True)
            n_scored, sum_sq = _size(y)
            x = _normalised(y, sum_sq)
            if x is None:
                return _empty_vector(m.spark)
            done += k
            if done < rounds:
                active.drop_lost(y, n_scored)
    return x


def distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``(n_scored, delta)``: entries of ``a`` and the Euclidean distance to ``b``.

    Absent entries count as 0; a full outer join on ``id`` lines the vectors up.
    """
    joined = a.withColumnRenamed("value", "_a").join(b.withColumnRenamed("value", "_b"), "id", "full")
    diff = F.coalesce(F.col("_a"), F.lit(0.0)) - F.coalesce(F.col("_b"), F.lit(0.0))
    return joined.agg(
        F.count("_a").alias("n_scored"),
        F.sqrt(F.coalesce(F.sum(diff * diff), F.lit(0.0))).alias("delta"),
    )


def with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges of ``A + I``: every node of ``nodes`` and every edge source gets a loop."""
    loop_nodes = nodes.select(F.col("page_id").alias("src")).unionByName(edges.select("src")).distinct()
    return edges.select("src", "dst").unionByName(loop_nodes.select("src", F.col("src").alias("dst")))
