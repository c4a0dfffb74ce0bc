"""Link analysis on any edge table: centrality, walks, leaders and convergence.

These functions take an edge multiset ``(src, dst)`` and a node table
``(page_id)`` (the nodes that start with score ``1/N``), so they run on any
graph, not only on the page tables. Each builds one :class:`LinkMatrix`, runs
the rounds described in :mod:`tessera.plans.centrality`, and releases it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linalg
from tessera.operators.ranking import score_key, top_k
from tessera.plans.centrality import (
    broadcast_plan,
    build_link_matrix,
    distance,
    power_iteration,
    power_rounds,
    propagate,
    with_self_loops,
)
from tessera.plans.link_blocks import repeated_sums

CENTRALITY_ROUNDS = 10


def start_vector(nodes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``1/N`` for every node: ``(id, value)``."""
    return linalg.uniform_vector(nodes, id_col).withColumnRenamed(id_col, "id")


def as_scores(vector: DataFrame) -> DataFrame:
    """``(id, value)`` renamed to ``(page_id, score)``."""
    return vector.select(F.col("id").alias("page_id"), F.col("value").alias("score"))


def ranking_order(score: str = "score", key: str = "page_id") -> list[Column]:
    """Best score first, compared at 12 decimals; ties to the lower id."""
    return [score_key(score).desc(), F.col(key).asc()]


def eigenvector_centrality(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, iterations: int = CENTRALITY_ROUNDS
) -> DataFrame:
    """Normalised power iteration from ``1/N``: ``(page_id, score)`` of the nodes still scored."""
    with build_link_matrix(spark, edges) as m:
        return as_scores(power_iteration(m, start_vector(nodes), iterations))


def shifted_centrality(spark: SparkSession, edges: DataFrame, nodes: DataFrame, iterations: int = 500) -> DataFrame:
    """Power iteration of ``A + I``: each node also keeps its own score, however small.

    Takes hundreds of rounds, so the links are kept in blocks that exchange bare scores.
    """
    if iterations <= 0:
        return as_scores(start_vector(nodes))
    sums = repeated_sums(with_self_loops(edges, nodes), start_vector(nodes), iterations)
    return as_scores(linalg.l2_normalize(sums))


def with_labels(best: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """The few rows of ``best`` with their labels, null if there is none.

    Their keys go to the label table, which is filtered in place and never shuffled.
    """
    named = labels.join(F.broadcast(best.select(key)), key, "left_semi")
    return best.join(F.broadcast(named), key, "left")


def most_central(
    spark: SparkSession, edges: DataFrame, labels: DataFrame, iterations: int = CENTRALITY_ROUNDS, k: int = 1
) -> DataFrame:
    """The ``k`` best nodes with their labels: ``(rank, page_id, title, score)``.

    ``labels`` is ``(page_id, title)`` and also defines the node set.
    """
    scores = eigenvector_centrality(spark, edges, labels.select("page_id"), iterations)
    best = top_k(scores, ranking_order(), k)
    return with_labels(best, labels, "page_id").select("rank", "page_id", "title", "score")


def leaders_by_round(spark: SparkSession, edges: DataFrame, nodes: DataFrame, iterations: int = 6) -> DataFrame:
    """The top node after each round: ``(round, page_id, score)``; no row once all drop out."""
    leaders = []
    with build_link_matrix(spark, edges) as m:
        for r, x in power_rounds(m, start_vector(nodes), iterations):
            best = top_k(as_scores(x), ranking_order(), 1)
            leaders.append(best.select(F.lit(r).cast("int").alias("round"), "page_id", "score"))
    return reduce(DataFrame.unionByName, leaders)


def convergence_trace(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, iterations: int = CENTRALITY_ROUNDS
) -> DataFrame:
    """Per round: nodes still scored and the distance moved: ``(round, n_scored, delta)``."""
    rows = []
    with build_link_matrix(spark, edges) as m:
        prev = start_vector(nodes).checkpoint(eager=True)
        for r, x in power_rounds(m, prev, iterations):
            rows.append(distance(x, prev).select(F.lit(r).cast("int").alias("round"), "n_scored", "delta"))
            prev = x
    return reduce(DataFrame.unionByName, rows).select("round", "n_scored", "delta")


def iterate_until_converged(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, tolerance: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """Rounds until one moves the vector less than ``tolerance``, at most ``max_rounds``.

    Returns ``(page_id, score, n_rounds)``. Each round's distance is one
    aggregate over a full outer join of two checkpointed vectors.
    """
    with build_link_matrix(spark, edges) as m:
        prev = start_vector(nodes).checkpoint(eager=True)
        n_rounds, x = 0, prev
        for r, x in power_rounds(m, prev, max_rounds):
            n_rounds = r
            delta = linalg.scalar(distance(x, prev).select("delta"))
            if delta is not None and delta < tolerance:
                break
            prev = x
    return as_scores(x).withColumn("n_rounds", F.lit(n_rounds).cast("int"))


def walk_counts(spark: SparkSession, edges: DataFrame, nodes: DataFrame, max_length: int = 3) -> DataFrame:
    """Walks of length 1..``max_length`` from each node ending at a node of ``nodes``.

    Returns ``(page_id, k, n_walks)``; counts are exact ``decimal(38,0)`` sums.
    """
    x = nodes.select(F.col("page_id").alias("id"), F.lit(1).cast("decimal(38,0)").alias("value"))
    parts = []
    with build_link_matrix(spark, edges) as m:
        first, later = broadcast_plan(m, x)
        for k in range(1, max_length + 1):
            x = propagate(m, x, exact=True, broadcast_vector=first if k == 1 else later).checkpoint(eager=True)
            parts.append(
                x.select(
                    F.col("id").alias("page_id"),
                    F.lit(k).cast("int").alias("k"),
                    F.col("value").cast("decimal(38,0)").alias("n_walks"),
                )
            )
    return reduce(DataFrame.unionByName, parts).where(F.col("n_walks") > 0)


def walk_scores(spark: SparkSession, edges: DataFrame, nodes: DataFrame, steps: int = 2) -> DataFrame:
    """``A^steps`` applied to ``1/N`` without normalising: ``(page_id, value)``."""
    x = start_vector(nodes)
    with build_link_matrix(spark, edges) as m:
        first, later = broadcast_plan(m, x)
        for s in range(1, steps + 1):
            x = propagate(m, x, broadcast_vector=first if s == 1 else later).checkpoint(eager=True)
    return x.select(F.col("id").alias("page_id"), "value")
