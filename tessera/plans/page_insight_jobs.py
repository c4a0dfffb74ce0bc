"""Jobs that explain and complement the centrality ranking of the page tables.

They answer what a ranking leaves open: where readers who follow links end up,
which pages a top score comes from, whether the leader is settled, which pages
are linked together, and which pages can reach each other at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph, linalg
from tessera.operators.ranking import score_key, top_k
from tessera.plans.centrality import broadcast_plan, build_link_matrix, power_iteration, power_rounds, propagate
from tessera.plans.link_analysis import CENTRALITY_ROUNDS, ranking_order, start_vector
from tessera.plans.link_groups import mutual_groups
from tessera.session import checkpoint_root
from tessera.sources import tables

#: Pairs of nodes that a task counts at a time when it looks for those listed together.
PAIRS_IN_TASK = 1_000_000
#: Tasks that even few pairs are dealt to.
LEAST_TASKS = 8


def damped_rank(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, rounds: int = CENTRALITY_ROUNDS, damping: float = 0.85
) -> DataFrame:
    """PageRank ``(page_id, score)`` of ``nodes (page_id)`` over ``edges (src, dst)``; repeated edges count.

    Edges with an end outside ``nodes`` are left out. What nodes without links
    hold is shared out evenly, so no node drops out and scores sum to 1.
    """
    checkpoint_root(spark)
    known = edges.join(nodes.withColumnRenamed("page_id", "src"), "src", "left_semi")
    known = known.join(nodes.withColumnRenamed("page_id", "dst"), "dst", "left_semi")
    links = known.groupBy(F.col("src").alias("page_id")).agg(F.count("*").alias("links"))
    pages = nodes.join(links, "page_id", "left").select(F.col("page_id").alias("id"), "links").checkpoint()
    n = pages.count()
    x = pages.withColumn("value", F.lit(1.0 / max(n, 1)))

    def passed_on(x: DataFrame) -> DataFrame:
        return x.where("links is not null").select("id", (F.col("value") / F.col("links")).alias("value"))

    with build_link_matrix(spark, graph.reverse_edges(known)) as m:
        small, _ = broadcast_plan(m, passed_on(x))  # the same pages pass scores on in every round
        for _ in range(rounds):
            held = linalg.scalar(x.where("links is null").agg(F.sum("value"))) or 0.0
            received = propagate(m, passed_on(x), broadcast_vector=small).withColumnRenamed("value", "_y")
            even = F.lit((1 - damping + damping * held) / max(n, 1))
            score = even + damping * F.coalesce("_y", F.lit(0.0))
            x = pages.join(received, "id", "left").select("id", "links", score.alias("value")).checkpoint()
    return x.select(F.col("id").alias("page_id"), F.col("value").alias("score"))


def score_sources(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, rounds: int = CENTRALITY_ROUNDS, k: int = 10
) -> DataFrame:
    """Where the ``k`` best scores by incoming links come from: ``(page_id, source_id, n_links, share)``.

    The last round adds up the scores of linking pages, so each addend over the
    sum is that page's share.
    """
    with build_link_matrix(spark, graph.reverse_edges(edges)) as m:
        before = power_iteration(m, start_vector(nodes), rounds - 1)
        total = propagate(m, before).checkpoint()
        norm = math.sqrt(linalg.scalar(total.agg(F.sum(F.col("value") * F.col("value")))) or 1.0)
        scores = total.select(F.col("id").alias("page_id"), (F.col("value") / norm).alias("score"), F.col("value").alias("_sum"))
        best = top_k(scores, ranking_order(), k).select(F.col("page_id").alias("src"), "_sum")
        links = m.edges.join(F.broadcast(best), "src").join(before.withColumnRenamed("id", "dst"), "dst")
        return links.select(
            F.col("src").alias("page_id"),
            F.col("dst").alias("source_id"),
            F.col("weight").cast("bigint").alias("n_links"),
            (F.col("weight") * F.col("value") / F.col("_sum")).alias("share"),
        ).checkpoint()


def leader_changes(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, tolerance: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """The best node of every round until scores settle: ``(round, page_id, score, changed, score_change)``.

    One aggregate per round gives both the distance moved and the leader, so a
    single row per round reaches the session.
    """
    rows, leader = [], None
    value, earlier = F.coalesce("value", F.lit(0.0)), F.coalesce("_before", F.lit(0.0))
    # Among equal scores the largest complement belongs to the smallest id.
    standing = F.struct(score_key("value").alias("key"), F.bitwise_not("id").alias("place"), "id", "value", earlier.alias("before"))
    with build_link_matrix(spark, edges) as m:
        previous = start_vector(nodes).checkpoint()
        for number, x in power_rounds(m, previous, max_rounds):
            both = x.join(previous.withColumnRenamed("value", "_before"), "id", "full")
            moved = F.sqrt(F.sum((value - earlier) * (value - earlier)))
            found = both.agg(moved.alias("moved"), F.max(F.when(F.col("value").isNotNull(), standing)).alias("best")).first()
            if found["best"] is None:
                break
            page, score = found["best"]["id"], found["best"]["value"]
            changed = None if leader is None else page != leader
            rows.append((number, page, score, changed, round(score - found["best"]["before"], 9)))
            leader, previous = page, x
            if found["moved"] < tolerance:
                break
    return spark.createDataFrame(rows, "round int, page_id bigint, score double, changed boolean, score_change double")


def listed_together(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each listed node the ``k`` others that most sources list with it: ``(page_id, rank, related_id, n_shared)``.

    Each pair is counted once, with the smaller id first, and mirrored afterwards.
    The pairs of a source with a very long list are dealt over several tasks.
    """
    checkpoint_root(edges.sparkSession)
    cells = edges.select("src", "dst").distinct().checkpoint()
    smaller, larger = (cells.select("src", F.col("dst").alias(c)) for c in "ab")
    smaller, larger, on = linalg.deal_heavy_keys(smaller, larger, "src")
    # Few links make many pairs, so tasks are cut by pairs instead of the size of their links.
    n_pairs = linalg.scalar(cells.groupBy("src").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2))) or 0
    n = max(LEAST_TASKS, math.ceil(n_pairs / PAIRS_IN_TASK))
    pairs = smaller.repartition(n, *on).join(larger.repartition(n, *on), on).where("a < b")
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("n_shared"))
    each = shared.select(F.expr("stack(2, a, b, b, a)").alias("page_id", "related_id"), "n_shared")
    rank = F.row_number().over(Window.partitionBy("page_id").orderBy(F.desc("n_shared"), "related_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("page_id", "rank", "related_id", "n_shared")


def strong_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Groups of nodes that reach each other: ``(page_id, component_id, n_nodes)`` for ``nodes`` and all ends of ``edges``.

    A node outside all cycles is a component of its own. The number of rounds
    grows with the longest shortest path, not with the number of links.
    """
    # A link that lacks an end still names a node, as does a link from a node to itself.
    named = edges.select(F.coalesce("src", "dst").alias("src"), F.coalesce("dst", "src").alias("dst")).where("src is not null")
    found = mutual_groups(named)
    groups = found.groupBy("label").agg(F.min("id").alias("component_id"), F.count("*").alias("n_nodes")).where("n_nodes > 1")
    members = found.join(groups, "label").select(F.col("id").alias("page_id"), "component_id", "n_nodes")
    ids = nodes.select("page_id").where("page_id is not null").union(found.select("id")).distinct()
    return ids.join(members, "page_id", "left").select(
        "page_id", F.coalesce("component_id", "page_id").alias("component_id"), F.coalesce("n_nodes", F.lit(1)).alias("n_nodes")
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency_to_edges(tables.page_links(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of damped link ranking over all titled pages: ``(page_id, score)``."""
    return damped_rank(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir))


def top_page_score_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages supplied the scores of the ten best: ``(page_id, source_id, source_title, n_links, share)``."""
    found = score_sources(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir))
    titles = tables.page_titles(spark, data_dir).select(F.col("page_id").alias("source_id"), F.col("title").alias("source_title"))
    return found.join(titles, "source_id", "left").select("page_id", "source_id", "source_title", "n_links", "share")


def centrality_leader_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round until convergence, the top page and how far its score moved."""
    return leader_changes(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 'see also' lists: the ten pages most often listed together with each page."""
    return listed_together(_edges(spark, data_dir))


def strongly_connected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the group of pages it can reach and be reached from."""
    edges, ids = _edges(spark, data_dir), tables.page_ids(spark, data_dir)
    return strong_components(edges, ids.union(tables.page_links(spark, data_dir).select("page_id")))


RELATED_PAGES_SQL = """
WITH cells AS (SELECT DISTINCT page_id AS src, dst FROM (SELECT page_id, unnest(neighbors) AS dst FROM page_links) WHERE dst IS NOT NULL),
shared AS (SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS n_shared
           FROM cells a JOIN cells b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY n_shared DESC, related_id)::INT AS rank, related_id, n_shared
FROM shared QUALIFY rank <= 10
"""
