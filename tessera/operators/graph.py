"""Link-graph operators over adjacency rows ``(page_id, neighbors)``.

An edge is one element of one neighbors array: repeated elements, repeated
rows and self-loops each add an edge, so edge tables are multisets. Node
tables are ``(page_id, ...)`` DataFrames such as ``page_titles``.

Joins against node or weight tables are shuffle joins by default: both sides
grow with the data, so a side is broadcast only after its row count has been
checked against a bound. Hub pages that receive a large share of
all edges are handled by Spark's adaptive skew-join splitting, and every
per-node count is aggregated partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.linalg import fits_broadcast


def adjacency_to_edges(links: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour; an empty list gives no row."""
    return links.select(F.col("page_id").alias("src"), F.explode("neighbors").alias("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ends of every edge, transposing the graph; repeats stay."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Collapse repeated edges into ``(src, dst, weight)``, weight = multiplicity.

    Power iteration multiplies by the multiplicity instead of joining every
    copy, which shrinks the join input without changing any sum.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def edges_to_matrix(edges: DataFrame) -> DataFrame:
    """The 0/1 adjacency matrix ``(i, j, value)``: one cell per distinct edge."""
    return (
        edges.select(F.col("src").alias("i"), F.col("dst").alias("j"))
        .distinct()
        .withColumn("value", F.lit(1.0))
    )


def out_degree(links: DataFrame) -> DataFrame:
    """``(page_id, degree)``: edges leaving each page, summed over all its rows.

    Computed from array sizes, so no row is exploded.
    """
    return (
        links.groupBy("page_id")
        .agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))
        .where(F.col("degree") > 0)
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """``(page_id, degree)``: edges arriving at each destination, pages or not."""
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("degree"))


def neighbor_scores(edges: DataFrame, vector: DataFrame) -> DataFrame:
    """Give each edge its destination's value ``(src, dst, value)``; unmatched edges vanish."""
    v = vector.select(F.col("id").alias("dst"), "value")
    return edges.join(v, "dst", "inner").select("src", "dst", "value")


def neighbor_scores_broadcast(edges: DataFrame, vector: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Map-side form of :func:`neighbor_scores`: every task holds the whole vector.

    The vector is broadcast only when its row count is within
    ``max_broadcast_rows``; a larger vector falls back to the shuffle join.
    """
    v = vector.select(F.col("id").alias("dst"), "value")
    if fits_broadcast(v, max_broadcast_rows):
        v = F.broadcast(v)
    return edges.join(v, "dst", "inner").select("src", "dst", "value")


def neighbor_scores_strict(edges: DataFrame, vector: DataFrame) -> DataFrame:
    """Like :func:`neighbor_scores`, but any destination missing from ``vector`` fails the job.

    ``vector`` holds every stored entry, nulls included; a null value passes
    through. The check sits in a filter, which column pruning cannot remove,
    so even a bare ``count()`` raises on a missing id.
    """
    v = vector.select(F.col("id").alias("dst"), "value", F.lit(True).alias("_present"))
    present = F.col("_present").isNotNull()
    failure = F.raise_error(
        F.concat(F.lit("no vector entry for destination id "), F.col("dst").cast("string"))
    )
    return (
        edges.join(v, "dst", "left")
        .where(F.when(present, F.lit(True)).otherwise(failure.cast("boolean")))
        .select("src", "dst", "value")
    )


def attach_labels(vector: DataFrame, labels: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Left-join node labels onto ``vector``; ids without a label get null."""
    return vector.join(labels, id_col, "left")


def dangling_links(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct edges whose destination is not a page, with their count ``n``.

    Repeats are counted first, so the anti-join sees each pair once.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    known = pages.select(F.col("page_id").alias("dst"))
    return counted.join(known, "dst", "left_anti").select("src", "dst", "n")


def pages_without_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Pages with no adjacency row listing at least one neighbour."""
    sources = links.where(F.size("neighbors") > 0).select("page_id")
    return pages.join(sources, "page_id", "left_anti")


def graph_summary(links: DataFrame, pages: DataFrame) -> DataFrame:
    """One-row profile: pages, link rows, edges, distinct edges, self-loops, dangling, isolated.

    Rows, edges and self-loops come from one pass over the adjacency rows
    (array sizes, no explode); the other figures need a join or a distinct
    of their own. The parts are combined by a union and a final one-row
    aggregate, with no cross join.
    """
    edges = adjacency_to_edges(links)
    page_keys = pages.select("page_id")

    def metric(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")

    touched = (
        links.where(F.size("neighbors") > 0)
        .select("page_id")
        .unionByName(edges.select(F.col("dst").alias("page_id")))
        .distinct()
    )
    per_row = links.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_link_rows"),
        F.coalesce(F.sum(F.size("neighbors")), F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce(F.sum(F.size(F.filter("neighbors", lambda d: d == F.col("page_id")))), F.lit(0))
        .cast("bigint")
        .alias("n_self_loops"),
    ).select(F.expr("stack(3, 'n_link_rows', n_link_rows, 'n_edges', n_edges, 'n_self_loops', n_self_loops)").alias("metric", "value"))
    parts = [
        metric("n_pages", pages, F.count(F.lit(1))),
        per_row,
        metric("n_distinct_edges", edges.select("src", "dst").distinct(), F.count(F.lit(1))),
        metric(
            "n_dangling",
            edges.join(page_keys.withColumnRenamed("page_id", "dst"), "dst", "left_anti"),
            F.count(F.lit(1)),
        ),
        metric("n_isolated", page_keys.join(touched, "page_id", "left_anti"), F.count(F.lit(1))),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = [
        "n_pages", "n_link_rows", "n_edges", "n_distinct_edges", "n_self_loops", "n_dangling", "n_isolated",
    ]
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names]
    )
