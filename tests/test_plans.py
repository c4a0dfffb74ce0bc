"""Physical-plan checks: what each job asks Spark to do, not just what it returns."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tessera.operators import linalg
from tessera.plans import graph_jobs, matrix_jobs, stats_jobs, text_jobs
from tessera.plans.centrality import build_link_matrix, propagate


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return physical(df)


def test_rounds_do_not_shuffle_bucketed_edges(spark):
    edges = spark.range(0, 5000).select((F.col("id") % 300).alias("src"), (F.col("id") % 211).alias("dst"))
    x = spark.range(0, 300).select("id", F.lit(1.0).alias("value"))
    with build_link_matrix(spark, edges, buckets=8, broadcast_limit=0) as m:
        plan = physical(propagate(m, x))
        scan = [line for line in plan.splitlines() if "FileScan" in line and m.table in line]
        assert scan and "SelectedBucketsCount: 8 out of 8" in scan[0]
        # one exchange moves the vector to the buckets, one shuffles the grouped sum
        assert plan.count("Exchange hashpartitioning") == 2
        assert "Exchange hashpartitioning(dst" in plan and "Exchange hashpartitioning(src" in plan


def test_small_vectors_are_broadcast(spark):
    edges = spark.range(0, 5000).select((F.col("id") % 300).alias("src"), (F.col("id") % 211).alias("dst"))
    x = spark.range(0, 300).select("id", F.lit(1.0).alias("value"))
    with build_link_matrix(spark, edges) as m:
        plan = physical(propagate(m, x, broadcast_vector=True))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_one_pass_product_broadcasts_a_checked_right_side(spark):
    left = spark.range(0, 2000).select((F.col("id") % 50).alias("i"), (F.col("id") % 40).alias("j"), F.lit(1.0).alias("value"))
    right = spark.range(0, 40).select(F.col("id").alias("i"), F.lit(0).cast("bigint").alias("j"), F.lit(2.0).alias("value"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in final_plan(linalg.matmul_sparse(left, right))
        assert "BroadcastHashJoin" not in final_plan(linalg.matmul_sparse(left, right, max_broadcast_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(stats_jobs.feed_max(spark, small_dir))
    assert "ReadSchema: struct<value:bigint>" in plan
    plan = physical(matrix_jobs.sparse_product(spark, small_dir))
    assert "PushedFilters: [IsNotNull(operand), EqualTo(operand,M)" in plan or "EqualTo(operand,M)" in plan


@pytest.mark.parametrize(
    "job",
    [
        graph_jobs.link_graph_summary,
        graph_jobs.link_matvec,
        graph_jobs.dangling_page_links,
        matrix_jobs.filled_product,
        matrix_jobs.cell_summary,
        stats_jobs.hourly_stats,
        stats_jobs.integer_stats_by_file,
        text_jobs.line_quarantine_report,
    ],
)
def test_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_full_ranking_never_gathers_rows_in_one_partition(spark, small_dir):
    ranked = graph_jobs.ranked_page_centrality(spark, small_dir)
    plan = final_plan(ranked)
    assert "CartesianProduct" not in plan
    # only the per-partition count table (one row per partition) is gathered
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "ENSURE_REQUIREMENTS" in line
