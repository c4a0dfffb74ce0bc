"""Sparse matrix products and vector operators on small hand-built matrices."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import linalg

CELLS = "i bigint, j bigint, value double"
LEFT = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 1.0), (1, 2, 1.0)]
RIGHT = [(0, 0, 3.0), (1, 0, 2.0), (2, 0, -2.0), (0, 1, 1.0), (2, 1, 4.0)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partial_products(spark):
    got = rows(linalg.partial_products(spark.createDataFrame(LEFT, CELLS), spark.createDataFrame(RIGHT, CELLS)))
    assert got == sorted([(0, 0, 3.0), (0, 0, 4.0), (0, 1, 1.0), (1, 0, -2.0), (1, 0, 2.0), (1, 1, 4.0)])


def test_products_with_and_without_zero_cells(spark):
    left, right = spark.createDataFrame(LEFT, CELLS), spark.createDataFrame(RIGHT, CELLS)
    sparse = rows(linalg.matmul_sparse(left, right))
    assert sparse == [(0, 0, 7.0), (0, 1, 1.0), (1, 1, 4.0)]
    assert rows(linalg.matmul_sparse(left, right, max_broadcast_rows=1)) == sparse
    filled = rows(linalg.matmul_filled(left, right, domain=left.select("i", "j").where("false")))
    assert filled == [(0, 0, 7.0), (0, 1, 1.0), (1, 0, 0.0), (1, 1, 4.0)]
    with_right = rows(linalg.matmul_filled(left, right))
    assert with_right == sorted(filled + [(2, 0, 0.0), (2, 1, 0.0)])


def test_repeated_cells_add_up(spark):
    left = spark.createDataFrame(LEFT + [(0, 0, 1.0), (1, 1, None)], CELLS)
    right = spark.createDataFrame(RIGHT, CELLS)
    assert rows(linalg.matmul_sparse(left, right))[0] == (0, 0, 10.0)


def test_vector_operators(spark):
    v = spark.createDataFrame([(1, 3.0), (2, -4.0), (3, None)], "id bigint, value double")
    assert linalg.l2_norm(v).first().norm == 5.0
    assert rows(linalg.l2_normalize(v.where("value is not null"))) == [(1, 0.6), (2, -0.8)]
    zeros = spark.createDataFrame([(1, 0.0)], "id bigint, value double")
    assert rows(linalg.l2_normalize(zeros)) == [(1, None)]
    nodes = spark.createDataFrame([(1,), (2,), (7,)], "page_id bigint")
    assert rows(linalg.uniform_vector(nodes)) == [(1, 1 / 3), (2, 1 / 3), (7, 1 / 3)]
    filled = linalg.zero_fill(v.where("value is not null"), nodes.withColumnRenamed("page_id", "id"), ["id"])
    assert rows(filled) == [(1, 3.0), (2, -4.0), (7, 0.0)]
    cells = spark.createDataFrame([(0, 0, 0.0), (0, 1, -0.0), (1, 1, None), (2, 2, 1.5)], CELLS)
    assert rows(linalg.drop_zeros(cells)) == [(2, 2, 1.5)]


cell = st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(-3, 3).map(float))


@settings(max_examples=10, deadline=None)
@given(st.lists(cell, min_size=1, max_size=25), st.lists(cell, min_size=1, max_size=25))
def test_product_matches_numpy(spark, left, right):
    a, b = np.zeros((6, 6)), np.zeros((6, 6))
    for i, j, v in left:
        a[i, j] += v
    for i, j, v in right:
        b[i, j] += v
    want = a @ b
    got = linalg.matmul_filled(spark.createDataFrame(left, CELLS), spark.createDataFrame(right, CELLS))
    dense = np.zeros((6, 6))
    for r in got.collect():
        dense[r.i, r.j] = r.value
    assert np.allclose(dense, want)
    sparse = {(r.i, r.j) for r in linalg.matmul_sparse(
        spark.createDataFrame(left, CELLS), spark.createDataFrame(right, CELLS)
    ).collect()}
    assert sparse == {(i, j) for i in range(6) for j in range(6) if abs(want[i, j]) >= 1e-9}


def test_matvec_counts_repeated_edges(spark):
    weighted = spark.createDataFrame([(0, 1, 2.0), (0, 2, 1.0), (1, 1, 1.0)], "src bigint, dst bigint, weight double")
    x = spark.createDataFrame([(1, 0.5), (2, 4.0)], "id bigint, value double")
    assert rows(linalg.matvec(weighted, x).select("id", F.col("value"))) == [(0, 5.0), (1, 0.5)]


def test_map_side_and_shuffled_neighbour_scores_agree(spark):
    from tessera.operators import graph

    edges = spark.range(0, 3000).select((F.col("id") % 97).alias("src"), (F.col("id") % 89).alias("dst"))
    vec = spark.range(0, 60).select(F.col("id"), (F.col("id") / 7.0).alias("value"))
    shuffled = rows(graph.neighbor_scores(edges, vec))
    assert rows(graph.neighbor_scores_broadcast(edges, vec)) == shuffled
    assert rows(graph.neighbor_scores_broadcast(edges, vec, max_broadcast_rows=10)) == shuffled


def test_one_pass_and_two_stage_products_agree_without_zeros(spark):
    left = spark.range(0, 400).select((F.col("id") % 23).alias("i"), (F.col("id") % 17).alias("j"), ((F.col("id") % 5) - 2.0).alias("value"))
    right = spark.range(0, 200).select((F.col("id") % 17).alias("i"), (F.col("id") % 4).alias("j"), ((F.col("id") % 3) - 1.0).alias("value"))
    sparse = rows(linalg.matmul_sparse(left, right))
    filled = rows(linalg.matmul_filled(left, right, domain=left.limit(0)))
    assert sparse == [r for r in filled if abs(r[2]) >= 1e-9]


def test_heavy_index_is_dealt_over_tasks(spark):
    """One shared index holds a tenth of the left cells and many right ones; all others hold few."""
    rng = np.random.default_rng(5)
    left = [(int(i), 7 if i % 10 == 0 else int(rng.integers(100, 4000)), 1.0 + i % 3) for i in range(20_000)]
    right = [(7, k, 2.0) for k in range(300)] + [(int(s), 0, 1.0) for s in range(100, 4000, 2)]
    l = spark.createDataFrame(left, CELLS).select("i", F.col("j").alias("s"), "value")
    r = spark.createDataFrame(right, CELLS).select(F.col("i").alias("s"), F.col("j").alias("k"))
    tasks = 8
    apart = lambda side, on: side.repartition(tasks, *on).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    whole = apart(l, ["s"])
    assert whole.max() > 1.5 * whole.median()
    dealt_l, dealt_r, on = linalg.deal_heavy_keys(l, r, "s", least=100)
    assert on != ["s"]
    spread = apart(dealt_l.select(*on).union(dealt_r.select(*on)), on)
    assert len(spread) == tasks and spread.max() <= 2 * spread.median()
    pairs = lambda a, b, on: sorted(map(tuple, a.join(b, on).groupBy("s").agg(F.count("*"), F.sum("value"), F.sum(F.col("i") * F.col("k"))).collect()))
    assert pairs(dealt_l, dealt_r, on) == pairs(l, r, ["s"])


def test_products_with_heavy_indexes_are_the_same(spark, monkeypatch):
    left = spark.createDataFrame([(i, i % 3, 1.0) for i in range(60)] + LEFT, CELLS)
    right = spark.createDataFrame([(i % 3, i, 2.0) for i in range(30)] + RIGHT, CELLS)
    expected = rows(linalg.partial_products(left, right)), rows(linalg.matmul_filled(left, right))
    monkeypatch.setattr(linalg.deal_heavy_keys, "__defaults__", (5,))
    assert linalg.deal_heavy_keys(left.withColumnRenamed("j", "s"), right.withColumnRenamed("i", "s"), "s")[2] != ["s"]
    assert (rows(linalg.partial_products(left, right)), rows(linalg.matmul_filled(left, right))) == expected
