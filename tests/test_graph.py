"""Graph operators and power iteration on a seven-node graph built for the test.

The adjacency list has a self-loop (1), a repeated edge (2 -> 3), a node with
no neighbours (5), a node listing only that one (4), and omits node 6.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.ranking import global_rank, score_key, top_k
from tessera.plans.centrality import (
    build_link_matrix,
    power_iteration,
    power_rounds,
    with_self_loops,
)
from tessera.plans.graph_jobs import centrality_scores

ADJACENCY = [(0, [1, 2]), (1, [1, 2]), (2, [0, 3, 3]), (3, [0, 4]), (4, [5]), (5, [])]


@pytest.fixture()
def links(spark):
    return spark.createDataFrame(ADJACENCY, "page_id bigint, neighbors array<bigint>")


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(i, f"Page number {i}") for i in range(7)], "page_id bigint, title string")


def as_dict(df, key="page_id", value="score"):
    return {r[key]: round(r[value], 6) for r in df.collect()}


def test_edges_and_degrees(spark, links, pages):
    edges = graph.adjacency_to_edges(links)
    assert edges.count() == 10
    assert graph.reverse_edges(graph.reverse_edges(edges)).exceptAll(edges).count() == 0
    assert as_dict(graph.out_degree(links), value="degree") == {0: 2, 1: 2, 2: 3, 3: 2, 4: 1}
    assert as_dict(graph.in_degree(edges), value="degree") == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1, 5: 1}
    cells = graph.edges_to_matrix(edges)
    assert cells.count() == 9 and {r.value for r in cells.collect()} == {1.0}
    summary = graph.graph_summary(links, pages.select("page_id")).first().asDict()
    assert summary == {
        "n_pages": 7, "n_link_rows": 6, "n_edges": 10, "n_distinct_edges": 9,
        "n_self_loops": 1, "n_dangling": 0, "n_isolated": 1,
    }
    assert [r.page_id for r in graph.pages_without_links(pages, links).collect()] == [5, 6] or sorted(
        r.page_id for r in graph.pages_without_links(pages, links).collect()
    ) == [5, 6]


@pytest.mark.parametrize(
    "rounds, expected",
    [
        (1, {0: 0.426401, 1: 0.426401, 2: 0.639602, 3: 0.426401, 4: 0.213201}),
        (2, {0: 0.512989, 1: 0.512989, 2: 0.615587, 3: 0.307794}),
        (10, {0: 0.554823, 1: 0.554823, 2: 0.554424, 3: 0.277411}),
    ],
)
def test_eigenvector_centrality(spark, links, pages, rounds, expected):
    edges = graph.adjacency_to_edges(links)
    assert as_dict(centrality_scores(spark, edges, pages.select("page_id"), rounds)) == expected


def test_reversed_and_shifted(spark, links, pages):
    edges = graph.adjacency_to_edges(links)
    nodes = pages.select("page_id")
    rev = as_dict(centrality_scores(spark, graph.reverse_edges(edges), nodes, 10))
    assert rev == {0: 0.481543, 1: 0.481543, 2: 0.481543, 3: 0.481543, 4: 0.240772, 5: 0.120386}
    shifted = as_dict(centrality_scores(spark, with_self_loops(edges, nodes), nodes, 10))
    assert shifted == {
        0: 0.554643, 1: 0.554643, 2: 0.554789, 3: 0.277401, 4: 0.000076, 5: 0.000007, 6: 0.000007,
    }


def test_chunked_rounds_equal_per_round_normalisation(spark, links, pages):
    edges = graph.adjacency_to_edges(links)
    x0 = pages.select(F.col("page_id").alias("id"), F.lit(1 / 7).alias("value"))
    with build_link_matrix(spark, edges) as m:
        a = as_dict(power_iteration(m, x0, 9, chunk=1), "id", "value")
        b = as_dict(power_iteration(m, x0, 9, chunk=4), "id", "value")
    assert a == b


def test_leaders_by_round(spark, links, pages):
    edges = graph.adjacency_to_edges(links)
    x0 = pages.select(F.col("page_id").alias("id"), F.lit(1 / 7).alias("value"))
    leaders = []
    with build_link_matrix(spark, edges) as m:
        for _, x in power_rounds(m, x0, 6):
            best = top_k(x.withColumnRenamed("value", "score"), [score_key().desc(), F.col("id")], 1).first()
            leaders.append(best.id)
    assert leaders == [2, 2, 0, 0, 2, 0]


def test_dropping_out_empties_the_vector(spark, pages):
    chain = spark.createDataFrame([(0, 1), (1, 2)], "src bigint, dst bigint")
    assert centrality_scores(spark, chain, pages.select("page_id"), 3).count() == 0


def test_hot_destination_is_salted_without_changing_results(spark):
    # One destination receives a third of all edges; a low threshold forces salting.
    n = 3000
    rng = np.random.default_rng(7)
    src = rng.integers(0, 500, n)
    dst = np.where(np.arange(n) % 3 == 0, 42, rng.integers(0, 500, n))
    edges = spark.createDataFrame([(int(s), int(d)) for s, d in zip(src, dst)], "src bigint, dst bigint")
    x0 = spark.range(0, 500).select(F.col("id"), F.lit(1 / 500).alias("value"))
    with build_link_matrix(spark, edges, buckets=16, min_hot_edges=50, broadcast_limit=0) as m:
        assert m.bucketed and m.hot.count() == 1 and m.hot.first().n_salts > 1
        salted = as_dict(power_iteration(m, x0, 5, broadcast_limit=0), "id", "value")
    with build_link_matrix(spark, edges, buckets=4, broadcast_limit=0) as m:
        assert m.hot.count() == 0
        plain = as_dict(power_iteration(m, x0, 5, broadcast_limit=0), "id", "value")
    with build_link_matrix(spark, edges) as m:
        assert not m.bucketed
        broadcast = as_dict(power_iteration(m, x0, 5), "id", "value")
        shuffled = as_dict(power_iteration(m, x0, 5, broadcast_limit=0), "id", "value")
    assert salted == plain == broadcast == shuffled
    a = np.zeros((500, 500))
    np.add.at(a, (src, dst), 1.0)
    x = np.full(500, 1 / 500)
    for _ in range(5):
        x = a @ x
        x /= np.linalg.norm(x)
    assert all(abs(salted.get(i, 0.0) - round(x[i], 6)) < 1e-6 for i in range(500))


def test_global_rank_is_consecutive(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("page_id"), ((F.col("id") * 37) % 101 / 100.0).alias("score"))
    ranked = global_rank(df.repartition(7), [score_key().desc(), F.col("page_id")])
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 1001))
    keys = [(-round(r.score, 12), r.page_id) for r in rows]
    assert keys == sorted(keys)


def test_strict_scores_fail_on_a_missing_destination(spark, links):
    edges = graph.adjacency_to_edges(links)
    vec = spark.createDataFrame([(i, float(i)) for i in range(5)], "id bigint, value double")
    with pytest.raises(Exception, match="no vector entry for destination id 5"):
        graph.neighbor_scores_strict(edges, vec).count()
    full = vec.unionByName(spark.createDataFrame([(5, None)], "id bigint, value double"))
    assert graph.neighbor_scores_strict(edges, full).count() == 10
    assert graph.neighbor_scores(edges, vec).count() == 9


def test_walks_and_labelled_leader(spark, links, pages):
    from tessera.plans import link_analysis as la

    edges = graph.adjacency_to_edges(links)
    nodes = pages.select("page_id")
    walks = {r.page_id: round(r.value * 7, 9) for r in la.walk_scores(spark, edges, nodes, 2).collect()}
    assert walks == {0: 5.0, 1: 5.0, 2: 6.0, 3: 3.0}
    counts = {(r.page_id, r.k): int(r.n_walks) for r in la.walk_counts(spark, edges, nodes, 2).collect()}
    assert {p: n for (p, k), n in counts.items() if k == 2} == {0: 5, 1: 5, 2: 6, 3: 3}
    best = la.most_central(spark, edges, pages).collect()
    assert [(r["rank"], r.page_id, r.title) for r in best] == [(1, 0, "Page number 0")]
    leaders = [r.page_id for r in la.leaders_by_round(spark, edges, nodes, 6).orderBy("round").collect()]
    assert leaders == [2, 2, 0, 0, 2, 0]


def test_convergence_trace_reports_every_round_after_dropout(spark, pages):
    from tessera.plans import link_analysis as la

    chain = spark.createDataFrame([(0, 1), (1, 2)], "src bigint, dst bigint")
    trace = {r["round"]: (r.n_scored, round(r.delta, 9)) for r in la.convergence_trace(spark, chain, pages.select("page_id"), 5).collect()}
    assert trace[1][0] == 2 and trace[2][0] == 1 and trace[3] == (0, 1.0)
    assert trace[4] == (0, 0.0) and trace[5] == (0, 0.0)
    assert la.leaders_by_round(spark, chain, pages.select("page_id"), 5).count() == 2
