"""Many steps over a link graph: exact walk counts, settled leaders, and links that stop mattering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.plans.centrality import ActiveLinks, build_link_matrix, power_iteration, power_rounds
from tessera.plans.link_analysis import leaders_by_round, start_vector
from tessera.plans.long_runs import long_walks, settled_leader

EDGE = "src bigint, dst bigint"


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    return [tuple(map(int, e)) for e in np.random.default_rng(seed).integers(0, n_nodes, (n_edges, 2))]


def test_long_walks_equal_python_integers(spark):
    edges = random_edges(1, 12, 1500) + [(20, 0), (21, 22), (30, 31)]
    nodes = [*range(10), 22]
    counts = {v: 1 for v in nodes}
    for _ in range(20):
        step = Counter()
        for src, dst in edges:
            step[src] += counts.get(dst, 0)
        counts = {v: n for v, n in step.items() if n}
    assert max(len(str(n)) for n in counts.values()) > 38
    found = long_walks(spark, spark.createDataFrame(edges, EDGE), spark.createDataFrame([(v,) for v in nodes], "page_id bigint"))
    assert {r["page_id"]: int(r["n_walks"]) for r in found.collect()} == counts
    assert all(not r["n_walks"].startswith("0") for r in found.collect())
    none = spark.createDataFrame([], EDGE)
    assert long_walks(spark, none, spark.range(3).withColumnRenamed("id", "page_id"), 2).count() == 0


@pytest.mark.parametrize("broadcast_limit", [None, 0, 30])
def test_links_to_lost_nodes_are_dropped(spark, broadcast_limit):
    core = random_edges(2, 10, 40)
    chains = [(100 * c + i, 100 * c + i + 1) for c in range(1, 9) for i in range(8)]
    edges = core + chains + [(c, 100) for c in range(10)]
    n = 1000
    matrix, x = np.zeros((n, n)), np.full(n, 1 / n)
    np.add.at(matrix, tuple(np.array(edges).T), 1.0)
    for _ in range(12):
        x = matrix @ x
        x /= np.linalg.norm(x)
    expected = {i: v for i, v in enumerate(x) if v}
    x0 = start_vector(spark.range(n), "id")
    with build_link_matrix(spark, spark.createDataFrame(edges, EDGE), 4, broadcast_limit=broadcast_limit) as m:
        *_, (_, by_round) = power_rounds(m, x0, 12, broadcast_limit)
        for found in (by_round, power_iteration(m, x0, 12, 5, broadcast_limit)):
            found = {r["id"]: r["value"] for r in found.collect()}
            assert found.keys() == expected.keys() and np.allclose([found[i] for i in expected], list(expected.values()))
        with ActiveLinks(m, x0, broadcast_limit) as active:
            active.drop_lost(spark.range(10), 10)
            assert active.links.edges.count() == len(set(core)) < m.edges.count()


def test_links_stay_while_scores_can_return(spark):
    # Node 1 holds no score at first, and scores then alternate between 0 and 1.
    edges = spark.createDataFrame([(0, 1), (1, 0), (2, 9), (3, 9), (4, 9)], EDGE)
    x0 = spark.createDataFrame([(0, 1.0)], "id bigint, value double")
    with build_link_matrix(spark, edges) as m:
        assert [[r["id"] for r in x.collect()] for _, x in power_rounds(m, x0, 4)] == [[1], [0], [1], [0]]


@pytest.mark.parametrize("seed", range(3))
def test_leader_is_settled_before_the_last_round(spark, seed):
    edges = spark.createDataFrame(random_edges(seed, 30, 200), EDGE)
    labels = spark.range(30).selectExpr("id as page_id", "concat('page ', id) as title")
    row = settled_leader(spark, edges, labels, 40).first()
    leaders = {r["round"]: r["page_id"] for r in leaders_by_round(spark, edges, labels, 40).collect()}
    last_change = max([r for r in range(2, 41) if leaders[r] != leaders[r - 1]], default=1)
    assert (row["page_id"], row["leads_since"]) == (leaders[40], last_change)
    assert last_change <= row["settled_in"] < 40 and row["title"] == f"page {leaders[40]}"


def test_no_leader_once_all_nodes_drop_out(spark):
    chain = spark.createDataFrame([(0, 1), (1, 2)], EDGE)
    labels = spark.range(3).selectExpr("id as page_id", "'t' as title")
    assert settled_leader(spark, chain, labels, 9).count() == 0
