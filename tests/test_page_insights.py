"""Page insight jobs against dense matrices over the same link tables."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tessera.operators.graph import adjacency_to_edges
from tessera.plans import page_insight_jobs as jobs
from tessera.sources import tables


@pytest.fixture(scope="module")
def graph(spark, small_dir):
    """``(ids, links, is_page)``: all node ids, the matrix of link counts and which nodes are titled pages."""
    edges = adjacency_to_edges(tables.page_links(spark, small_dir)).toPandas()
    pages = tables.page_ids(spark, small_dir).toPandas()["page_id"].to_numpy()
    sources = tables.page_links(spark, small_dir).toPandas()["page_id"].to_numpy()
    ids = np.unique(np.concatenate((edges["src"], edges["dst"], pages, sources)))
    links = np.zeros((len(ids), len(ids)))
    np.add.at(links, (np.searchsorted(ids, edges["src"]), np.searchsorted(ids, edges["dst"])), 1)
    return ids, links, np.isin(ids, pages)


def by_id(ids, column, frame):
    values = np.zeros(len(ids))
    values[np.searchsorted(ids, frame["page_id"])] = frame[column]
    return values


def test_page_rank_matches_dense_rounds(spark, small_dir, graph):
    ids, links, is_page = graph
    links, n = links[np.ix_(is_page, is_page)], is_page.sum()
    out, x = links.sum(axis=1), np.full(n, 1 / n)
    for _ in range(10):
        passed = np.divide(x, out, out=np.zeros(n), where=out > 0)
        x = 0.15 / n + 0.85 * (passed @ links + x[out == 0].sum() / n)
    got = jobs.page_rank(spark, small_dir).toPandas()
    assert len(got) == n and got["score"].sum() == pytest.approx(1)
    np.testing.assert_allclose(by_id(ids, "score", got)[is_page], x, rtol=1e-9)


def test_shares_explain_the_ten_best(spark, small_dir, graph):
    ids, links, is_page = graph
    x = is_page / is_page.sum()
    for _ in range(10):
        before, x = x, x @ links
        x = x / np.linalg.norm(x)
    best = np.lexsort((ids, -x.round(12)))[:10]
    got = jobs.top_page_score_sources(spark, small_dir).toPandas()
    want = {
        (ids[p], ids[s]): (links[s, p], links[s, p] * before[s] / (links[:, p] @ before))
        for p in best
        for s in np.flatnonzero(links[:, p] * before)
    }
    found = {(r.page_id, r.source_id): (r.n_links, r.share) for r in got.itertuples()}
    assert len(got) == len(found) and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_leader_of_every_round_until_scores_settle(spark, small_dir, graph):
    ids, links, is_page = graph
    x, want, leader = is_page / is_page.sum(), [], None
    for number in range(1, 101):
        before, x = x, links @ x
        x = x / np.linalg.norm(x)
        at = np.lexsort((ids, -x.round(12)))[0]
        want.append((number, ids[at], None if leader is None else leader != at, x[at], x[at] - before[at]))
        leader = at
        if np.linalg.norm(x - before) < 1e-9:
            break
    got = [tuple(r) for r in jobs.centrality_leader_stability(spark, small_dir).orderBy("round").collect()]
    assert [(r[0], r[1], r[3]) for r in got] == [w[:3] for w in want]
    np.testing.assert_allclose([(r[2], r[4]) for r in got], [w[3:] for w in want], atol=2e-9)


def components(ids, links):
    reach = (links > 0) | np.eye(len(ids), dtype=bool)
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            break
        reach = further
    both = reach & reach.T
    return {int(i): (int(ids[row.argmax()]), int(row.sum())) for i, row in zip(ids, both)}


def test_pages_that_reach_each_other(spark, small_dir, graph):
    got = jobs.strongly_connected_pages(spark, small_dir).collect()
    assert len(got) == len(graph[0])
    assert {r["page_id"]: (r["component_id"], r["n_nodes"]) for r in got} == components(*graph[:2])


def test_components_of_chained_cycles(spark):
    """Cycles behind one another, a self-loop, a tail and a node without links."""
    pairs = [(5, 6), (6, 5), (6, 1), (1, 2), (2, 3), (3, 1), (3, 9), (9, 8), (8, 9), (8, 4), (4, 4), (0, 5), (5, 6)]
    ids, links = np.arange(11), np.zeros((11, 11))
    links[tuple(np.array(pairs).T)] = 1
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = jobs.strong_components(edges, spark.createDataFrame([(i,) for i in (7, 10)], "page_id long")).collect()
    assert {r["page_id"]: (r["component_id"], r["n_nodes"]) for r in got} == components(ids, links)
    assert jobs.strong_components(edges.limit(0), spark.createDataFrame([], "page_id long")).count() == 0


def test_groups_behind_one_another_are_found_together(spark):
    """Twelve cycles, each with links to all later ones."""
    cycles = [(2 * i, 2 * i + 1) for i in range(12)]
    pairs = cycles + [(b, a) for a, b in cycles] + [(a[0], b[0]) for i, a in enumerate(cycles) for b in cycles[i + 1 :]]
    spark.sparkContext.setJobGroup("cycles", "groups behind one another")
    found = jobs.strong_components(spark.createDataFrame(pairs, "src long, dst long"), spark.createDataFrame([], "page_id long"))
    rows = sorted(map(tuple, found.collect()))
    n_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("cycles"))
    spark.sparkContext.setJobGroup("others", "other tests")
    assert rows == [(node, node - node % 2, 2) for node in range(24)]
    assert n_jobs < 80


def test_links_are_made_once_to_find_components(spark):
    """Links without an end and from a node to itself name nodes, too."""
    pairs = [(1, 2), (2, 1), (2, 3), (3, 3), (3, 3), (4, None), (None, 5), (None, 1), (None, None), (6, 6), (6, 7)]
    made = spark.sparkContext.accumulator(0)

    def count(pair):
        made.add(1)
        return pair

    edges = spark.createDataFrame(spark.sparkContext.parallelize(pairs, 2).map(count), "src long, dst long")
    nodes = spark.createDataFrame([(1,), (8,), (8,), (None,)], "page_id long")
    found = jobs.strong_components(edges, nodes).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (2, 1, 2)] + [(i, i, 1) for i in range(3, 9)]
    assert made.value == len(pairs)


def test_tasks_grow_with_the_pairs_of_listed_pages(spark, monkeypatch):
    """Repeated links, links to the own page and links without an end among lists of 2 to 12 pages."""
    monkeypatch.setattr(jobs, "PAIRS_IN_TASK", 10, raising=False)
    lists = {s: {(s * k) % 17 for k in range(s)} for s in range(2, 13)}
    pairs = [(s, d) for s, listed in lists.items() for d in listed] * 2 + [(3, None), (None, 1), (None, 2)]
    shared = {}
    for listed in lists.values():
        for a in listed:
            for b in listed - {a}:
                shared[a, b] = shared.get((a, b), 0) + 1
    want = []
    for page in {a for a, _ in shared}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == page)[:10]
        want += [(page, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    found = jobs.listed_together(spark.createDataFrame(pairs, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    n_pairs = sum(len(listed) * (len(listed) - 1) // 2 for listed in lists.values())
    plan = found._jdf.queryExecution().sparkPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(src#\d+L, (\d+)\)", plan)]
    assert len(tasks) == 2 and min(tasks) >= n_pairs / 10 > jobs.LEAST_TASKS
