"""Iterative jobs without a SQL statement of their result, checked against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import graph_jobs, text_jobs
from tests.support import duck


def dense_graph(con, edges_sql, nodes_sql):
    edges = con.execute(edges_sql).fetchnumpy()
    nodes = con.execute(nodes_sql).fetchnumpy()["id"]
    ids = np.unique(np.concatenate([nodes, edges["src"], edges["dst"]]))
    index = {int(v): k for k, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    np.add.at(a, ([index[int(s)] for s in edges["src"]], [index[int(d)] for d in edges["dst"]]), 1.0)
    start = np.zeros(len(ids))
    start[[index[int(v)] for v in nodes]] = 1.0 / len(nodes)
    return ids, a, start


def iterate(a, x, rounds, tol=None):
    for r in range(1, rounds + 1):
        y = a @ x
        y = y / np.linalg.norm(y)
        if tol is not None and np.linalg.norm(y - x) < tol:
            return y, r
        x = y
    return x, rounds


EDGES = "SELECT page_id AS src, unnest(neighbors) AS dst FROM page_links"
PAGES = "SELECT page_id AS id FROM page_titles"


@pytest.fixture(scope="module")
def graph(small_dir):
    return dense_graph(duck(small_dir), EDGES, PAGES)


def scores(df, key="page_id", value="score"):
    return {r[key]: r[value] for r in df.collect()}


def test_shifted_centrality(spark, small_dir, graph):
    ids, a, start = graph
    pages = set(duck(small_dir).execute(PAGES).fetchnumpy()["id"].tolist())
    sources = set(duck(small_dir).execute("SELECT DISTINCT page_id AS id FROM page_links WHERE len(neighbors) > 0").fetchnumpy()["id"].tolist())
    shift = np.diag([1.0 if int(v) in pages | sources else 0.0 for v in ids])
    want, _ = iterate(a + shift, start, 40)
    got = scores(graph_jobs.shifted_centrality(spark, small_dir, rounds=40))
    expected = {int(v): w for v, w in zip(ids, want) if w != 0}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-12


def test_until_converged(spark, small_dir, graph):
    ids, a, start = graph
    want, n = iterate(a, start, 100, tol=1e-9)
    got_df = graph_jobs.centrality_until_converged(spark, small_dir)
    assert {r.n_rounds for r in got_df.collect()} == {n}
    got = scores(got_df)
    expected = {int(v): w for v, w in zip(ids, want) if w != 0}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-12


def test_text_centrality_top(spark, small_dir):
    con = duck(small_dir)
    edges = f"SELECT src, unnest(neighbors) AS dst FROM ({text_jobs.ADJACENCY_LINES_SQL})"
    nodes = f"SELECT DISTINCT id FROM ({text_jobs.TITLE_LINES_SQL})"
    ids, a, start = dense_graph(con, edges, nodes)
    want, _ = iterate(a, start, 10)
    order = sorted(range(len(ids)), key=lambda k: (-round(want[k], 12), int(ids[k])))
    best = int(ids[order[0]])
    row = text_jobs.text_centrality_top(spark, small_dir).collect()
    assert len(row) == 1 and row[0].id == best
    assert row[0].score == pytest.approx(want[order[0]], rel=1e-12)
    labels = {r[0] for r in con.execute(f"SELECT label FROM ({text_jobs.TITLE_LINES_SQL}) WHERE id = {best}").fetchall()}
    assert row[0].label in labels or (not labels and row[0].label is None)
