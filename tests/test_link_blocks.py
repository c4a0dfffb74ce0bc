"""Jobs on links kept in blocks, against NumPy and plain Python."""

from __future__ import annotations

import uuid

import numpy as np

import pytest

from tessera.plans import link_analysis, long_runs


def jobs_of(spark, work):
    """The result of ``work()`` and the number of Spark jobs that it took."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "")
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def random_links(n: int, size: int, seed: int) -> list[tuple[int, int]]:
    return [(int(a), int(b)) for a, b in np.random.default_rng(seed).integers(1, n + 1, (size, 2))]


def test_many_rounds_take_few_jobs(spark):
    links = random_links(20, 60, 1)
    edges = spark.createDataFrame(links + [(5, None), (6, 99)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(1, 23)], "page_id bigint")
    rows, n_jobs = jobs_of(spark, lambda: link_analysis.shifted_centrality(spark, edges, nodes, 60).collect())
    matrix, x = np.eye(23), np.full(23, 1 / 22)
    x[0] = 0
    for a, b in links:
        matrix[a, b] += 1
    for _ in range(60):
        x = matrix @ x
        x /= np.linalg.norm(x)
    found = {row["page_id"]: row["score"] for row in rows}
    assert sorted(found) == list(range(1, 23))
    assert np.allclose([found[i] for i in range(1, 23)], x[1:], rtol=1e-9, atol=1e-300)
    assert n_jobs < 40


def test_long_walks_are_counted_in_few_jobs(spark):
    links = random_links(15, 60, 3)
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(1, 16)], "page_id bigint")
    rows, n_jobs = jobs_of(spark, lambda: long_runs.long_walks(spark, edges, nodes, 40).collect())
    ways = dict.fromkeys(range(1, 16), 1)
    for _ in range(40):
        ways = {i: sum(ways[b] for a, b in links if a == i) for i in ways}
    assert {row["page_id"]: row["n_walks"] for row in rows} == {i: str(n) for i, n in ways.items() if n}
    assert n_jobs < 15


def test_settled_leader_takes_few_jobs(spark):
    # A ring with one chord: scores change for long, so that most rounds are needed.
    edges = spark.createDataFrame([(i, (i + 1) % 12) for i in range(12)] + [(0, 5)], "src bigint, dst bigint")
    labels = spark.range(12).selectExpr("id as page_id", "'t' as title")
    rows, n_jobs = jobs_of(spark, lambda: long_runs.settled_leader(spark, edges, labels, 30).collect())
    matrix, x = np.zeros((12, 12)), np.ones(12)
    for i in range(12):
        matrix[i, (i + 1) % 12] = 1
    matrix[0, 5] = 1
    for _ in range(30):
        x = matrix @ x
        x /= np.linalg.norm(x)
    assert [row["page_id"] for row in rows] == [int(np.argmax(x.round(12)))]
    assert n_jobs < 100
