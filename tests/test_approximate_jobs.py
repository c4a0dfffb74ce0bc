"""Approximate and watermark-dependent jobs, checked against exact counts and laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import stats_jobs
from tessera.streaming import jobs as stream_jobs
from tests.support import duck


def test_approx_distinct_count_is_within_bounds(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        d = os.path.join(data_root, folder)
        exact = duck(d).execute("SELECT count(DISTINCT value) FROM number_feed").fetchone()[0]
        got = stats_jobs.feed_approx_distinct(spark, d).first().n_distinct_approx
        assert got == float(round(got))
        assert abs(got - exact) <= 0.05 * exact
        if exact <= 100:
            assert got == exact


def test_window_approx_distinct_is_exact_for_small_windows(spark, small_dir):
    got = {r.window_start: r.n_distinct_approx for r in stream_jobs.window_approx_distinct(spark, small_dir).collect()}
    exact = duck(small_dir).execute(
        """SELECT to_timestamp(floor(epoch(ts)) - k) AS s, count(DISTINCT value) AS n
           FROM number_feed, range(10) r(k) WHERE value IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    by_start = {int(s.timestamp()): n for s, n in exact}
    for start, n in got.items():
        want = by_start[int(start.timestamp())]
        assert n == want if want <= 100 else abs(n - want) <= 0.05 * want


def test_hashed_estimate_is_near_the_distinct_count(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = duck(d).execute("SELECT count(DISTINCT value) FROM number_feed").fetchone()[0]
    r = stats_jobs.feed_hashed_fm_estimate(spark, d).first()
    assert exact / 8 < r.estimate < exact * 8
    assert r.bitmap > 0


def test_append_sink_emits_only_closed_windows_once(spark, small_dir):
    appended = stream_jobs.window_max_append(spark, small_dir)
    rows = appended.collect()
    assert len(rows) == len({r.window_start for r in rows})
    full = {r.window_start: r.max_value for r in stream_jobs.window_max(spark, small_dir).collect()}
    assert all(r.window_start in full and r.max_value <= full[r.window_start] for r in rows)
    newest = spark.read.parquet(os.path.join(small_dir, "number_feed.parquet")).agg(F.max("ts")).first()[0]
    assert all(r.window_end <= newest for r in rows)
