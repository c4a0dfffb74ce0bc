"""Averaged distinct-count sketches against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import sketch
from tessera.plans.span_jobs import distinct_between_days, distinct_in_spans, store_daily_sketches
from tests.support import duck


@pytest.mark.parametrize("n", [0, 1, 40, 9_000, 50_000, 120_000, 1_500_000])
def test_estimate_is_within_five_percent(spark, n):
    values = spark.range(n).select((F.col("id") * 3).alias("value")).union(spark.range(min(n, 100)).select(F.lit(0)))
    estimate = sketch.averaged_estimate(sketch.averaged_sketch(values)).first()[0]
    assert abs(estimate - n) <= 0.05 * n


def test_spans_count_shared_values_once(spark, scratch):
    """Ten days with gaps; each day repeats the values of the day before and adds some."""
    days = [0, 1, 2, 5, 6, 9]
    start = lambda day: dt.datetime(2024, 2, 27, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    rows = [(start(d), v) for d in days for v in range(300 * d, 300 * d + 600)] + [(start(3), None), (None, 5)]
    feed = spark.createDataFrame(rows, "ts timestamp, value bigint")
    store_daily_sketches(feed, f"{scratch}/daily")
    daily = spark.read.parquet(f"{scratch}/daily")
    assert daily.groupBy("day").count().where("count > 600").isEmpty()
    found = {(r.first_day, r.last_day): r.n_distinct_approx for r in distinct_in_spans(daily).collect()}
    for a in days:
        for b in days:
            if a <= b:
                exact = len({v for d in days if a <= d <= b for v in range(300 * d, 300 * d + 600)})
                assert abs(found.pop((start(a).date(), start(b).date())) - exact) <= 0.05 * exact
    assert not found


def test_no_days(spark, scratch):
    store_daily_sketches(spark.createDataFrame([], "ts timestamp, value bigint"), f"{scratch}/daily")
    assert distinct_in_spans(spark.read.parquet(f"{scratch}/daily")).count() == 0


def test_feed_spans(spark, small_dir):
    exact = duck(small_dir).execute("""
        WITH v AS (SELECT DISTINCT ts::DATE AS day, value FROM number_feed WHERE value IS NOT NULL), d AS (SELECT DISTINCT day FROM v)
        SELECT a.day, b.day, count(DISTINCT value) FROM d a JOIN d b ON a.day <= b.day JOIN v ON v.day BETWEEN a.day AND b.day GROUP BY 1, 2
    """).fetchall()
    found = {(r.first_day, r.last_day): r.n_distinct_approx for r in distinct_between_days(spark, small_dir).collect()}
    assert len(found) == len(exact) and all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)
