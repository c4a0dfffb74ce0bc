"""Integer statistics and Flajolet-Martin sketches on small hand-built inputs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.sketch import fm_estimate_from_bitmap
from tessera.operators import sketch, stats

SCHEMA = "value bigint"


def values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "xs, mx, mean, nd",
    [
        ([5, -3, 5, 0, 8, None], 8, 3.0, 4),
        ([2**53, 1, -(2**53)], 2**53, 1 / 3, 3),
        ([], None, None, 0),
    ],
)
def test_batch_statistics(spark, xs, mx, mean, nd):
    df = values(spark, xs)
    assert one(stats.max_value(df))["max_value"] == mx
    got_mean = one(stats.mean_value(df))["mean_value"]
    assert got_mean == pytest.approx(mean) if mean is not None else got_mean is None
    assert one(stats.count_distinct(df))["n_distinct"] == nd
    assert sorted(r.value for r in stats.distinct_values(df).collect()) == sorted({x for x in xs if x is not None})


def test_mean_is_exact_beyond_double_precision(spark):
    # Partial sums pass 2^53; a floating-point average would lose the remainder.
    xs = [2**62, 2**62, 1, -(2**62), -(2**62), 2]
    assert one(stats.mean_value(values(spark, xs)))["mean_value"] == pytest.approx(0.5)
    big = [2**62 + 1, 2**62 + 3]
    assert one(stats.mean_value(values(spark, big)))["mean_value"] == float(2**62 + 2)


def test_summary_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", None), ("b", 7), ("a", 3)], "k string, value bigint")
    rows = {r.k: r for r in stats.integer_summary(df, "value", ["k"]).collect()}
    assert (rows["a"].n_values, rows["a"].max_value, rows["a"].mean_value, rows["a"].n_distinct) == (3, 3, 7 / 3, 2)
    assert (rows["b"].n_values, rows["b"].max_value, rows["b"].n_distinct) == (1, 7, 1)


@pytest.mark.parametrize(
    "xs, bitmap, estimate, alt_bitmap, alt_estimate",
    [
        (list(range(1, 101)), 127, 165.479438, 63, 82.739719),
        (list(range(1, 1001)), 1023, 661.917752, 511, 661.917752),
        ([1, 2, 8], 11, 5.171232, 3, 5.171232),
        ([2, 4, 6], 6, 1.292808, 7, 10.342465),
        ([0, 512], 512, 1.292808, 1, 2.585616),
        ([-1, -2, -4], 7, 10.342465, 513, 2.585616),
    ],
)
def test_fm_fixtures(spark, xs, bitmap, estimate, alt_bitmap, alt_estimate):
    df = values(spark, xs)
    r = one(sketch.fm_estimate(df))
    assert (r.bitmap, round(r.estimate, 6)) == (bitmap, estimate)
    a = one(sketch.fm_estimate(df, hash="alternative"))
    assert (a.bitmap, round(a.estimate, 6)) == (alt_bitmap, alt_estimate)


def test_fm_of_no_values(spark):
    r = one(sketch.fm_estimate(values(spark, [None])))
    assert r.bitmap == 0 and r.estimate == pytest.approx(1 / 0.77351)


def test_rank_histogram_counts_every_value(spark):
    xs = [1, 2, 3, 4, 8, 0, 512, None, 6]
    hist = {r["rank"]: r.n for r in sketch.fm_rank_histogram(values(spark, xs)).collect()}
    assert hist == {0: 2, 1: 2, 2: 1, 3: 1, 9: 2}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=40), st.lists(st.integers(-(2**63), 2**63 - 1), max_size=40))
def test_sketch_of_union_is_or_of_sketches(spark, left, right):
    def bitmap(xs):
        return one(sketch.fm_sketch(values(spark, xs))).bitmap

    assert bitmap(left + right) == bitmap(left) | bitmap(right)


def test_hashed_sketch_tracks_distinct_count(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 50_000).alias("value"))
    r = one(sketch.hashed_fm_estimate(df))
    # A single hashed bitmap is coarse: it only has to land within a factor of 4.
    assert 50_000 / 4 < r.estimate < 50_000 * 4


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    small = spark.range(0, 5_000).select((F.col("id") % 97).alias("value"))
    assert one(sketch.approx_distinct(small)).n_distinct_approx == 97.0
    large = spark.range(0, 300_000).select((F.col("id") * 7919 % 150_001).alias("value"))
    got = one(sketch.approx_distinct(large)).n_distinct_approx
    assert abs(got - 150_001) / 150_001 < 0.05


def test_estimate_of_saturated_bitmap(spark):
    df = spark.createDataFrame([(1023,), (511,), (0,), (1,)], "bitmap bigint")
    got = [round(r.e, 6) for r in df.select(fm_estimate_from_bitmap(F.col("bitmap")).alias("e")).collect()]
    assert got == [661.917752, 661.917752, 1.292808, 2.585616]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-(2**62), 2**62)), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_statistics_do_not_depend_on_partitioning(spark, xs, parts):
    df = values(spark, xs)
    again = df.repartition(parts)
    for stat in (stats.max_value, stats.mean_value, stats.count_distinct):
        assert one(stat(df)) == one(stat(again))
    assert one(sketch.fm_sketch(df)) == one(sketch.fm_sketch(again))
