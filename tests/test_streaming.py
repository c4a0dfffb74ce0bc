"""Streaming jobs on feed files written one micro-batch at a time.

The feed rows are made up for the test: (epoch second, value) pairs with a
gap, a late value and repeated deliveries.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.streaming.jobs import (
    fm_vs_exact_by_window,
    hourly_stats_table,
    start_hourly_stats,
    start_ingest,
    start_window_stats,
    window_stats_table,
)
from tessera.streaming.sources import read_feed_stream
from tessera.streaming.windows import flatten_window, windowed

BATCHES = [[(0, 9), (0, 2)], [(1, 4)], [(11, 3)], [(30, 6)], [(31, 1)], [(2, 100)]]
FEED = "seq bigint, ts timestamp, arrived_at timestamp, value bigint"


def stamp(second: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def land(spark, folder, batch, first_seq):
    rows = [(first_seq + k, stamp(s), stamp(1000 + first_seq + k), v) for k, (s, v) in enumerate(batch)]
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)
    return first_seq + len(batch)


def land_all(spark, folder, batches):
    seq = 0
    for b in batches:
        seq = land(spark, folder, b, seq)


def test_append_sink_holds_windows_until_closed(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_all(spark, source, BATCHES)
    stream = read_feed_stream(spark, source, max_files_per_trigger=1)
    agg = windowed(stream, watermark="0 seconds").agg(F.max("value").alias("max_value"))
    q = (
        flatten_window(agg).writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(scratch, "sink"))
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    out = {int(r.window_end.timestamp()): r.max_value for r in spark.read.parquet(os.path.join(scratch, "sink")).collect()}
    assert len(out) == 22
    assert out[1] == 9 and all(out[e] == 9 for e in range(2, 11))
    assert out[11] == 4 and all(out[e] == 3 for e in range(12, 22)) and out[31] == 6
    assert 100 not in out.values()


def test_window_stats_survive_a_restart(spark, scratch):
    source, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land_all(spark, source, BATCHES[:3])
    start_window_stats(spark, source, work, max_files_per_trigger=1).awaitTermination()
    seq = 100
    for b in BATCHES[3:]:
        seq = land(spark, source, b, seq)
    start_window_stats(spark, source, work, max_files_per_trigger=1).awaitTermination()
    got = {int(r.window_end.timestamp()): (r.max_value, round(r.mean_value, 6)) for r in window_stats_table(spark, work).collect()}
    # Without a watermark the late value 100 (second 2) updates windows ending at 3..12.
    assert got[1] == (9, 5.5)
    assert got[3] == (100, 28.75)
    assert got[12] == (100, 51.5)
    assert got[13] == (3, 3.0)
    assert len(got) == len({e for s, _ in sum(BATCHES, []) for e in range(s + 1, s + 11)})


def test_ingest_keeps_one_row_per_seq_across_batches(spark, scratch):
    source, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rows = [(1, stamp(0), stamp(5), 7), (2, stamp(1), stamp(6), None)]
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(source)
    start_ingest(spark, source, work).awaitTermination()
    again = [(2, stamp(1), stamp(6), None), (3, stamp(-5000), stamp(7), 9)]
    spark.createDataFrame(again, FEED).coalesce(1).write.mode("append").parquet(source)
    start_ingest(spark, source, work).awaitTermination()
    start_ingest(spark, source, work).awaitTermination()
    table = spark.read.parquet(os.path.join(work, "table"))
    assert sorted(r.seq for r in table.collect()) == [1, 2, 3]


def test_hourly_table_merges_batches_once(spark, scratch):
    source, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    first = [(1, stamp(10), stamp(20), 4), (2, stamp(3700), stamp(21), 8)]
    spark.createDataFrame(first, FEED).coalesce(1).write.parquet(source)
    start_hourly_stats(spark, source, work).awaitTermination()
    second = [(2, stamp(3700), stamp(21), 8), (3, stamp(20), stamp(22), 6)]
    spark.createDataFrame(second, FEED).coalesce(1).write.mode("append").parquet(source)
    start_hourly_stats(spark, source, work).awaitTermination()
    got = {int(r.hour_start.timestamp()): (r.n_values, int(r.sum_value), r.max_value, r.bitmap)
           for r in hourly_stats_table(spark, work).collect()}
    assert got == {0: (2, 10, 6, 0b110), 3600: (1, 8, 8, 0b1000)}


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata"])
def test_hour_and_day_buckets_are_utc(spark, tz):
    from tessera.plans.stats_jobs import utc_day, utc_hour

    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(stamp(5400),)], "ts timestamp")
        r = df.select(F.unix_seconds(utc_hour(F.col("ts"))).alias("h"), utc_day(F.col("ts")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.h == 3600 and r.d == dt.date(1970, 1, 1)


def test_compacted_log_reads_the_same(spark, scratch):
    from tessera.streaming.sinks import compact_upsert_log, read_upsert_log, upsert_log_writer

    path = os.path.join(scratch, "log")
    write = upsert_log_writer(path)
    schema = "k bigint, v bigint"
    write(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    write(spark.createDataFrame([(2, 21), (3, 30)], schema), 1)
    before = sorted(tuple(r) for r in read_upsert_log(spark, path, ["k"]).collect())
    assert before == [(1, 10), (2, 21), (3, 30)]
    assert compact_upsert_log(spark, path, ["k"]) == 1
    write(spark.createDataFrame([(1, 11)], schema), 2)
    write(spark.createDataFrame([(1, 11)], schema), 2)  # a replayed batch overwrites its own folder
    after = sorted(tuple(r) for r in read_upsert_log(spark, path, ["k"]).collect())
    assert after == [(1, 11), (2, 21), (3, 30)]
    assert compact_upsert_log(spark, path, ["k"]) == 2
    assert sorted(tuple(r) for r in read_upsert_log(spark, path, ["k"]).collect()) == after


def test_ingest_keeps_records_that_arrived_days_earlier(spark, scratch):
    source, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    day = 86400
    batches = [
        [(10, stamp(3 * day), stamp(3 * day), 1), (10, stamp(3 * day), stamp(3 * day), 1)],
        [(1, stamp(0), stamp(5), 2), (10, stamp(3 * day), stamp(3 * day), 1)],
        [(5, stamp(day), stamp(day), None), (1, stamp(0), stamp(5), 2)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(source)
        start_ingest(spark, source, work).awaitTermination()
    table = spark.read.parquet(os.path.join(work, "table"))
    assert sorted(r.seq for r in table.collect()) == [1, 5, 10]


def test_distinct_values_of_windows_are_counted_by_span(spark, scratch):
    """Null and repeated values, a value that comes back, gaps, and seconds before 1970."""
    rows = [(s, v) for s in (-12, -1, 0, 8, 9, 10, 19, 40) for v in (0, 3, 3, None)]
    rows += [(-25, None), (5, 7), (14, 7), (15, 8), (15, -1), (33, 512)]
    feed = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(rows)], "seq long, second long, value long")
    ts = F.timestamp_millis(F.col("second") * 1000 + 250)
    feed.select("seq", ts.alias("ts"), ts.alias("arrived_at"), "value").write.parquet(f"{scratch}/number_feed.parquet")

    found = fm_vs_exact_by_window(spark, scratch)
    want = {}
    for second, value in rows:
        if value is not None:
            for start in range(second - 9, second + 1):
                want.setdefault(start, set()).add(value)
    seconds = [F.unix_seconds(c).alias(c) for c in ("window_start", "window_end")]
    got = found.select(*seconds, "n_distinct", "fm_estimate", "ratio").collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == [(s, s + 10, len(want[s])) for s in sorted(want)]
    for start, _, n, estimate, ratio in got:
        ranks = {next((i for i in range(9) if v >> i & 1), 9) for v in want[start]}
        lowest = next(r for r in range(10) if r not in ranks or r == 9)
        assert estimate == pytest.approx(2**lowest / 0.77351)
        assert ratio == pytest.approx(estimate / n)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "window_end" in line and "value" in line]
