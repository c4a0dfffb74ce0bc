"""Exact means, strict parsing and small hand-made feeds."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tessera.functions.integers import exact_mean
from tessera.operators.linalg import fits_broadcast
from tessera.plans.feed_jobs import late_records
from tessera.plans.link_analysis import with_labels
from tessera.sources.text import parse_adjacency_lines, parse_label_lines, parse_vector_lines
from tessera.sources.writers import read_vector_text, write_vector_text


def test_mean_rounds_once(spark):
    rng = random.Random(1)
    rows = [(Decimal(rng.choice((-1, 1)) * rng.getrandbits(rng.randint(50, 70))), rng.randint(1, 10**6)) for _ in range(3000)]
    got = spark.createDataFrame(rows, "s decimal(38,0), n long").select(exact_mean(F.col("s"), F.col("n")), "s", "n").collect()
    assert [r for r in got if r[0] != float(Fraction(int(r["s"]), r["n"]))] == []


def test_inner_line_ends_are_bad(spark):
    lines = spark.createDataFrame([("f", 1, "1 2\r 3"), ("f", 2, "5\r x y"), ("f", 3, "4\t1\u0085")], "file string, line_no long, line string")
    assert parse_adjacency_lines(lines).valid().where("line_no = 1").count() == 0
    assert parse_label_lines(lines).valid().where("line_no = 2").count() == 0
    assert parse_vector_lines(lines).valid().where("line_no = 3").count() == 0


def test_text_keeps_odd_numbers_and_replaces_earlier_output(spark, scratch):
    path = f"{scratch}/vector"
    for rows in ([(1, 2.0), (9, 1.0)], [(1, float("inf")), (2, float("nan")), (3, -0.5)]):
        write_vector_text(spark.createDataFrame(rows, "id long, value double"), path)
    assert sorted((r.id, str(r.value)) for r in read_vector_text(spark, path).collect()) == [(1, "inf"), (2, "nan"), (3, "-0.5")]


def test_late_records_with_repeats_in_one_row_batches(spark):
    at = lambda s: datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(seconds=s)
    rows = [(1, at(100), at(100)), (1, at(100), at(100)), (2, at(50), at(101)), (2, at(50), at(101)), (3, at(99), at(102))]
    feed = spark.createDataFrame(rows, "seq long, ts timestamp, arrived_at timestamp")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        assert [(r.seq, r.lag_seconds) for r in late_records(feed, partitions=1).collect()] == [(2, 50.0)]
    finally:
        spark.conf.set(key, before)


def test_size_check_and_labels(spark):
    assert fits_broadcast(spark.range(5), 5) and not fits_broadcast(spark.range(6), 5)
    labels = spark.createDataFrame([(1, "one"), (2, "two")], "id long, label string")
    best = spark.createDataFrame([(2, 0.5), (7, 0.1)], "id long, score double")
    assert sorted((r.id, r.label) for r in with_labels(best, labels, "id").collect()) == [(2, "two"), (7, None)]
