"""Stored result tables, streamed text files and corrected windows, on made-up rows landing in several batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.streaming.corrections import WINDOW_CORRECTIONS_SQL, corrected_windows, start_corrected_windows, window_corrections
from tessera.streaming.keyed_table import merge_writer, read_keyed_table
from tessera.streaming.text_jobs import start_value_counts, value_counts
from tests.support import compare, duck
from tests.test_streaming import FEED, stamp

ROWS = "day int, key string, n bigint"


def files_under(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def table(spark, path):
    return sorted(tuple(r) for r in read_keyed_table(spark, path).collect())


def test_batches_rewrite_only_the_parts_they_touch(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = lambda *r: spark.createDataFrame(list(r), ROWS)
    write = merge_writer(path, ["day", "key"], F.col("day"), lambda batch: batch, [F.sum("n").alias("n")])
    write(rows((1, "a", 1), (2, "a", 5), (2, "b", 7)), 0)
    before = files_under(f"{path}/parts")
    write(rows((2, "a", 10), (3, None, 1)), 1)
    expected = [(1, "a", 1), (2, "a", 15), (2, "b", 7), (3, None, 1)]
    key = lambda r: (r[0], r[1] or "")
    assert sorted(table(spark, path), key=key) == expected
    after = files_under(f"{path}/parts")
    assert before.items() <= after.items()
    assert {f.split("_part=")[1][0] for f in after.keys() - before.keys() if "_part=" in f} == {"2", "3"}
    write(rows((2, "a", 10), (3, None, 1)), 1)  # the batch is replayed
    assert sorted(table(spark, path), key=key) == expected
    write(rows(), 2)
    assert sorted(table(spark, path), key=key) == expected


def test_table_without_rows(spark, scratch):
    write = merge_writer(f"{scratch}/t", ["day", "key"], F.col("day"), lambda batch: batch, [F.sum("n").alias("n")])
    write(spark.createDataFrame([], ROWS), 0)
    assert table(spark, f"{scratch}/t") == [] and read_keyed_table(spark, f"{scratch}/t").columns == ["day", "key", "n"]
    write(spark.createDataFrame([(1, "a", 1)], ROWS), 1)
    assert table(spark, f"{scratch}/t") == [(1, "a", 1)]


def test_text_files_are_streamed_once(spark, scratch):
    landing, work = os.path.join(scratch, "in+coming"), os.path.join(scratch, "work")

    def land(name, text):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(text.encode())

    land("a 1+2.txt", "7\n+7\r\n007 \nx\n\n99999999999999999999\n")
    land("file=b%2Fc/part-0.txt", "7\n-3\n")
    start_value_counts(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    assert sorted(value_counts(spark, work).collect()) == [(-3, 1, 1), (7, 4, 2)]
    land("file=b%2Fc/part-1.txt", "7\r8\n٣\n7")
    land("d.txt", "8")
    for _ in range(2):  # the second start finds nothing new
        start_value_counts(spark, landing, work, max_files_per_trigger=1).awaitTermination()
        assert sorted(value_counts(spark, work).collect()) == [(-3, 1, 1), (7, 5, 2), (8, 1, 1)]
    bad = spark.read.parquet(f"{work}/quarantine").select("file", "line", "arrived_at").collect()
    assert sorted((r.file, r.line) for r in bad) == [
        ("a 1+2.txt", ""), ("a 1+2.txt", "99999999999999999999"), ("a 1+2.txt", "x"), ("b/c", "7\r8"), ("b/c", "٣"),
    ]
    assert all(r.arrived_at is not None for r in bad)


def test_late_records_correct_published_windows(spark, scratch):
    source, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    # Second 5 lies in the windows ending at 6 to 15, which are published at 16 to 25.
    batches = [[(1, stamp(5.5), stamp(6), 4)], [(2, stamp(5), stamp(20), 8), (1, stamp(5.5), stamp(6), 4), (3, stamp(5), stamp(21), None)]]
    batches.append([(4, stamp(5.9), stamp(6 * 3600), 1)])
    for rows in batches:
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(source)
        start_corrected_windows(spark, source, work).awaitTermination()
    found = {int(r.window_end.timestamp()): tuple(r)[2:] for r in corrected_windows(spark, work).collect()}
    assert found == {end: (1, 4, 4.0, 3, 8, 13 / 3) if end <= 10 else (2, 8, 6.0, 3, 8, 13 / 3) for end in range(6, 16)}


def test_corrections_match_sql(spark, small_dir):
    want = duck(small_dir).execute(WINDOW_CORRECTIONS_SQL).df()
    assert compare(window_corrections(spark, small_dir).toPandas(), want) is None and len(want)
