"""Distinct counts over any span of days, answered from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sketch
from tessera.plans.stats_jobs import utc_day
from tessera.session import checkpoint_root, new_work_dir
from tessera.sources import tables


def store_daily_sketches(feed: DataFrame, path: str) -> None:
    """Write the sketch of each UTC day's values; a day takes at most ``2 ** LG_BUCKETS`` small rows."""
    days = feed.select(utc_day(F.col("ts")).alias("day"), "value").where("day is not null")
    sketch.averaged_sketch(days, "value", ["day"]).write.parquet(path)


def distinct_in_spans(daily: DataFrame) -> DataFrame:
    """Distinct values in every span of days: ``(first_day, last_day, n_distinct_approx)``.

    Spans begin and end on days of ``daily``. Sketches are first merged for all
    stretches of 1, 2, 4, ... days. Two stretches that may overlap then cover any
    span, since a value that both hold still counts once.
    """
    checkpoint_root(daily.sparkSession)
    daily = daily.withColumn("day", F.unix_date("day"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        last = first = 0
    stretch = daily.withColumnRenamed("day", "start").withColumn("lg", F.lit(0))
    levels = stretch
    for lg in range((last - first + 1).bit_length() - 1):
        earlier = stretch.withColumn("start", F.col("start") - (1 << lg))
        stretch = sketch.merged_sketches(stretch.union(earlier), ["start"]).select("start", "bucket", "bitmap", F.lit(lg + 1).alias("lg"))
        stretch = stretch.checkpoint()
        levels = levels.unionByName(stretch)
    days = daily.select("day").distinct()
    ends = F.explode(F.sequence("day", F.lit(last))).alias("last_day")
    spans = days.select(F.col("day").alias("first_day"), ends).join(days.withColumnRenamed("day", "last_day"), "last_day")
    lg = F.floor(F.log2(F.col("last_day") - F.col("first_day") + 1)).cast("int")
    starts = F.array_distinct(F.array("first_day", F.col("last_day") + 1 - F.call_function("shiftleft", F.lit(1), F.col("lg"))))
    cover = spans.withColumn("lg", lg).withColumn("start", F.explode(starts))
    keys = ["first_day", "last_day"]
    merged = sketch.merged_sketches(cover.join(levels, ["lg", "start"]), keys)
    found = sketch.averaged_estimate(merged, keys)
    return found.select(*(F.date_from_unix_date(k).alias(k) for k in keys), "n_distinct_approx")


def distinct_between_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day of the feed and answer every span of days from the sketches."""
    path = new_work_dir(spark, "daily_sketches")
    store_daily_sketches(tables.number_feed(spark, data_dir), path)
    return distinct_in_spans(spark.read.parquet(path))
