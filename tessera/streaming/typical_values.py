"""The median and the most frequent value of sliding windows, kept by a stream.

A few huge values move a mean or a maximum far away from all others; the median
and the most frequent value stay with them. Neither can be merged from parts of
a window, so the stream keeps how often each value occurs in each second. Those
counts add up exactly, for late rows too, and windows are read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import new_work_dir
from tessera.streaming.keyed_table import day_part, merge_writer, read_keyed_table
from tessera.streaming.sources import number_feed_stream
from tessera.streaming.windows import pane_windows


def values_by_second(batch: DataFrame) -> DataFrame:
    """How often each value occurs in each second: ``(second, value, n)``."""
    rows = batch.where("value is not null and ts is not null")
    return rows.groupBy(F.date_trunc("second", "ts").alias("second"), "value").agg(F.count("*").alias("n"))


def start_value_table(stream: DataFrame, work_dir: str) -> StreamingQuery:
    """Keep :func:`values_by_second` of a stream ``(ts, value)`` in the table ``<work_dir>/seconds``, split by day."""
    merge = [F.sum("n").cast("bigint").alias("n")]
    write = merge_writer(f"{work_dir}/seconds", ["second", "value"], day_part(F.col("second")), values_by_second, merge)
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    return query.trigger(availableNow=True).start()


def typical_values(seconds: DataFrame) -> DataFrame:
    """``(window_start, window_end, median_value, top_value, n_top)`` of rows ``(second, value, n)``.

    The median is the lower one of two middle values, and the smallest of several
    most frequent values wins. A window's different values are sorted, not
    gathered, so they may exceed a task's memory.
    """
    panes = seconds.select(F.struct(F.col("second").alias("start")).alias("pane"), "value", "n")
    counts = pane_windows(panes).groupBy("window_start", "window_end", "value").agg(F.sum("n").alias("n"))
    window = Window.partitionBy("window_start", "window_end").orderBy("value")
    up_to = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy("window_start", "window_end"))
    placed = counts.withColumn("_up_to", F.sum("n").over(up_to)).withColumn("_total", total)
    # Among equal counts the largest complement belongs to the smallest value.
    top = F.max(F.struct("n", F.bitwise_not("value").alias("place"), "value"))
    found = placed.groupBy("window_start", "window_end").agg(
        F.min(F.when(2 * F.col("_up_to") >= F.col("_total"), F.col("value"))).alias("median_value"), top.alias("_top")
    )
    return found.select(
        "window_start", "window_end", "median_value", F.col("_top.value").alias("top_value"), F.col("_top.n").alias("n_top")
    )


def window_typical_values(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed and return the median and most frequent value of every ten-second window."""
    work_dir = work_dir or new_work_dir(spark, "typical_values")
    start_value_table(number_feed_stream(spark, data_dir), work_dir).awaitTermination()
    return typical_values(read_keyed_table(spark, f"{work_dir}/seconds"))


WINDOW_TYPICAL_VALUES_SQL = """
WITH counts AS (
  SELECT to_timestamp(floor(epoch(ts)) - k) AS window_start, to_timestamp(floor(epoch(ts)) - k + 10) AS window_end,
         value, count(*) AS n
  FROM number_feed, range(10) AS r(k) WHERE value IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
medians AS (
  SELECT to_timestamp(floor(epoch(ts)) - k) AS window_start, quantile_disc(value, 0.5) AS median_value
  FROM number_feed, range(10) AS r(k) WHERE value IS NOT NULL AND ts IS NOT NULL GROUP BY 1)
SELECT window_start, window_end, median_value, value AS top_value, n AS n_top
FROM counts JOIN medians USING (window_start)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, value) = 1
"""
