"""Window figures that are published promptly and corrected when late records arrive.

A window is published some seconds after its end, from the records that have
arrived by then. Its other records are late: they correct the stored window,
however late they come, while the figures first published stay beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.integers import EXACT_SUM_TYPE, exact_mean
from tessera.session import new_work_dir
from tessera.sources.tables import NUMBER_FEED_SCHEMA, table_path
from tessera.streaming.keyed_table import day_part, merge_writer, read_keyed_table
from tessera.streaming.sinks import new_records_writer, read_batch
from tessera.streaming.sources import read_feed_stream

WINDOW_SECONDS = 10
#: A window is published this long after its end.
PUBLISHED_AFTER = 10


def merged_figures() -> list[Column]:
    """Aggregates that combine partial figures of one window."""
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("first_n", "n_values")]
    sums = [F.sum(c).cast(EXACT_SUM_TYPE).alias(c) for c in ("first_sum", "sum_value")]
    return [*counts, *sums, *(F.max(c).alias(c) for c in ("first_max", "max_value"))]


def published_and_all(records: DataFrame) -> DataFrame:
    """Per window, count, sum and maximum of the records that made its publication, and of all its records.

    A record lies in ten windows and is late for the earliest of them first. So
    records are added up by second and by the number of windows they are in time
    for, and only these sums are repeated for each window.
    """
    second = F.floor(F.unix_micros("ts") / 1_000_000)
    left = second + WINDOW_SECONDS + PUBLISHED_AFTER - F.unix_micros("arrived_at") / 1_000_000
    in_time = F.coalesce(F.greatest(F.least(F.ceil(left), F.lit(WINDOW_SECONDS)), F.lit(0)), F.lit(0))
    value = F.col("value")
    seconds = records.where(value.isNotNull() & F.col("ts").isNotNull()).groupBy(second.alias("second"), in_time.alias("in_time"))
    seconds = seconds.agg(F.count("*").alias("n"), F.sum(value.cast(EXACT_SUM_TYPE)).alias("sum"), F.max(value).alias("max"))
    each = seconds.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SECONDS - 1))))
    made = lambda c: F.when(F.col("back") < F.col("in_time"), F.col(c))
    start = F.col("second") - F.col("back")
    rows = each.select(
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + WINDOW_SECONDS).alias("window_end"),
        F.coalesce(made("n"), F.lit(0)).alias("first_n"), made("sum").alias("first_sum"), made("max").alias("first_max"),
        F.col("n").alias("n_values"), F.col("sum").alias("sum_value"), F.col("max").alias("max_value"),
    )
    return rows.groupBy("window_start", "window_end").agg(*merged_figures())


def start_corrected_windows(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish and correct windows in ``<work_dir>/windows`` from the feed files at ``source``; each ``seq`` counts once."""
    records = f"{work_dir}/records"
    store = new_records_writer(records, "seq", "arrived_at")
    keys = ["window_start", "window_end"]
    merge = merge_writer(f"{work_dir}/windows", keys, day_part(F.col("window_start")), published_and_all, merged_figures())

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        merge(read_batch(batch.sparkSession, records, batch_id, NUMBER_FEED_SCHEMA), batch_id)

    query = read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
    return query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()


def corrected_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each window that late records have changed, with the figures first published and the right ones."""
    late = read_keyed_table(spark, f"{work_dir}/windows").where("first_n < n_values")
    return late.select(
        "window_start", "window_end", "first_n", "first_max", exact_mean(F.col("first_sum"), F.col("first_n")).alias("first_mean"),
        "n_values", "max_value", exact_mean(F.col("sum_value"), F.col("n_values")).alias("mean_value"),
    )


def window_corrections(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed and return the windows that late records corrected."""
    work_dir = work_dir or new_work_dir(spark, "window_corrections")
    start_corrected_windows(spark, table_path(data_dir, "number_feed"), work_dir).awaitTermination()
    return corrected_windows(spark, work_dir)


WINDOW_CORRECTIONS_SQL = f"""
WITH records AS (SELECT DISTINCT seq, ts, arrived_at, value FROM number_feed WHERE value IS NOT NULL),
placed AS (
    SELECT to_timestamp(floor(epoch(ts)) - k) AS window_start, to_timestamp(floor(epoch(ts)) - k + {WINDOW_SECONDS}) AS window_end,
           value, arrived_at::TIMESTAMPTZ < to_timestamp(floor(epoch(ts)) - k + {WINDOW_SECONDS + PUBLISHED_AFTER}) AS made
    FROM records, range({WINDOW_SECONDS}) r(k))
SELECT window_start, window_end, count(*) FILTER (made) AS first_n, max(value) FILTER (made) AS first_max,
       (sum(value) FILTER (made)) / nullif(count(*) FILTER (made), 0) AS first_mean,
       count(*) AS n_values, max(value) AS max_value, sum(value) / count(*) AS mean_value
FROM placed GROUP BY 1, 2 HAVING count(*) FILTER (made) < count(*)
"""
