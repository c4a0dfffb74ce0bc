"""Streaming jobs over the integer feed.

Every job reads the feed as a stream, keeps its state in a checkpoint folder
and writes to a table sink; ``trigger(availableNow=True)`` processes all the
data present and stops, and starting the same job again on the same work
folder resumes from its checkpoint. Each ``(spark, data_dir)`` job runs to
completion and returns the sink table as a DataFrame.

Window results cover every row: late rows are merged into the stored windows,
however late they are. :func:`window_max_append` is the exception by design: it
holds windows back until a watermark closes them and then appends them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.integers import EXACT_SUM_TYPE, exact_mean
from tessera.functions.sketch import fm_bitmap, fm_estimate_from_bitmap
from tessera.plans.stats_jobs import utc_hour
from tessera.session import new_work_dir
from tessera.sources.tables import NUMBER_FEED_SCHEMA, table_path
from tessera.streaming.keyed_table import day_part, merge_writer, read_keyed_table
from tessera.streaming.sinks import new_records_writer, read_batch, read_upsert_log, start_update_stream
from tessera.streaming.sources import number_feed_stream, read_feed_stream
from tessera.streaming.windows import (
    MERGES,
    PANE,
    approx_distinct_state,
    count_rows,
    distinct_by_window,
    finish_value_stats,
    flatten_window,
    merged_values,
    pane_windows,
    value_windows,
    windowed,
)

# Lateness allowed before an append-mode window is closed and emitted; the feed
# runs up to six hours late.
APPEND_WATERMARK = "7 hours"


# ---------------------------------------------------------------- window statistics

WINDOW = ["window_start", "window_end"]


def start_window_table(stream: DataFrame, names: tuple[str, ...], work_dir: str) -> StreamingQuery:
    """Keep the named aggregates of every sliding window in the keyed table ``<work_dir>/windows``.

    The table is split by day. A batch rewrites the days it touches and no other
    state is kept, so rows of any age correct their windows and a long-running
    stream stays as light as a new one.
    """
    write = merge_writer(
        f"{work_dir}/windows", WINDOW, day_part(F.col("window_start")),
        lambda batch: value_windows(batch, *names), merged_values(*names),
    )
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    return query.trigger(availableNow=True).start()


def _run_windows(spark: SparkSession, stream: DataFrame, names: tuple[str, ...], work_dir: str) -> DataFrame:
    start_window_table(stream, names, work_dir).awaitTermination()
    return read_keyed_table(spark, f"{work_dir}/windows")


def start_window_stats(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the window statistics stream from feed files at ``source``.

    Restarting with the same ``work_dir`` resumes from the checkpoint, and the
    table keeps exactly one row per window. Every row counts, however late.
    """
    return start_window_table(read_feed_stream(spark, source, max_files_per_trigger), tuple(MERGES), work_dir)


def window_stats_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """``(window_start, window_end, max_value, mean_value, fm_estimate)`` from a stats table."""
    stats = finish_value_stats(read_keyed_table(spark, f"{work_dir}/windows"))
    return stats.select(*WINDOW, "max_value", "mean_value", "fm_estimate")


def window_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows per sliding window, nulls and repeats included: ``(window_start, window_end, n_rows)``.

    The stream keeps one-second pane counts; windows are summed from panes.
    """
    work_dir = work_dir or new_work_dir(spark, "window_counts")
    panes = _run_panes(spark, number_feed_stream(spark, data_dir), [count_rows()], work_dir)
    return pane_windows(panes).groupBy("window_start", "window_end").agg(F.sum("n_rows").alias("n_rows"))


def _run_panes(spark: SparkSession, stream: DataFrame, aggregates: list[Column], work_dir: str, keys: tuple = ()) -> DataFrame:
    agg = stream.groupBy(F.window("ts", PANE).alias("pane"), *keys).agg(*aggregates)
    start_update_stream(agg, f"{work_dir}/sink", f"{work_dir}/checkpoint").awaitTermination()
    return read_upsert_log(spark, f"{work_dir}/sink", ["pane", *keys])


def _feed_windows(spark: SparkSession, data_dir: str, names: tuple[str, ...], job: str, work_dir: str | None) -> DataFrame:
    return _run_windows(spark, number_feed_stream(spark, data_dir), names, work_dir or new_work_dir(spark, job))


def window_max(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Largest value per window: ``(window_start, window_end, max_value)``."""
    return _feed_windows(spark, data_dir, ("max_value",), "window_max", work_dir)


def window_mean(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Exact mean per window: ``(window_start, window_end, mean_value)``."""
    sums = _feed_windows(spark, data_dir, ("n_values", "sum_value"), "window_mean", work_dir)
    return sums.select(*WINDOW, exact_mean(F.col("sum_value"), F.col("n_values")).alias("mean_value"))


def window_fm(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Sketch and estimate per window: ``(window_start, window_end, bitmap, fm_estimate)``."""
    sketches = _feed_windows(spark, data_dir, ("bitmap",), "window_fm", work_dir)
    return sketches.withColumn("fm_estimate", fm_estimate_from_bitmap(F.col("bitmap")))


def window_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Max, exact mean and FM estimate per window, through the restartable stats stream."""
    work_dir = work_dir or new_work_dir(spark, "window_stats")
    start_window_stats(spark, table_path(data_dir, "number_feed"), work_dir).awaitTermination()
    return window_stats_table(spark, work_dir)


def window_approx_distinct(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """HyperLogLog distinct count per window: ``(window_start, window_end, n_distinct_approx)``.

    The stream keeps one HLL sketch per one-second pane; window estimates
    come from the union of their ten panes' sketches.
    """
    work_dir = work_dir or new_work_dir(spark, "window_approx_distinct")
    aggs = [F.count("value").alias("n_values"), approx_distinct_state()]
    panes = _run_panes(spark, number_feed_stream(spark, data_dir), aggs, work_dir)
    windows = pane_windows(panes).groupBy("window_start", "window_end").agg(
        F.sum("n_values").alias("n_values"), F.hll_union_agg("hll").alias("hll")
    )
    estimate = F.round(F.hll_sketch_estimate("hll")).cast("double")
    return windows.where(F.col("n_values") > 0).select(
        "window_start", "window_end", estimate.alias("n_distinct_approx")
    )


def fm_vs_exact_by_window(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per window: exact distinct count, FM estimate and their ratio.

    The stream keeps one state row per (one-second pane, value). Windows that start
    in the same ten seconds lie within twenty, so a value's seconds in those twenty
    tell at once which of the ten windows it is in. OR-ing a bit once per distinct
    value gives the same bitmap as once per row.
    """
    work_dir = work_dir or new_work_dir(spark, "fm_vs_exact")
    stream = number_feed_stream(spark, data_dir).where(F.col("value").isNotNull())
    pairs = _run_panes(spark, stream, [F.count(F.lit(1)).alias("n")], work_dir, keys=("value",))
    per_window = distinct_by_window(pairs)
    est = fm_estimate_from_bitmap(F.col("bitmap"))
    return per_window.select(
        "window_start", "window_end", "n_distinct", est.alias("fm_estimate"), (est / F.col("n_distinct")).alias("ratio")
    )


def window_max_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, watermark: str = APPEND_WATERMARK
) -> DataFrame:
    """Window maxima appended to a Parquet sink once the watermark closes each window.

    Rows arriving later than the watermark are dropped, and windows still
    open when the input ends stay unwritten: this is the append-only
    behaviour of an append-only file sink. Returns ``(window_start, window_end, max_value)``.
    """
    work_dir = work_dir or new_work_dir(spark, "window_max_append")
    stream = number_feed_stream(spark, data_dir)
    agg = windowed(stream, watermark=watermark).agg(F.max("value").alias("max_value"))
    q = (
        flatten_window(agg.where(F.col("max_value").isNotNull()))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work_dir}/sink")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/sink")


# ---------------------------------------------------------------- de-duplicated ingest


def start_ingest(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream feed files from ``source`` into the Parquet table ``<work_dir>/table``, once per seq.

    Repeats are found across batches and restarts, and no record is too late.
    """
    return (
        read_feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(new_records_writer(f"{work_dir}/table", "seq", "arrived_at"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def ingest_number_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the feed into a table with one row per seq: ``(seq, ts, arrived_at, value)``."""
    work_dir = work_dir or new_work_dir(spark, "ingest")
    start_ingest(spark, table_path(data_dir, "number_feed"), work_dir).awaitTermination()
    return spark.read.parquet(f"{work_dir}/table").select("seq", "ts", "arrived_at", "value")


def dedup_window_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Window count, max and exact mean with each seq counted once.

    Two chained streams: the de-duplicating ingest writes a clean table, and
    the window stream reads that table's committed files as its source, so
    each stream has a single stateful operator and its own checkpoint.
    """
    work_dir = work_dir or new_work_dir(spark, "dedup_window_stats")
    start_ingest(spark, table_path(data_dir, "number_feed"), f"{work_dir}/clean").awaitTermination()
    table = spark.readStream.schema(NUMBER_FEED_SCHEMA).option("recursiveFileLookup", True)
    clean = table.parquet(f"{work_dir}/clean/table")
    rows = _run_windows(spark, clean, ("n_values", "max_value", "sum_value"), f"{work_dir}/windows")
    mean = exact_mean(F.col("sum_value"), F.col("n_values"))
    return rows.select(*WINDOW, "n_values", "max_value", mean.alias("mean_value"))


# ---------------------------------------------------------------- incremental hourly table


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per UTC hour of one batch: ``(hour_start, n_values, sum_value, max_value, bitmap)``."""
    v = F.col("value")
    return (
        batch.where(v.isNotNull())
        .groupBy(utc_hour(F.col("ts")).alias("hour_start"))
        .agg(
            F.count(v).alias("n_values"),
            F.sum(v.cast(EXACT_SUM_TYPE)).alias("sum_value"),
            F.max(v).alias("max_value"),
            fm_bitmap(v).alias("bitmap"),
        )
    )


def start_hourly_stats(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<work_dir>/table`` up to date: the hourly partials of each batch's new records merged in by hour."""
    records = f"{work_dir}/records"
    store = new_records_writer(records, "seq", "arrived_at")
    day = day_part(F.col("hour_start"))
    merge = merge_writer(f"{work_dir}/table", ["hour_start"], day, hourly_partials, merged_values(*MERGES))

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        merge(read_batch(batch.sparkSession, records, batch_id, NUMBER_FEED_SCHEMA), batch_id)

    return (
        read_feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def hourly_stats_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored hourly table: ``(hour_start, n_values, sum_value, max_value, bitmap)``."""
    columns = ["hour_start", "n_values", "sum_value", "max_value", "bitmap"]
    return read_keyed_table(spark, f"{work_dir}/table").select(columns)


def integer_stats_incremental(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the incremental hourly statistics stream over the feed and return the stored table."""
    work_dir = work_dir or new_work_dir(spark, "hourly_incremental")
    start_hourly_stats(spark, table_path(data_dir, "number_feed"), work_dir).awaitTermination()
    return hourly_stats_table(spark, work_dir)



# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# Batch statements of what each stream's sink holds once the whole feed is
# consumed. A row at second s falls in the windows starting at s - k for
# k = 0..9, which the SQL spells out with range(10).

_RHO = "bit_count(~(value & 511) & ((value & 511) - 1) & 511)"
_EST = "pow(2, bit_count((b & 511) & ~((b & 511) + 1))) / 0.77351"
_WINDOWS = """
SELECT to_timestamp(floor(epoch(ts)) - k) AS window_start, to_timestamp(floor(epoch(ts)) - k + 10) AS window_end,
       value, seq
FROM number_feed, range(10) AS r(k)
"""

WINDOW_COUNTS_SQL = f"SELECT window_start, window_end, count(*) AS n_rows FROM ({_WINDOWS}) GROUP BY 1, 2"

_WINDOW_VALUES = f"""
SELECT window_start, window_end, max(value) AS max_value, sum(value) / count(value) AS mean_value,
       bit_or(1::BIGINT << {_RHO}) AS b, count(DISTINCT value) AS n_distinct
FROM ({_WINDOWS}) WHERE value IS NOT NULL GROUP BY 1, 2
"""

WINDOW_MAX_SQL = f"SELECT window_start, window_end, max_value FROM ({_WINDOW_VALUES})"

WINDOW_MEAN_SQL = f"SELECT window_start, window_end, mean_value FROM ({_WINDOW_VALUES})"

WINDOW_FM_SQL = f"SELECT window_start, window_end, b AS bitmap, {_EST} AS fm_estimate FROM ({_WINDOW_VALUES})"

WINDOW_STATS_SQL = (
    f"SELECT window_start, window_end, max_value, mean_value, {_EST} AS fm_estimate FROM ({_WINDOW_VALUES})"
)

FM_VS_EXACT_BY_WINDOW_SQL = f"""
SELECT window_start, window_end, n_distinct, {_EST} AS fm_estimate, {_EST} / n_distinct AS ratio
FROM ({_WINDOW_VALUES})
"""

DEDUP_WINDOW_STATS_SQL = f"""
SELECT window_start, window_end, count(value) AS n_values, max(value) AS max_value,
       sum(value) / count(value) AS mean_value
FROM (SELECT DISTINCT window_start, window_end, seq, value FROM ({_WINDOWS}))
WHERE value IS NOT NULL GROUP BY 1, 2
"""

INGEST_NUMBER_STREAM_SQL = "SELECT DISTINCT seq, ts, arrived_at, value FROM number_feed"

INTEGER_STATS_INCREMENTAL_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(value) AS n_values,
       sum(value)::DECIMAL(38,0) AS sum_value, max(value) AS max_value,
       bit_or(1::BIGINT << {_RHO}) AS bitmap
FROM (SELECT DISTINCT seq, ts, value FROM number_feed) WHERE value IS NOT NULL GROUP BY 1
"""
