"""Statistics over integer text files that arrive as a stream of lines.

The tick statistics take each file as a stream of its own that delivers a fixed
number of lines a second. Every second reports on the values of the last ten, as
a live monitor would. The value counts watch a folder and keep one table of all
values seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import new_work_dir
from tessera.sources.tables import table_path
from tessera.sources.text import INTEGER_PREFIX, parse_integer_lines
from tessera.streaming.keyed_table import merge_writer, read_keyed_table
from tessera.streaming.sinks import read_upsert_log, start_update_stream
from tessera.streaming.sources import read_feed_stream, read_text_stream
from tessera.streaming.windows import finish_value_stats, value_aggregates

LINES_PER_SECOND = 100
WINDOW_SECONDS = 10
#: Parts of the table of values; a file's values lie in one part, so a batch rewrites only those of its files.
FILE_PARTS = 64
LINES_SCHEMA = "file string, line_no bigint, line string"


def run_tick_stats(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Statistics per file and second of the stream ``lines (file, line_no, line)``.

    Returns ``(file, tick, max_value, mean_value, fm_estimate)``. A line arrives
    in second ``ceiling(line_no / LINES_PER_SECOND)`` and counts in that tick and
    the nine after it. Bad lines keep their place and go to ``quarantine`` in
    ``work_dir``. A later run on the same ``work_dir`` goes on where this one ended.
    """
    parsed = parse_integer_lines(lines)
    bad = parsed.quarantine().writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/quarantine_checkpoint")
    bad = bad.trigger(availableNow=True).start(f"{work_dir}/quarantine")
    second = F.ceil(F.col("line_no") / LINES_PER_SECOND)
    ticks = parsed.valid().select("file", "value", F.explode(F.sequence(second, second + WINDOW_SECONDS - 1)).alias("tick"))
    stats = start_update_stream(ticks.groupBy("file", "tick").agg(*value_aggregates()), f"{work_dir}/sink", f"{work_dir}/checkpoint")
    stats.awaitTermination()
    bad.awaitTermination()
    found = finish_value_stats(read_upsert_log(spark, f"{work_dir}/sink", ["file", "tick"]))
    return found.select("file", "tick", "max_value", "mean_value", "fm_estimate")


def text_tick_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maximum, exact mean and distinct estimate of the last ten seconds, per integer file and second."""
    lines = read_feed_stream(spark, table_path(data_dir, "text_lines"), schema=LINES_SCHEMA)
    work_dir = work_dir or new_work_dir(spark, "text_tick_stats")
    return run_tick_stats(spark, lines.where(F.col("file").startswith(INTEGER_PREFIX)), work_dir)


def start_value_counts(spark: SparkSession, folder: str, work_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the values of integer text files landing in ``folder`` until all present files are read.

    Lines that hold no integer go to ``<work_dir>/quarantine`` with their file.
    Started again on the same ``work_dir``, the stream goes on with the files that
    have landed since; each line counts once.
    """

    def values(batch: DataFrame) -> DataFrame:
        return parse_integer_lines(batch).rows.where("ok").groupBy("value", "file").agg(F.count("*").alias("n_lines"))

    part = F.pmod(F.xxhash64("file"), F.lit(FILE_PARTS)).cast("int")
    merge = merge_writer(f"{work_dir}/values", ["value", "file"], part, values, [F.sum("n_lines").alias("n_lines")])

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = parse_integer_lines(batch).rows.where("not ok").select("file", "arrived_at", "line")
        bad.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch_id={batch_id}")
        merge(batch, batch_id)

    query = read_text_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write)
    return query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()


def value_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All values seen so far: ``(value, n_lines, n_files)``.

    The largest value, the mean and the distinct count follow from it.
    """
    counts = read_keyed_table(spark, f"{work_dir}/values").groupBy("value")
    return counts.agg(F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_files"))


TEXT_TICK_STATS_SQL = f"""
WITH parsed AS (
    SELECT file, ceil(line_no / {LINES_PER_SECOND})::BIGINT AS second,
           CASE WHEN regexp_full_match(trim(line, E' \\t\\r'), '[+-]?[0-9]+') THEN try_cast(trim(line, E' \\t\\r') AS BIGINT) END AS value
    FROM text_lines WHERE starts_with(file, '{INTEGER_PREFIX}')),
ticks AS (
    SELECT file, second + k AS tick, value FROM parsed, range({WINDOW_SECONDS}) r(k) WHERE value IS NOT NULL),
seen AS (
    SELECT file, tick, max(value) AS max_value, sum(value) / count(value) AS mean_value,
           bit_or(CASE WHEN value & 511 = 0 THEN 512 ELSE (value & 511) & -(value & 511) END) AS bits
    FROM ticks GROUP BY file, tick)
SELECT file, tick, max_value, mean_value,
       (SELECT min(1 << r) FROM range(10) t(r) WHERE r = 9 OR bits & (1 << r) = 0) / 0.77351 AS fm_estimate
FROM seen
"""
