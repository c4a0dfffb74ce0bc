"""Batch statistics and sketches of the integer feed and the integer text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.integers import exact_mean
from tessera.functions.sketch import DEFAULT_BITS, fm_bitmap, fm_estimate_from_bitmap
from tessera.operators import sketch, stats
from tessera.sources import tables
from tessera.sources.text import INTEGER_PREFIX, lines_with_prefix, parse_integer_lines, write_quarantine
from tessera.session import new_work_dir

# ---------------------------------------------------------------- the feed


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def feed_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value of the feed: ``(max_value)``."""
    return stats.max_value(tables.feed_values(spark, data_dir))


def feed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean of the feed: ``(mean_value)``."""
    return stats.mean_value(tables.feed_values(spark, data_dir))


def feed_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed value once: ``(value)``."""
    return stats.distinct_values(tables.feed_values(spark, data_dir))


def feed_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct count of the feed: ``(n_distinct)``."""
    return stats.count_distinct(tables.feed_values(spark, data_dir))


def feed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed value with its rows and running totals, to read percentiles from."""
    return stats.distribution(tables.feed_values(spark, data_dir))


def feed_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per Flajolet-Martin rank: ``(rank, n)``."""
    return sketch.fm_rank_histogram(tables.feed_values(spark, data_dir))


def feed_sketch_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-bit sketch of the feed: ``(bitmap)``."""
    return sketch.fm_sketch(tables.feed_values(spark, data_dir))


def feed_fm_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flajolet-Martin estimate with the identity hash: ``(estimate)``."""
    return sketch.fm_estimate(tables.feed_values(spark, data_dir)).select("estimate")


def feed_fm_estimate_alt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flajolet-Martin estimate with the hash ``NOT (v >> 1)``: ``(estimate)``."""
    return sketch.fm_estimate(tables.feed_values(spark, data_dir), hash="alternative").select("estimate")


def feed_hashed_fm_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flajolet-Martin estimate over xxHash64 with 62 bits: ``(bitmap, estimate)``."""
    return sketch.hashed_fm_estimate(tables.feed_values(spark, data_dir))


def feed_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct count of the feed: ``(n_distinct_approx)``."""
    return sketch.approx_distinct(tables.feed_values(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: ``(hour_start, n_values, max_value, mean_value, n_distinct)``."""
    feed = tables.number_feed(spark, data_dir).where(F.col("value").isNotNull())
    hours = feed.select(utc_hour(F.col("ts")).alias("hour_start"), "value")
    return stats.integer_summary(hours, "value", ["hour_start"])


def daily_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: the nine-bit sketch and its estimate ``(day, bitmap, fm_estimate)``."""
    feed = tables.number_feed(spark, data_dir).where(F.col("value").isNotNull())
    days = feed.select(utc_day(F.col("ts")).alias("day"), "value")
    per_day = sketch.fm_sketch(days, "value", ["day"])
    return per_day.withColumn("fm_estimate", fm_estimate_from_bitmap(F.col("bitmap")))


# ---------------------------------------------------------------- integer text files


def _integer_lines(spark: SparkSession, data_dir: str):
    lines = lines_with_prefix(tables.text_lines(spark, data_dir), INTEGER_PREFIX)
    return parse_integer_lines(lines)


def _quarantined(spark: SparkSession, parsed, job: str, quarantine_dir: str | None):
    write_quarantine(parsed, quarantine_dir or new_work_dir(spark, f"{job}/quarantine"))


def integer_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid integer lines ``(file, line_no, value)``.

    Bad lines are written to a quarantine, and their number per file beside it
    (``<quarantine_dir>_counts``).
    """
    parsed = _integer_lines(spark, data_dir)
    quarantine_dir = quarantine_dir or new_work_dir(spark, "integer_lines/quarantine")
    write_quarantine(parsed, quarantine_dir)
    parsed.bad_counts().write.mode("overwrite").parquet(f"{quarantine_dir}_counts")
    return parsed.valid()


def integer_bad_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined integer lines per file: ``(file, n_bad)``."""
    return _integer_lines(spark, data_dir).bad_counts()


def integer_raw_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer lines compared as raw strings: ``(n_distinct_raw, n_lines)``."""
    lines = lines_with_prefix(tables.text_lines(spark, data_dir), INTEGER_PREFIX)
    return lines.agg(
        F.count_distinct("line").alias("n_distinct_raw"), F.count(F.lit(1)).alias("n_lines")
    )


def integer_file_stats(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """All integer files together: ``(n_lines, n_bad, max_value, mean_value, n_distinct)``."""
    parsed = _integer_lines(spark, data_dir)
    _quarantined(spark, parsed, "integer_file_stats", quarantine_dir)
    v = F.col("value")
    g = parsed.rows.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_bad"),
        F.max(v).alias("max_value"),
        F.sum(v.cast("decimal(38,0)")).alias("_sum"),
        F.count(v).alias("_n"),
        F.count_distinct(v).alias("n_distinct"),
    )
    return g.select("n_lines", "n_bad", "max_value", exact_mean(F.col("_sum"), F.col("_n")).alias("mean_value"), "n_distinct")


def integer_distinct_values(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Each distinct integer of the valid lines: ``(value)``."""
    return stats.distinct_values(integer_lines(spark, data_dir, quarantine_dir))


def integer_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer file: line counts, bad lines, max, exact mean, distinct count and sketch."""
    parsed = _integer_lines(spark, data_dir)
    v = F.col("value")
    g = parsed.rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_bad"),
        F.max(v).alias("max_value"),
        F.sum(v.cast("decimal(38,0)")).alias("_sum"),
        F.count(v).alias("_n"),
        F.count_distinct(v).alias("n_distinct"),
        fm_bitmap(v, DEFAULT_BITS).alias("bitmap"),
    )
    return g.select(
        "file", "n_lines", "n_bad", "max_value",
        exact_mean(F.col("_sum"), F.col("_n")).alias("mean_value"),
        "n_distinct", "bitmap",
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL


def rho_sql(v: str) -> str:
    """SQL for the nine-bit Flajolet-Martin rank of the integer expression ``v``."""
    return f"bit_count(~(({v}) & 511) & ((({v}) & 511) - 1) & 511)"


def estimate_sql(bitmap: str) -> str:
    """SQL for ``2^R / 0.77351``, R the lowest unset bit of ``bitmap`` capped at 9."""
    b = f"(({bitmap}) & 511)"
    return f"pow(2, bit_count({b} & ~({b} + 1))) / 0.77351"


FEED_MAX_SQL = "SELECT max(value) AS max_value FROM number_feed"

FEED_MEAN_SQL = "SELECT sum(value) / count(value) AS mean_value FROM number_feed"

FEED_DISTINCT_VALUES_SQL = "SELECT DISTINCT value FROM number_feed WHERE value IS NOT NULL"

FEED_COUNT_DISTINCT_SQL = "SELECT count(DISTINCT value) AS n_distinct FROM number_feed"

FEED_DISTRIBUTION_SQL = """
SELECT value, count(*) AS n_rows, sum(count(*)) OVER (ORDER BY value)::BIGINT AS n_up_to,
       sum(count(*)) OVER (ORDER BY value) / sum(count(*)) OVER () AS share_up_to
FROM number_feed WHERE value IS NOT NULL GROUP BY value
"""

INTEGER_RAW_DISTINCT_SQL = """
SELECT count(DISTINCT line) AS n_distinct_raw, count(*) AS n_lines
FROM text_lines WHERE starts_with(file, 'integers/')
"""

FEED_RANK_HISTOGRAM_SQL = f"""
SELECT {rho_sql('value')}::INT AS rank, count(*) AS n
FROM number_feed WHERE value IS NOT NULL GROUP BY 1
"""

FEED_SKETCH_BITMAP_SQL = f"SELECT coalesce(bit_or(1::BIGINT << {rho_sql('value')}), 0) AS bitmap FROM number_feed"

FEED_FM_ESTIMATE_SQL = f"""
SELECT {estimate_sql('b')} AS estimate
FROM (SELECT coalesce(bit_or(1::BIGINT << {rho_sql('value')}), 0) AS b FROM number_feed)
"""

FEED_FM_ESTIMATE_ALT_SQL = f"""
SELECT {estimate_sql('b')} AS estimate
FROM (SELECT coalesce(bit_or(1::BIGINT << {rho_sql('~(value >> 1)')}), 0) AS b FROM number_feed)
"""

HOURLY_STATS_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(value) AS n_values,
       max(value) AS max_value, sum(value) / count(value) AS mean_value, count(DISTINCT value) AS n_distinct
FROM number_feed WHERE value IS NOT NULL GROUP BY 1
"""

DAILY_SKETCH_SQL = f"""
SELECT day, b AS bitmap, {estimate_sql('b')} AS fm_estimate
FROM (SELECT DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER AS day,
             bit_or(1::BIGINT << {rho_sql('value')}) AS b
      FROM number_feed WHERE value IS NOT NULL GROUP BY 1)
"""

INTEGER_LINE_VALUES_SQL = r"""
SELECT file, line_no, TRY_CAST(t AS BIGINT) AS value
FROM (SELECT file, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t
      FROM text_lines WHERE starts_with(file, 'integers/'))
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""

INTEGER_LINES_SQL = INTEGER_LINE_VALUES_SQL

_INTEGER_PARSED = r"""
(SELECT file, line_no,
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS value
 FROM (SELECT file, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t
       FROM text_lines WHERE starts_with(file, 'integers/')))
"""

INTEGER_FILE_STATS_SQL = f"""
SELECT count(*) AS n_lines, count(*) - count(value) AS n_bad, max(value) AS max_value,
       sum(value) / count(value) AS mean_value, count(DISTINCT value) AS n_distinct
FROM {_INTEGER_PARSED}
"""

INTEGER_DISTINCT_VALUES_SQL = f"SELECT DISTINCT value FROM {_INTEGER_PARSED} WHERE value IS NOT NULL"

INTEGER_STATS_BY_FILE_SQL = f"""
SELECT file, count(*) AS n_lines, count(*) - count(value) AS n_bad, max(value) AS max_value,
       sum(value) / count(value) AS mean_value, count(DISTINCT value) AS n_distinct,
       coalesce(bit_or(1::BIGINT << {rho_sql('value')}), 0) AS bitmap
FROM {_INTEGER_PARSED} GROUP BY file
"""
