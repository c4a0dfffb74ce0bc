"""Typed readers for the Parquet tables the jobs consume.

Each reader takes the folder holding the tables and selects only the columns
its callers use, so the Parquet scan reads just those columns.

Tables
------
number_feed   (seq, ts, arrived_at, value)      integer feed with event and arrival times
text_lines    (line_id, file, line_no, line)    raw lines of the project's text files
page_titles   (page_id, title)                  node labels; defines the page set
page_links    (page_id, neighbors)              adjacency lists, one or more rows per page
page_weights  (page_id, weight)                 a sparse vector over pages
matrix_cells  (operand, i, j, value)            two sparse matrices, 'M' and 'N'
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER_FEED_SCHEMA = "seq bigint, ts timestamp, arrived_at timestamp, value bigint"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def number_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer feed: ``seq, ts, arrived_at, value``."""
    return read_table(spark, data_dir, "number_feed").select("seq", "ts", "arrived_at", "value")


def feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ``value`` column of the feed, for batch statistics."""
    return read_table(spark, data_dir, "number_feed").select("value")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines: ``file, line_no, line``."""
    return read_table(spark, data_dir, "text_lines").select("file", "line_no", "line")


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node labels: ``page_id, title``."""
    return read_table(spark, data_dir, "page_titles").select("page_id", "title")


def page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page set: ``page_id`` of every page_titles row."""
    return read_table(spark, data_dir, "page_titles").select("page_id")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows: ``page_id, neighbors``."""
    return read_table(spark, data_dir, "page_links").select("page_id", "neighbors")


def page_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight vector as stored, nulls included: ``page_id, weight``."""
    return read_table(spark, data_dir, "page_weights").select("page_id", "weight")


def weight_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight vector as ``(id, value)`` with null weights absent."""
    return (
        page_weights(spark, data_dir)
        .where(F.col("weight").isNotNull())
        .select(F.col("page_id").alias("id"), F.col("weight").alias("value"))
    )


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both matrices in coordinate form: ``operand, i, j, value``."""
    return read_table(spark, data_dir, "matrix_cells").select("operand", "i", "j", "value")


def matrix_operand(spark: SparkSession, data_dir: str, operand: str) -> DataFrame:
    """One operand's cells ``(i, j, value)``, rows with a null value dropped.

    The operand filter is pushed into the Parquet scan.
    """
    return (
        matrix_cells(spark, data_dir)
        .where((F.col("operand") == operand) & F.col("value").isNotNull())
        .select("i", "j", "value")
    )
