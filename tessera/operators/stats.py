"""Integer column statistics: maximum, exact mean, distinct values and counts.

``by`` is an optional list of grouping columns; without it the statistic is
global and returns one row. Nulls are ignored and repeated rows count. Every
statistic is a built-in aggregate with a partial (map-side) phase, so a value
or group holding a large share of the rows adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.integers import EXACT_SUM_TYPE, exact_mean, exact_sum
from tessera.session import checkpoint_root


def _group(df: DataFrame, by: list[str] | None):
    return df.groupBy(*by) if by else df.groupBy()


def max_value(df: DataFrame, col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Largest non-null value: ``(*by, max_value)``; null when there is none."""
    return _group(df, by).agg(F.max(col).alias("max_value"))


def mean_value(df: DataFrame, col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Exact integer sum over the count, rounded once to double: ``(*by, mean_value)``."""
    g = _group(df, by).agg(exact_sum(F.col(col)).alias("_sum"), F.count(col).alias("_n"))
    return g.select(*(by or []), exact_mean(F.col("_sum"), F.col("_n")).alias("mean_value"))


def distinct_values(df: DataFrame, col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Each distinct non-null value once (per group)."""
    return df.select(*(by or []), col).where(F.col(col).isNotNull()).distinct()


def count_distinct(df: DataFrame, col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values: ``(*by, n_distinct)``."""
    return _group(df, by).agg(F.count_distinct(col).alias("n_distinct"))


def distribution(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows per distinct value with running totals: ``(<col>, n_rows, n_up_to, share_up_to)``.

    Values are range-partitioned, and each task adds up its own range. Only one
    total per range is gathered, to tell each range how many rows lie before it.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_rows"))
    ranged = counts.repartitionByRange(col).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum("n_rows").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum("_n").over(Window.partitionBy())
    offsets = totals.select("_range", before.alias("_before"), everything.alias("_all"))
    up_to = F.col("_before") + F.sum("n_rows").over(Window.partitionBy("_range").orderBy(col))
    running = ranged.join(F.broadcast(offsets), "_range").withColumn("n_up_to", up_to)
    return running.select(col, "n_rows", "n_up_to", (F.col("n_up_to") / F.col("_all")).alias("share_up_to"))


def integer_aggregates(col: Column) -> list[Column]:
    """Aggregates shared by the summary jobs: count, max, exact sum, distinct count."""
    return [
        F.count(col).alias("n_values"),
        F.max(col).alias("max_value"),
        F.sum(col.cast(EXACT_SUM_TYPE)).alias("sum_value"),
        F.count_distinct(col).alias("n_distinct"),
    ]


def integer_summary(df: DataFrame, col: str = "value", by: list[str] | None = None) -> DataFrame:
    """``(*by, n_values, max_value, mean_value, n_distinct)`` in one aggregation."""
    g = _group(df, by).agg(*integer_aggregates(F.col(col)))
    return g.select(
        *(by or []),
        "n_values",
        "max_value",
        exact_mean(F.col("sum_value"), F.col("n_values")).alias("mean_value"),
        "n_distinct",
    )
