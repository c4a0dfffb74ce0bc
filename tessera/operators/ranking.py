"""Top-k and full rankings without funnelling data through one task.

``top_k`` is planned as ``TakeOrderedAndProject``: each task keeps its own
best k rows and only those are merged. ``global_rank`` numbers every row of a
sorted DataFrame the way ``zipWithIndex`` does: rows are range-partitioned and
sorted, each task's rows are counted, and the running total of earlier tasks'
counts is added to the position inside the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimal places, so that
# floating-point noise in the last bits cannot decide a tie.
SCORE_DECIMALS = 12


def score_key(col: str = "score", decimals: int = SCORE_DECIMALS) -> Column:
    """The rounded score used for ordering."""
    return F.round(F.col(col), decimals)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with a unique column) for ranks to
    be deterministic. The window that numbers the rows sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position under ``order`` (a total order).

    The sorted rows are checkpointed so that the partition counts and the
    final numbering see the same partitioning. Only one count per partition
    reaches the small offsets table that is joined back.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_pos", "_part", "_n", "_first", "_offset")
    )
