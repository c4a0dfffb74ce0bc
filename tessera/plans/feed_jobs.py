"""Arrival-order analysis of the feed.

``late_arrivals`` needs, for every record, the greatest event time among all
records that arrived before it: a running maximum over the whole feed in
arrival order. A window without ``partitionBy`` would pull the feed into one
task. Instead the feed is range-partitioned by arrival order (balanced by
sampling, and arrival keys are unique, so no partition can be hot), each
partition's maximum is computed, the running maximum over the preceding
partitions comes from that one-row-per-partition table, and a vectorised pass
over each sorted partition finishes the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions
from tessera.sources import tables

_NO_TIME = np.iinfo(np.int64).min

LATE_SCHEMA = "seq bigint, ts_us bigint, arrived_us bigint, lag_us bigint"


def _late_in_partition(lag_us: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = None
        last_seq = None
        for pdf in batches:
            if pdf.empty:
                continue
            if running is None:
                prior = pdf["prior_max"].iloc[0]
                running = _NO_TIME if pd.isna(prior) else int(prior)
            seq = pdf["seq"].to_numpy()
            keep = np.ones(len(pdf), dtype=bool)
            keep[1:] = seq[1:] != seq[:-1]
            if last_seq is not None:
                keep[0] = seq[0] != last_seq
            last_seq = seq[-1]
            pdf = pdf[keep]
            if pdf.empty:
                continue
            ts = pdf["ts_us"].to_numpy(dtype=np.int64)
            before = np.empty_like(ts)
            before[0] = running
            if len(ts) > 1:
                before[1:] = np.maximum(np.maximum.accumulate(ts[:-1]), running)
            running = max(running, int(ts.max()))
            late = (before != _NO_TIME) & (ts < before - lag_us)
            yield pd.DataFrame(
                {
                    "seq": pdf["seq"].to_numpy()[late],
                    "ts_us": ts[late],
                    "arrived_us": pdf["arrived_us"].to_numpy()[late],
                    "lag_us": (before - ts)[late],
                }
            )

    return scan


def late_records(feed: DataFrame, lag_seconds: float = 10.0, partitions: int | None = None) -> DataFrame:
    """Records whose ``ts`` trails the newest earlier-arrived ``ts`` by more than ``lag_seconds``.

    Records with equal ``seq`` are one record. Arrival order is
    ``(arrived_at, seq)``. Returns ``(seq, ts, arrived_at, lag_seconds)``.
    """
    spark = feed.sparkSession
    partitions = partitions or shuffle_partitions(spark)
    ordered = (
        feed.select("seq", F.unix_micros("ts").alias("ts_us"), F.unix_micros("arrived_at").alias("arrived_us"))
        .repartitionByRange(partitions, "arrived_us", "seq")
        .sortWithinPartitions("arrived_us", "seq")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    maxima = ordered.groupBy("part").agg(F.max("ts_us").alias("part_max"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select("part", F.max("part_max").over(earlier).alias("prior_max"))
    with_prior = ordered.join(F.broadcast(prior), "part", "left").select(
        "seq", "ts_us", "arrived_us", "prior_max"
    )
    late = with_prior.mapInPandas(_late_in_partition(int(lag_seconds * 1_000_000)), LATE_SCHEMA)
    return late.select(
        "seq",
        F.timestamp_micros("ts_us").alias("ts"),
        F.timestamp_micros("arrived_us").alias("arrived_at"),
        (F.col("lag_us") / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records more than 10 s behind the newest event time seen before they arrived."""
    return late_records(tables.number_feed(spark, data_dir).select("seq", "ts", "arrived_at"))


# ---------------------------------------------------------------- the same results in DuckDB SQL

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, arrived_at FROM number_feed),
m AS (
  SELECT seq, ts, arrived_at,
         max(ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM r)
SELECT seq, ts, arrived_at, (epoch_us(newest) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM m WHERE ts < newest - INTERVAL 10 SECOND
"""
