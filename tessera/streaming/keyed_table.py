"""Result tables that a stream merges into, part by part.

A table holds one row for each key and is split into parts, such as days. A
micro-batch adds up its own rows by key and merges them into the parts they
belong to; the other parts stay as they are, so the work of a batch depends on
the days it touches and not on the table's age. Nothing is kept in the stream's
state: a row may be as late as it likes and still changes its key.

Every batch writes new versions of the parts it touches and a list of the newest
version of each part. A replayed batch starts again from the list before it and
writes the same files, so no row is ever counted twice. Old versions are left in
place for readers that still use them.

    <path>/parts/version=<batch>/_part=<part>/...
    <path>/versions/batch=<batch>/...
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"


def day_part(ts: Column) -> Column:
    """Days since 1970 in UTC; times that are missing share day 0."""
    return F.coalesce(F.floor(F.unix_seconds(ts) / 86400).cast("int"), F.lit(0))


def _versions(spark: SparkSession, path: str, batch_id: int | None = None) -> tuple[dict[int, int], StructType]:
    """The newest version of each part after a batch (the last one by default), and the schema of the rows."""
    if batch_id is None:
        lists = spark.read.parquet(f"{path}/versions")
        lists = lists.where(F.col("batch") == lists.agg(F.max("batch")).first()[0])
    else:
        lists = spark.read.parquet(f"{path}/versions/batch={batch_id}")
    rows = lists.select("part", "version", "schema").collect()
    schema = next(row["schema"] for row in rows if row["schema"])
    return {row["part"]: row["version"] for row in rows if not row["schema"]}, StructType.fromJson(json.loads(schema))


def _read_parts(spark: SparkSession, path: str, versions: dict[int, int], schema: StructType) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/parts/version={version}/{PART}={part}" for part, version in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*folders)


def merge_writer(
    path: str, keys: list[str], part: Column, partials: Callable[[DataFrame], DataFrame], merge: list[Column]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges every batch into the table at ``path``.

    ``partials`` turns a batch into rows of the table, one or more for a key, and
    ``merge`` lists the aggregates that make one row of several, named like the
    columns they combine. ``part`` is an integer column computed from the keys; a
    batch should touch few of its values.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = partials(batch).withColumn(PART, part).persist()
        touched = [row[PART] for row in fresh.select(PART).distinct().collect()]
        versions, schema = _versions(spark, path, batch_id - 1) if batch_id else ({}, fresh.drop(PART).schema)
        stored = {p: versions[p] for p in touched if p in versions}
        rows = fresh.unionByName(_read_parts(spark, path, stored, schema).withColumn(PART, part)) if stored else fresh
        merged = rows.groupBy(PART, *keys).agg(*merge)
        merged.write.mode("overwrite").partitionBy(PART).parquet(f"{path}/parts/version={batch_id}")
        fresh.unpersist()
        versions |= dict.fromkeys(touched, batch_id)
        schema = merged.drop(PART).schema
        listed = [(None, None, schema.json()), *((p, v, None) for p, v in versions.items())]
        lists = spark.createDataFrame(listed, "part int, version bigint, schema string").coalesce(1)
        lists.write.mode("overwrite").parquet(f"{path}/versions/batch={batch_id}")

    return write


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table written by :func:`merge_writer`."""
    return _read_parts(spark, path, *_versions(spark, path))
