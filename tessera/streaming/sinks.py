"""Idempotent table sinks for streaming queries.

Structured Streaming replays a micro-batch with the same batch id after a
failure or restart. The sinks here key everything they write by that id and
overwrite only the folder of that batch, so a replay replaces its own
earlier attempt and no batch is ever counted twice.

``upsert log``   each batch appends the rows it updated under
                 ``batch_id=<id>``; a reader keeps the newest version of
                 every key. Suits update-mode aggregations, whose rows carry
                 the full current value of their key.
``records``      each batch stores the records that no earlier one stored.

Results merged from the partial results of batches are kept in keyed tables,
see ``keyed_table``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def upsert_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return write


def new_records_writer(path: str, key: str, arrived: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each record once, however often and late it is delivered.

    Copies of a record share their ``arrived`` time, so a batch is compared only
    with the stored records of the days it touches (``day`` counts from 1970, in
    UTC). A replayed batch ignores and replaces what its first attempt wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.floor(F.unix_seconds(arrived) / 86400).cast("int"), F.lit(0))
        # Read once; the days and the records themselves are both taken from it.
        fresh = delivered = batch.dropDuplicates([key]).withColumn("day", day).persist()
        if batch_id > 0:
            days = [r["day"] for r in fresh.select("day").distinct().collect()]
            schema = StructType([*fresh.schema.fields, StructField("batch_id", LongType())])
            stored = batch.sparkSession.read.schema(schema).parquet(path)
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            fresh = fresh.join(earlier.select(key, "day"), [key, "day"], "left_anti").select(fresh.columns)
        fresh.write.mode("overwrite").partitionBy("day").parquet(_batch_path(path, batch_id))
        delivered.unpersist()

    return write


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What one batch wrote, perhaps nothing."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(_batch_path(path, batch_id))


_COMPACTED = "_compacted"


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], F.col("_row.batch_id").alias("batch_id"))


def _log_with_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest compacted snapshot (if any) and of every later batch."""
    batches = spark.read.parquet(path)
    try:
        snapshots = spark.read.parquet(f"{path}/{_COMPACTED}")
    except Exception:  # no compaction has run yet
        return batches
    through = snapshots.agg(F.max("through")).first()[0]
    base = snapshots.where(F.col("through") == through).drop("through")
    return base.unionByName(batches.where(F.col("batch_id") > through))


def read_upsert_log(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in an upsert log.

    One aggregation with ``max_by`` over ``batch_id``; a key has one row per
    batch that updated it, so no group is large. After a compaction only the
    snapshot and the batches written since are read (the older batch folders
    are pruned by their ``batch_id`` partition value).
    """
    return _newest(_log_with_snapshot(spark, path), keys).drop("batch_id")


def compact_upsert_log(spark: SparkSession, path: str, keys: list[str]) -> int:
    """Write the newest row of every key as a snapshot; return the last batch it covers.

    Long-running streams append one folder per batch, so reading the log
    would grow with the stream's age. The snapshot goes to a new folder
    ``_compacted/through=<batch>``; nothing is deleted, and readers combine
    the newest snapshot with later batches only. Run it between batches or
    from a separate job; it never changes what readers see.
    """
    log = _log_with_snapshot(spark, path)
    through = log.agg(F.max("batch_id")).first()[0]
    if through is None:
        return -1
    _newest(log, keys).write.mode("errorifexists").parquet(f"{path}/{_COMPACTED}/through={through}")
    return int(through)


def start_update_stream(
    aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run an update-mode aggregation into an upsert log at ``path``.

    The query's progress and state live in ``checkpoint``; starting again on
    the same checkpoint resumes after the last committed batch.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_log_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
