"""Streaming sources: the integer feed, and text files that land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import NUMBER_FEED_SCHEMA, table_path


def _is_single_file(spark: SparkSession, path: str, schema: str) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of them."""
    name = path.rstrip("/").rpartition("/")[2]
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except Exception:  # a landing folder that does not exist yet
        return False
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + name)


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: str = NUMBER_FEED_SCHEMA
) -> DataFrame:
    """Read Parquet feed files arriving under ``path`` as a stream ``(seq, ts, arrived_at, value)``.

    ``path`` is a folder that new files land in, or a single Parquet file,
    which is then watched through its folder with a file-name filter.
    ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path, schema):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def number_feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``number_feed`` table of ``data_dir`` read as a stream."""
    return read_feed_stream(spark, table_path(data_dir, "number_feed"), max_files_per_trigger)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files that land in ``folder``, as a stream ``(file, arrived_at, line)``.

    ``file`` is the path within ``folder``, and ``arrived_at`` the time the file
    was written. A file may be delivered in pieces: those in a folder
    ``file=<name>``, as Spark's partitioned writers lay them out, all belong to
    the file ``<name>``. Only a line feed ends a line.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    within = F.substring_index(path, folder.rstrip("/").rpartition("/")[2] + "/", -1)
    # A folder's name is escaped once more than its path.
    delivered = F.regexp_extract(path, "/file=([^/]*)/[^/]*$", 1)
    file = F.when(delivered != "", F.url_decode(F.replace(delivered, F.lit("+"), F.lit("%2B")))).otherwise(within)
    lines = reader.text(folder)
    return lines.select(file.alias("file"), F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("line"))
