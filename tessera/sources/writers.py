"""Text sinks for vectors and matrix cells, and readers for what they write.

Values are printed with Spark's double-to-string cast, which prints enough
digits for the text to read back as the same double. Writers take the output
folder from the caller; ``mode='overwrite'`` replaces earlier output there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _num(col: str) -> Column:
    return F.col(col).cast("string")


def vector_line(id_col: str = "id", value_col: str = "value") -> Column:
    """``id<TAB>value``."""
    return F.concat(_num(id_col), F.lit("\t"), _num(value_col))


def cell_line(i_col: str = "i", j_col: str = "j", value_col: str = "value") -> Column:
    """``i,j<TAB>value``."""
    return F.concat(_num(i_col), F.lit(","), _num(j_col), F.lit("\t"), _num(value_col))


def write_vector_text(
    vector: DataFrame, path: str, mode: str = "overwrite", id_col: str = "id", value_col: str = "value"
) -> None:
    """Write ``id<TAB>value`` lines in ascending id order.

    ``orderBy`` range-partitions the vector, so part files hold consecutive
    id ranges and each is sorted: reading the parts in name order gives the
    ids in order, without funnelling the vector through one task.
    """
    (
        vector.orderBy(id_col)
        .select(vector_line(id_col, value_col).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_cells_text(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write matrix cells ``(i, j, value)`` as ``i,j<TAB>value`` lines."""
    cells.select(cell_line().alias("value")).write.mode(mode).text(path)


def write_matrix_text(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(operand, i, j, value)`` cells, one ``operand=<name>`` folder per operand."""
    (
        cells.select("operand", cell_line().alias("value"))
        .write.mode(mode)
        .partitionBy("operand")
        .text(path)
    )


def _fields(separators: str, *kinds: str) -> list[Column]:
    """The fields of a written line. A line that the writers can't have written makes the job fail."""
    parts = F.split("value", separators)
    return [F.element_at(parts, i + 1).cast(kind) for i, kind in enumerate(kinds)]


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id<TAB>value`` text back as ``(id, value)``, NaN and infinities included."""
    node, value = _fields("\t", "bigint", "double")
    return spark.read.text(path).select(node.alias("id"), value.alias("value"))


def read_cells_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i,j<TAB>value`` text back as ``(i, j, value)``, NaN and infinities included."""
    i, j, value = _fields("[,\t]", "bigint", "bigint", "double")
    return spark.read.text(path).select(i.alias("i"), j.alias("j"), value.alias("value"))


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_matrix_text` back as ``(operand, i, j, value)``."""
    i, j, value = _fields("[,\t]", "bigint", "bigint", "double")
    operand = F.col("operand").cast("string").alias("operand")
    return spark.read.text(path).select(operand, i.alias("i"), j.alias("j"), value.alias("value"))
