"""Sparse matrix and matrix-vector jobs over ``matrix_cells``, ``page_links`` and ``page_weights``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, linalg
from tessera.sources import tables
from tessera.sources.writers import (
    read_cells_text,
    read_matrix_text,
    read_vector_text,
    write_cells_text,
    write_matrix_text,
    write_vector_text,
)
from tessera.session import new_work_dir


def cell_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated cells collapsed by summing: ``(operand, i, j, value)``."""
    return linalg.sum_by_key(tables.matrix_cells(spark, data_dir), ["operand", "i", "j"])


def nonzero_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose value is present and not zero, repeats kept."""
    return linalg.drop_zeros(tables.matrix_cells(spark, data_dir))


def matrix_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ``M(i, j) * N(j, k)`` as ``(i, j=k, value)``, before summing."""
    m = tables.matrix_operand(spark, data_dir, "M")
    n = tables.matrix_operand(spark, data_dir, "N")
    return linalg.partial_products(m, n)


def sparse_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``M x N`` without cells below 1e-9 in magnitude: ``(i, j, value)``."""
    m = tables.matrix_operand(spark, data_dir, "M")
    n = tables.matrix_operand(spark, data_dir, "N")
    return linalg.matmul_sparse(m, n)


def filled_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``M x N`` keeping zero cells, with a 0.0 for every N cell key without a product."""
    m = tables.matrix_operand(spark, data_dir, "M")
    n = tables.matrix_operand(spark, data_dir, "N")
    return linalg.matmul_filled(m, n)


def cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operand: rows, distinct keys, nulls, zeros, repeated keys and index ranges.

    Cells are first counted per key, then per operand: two aggregations with
    partial phases, whatever the skew of the keys.
    """
    cells = tables.matrix_cells(spark, data_dir)
    v = F.col("value")
    per_key = cells.groupBy("operand", "i", "j").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("_null"),
        F.count(F.when(v == 0, F.lit(1))).alias("_zero"),
    )
    return per_key.groupBy("operand").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("_null").cast("bigint").alias("n_null"),
        F.sum("_zero").cast("bigint").alias("n_zero"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("n_repeated"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
    )


def matrix_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each operand's non-null cells as ``i,j<TAB>value`` text, one folder per operand.

    Earlier output in ``out_dir`` is replaced. Returns both folders read back
    as ``(operand, i, j, value)``.
    """
    out_dir = out_dir or new_work_dir(spark, "matrix_text")
    cells = tables.matrix_cells(spark, data_dir).where(F.col("value").isNotNull())
    write_matrix_text(cells, out_dir, mode="overwrite")
    return read_matrix_text(spark, out_dir)


def vector_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weight vector as ``page_id<TAB>value`` text in id order and read it back."""
    out_dir = out_dir or new_work_dir(spark, "vector_text")
    write_vector_text(tables.weight_vector(spark, data_dir), out_dir, mode="overwrite")
    return read_vector_text(spark, out_dir).select(F.col("id").alias("page_id"), "value")


def _link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_to_matrix(graph.adjacency_to_edges(tables.page_links(spark, data_dir)))


def _as_column_cells(vector: DataFrame) -> DataFrame:
    return vector.select(F.col("id").alias("i"), F.lit(0).cast("bigint").alias("j"), "value")


def one_pass_matvec(
    matrix: DataFrame, vector: DataFrame, max_broadcast_rows: int = linalg.DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``A x`` for a 0/1 matrix ``(i, j, value)`` and vector ``(id, value)``, exact zeros omitted.

    The vector is broadcast when its row count is within ``max_broadcast_rows``.
    """
    right = vector.select(F.col("id").alias("i"), F.lit(0).cast("bigint").alias("j"), "value")
    product = linalg.matmul_sparse(matrix, right, tolerance=0.0, max_broadcast_rows=max_broadcast_rows)
    return product.where(F.col("value") != 0).select(F.col("i").alias("id"), "value")


def matvec_one_pass(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-pass ``A x`` of the 0/1 link matrix and the weight vector, zero results omitted.

    Writes ``page_id,0<TAB>value`` lines to ``out_dir`` (replacing earlier
    output) and returns ``(page_id, value)``.
    """
    out_dir = out_dir or new_work_dir(spark, "matvec_one_pass")
    y = one_pass_matvec(_link_matrix(spark, data_dir), tables.weight_vector(spark, data_dir))
    write_cells_text(_as_column_cells(y), out_dir, mode="overwrite")
    return read_cells_text(spark, out_dir).select(F.col("i").alias("page_id"), "value")


def matvec_two_pass(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-pass ``A x``: partial products written as text, then summed with zero fill.

    Pass one writes every ``A(s, d) * x(d)`` as ``s,0<TAB>value`` lines to
    ``<out_dir>/partial``. Pass two reads that folder, adds a 0.0 for every
    weighted page, sums per page and writes ``page_id<TAB>value`` lines to
    ``<out_dir>/result``. Earlier output in both folders is replaced.
    """
    out_dir = out_dir or new_work_dir(spark, "matvec_two_pass")
    weights = tables.weight_vector(spark, data_dir)
    right = weights.select(F.col("id").alias("i"), F.lit(0).cast("bigint").alias("j"), "value")
    partial = linalg.partial_products(_link_matrix(spark, data_dir), right)
    write_cells_text(partial, f"{out_dir}/partial", mode="overwrite")

    parts = read_cells_text(spark, f"{out_dir}/partial").select(F.col("i").alias("id"), "value")
    summed = linalg.zero_fill(parts, weights.select("id"), ["id"])
    write_vector_text(summed, f"{out_dir}/result", mode="overwrite")
    return read_vector_text(spark, f"{out_dir}/result").select(F.col("id").alias("page_id"), "value")


# ---------------------------------------------------------------- the same results in DuckDB SQL

CELL_SUMS_SQL = """
SELECT operand, i, j, sum(value) AS value
FROM matrix_cells GROUP BY operand, i, j HAVING count(value) > 0
"""

NONZERO_CELLS_SQL = "SELECT operand, i, j, value FROM matrix_cells WHERE value IS NOT NULL AND value <> 0"

MATRIX_PARTIAL_PRODUCTS_SQL = """
SELECT m.i, n.j, m.value * n.value AS value
FROM matrix_cells m JOIN matrix_cells n ON m.j = n.i
WHERE m.operand = 'M' AND n.operand = 'N' AND m.value IS NOT NULL AND n.value IS NOT NULL
"""

_OPERAND_SUMS = """
m AS (SELECT i, j, sum(value) AS v FROM matrix_cells WHERE operand = 'M' AND value IS NOT NULL GROUP BY i, j),
n AS (SELECT i, j, sum(value) AS v FROM matrix_cells WHERE operand = 'N' AND value IS NOT NULL GROUP BY i, j),
c AS (SELECT m.i, n.j, sum(m.v * n.v) AS value FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
"""

SPARSE_PRODUCT_SQL = "WITH " + _OPERAND_SUMS + "SELECT i, j, value FROM c WHERE abs(value) >= 1e-9"

FILLED_PRODUCT_SQL = "WITH " + _OPERAND_SUMS + """
SELECT coalesce(c.i, n.i) AS i, coalesce(c.j, n.j) AS j, coalesce(c.value, 0.0) AS value
FROM c FULL JOIN n ON c.i = n.i AND c.j = n.j
"""

CELL_SUMMARY_SQL = """
WITH k AS (
  SELECT operand, i, j, count(*) AS r,
         count(*) FILTER (WHERE value IS NULL) AS nn,
         count(*) FILTER (WHERE value = 0) AS nz
  FROM matrix_cells GROUP BY operand, i, j)
SELECT operand, sum(r)::BIGINT AS n_rows, count(*) AS n_cells, sum(nn)::BIGINT AS n_null,
       sum(nz)::BIGINT AS n_zero, count(*) FILTER (WHERE r > 1) AS n_repeated,
       min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
FROM k GROUP BY operand
"""

MATRIX_TEXT_ROUND_TRIP_SQL = "SELECT operand, i, j, value FROM matrix_cells WHERE value IS NOT NULL"

VECTOR_TEXT_ROUND_TRIP_SQL = "SELECT page_id, weight AS value FROM page_weights WHERE weight IS NOT NULL"

_DISTINCT_LINKS = "(SELECT DISTINCT page_id AS s, d FROM (SELECT page_id, unnest(neighbors) AS d FROM page_links))"

MATVEC_ONE_PASS_SQL = f"""
SELECT a.s AS page_id, sum(w.weight) AS value
FROM {_DISTINCT_LINKS} a JOIN page_weights w ON w.page_id = a.d
WHERE w.weight IS NOT NULL
GROUP BY a.s HAVING sum(w.weight) <> 0
"""

MATVEC_TWO_PASS_SQL = f"""
WITH p AS (
  SELECT a.s AS page_id, sum(w.weight) AS value
  FROM {_DISTINCT_LINKS} a JOIN page_weights w ON w.page_id = a.d
  WHERE w.weight IS NOT NULL GROUP BY a.s)
SELECT coalesce(p.page_id, w.page_id) AS page_id, coalesce(p.value, 0.0) AS value
FROM p FULL JOIN (SELECT page_id FROM page_weights WHERE weight IS NOT NULL) w ON w.page_id = p.page_id
"""
