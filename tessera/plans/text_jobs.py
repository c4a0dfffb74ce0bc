"""Jobs over the raw text lines: parsing with quarantine, reports, and end-to-end runs.

Bad lines never stop a job: they are set aside with their file, line number
and text, written to a quarantine folder, and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, linalg
from tessera.operators.ranking import score_key, top_k
from tessera.plans.centrality import build_link_matrix, power_iteration
from tessera.plans.matrix_jobs import one_pass_matvec
from tessera.sources import tables
from tessera.sources.text import (
    ADJACENCY_PREFIX,
    LABEL_PREFIX,
    MATRIX_PREFIX,
    VECTOR_PREFIX,
    ParsedLines,
    lines_with_prefix,
    parse_adjacency_lines,
    parse_label_lines,
    parse_matrix_lines,
    parse_vector_lines,
    quarantine_report,
    write_quarantine,
)
from tessera.sources.writers import read_cells_text, write_cells_text
from tessera.plans.link_analysis import with_labels
from tessera.session import new_work_dir


def _parsed(spark: SparkSession, data_dir: str, prefix: str, parser) -> ParsedLines:
    return parser(lines_with_prefix(tables.text_lines(spark, data_dir), prefix))


def _valid_after_quarantine(spark: SparkSession, parsed: ParsedLines, job: str, quarantine_dir: str | None) -> DataFrame:
    write_quarantine(parsed, quarantine_dir or new_work_dir(spark, f"{job}/quarantine"))
    return parsed.valid()


def adjacency_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid edge-list lines ``(file, line_no, src, neighbors)``."""
    parsed = _parsed(spark, data_dir, ADJACENCY_PREFIX, parse_adjacency_lines)
    return _valid_after_quarantine(spark, parsed, "adjacency_lines", quarantine_dir)


def title_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid label lines ``(file, line_no, id, label)``."""
    parsed = _parsed(spark, data_dir, LABEL_PREFIX, parse_label_lines)
    return _valid_after_quarantine(spark, parsed, "title_lines", quarantine_dir)


def vector_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid vector lines ``(file, line_no, id, value)``."""
    parsed = _parsed(spark, data_dir, VECTOR_PREFIX, parse_vector_lines)
    return _valid_after_quarantine(spark, parsed, "vector_lines", quarantine_dir)


def matrix_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid matrix cell lines ``(file, line_no, i, j, value)``."""
    parsed = _parsed(spark, data_dir, MATRIX_PREFIX, parse_matrix_lines)
    return _valid_after_quarantine(spark, parsed, "matrix_lines", quarantine_dir)


def line_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all lines and those failing the file's format ``(file, n_lines, n_bad)``."""
    return quarantine_report(tables.text_lines(spark, data_dir))


def text_matrix_cell_sums(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Cells parsed from the matrix files, repeats summed: ``(i, j, value)``."""
    cells = matrix_lines(spark, data_dir, quarantine_dir)
    return linalg.sum_by_key(cells.select("i", "j", "value"), ["i", "j"])


def _text_edges(spark: SparkSession, data_dir: str, quarantine_dir: str | None) -> DataFrame:
    rows = adjacency_lines(spark, data_dir, quarantine_dir)
    return rows.select(F.col("src"), F.explode("neighbors").alias("dst"))


def text_matvec_one_pass(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-pass ``A x`` from raw text: 0/1 matrix from edge lists, vector from vector files.

    Repeated vector ids sum their values. Results that are exactly 0 are
    omitted. Writes ``id,0<TAB>value`` lines to ``<out_dir>/product``
    (replacing earlier output) and returns ``(id, value)`` read back.
    """
    out_dir = out_dir or new_work_dir(spark, "text_matvec_one_pass")
    matrix = graph.edges_to_matrix(_text_edges(spark, data_dir, f"{out_dir}/quarantine/adjacency"))
    vector = linalg.sum_by_key(
        vector_lines(spark, data_dir, f"{out_dir}/quarantine/vector").select("id", "value"), ["id"]
    )
    y = one_pass_matvec(matrix, vector)
    product_dir = f"{out_dir}/product"
    write_cells_text(y.select(F.col("id").alias("i"), F.lit(0).cast("bigint").alias("j"), "value"), product_dir)
    return read_cells_text(spark, product_dir).select(F.col("i").alias("id"), "value")


def text_centrality_top(spark: SparkSession, data_dir: str, rounds: int = 10, out_dir: str | None = None) -> DataFrame:
    """End to end on raw text: the most central node and a label of it ``(id, label, score)``.

    Nodes are the distinct ids of the label files; edges come from the
    edge-list files, repeats counting. Bad lines of both kinds are quarantined.
    """
    out_dir = out_dir or new_work_dir(spark, "text_centrality_top")
    edges = _text_edges(spark, data_dir, f"{out_dir}/quarantine/adjacency")
    labels = (
        title_lines(spark, data_dir, f"{out_dir}/quarantine/labels")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .checkpoint()
    )
    nodes = labels.select(F.col("id").alias("page_id"))
    x0 = linalg.uniform_vector(nodes, "page_id").withColumnRenamed("page_id", "id")
    with build_link_matrix(spark, edges) as m:
        scores = power_iteration(m, x0, rounds).withColumnRenamed("value", "score")
    best = top_k(scores, [score_key("score").desc(), F.col("id").asc()], 1)
    return with_labels(best, labels, "id").select("id", "label", "score")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_PAD = "' ' || chr(9) || chr(13)"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, {_INT}) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


_ADJ_TOKENS = f"regexp_split_to_array(trim(line, {_PAD}), '[ \\t]+')"
_ADJ_OK = f"list_bool_and(list_transform({_ADJ_TOKENS}, lambda x: {_int_ok('x')}))"
_LABEL_ID = "split_part(line, ' ', 1)"
_LABEL_OK = f"(strpos(line, ' ') > 0 AND {_int_ok(_LABEL_ID)})"
_VEC_TOKENS = "regexp_extract_all(line, '[^ \\t\\r]+')"
_VEC_OK = (
    f"(len({_VEC_TOKENS}) = 2 AND regexp_full_match({_VEC_TOKENS}[1], '[+-]?[0-9]+(\\.0+)?')"
    f" AND TRY_CAST(regexp_replace({_VEC_TOKENS}[1], '\\.0+$', '') AS BIGINT) IS NOT NULL"
    f" AND regexp_full_match({_VEC_TOKENS}[2], {_DEC}))"
)
_MAT_TOKENS = "regexp_extract_all(line, '[^ \\t\\r,]+')"
_MAT_OK = (
    f"(len({_MAT_TOKENS}) = 3 AND {_int_ok(_MAT_TOKENS + '[1]')} AND {_int_ok(_MAT_TOKENS + '[2]')}"
    f" AND regexp_full_match({_MAT_TOKENS}[3], {_DEC}))"
)

ADJACENCY_LINES_SQL = f"""
SELECT file, line_no, CAST({_ADJ_TOKENS}[1] AS BIGINT) AS src,
       list_transform({_ADJ_TOKENS}[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
FROM text_lines WHERE starts_with(file, 'graph/edgelist') AND {_ADJ_OK}
"""

TITLE_LINES_SQL = f"""
SELECT file, line_no, CAST({_LABEL_ID} AS BIGINT) AS id, substr(line, strpos(line, ' ') + 1) AS label
FROM text_lines WHERE starts_with(file, 'graph/idslabels') AND {_LABEL_OK}
"""

VECTOR_LINES_SQL = f"""
SELECT file, line_no, CAST(regexp_replace({_VEC_TOKENS}[1], '\\.0+$', '') AS BIGINT) AS id,
       CAST({_VEC_TOKENS}[2] AS DOUBLE) AS value
FROM text_lines WHERE starts_with(file, 'graph/vector') AND {_VEC_OK}
"""

MATRIX_LINES_SQL = f"""
SELECT file, line_no, CAST({_MAT_TOKENS}[1] AS BIGINT) AS i, CAST({_MAT_TOKENS}[2] AS BIGINT) AS j,
       CAST({_MAT_TOKENS}[3] AS DOUBLE) AS value
FROM text_lines WHERE starts_with(file, 'matrix/') AND {_MAT_OK}
"""

LINE_QUARANTINE_REPORT_SQL = f"""
SELECT file, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT coalesce(CASE
         WHEN starts_with(file, 'integers/') THEN {_int_ok(f'trim(line, {_PAD})')}
         WHEN starts_with(file, 'graph/edgelist') THEN {_ADJ_OK}
         WHEN starts_with(file, 'graph/idslabels') THEN {_LABEL_OK}
         WHEN starts_with(file, 'graph/vector') THEN {_VEC_OK}
         WHEN starts_with(file, 'matrix/') THEN {_MAT_OK}
         ELSE false END, false)) AS n_bad
FROM text_lines GROUP BY file
"""

TEXT_MATRIX_CELL_SUMS_SQL = f"SELECT i, j, sum(value) AS value FROM ({MATRIX_LINES_SQL}) GROUP BY i, j"

TEXT_MATVEC_ONE_PASS_SQL = f"""
WITH a AS (SELECT DISTINCT src AS s, unnest(neighbors) AS d FROM ({ADJACENCY_LINES_SQL})),
v AS (SELECT id, sum(value) AS value FROM ({VECTOR_LINES_SQL}) GROUP BY id)
SELECT a.s AS id, sum(v.value) AS value FROM a JOIN v ON v.id = a.d
GROUP BY a.s HAVING sum(v.value) <> 0
"""
