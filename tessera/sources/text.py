"""Parsers for the project's line-oriented text formats, with quarantine.

Every parser takes a DataFrame of lines ``(file, line_no, line)`` - either the
``text_lines`` table or raw files read with :func:`read_text_files` - and
returns a :class:`ParsedLines` holding the parsed rows and the quarantined
bad ones. Validation is pure Spark SQL (regular expressions, ``try_cast``,
higher-order array functions), so parsing runs inside generated code.

Formats, by file prefix
-----------------------
``integers/``        one integer per line
``graph/edgelist``   ``id n1 n2 ...`` separated by runs of spaces or tabs
``graph/idslabels``  ``id title with spaces``, split at the first space only
``graph/vector``     ``id<TAB>value``; a space also separates, ids may read ``7.0``
``matrix/``          ``i,k<TAB>value``; a leading tab is tolerated

An integer token is an optional sign and ASCII digits that fit a signed
64-bit integer; leading zeros are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.integers import INTEGER_PATTERN, parse_int64, strip_padding

# File prefixes of the five formats.
INTEGER_PREFIX = "integers/"
ADJACENCY_PREFIX = "graph/edgelist"
LABEL_PREFIX = "graph/idslabels"
VECTOR_PREFIX = "graph/vector"
MATRIX_PREFIX = "matrix/"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent. NaN and Infinity are not numbers here.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A vector id: an integer optionally written with a point and zeros ('7.0').
VECTOR_ID_PATTERN = r"\A[+-]?[0-9]+(\.0+)?\z"

_LINE_KEY = ["file", "line_no"]


@dataclass(frozen=True)
class ParsedLines:
    """Lines after validation: ``rows`` carries an ``ok`` flag and the parsed fields."""

    rows: DataFrame
    fields: tuple[str, ...]

    def valid(self) -> DataFrame:
        """Parsed rows of the valid lines: ``file, line_no, <fields>``."""
        return self.rows.where(F.col("ok")).select(*_LINE_KEY, *self.fields)

    def quarantine(self) -> DataFrame:
        """Bad lines exactly as read: ``file, line_no, line``."""
        return self.rows.where(~F.col("ok")).select(*_LINE_KEY, "line")

    def bad_counts(self) -> DataFrame:
        """Number of quarantined lines per file: ``file, n_bad``."""
        return self.quarantine().groupBy("file").agg(F.count(F.lit(1)).alias("n_bad"))


def write_quarantine(parsed: ParsedLines, path: str) -> None:
    """Write the quarantined lines to ``path`` as Parquet, in place of those of an earlier run."""
    parsed.quarantine().write.mode("overwrite").parquet(path)


def _is_int64(token: Column) -> Column:
    return token.rlike(INTEGER_PATTERN) & token.try_cast("bigint").isNotNull()


def _is_decimal(token: Column) -> Column:
    return token.rlike(DECIMAL_PATTERN) & token.try_cast("double").isNotNull()


def _token(tokens: Column, position: int) -> Column:
    return F.try_element_at(tokens, F.lit(position))


# ---------------------------------------------------------------- integers


def integer_line_value(line: Column) -> Column:
    """The value of an integer line, or null when the line is bad."""
    return parse_int64(strip_padding(line))


def parse_integer_lines(lines: DataFrame) -> ParsedLines:
    """One 64-bit ``value`` per valid line; blank, decimal or non-ASCII lines are bad."""
    rows = lines.withColumn("value", integer_line_value(F.col("line"))).withColumn(
        "ok", F.col("value").isNotNull()
    )
    return ParsedLines(rows, ("value",))


# ---------------------------------------------------------------- adjacency


def _adjacency_tokens(line: Column) -> Column:
    return F.split(strip_padding(line), r"[ \t]+")


def adjacency_line_ok(line: Column) -> Column:
    """True when every space- or tab-separated token is a 64-bit integer."""
    return F.forall(_adjacency_tokens(line), _is_int64)


def parse_adjacency_lines(lines: DataFrame) -> ParsedLines:
    """``src`` (first token) and ``neighbors`` (the rest, in order, repeats kept)."""
    ids = F.transform(_adjacency_tokens(F.col("line")), lambda t: t.try_cast("bigint"))
    rows = (
        lines.withColumn("ok", adjacency_line_ok(F.col("line")))
        .withColumn("_ids", F.when(F.col("ok"), ids))
        .withColumn("src", _token(F.col("_ids"), 1))
        .withColumn("neighbors", F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0))))
        .drop("_ids")
    )
    return ParsedLines(rows, ("src", "neighbors"))


# ---------------------------------------------------------------- labels


def _label_id_token(line: Column) -> Column:
    return F.substring_index(line, " ", 1)


def label_line_ok(line: Column) -> Column:
    """True when the line has a space and the text before it is a 64-bit integer."""
    return (F.instr(line, " ") > 0) & _is_int64(_label_id_token(line))


def parse_label_lines(lines: DataFrame) -> ParsedLines:
    """``id`` before the first space and ``label`` after it, kept exactly."""
    line = F.col("line")
    rows = (
        lines.withColumn("ok", label_line_ok(line))
        .withColumn("id", F.when(F.col("ok"), _label_id_token(line).try_cast("bigint")))
        .withColumn("label", F.when(F.col("ok"), F.expr("substr(line, instr(line, ' ') + 1)")))
    )
    return ParsedLines(rows, ("id", "label"))


# ---------------------------------------------------------------- vectors


def _vector_tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^ \t\r]+"), 0)


def _vector_id(token: Column) -> Column:
    return F.regexp_replace(token, r"\.0+$", "").try_cast("bigint")


def vector_line_ok(line: Column) -> Column:
    """True for exactly two tokens: an integer id (maybe '7.0') and a decimal."""
    tokens = _vector_tokens(line)
    first, second = _token(tokens, 1), _token(tokens, 2)
    return (
        (F.size(tokens) == 2)
        & first.rlike(VECTOR_ID_PATTERN)
        & _vector_id(first).isNotNull()
        & _is_decimal(second)
    )


def parse_vector_lines(lines: DataFrame) -> ParsedLines:
    """``id`` and ``value`` (nearest double) of each valid vector line."""
    tokens = _vector_tokens(F.col("line"))
    rows = (
        lines.withColumn("ok", vector_line_ok(F.col("line")))
        .withColumn("id", F.when(F.col("ok"), _vector_id(_token(tokens, 1))))
        .withColumn("value", F.when(F.col("ok"), _token(tokens, 2).try_cast("double")))
    )
    return ParsedLines(rows, ("id", "value"))


# ---------------------------------------------------------------- matrix cells


def _matrix_tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^ \t\r,]+"), 0)


def matrix_line_ok(line: Column) -> Column:
    """True for exactly three tokens: two 64-bit integers and a decimal."""
    tokens = _matrix_tokens(line)
    return (
        (F.size(tokens) == 3)
        & _is_int64(_token(tokens, 1))
        & _is_int64(_token(tokens, 2))
        & _is_decimal(_token(tokens, 3))
    )


def parse_matrix_lines(lines: DataFrame) -> ParsedLines:
    """``i``, ``j`` and ``value`` of each valid matrix cell line."""
    tokens = _matrix_tokens(F.col("line"))
    rows = (
        lines.withColumn("ok", matrix_line_ok(F.col("line")))
        .withColumn("i", F.when(F.col("ok"), _token(tokens, 1).try_cast("bigint")))
        .withColumn("j", F.when(F.col("ok"), _token(tokens, 2).try_cast("bigint")))
        .withColumn("value", F.when(F.col("ok"), _token(tokens, 3).try_cast("double")))
    )
    return ParsedLines(rows, ("i", "j", "value"))


# ---------------------------------------------------------------- all formats


def lines_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose path starts with ``prefix``."""
    return lines.where(F.col("file").startswith(prefix))


def line_ok_by_format(file: Column, line: Column) -> Column:
    """Validity of a line under the format its file prefix selects.

    Files with no known prefix have no valid lines.
    """
    return (
        F.when(file.startswith(INTEGER_PREFIX), integer_line_value(line).isNotNull())
        .when(file.startswith(ADJACENCY_PREFIX), adjacency_line_ok(line))
        .when(file.startswith(LABEL_PREFIX), label_line_ok(line))
        .when(file.startswith(VECTOR_PREFIX), vector_line_ok(line))
        .when(file.startswith(MATRIX_PREFIX), matrix_line_ok(line))
        .otherwise(F.lit(False))
    )


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per file: ``n_lines`` and ``n_bad``, the lines failing the file's format."""
    ok = F.coalesce(line_ok_by_format(F.col("file"), F.col("line")), F.lit(False))
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~ok, F.lit(1))).alias("n_bad"),
    )


# ---------------------------------------------------------------- raw files


def read_text_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read text files into ``(file, line_no, line)`` with 1-based line numbers.

    Files are read in splits across tasks. Each row's position inside its task
    comes from ``monotonically_increasing_id``; the line count of every earlier
    split of the same file is added as an offset, so numbering needs no
    per-file sort and no file has to fit in one task. ``file`` is the path
    relative to ``base`` when given.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, ["path", "block"]).select(
        "path",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )
    if base:
        prefix = base.rstrip("/") + "/"
        file = F.when(
            F.col("path").contains(prefix), F.substring_index(F.col("path"), prefix, -1)
        ).otherwise(F.col("path"))
    else:
        file = F.col("path")
    return numbered.select(file.alias("file"), "line_no", "line")


# ---------------------------------------------------------------- readers by format


def read_integers(spark: SparkSession, path: str) -> ParsedLines:
    """Integer text files at ``path``: ``valid()`` gives ``(file, line_no, value)``."""
    return parse_integer_lines(read_text_files(spark, path, base=path))


def read_adjacency(spark: SparkSession, path: str) -> ParsedLines:
    """Edge-list text files at ``path``: ``valid()`` gives ``(file, line_no, src, neighbors)``."""
    return parse_adjacency_lines(read_text_files(spark, path, base=path))


def read_node_labels(spark: SparkSession, path: str) -> ParsedLines:
    """Label text files at ``path``: ``valid()`` gives ``(file, line_no, id, label)``."""
    return parse_label_lines(read_text_files(spark, path, base=path))


def read_vector(spark: SparkSession, path: str) -> ParsedLines:
    """Vector text files at ``path``: ``valid()`` gives ``(file, line_no, id, value)``."""
    return parse_vector_lines(read_text_files(spark, path, base=path))


def read_matrix(spark: SparkSession, path: str) -> ParsedLines:
    """Matrix cell text files at ``path``: ``valid()`` gives ``(file, line_no, i, j, value)``."""
    return parse_matrix_lines(read_text_files(spark, path, base=path))
