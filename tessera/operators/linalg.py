"""Sparse linear algebra on coordinate tables.

Vectors are ``(id, value)`` with an absent id meaning 0; matrices are
``(i, j, value)`` cells. Products are joins on the shared index followed by a
grouped sum: Spark aggregates partially on the map side, so a hot shared
index costs one partial row per task and output cell, not one per product.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the same product runs as a shuffle join. There, an index
that holds a large share of all cells would keep one task busy long after the
others. The cells of such an index are dealt over a grid: its left cells to the
rows, its right cells to the columns, so that each pair still meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions

# Right operands up to this many cells are broadcast in the one-pass product.
DEFAULT_BROADCAST_ROWS = 2_000_000

# An index is heavy if one side holds more cells of it than this share of what a
# task gets on average, and no fewer than the second number.
HEAVY_SHARE = 1 / 8
LEAST_HEAVY_CELLS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends only its count."""
    return df.count() <= max_rows


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate DataFrame."""
    row = df.first()
    return None if row is None else row[0]


def uniform_vector(nodes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Every node gets ``1/N``, N = number of rows of ``nodes``: ``(id_col, value)``.

    N is a single number fetched by one count; the vector itself stays distributed.
    """
    n = nodes.count()
    value = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    return nodes.select(id_col, value.alias("value"))


def l2_norm(vector: DataFrame, value_col: str = "value") -> DataFrame:
    """One row ``norm`` = sqrt of the sum of squared non-null values, 0.0 when there are none."""
    v = F.col(value_col)
    return vector.agg(F.sqrt(F.coalesce(F.sum(v * v), F.lit(0.0))).alias("norm"))


def l2_normalize(vector: DataFrame, value_col: str = "value") -> DataFrame:
    """Divide every value by the vector's Euclidean norm; all values are null when it is 0."""
    norm = scalar(l2_norm(vector, value_col)) or 0.0
    scaled = F.col(value_col) / F.lit(norm) if norm > 0 else F.lit(None).cast("double")
    return vector.withColumn(value_col, scaled)


def sum_by_key(df: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """One row per key with the sum of its non-null values; all-null keys vanish."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(value_col).alias(value_col))
        .where(F.col(value_col).isNotNull())
    )


def drop_zeros(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep rows whose value is present and not zero (-0.0 counts as zero)."""
    v = F.col(value_col)
    return cells.where(v.isNotNull() & (v != F.lit(0.0)))


def zero_fill(vector: DataFrame, domain: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """Add a 0.0 row for every key of ``domain`` missing from ``vector``.

    Implemented as a union and a grouped sum, so the fill is one aggregation
    instead of an anti-join followed by a union.
    """
    zeros = domain.select(*keys).withColumn(value_col, F.lit(0.0))
    return vector.select(*keys, value_col).unionByName(zeros).groupBy(*keys).agg(
        F.sum(value_col).alias(value_col)
    )


def deal_heavy_keys(left: DataFrame, right: DataFrame, key: str, least: int = LEAST_HEAVY_CELLS) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a join on ``key`` with columns that spread heavy keys over several tasks.

    Returns the sides and the columns to join them on, which match the same pairs
    of rows as ``key`` alone. A heavy key gets a grid with enough rows and columns
    for either side's cells; each left row is repeated for the columns and each
    right row for the rows of its grid. The list of heavy keys is short, as each
    holds a fixed share of a task's cells.
    """
    spark = left.sparkSession
    total = left.count() + right.count()
    limit = max(least, int(total / shuffle_partitions(spark) * HEAVY_SHARE))
    if total <= limit:
        return left, right, [key]
    sides = left.select(key, F.lit(1).alias("l"), F.lit(0).alias("r")).union(right.select(key, F.lit(0), F.lit(1)))
    counts = sides.groupBy(key).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    heavy = counts.where((F.greatest("l", "r") > limit) & (F.least("l", "r") > 0))
    grid = {row[key]: (-(-row["l"] // limit), -(-row["r"] // limit)) for row in heavy.collect()}
    if not grid:
        return left, right, [key]
    sizes = spark.createDataFrame([(k, *size) for k, size in grid.items()], f"`{key}` {dict(left.dtypes)[key]}, _rows int, _columns int")

    def dealt(side: DataFrame, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*side.columns), F.coalesce(own_size, F.lit(1)))
        repeats = F.explode(F.sequence(F.lit(0), F.coalesce(other_size, F.lit(1)) - 1))
        placed = side.join(F.broadcast(sizes), key, "left").withColumn(own, place.cast("int")).withColumn(other, repeats)
        return placed.drop("_rows", "_columns")

    return dealt(left, "_row", "_rows", "_column", "_columns"), dealt(right, "_column", "_columns", "_row", "_rows"), [key, "_row", "_column"]


def partial_products(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every product ``left(i, j) * right(j, k)`` as ``(i, j=k, value)`` before summing."""
    l = left.select(F.col("i"), F.col("j").alias("_s"), F.col("value").alias("_a"))
    r = right.select(F.col("i").alias("_s"), F.col("j").alias("_k"), F.col("value").alias("_b"))
    l, r, on = deal_heavy_keys(l, r, "_s")
    return l.join(r, on).select("i", F.col("_k").alias("j"), (F.col("_a") * F.col("_b")).alias("value"))


def _product_sums(left: DataFrame, right: DataFrame, broadcast_right: bool) -> DataFrame:
    """Sum of ``left(i, s) * right(s, k)`` per ``(i, k)``.

    Repeated cells must add up. Multiplication distributes over those sums, so
    the left operand joins as stored (saving a shuffle of the larger side);
    only the right operand, which is broadcast or joined by its row index, is
    summed per cell first.
    """
    l = left.where(F.col("value").isNotNull()).select("i", F.col("j").alias("_s"), F.col("value").alias("_a"))
    r = sum_by_key(right, ["i", "j"]).select(
        F.col("i").alias("_s"), F.col("j").alias("_k"), F.col("value").alias("_b")
    )
    on = ["_s"]
    if broadcast_right:
        r = F.broadcast(r)
    else:
        l, r, on = deal_heavy_keys(l, r, "_s")
    return (
        l.join(r, on)
        .groupBy("i", F.col("_k").alias("j"))
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("value"))
    )


def matmul_sparse(
    left: DataFrame, right: DataFrame, tolerance: float = 1e-9, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One-pass product ``left x right`` that omits cells with ``|value| < tolerance``.

    Repeated cells of an operand add up. A right operand of at most
    ``max_broadcast_rows`` cells is broadcast, so the left side is never
    shuffled for the join; a larger one is shuffle-joined.
    """
    broadcast_right = fits_broadcast(right, max_broadcast_rows)
    product = _product_sums(left, right, broadcast_right)
    return product.where(F.abs("value") >= F.lit(tolerance))


def matmul_filled(left: DataFrame, right: DataFrame, domain: DataFrame | None = None) -> DataFrame:
    """Two-stage product (join, then sum) that keeps zero and cancelled cells.

    Every ``(i, j)`` key of ``domain`` (default: the right operand's cell
    keys) without a product gets a 0.0 row. The fill's grouped sum collapses
    repeated domain keys, so they need no separate ``distinct``.
    """
    product = _product_sums(left, right, broadcast_right=False)
    fill = right if domain is None else domain
    return zero_fill(product, fill.select("i", "j"), ["i", "j"])


def matvec(weighted: DataFrame, vector: DataFrame) -> DataFrame:
    """``y(src) = sum of weight * x(dst)`` over ``(src, dst, weight)`` edges: ``(id, value)``."""
    v = vector.select(F.col("id").alias("dst"), F.col("value").alias("_x"))
    return (
        weighted.join(v, "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.col("weight") * F.col("_x")).alias("value"))
    )
