"""Distinct-count sketches as grouped aggregations.

``hash`` selects how values become sketch input:

``identity``     the value itself, nine bits by default (the classic setting)
``alternative``  ``NOT (v >> 1)``
``xxhash64``     a 64-bit hash, for large data; use up to 62 bits

The bitmap of a union of inputs is the OR of their bitmaps, so per-group
sketches roll up with ``bit_or``.

One bitmap can be off by a factor of two. For close estimates, values are dealt
among many bitmaps by hash, and their ranks are averaged; such a sketch is a table
with one row for each bitmap in use, and it merges in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.sketch import (
    DEFAULT_BITS,
    MAX_HASHED_BITS,
    alternative_hash,
    averaged_fm_estimate,
    fm_bitmap,
    fm_estimate_from_bitmap,
    hash64,
    lowest_unset_bit,
    rho,
)

# log2 of the HyperLogLog register count for approximate distinct counts:
# 2^14 registers give a relative standard error near 0.8%.
DEFAULT_HLL_LG_K = 14

# Bitmaps of an averaged sketch, as a power of two: 2^14 give a standard error of
# 1 percent at most. The hash bits left are enough for 2^54 distinct values.
LG_BUCKETS = 14
BUCKET_BITS = 40


def hashed(col: Column, hash: str = "identity") -> Column:
    """Sketch input for ``col`` under the named hash."""
    if hash == "identity":
        return col.cast("bigint")
    if hash == "alternative":
        return alternative_hash(col)
    if hash == "xxhash64":
        return F.when(col.isNotNull(), hash64(col))
    raise ValueError(f"unknown hash {hash!r}")


def _group(df: DataFrame, by: list[str] | None):
    return df.groupBy(*by) if by else df.groupBy()


def fm_rank_histogram(
    df: DataFrame, col: str = "value", by: list[str] | None = None, bits: int = DEFAULT_BITS, hash: str = "identity"
) -> DataFrame:
    """Rows per Flajolet-Martin rank: ``(*by, rank, n)``."""
    h = hashed(F.col(col), hash)
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*(by or []), rho(h, bits).alias("rank"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fm_sketch(
    df: DataFrame, col: str = "value", by: list[str] | None = None, bits: int = DEFAULT_BITS, hash: str = "identity"
) -> DataFrame:
    """The sketch bitmap: ``(*by, bitmap)``; 0 for a global sketch of no values."""
    return _group(df, by).agg(fm_bitmap(hashed(F.col(col), hash), bits).alias("bitmap"))


def fm_estimate(
    df: DataFrame, col: str = "value", by: list[str] | None = None, bits: int = DEFAULT_BITS, hash: str = "identity"
) -> DataFrame:
    """``(*by, bitmap, estimate)``: the bitmap and its estimate ``2^R / 0.77351``."""
    sketch = fm_sketch(df, col, by, bits, hash)
    return sketch.withColumn("estimate", fm_estimate_from_bitmap(F.col("bitmap"), bits))


def hashed_fm_estimate(
    df: DataFrame, col: str = "value", by: list[str] | None = None, bits: int = MAX_HASHED_BITS
) -> DataFrame:
    """Flajolet-Martin over xxHash64 with up to 62 bits: ``(*by, bitmap, estimate)``.

    Hashing spreads any input evenly over the bit positions, so the estimate
    no longer saturates at 2^9 / 0.77351 and no longer depends on how the
    values themselves are distributed.
    """
    return fm_estimate(df, col, by, bits, "xxhash64")


def averaged_sketch(df: DataFrame, col: str = "value", by: list[str] | None = None, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """``(*by, bucket, bitmap)``: the bitmaps of the non-null values dealt among ``2 ** lg_buckets`` buckets.

    Buckets without values have no row, so a group has a limited number of rows
    however many values it holds.
    """
    h = hash64(F.col(col))
    dealt = df.where(F.col(col).isNotNull())
    bucket = h.bitwiseAND(F.lit((1 << lg_buckets) - 1)).cast("int").alias("bucket")
    return dealt.groupBy(*(by or []), bucket).agg(fm_bitmap(F.shiftrightunsigned(h, lg_buckets), BUCKET_BITS).alias("bitmap"))


def merged_sketches(sketches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sketches of :func:`averaged_sketch` joined into one for each group of ``by``."""
    return sketches.groupBy(*(by or []), "bucket").agg(F.bit_or("bitmap").alias("bitmap"))


def averaged_estimate(sketches: DataFrame, by: list[str] | None = None, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """``(*by, n_distinct_approx)``, a whole number, from merged sketches of :func:`averaged_sketch`."""
    ranks = F.sum(lowest_unset_bit(F.col("bitmap"), BUCKET_BITS))
    found = _group(sketches, by).agg(ranks.alias("_ranks"), F.count("*").alias("_used"))
    estimate = F.round(averaged_fm_estimate(F.coalesce("_ranks", F.lit(0)), F.col("_used"), 1 << lg_buckets))
    return found.select(*(by or []), estimate.alias("n_distinct_approx"))


def approx_distinct_aggregate(col: Column, lg_k: int = DEFAULT_HLL_LG_K) -> Column:
    """Aggregate: HyperLogLog distinct-count estimate of ``col``, rounded to a whole number.

    The DataSketches HLL sketch keeps exact coupons while a group is small,
    so small distinct counts come out exact; large ones have a relative
    standard error of about ``1.04 / sqrt(2^lg_k)``.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("double")


def approx_distinct(df: DataFrame, col: str = "value", by: list[str] | None = None, lg_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """``(*by, n_distinct_approx)``: approximate distinct count of non-null values."""
    return _group(df, by).agg(approx_distinct_aggregate(F.col(col), lg_k).alias("n_distinct_approx"))
