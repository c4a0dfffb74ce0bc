"""Flajolet-Martin probabilistic counting as Spark column expressions.

Flajolet and Martin, "Probabilistic Counting Algorithms for Data Base
Applications" (1985). Each value is hashed; rho(h) is the number of trailing
zero bits of the hash's low ``bits`` bits (``bits`` when they are all zero).
The sketch is the bitwise OR of 2^rho over all values, so sketches of parts
merge with ``bit_or``. R is the lowest unset bit of the sketch, capped at
``bits``, and the estimate is 2^R / PHI.

With the identity hash and nine bits only ten estimates exist, from
1.292808 (R = 0) to 661.917752 (R = 9); ``hashed_rho`` gives a 64-bit hash
for large data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Flajolet-Martin correction factor phi.
PHI = 0.77351

# Bits kept by the classic identity-hash sketch.
DEFAULT_BITS = 9

# Largest bit count for hashed sketches: bit `bits` marks an all-zero hash,
# and it must stay inside a signed 64-bit bitmap.
MAX_HASHED_BITS = 62


def rho(h: Column, bits: int = DEFAULT_BITS) -> Column:
    """Trailing zero bits of ``h AND (2^bits - 1)``, or ``bits`` when that is 0.

    ``~n & (n - 1)`` keeps exactly the trailing zeros of ``n`` as ones, and
    for ``n = 0`` it is all ones, which the mask cuts to ``bits`` ones.
    """
    if not 1 <= bits <= MAX_HASHED_BITS:
        raise ValueError(f"bits must lie in 1..{MAX_HASHED_BITS}, got {bits}")
    mask = F.lit((1 << bits) - 1).cast("bigint")
    n = h.cast("bigint").bitwiseAND(mask)
    return F.bit_count(F.bitwise_not(n).bitwiseAND(n - F.lit(1)).bitwiseAND(mask)).cast("int")


def rho_bit(h: Column, bits: int = DEFAULT_BITS) -> Column:
    """The sketch bit ``2^rho(h)`` of one hashed value."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), rho(h, bits))


def alternative_hash(v: Column) -> Column:
    """The alternative identity-style hash ``NOT (v >> 1)`` (arithmetic shift)."""
    return F.bitwise_not(F.shiftright(v.cast("bigint"), 1))


def hash64(v: Column) -> Column:
    """A well-mixed 64-bit hash of a value (xxHash64, seed 42)."""
    return F.xxhash64(v)


def fm_bitmap(h: Column, bits: int = DEFAULT_BITS) -> Column:
    """Aggregate: OR of ``2^rho`` over the non-null hashes, 0 when there are none."""
    return F.coalesce(F.bit_or(F.when(h.isNotNull(), rho_bit(h, bits))), F.lit(0).cast("bigint"))


def lowest_unset_bit(bitmap: Column, bits: int = DEFAULT_BITS) -> Column:
    """R: position of the lowest zero bit of ``bitmap``, capped at ``bits``.

    Only the low ``bits`` bits can hold R below the cap, so the bitmap is
    masked first; ``b & ~(b + 1)`` then keeps the run of trailing ones of
    ``b`` and ``b + 1`` cannot overflow.
    """
    b = bitmap.cast("bigint").bitwiseAND(F.lit((1 << bits) - 1).cast("bigint"))
    return F.bit_count(b.bitwiseAND(F.bitwise_not(b + F.lit(1)))).cast("int")


def fm_estimate_from_bitmap(bitmap: Column, bits: int = DEFAULT_BITS) -> Column:
    """The Flajolet-Martin estimate ``2^R / PHI`` of a sketch bitmap."""
    return F.pow(F.lit(2.0), lowest_unset_bit(bitmap, bits)) / F.lit(PHI)


def averaged_fm_estimate(rank_sum: Column, used: Column, buckets: int) -> Column:
    """Distinct count from ``buckets`` bitmaps among which the values are dealt by hash.

    ``rank_sum`` adds up the bitmaps' lowest unset bits and ``used`` counts the
    bitmaps with any bit. The mean rank gives ``buckets / PHI * 2^mean``, with the
    correction of Scheuermann and Mauve (2007) for small counts. Below three
    values for each bitmap, the number of empty ones tells the count better.
    """
    mean = rank_sum / F.lit(buckets)
    by_rank = F.lit(buckets / PHI) * (F.pow(F.lit(2.0), mean) - F.pow(F.lit(2.0), mean * F.lit(-1.75)))
    by_empty = F.lit(float(buckets)) * F.log(F.lit(float(buckets)) / (F.lit(buckets) - used))
    return F.when(used < buckets * (1 - math.exp(-3)), by_empty).otherwise(by_rank)
