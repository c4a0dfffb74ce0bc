"""Column expressions for strict integer parsing and exact integer statistics.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only. Java regex classes are ASCII
# unless asked otherwise, so Arabic-Indic or full-width digits do not match.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Characters stripped from both ends of a line before it is parsed.
LINE_PADDING = " \t\r"

# Exact integer sums are carried as decimals wide enough for any realistic
# number of 64-bit values (38 digits hold 10^19 values of 2^63).
EXACT_SUM_TYPE = "decimal(38,0)"

# Doubles represent every integer up to this magnitude exactly.
_DOUBLE_EXACT_LIMIT = 2**53


def strip_padding(col: Column) -> Column:
    """Remove spaces, tabs and carriage returns at both ends of a string."""
    return F.trim(col, F.lit(LINE_PADDING))


def parse_int64(token: Column) -> Column:
    """Parse ``token`` as a signed 64-bit integer, or null if it is not one.

    Valid tokens are an optional ``+`` or ``-`` followed by ASCII digits whose
    value fits in a signed 64-bit integer; leading zeros are allowed.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def exact_sum(col: Column) -> Column:
    """Aggregate: the exact sum of an integer column, as ``decimal(38,0)``."""
    return F.sum(col.cast(EXACT_SUM_TYPE))


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """The exact ratio ``sum / count`` rounded to a double, null when count is 0.

    ``F.avg`` accumulates in floating point and loses digits once partial
    sums pass 2^53. Here the integer sum is exact. When it is at most 2^53 in
    magnitude, one IEEE division of two exactly represented numbers rounds
    once. Larger sums are split into an exact integer quotient and remainder
    first, and the remainder gives 54 more bits and a last one that tells
    whether anything is left, so that the cast to double rounds once.
    """
    count_d = count_col.cast("double")
    small = F.abs(sum_col) <= F.lit(_DOUBLE_EXACT_LIMIT)
    count_dec = count_col.cast(EXACT_SUM_TYPE)
    remainder = F.pmod(sum_col, count_dec)
    quotient = ((sum_col - remainder) / count_dec).cast(EXACT_SUM_TYPE)
    bits = F.lit(2**54).cast("decimal(17,0)")
    scaled = remainder * bits
    left = F.pmod(scaled, count_dec)
    fraction = ((scaled - left) / count_dec).cast(EXACT_SUM_TYPE)
    last = F.when((left != 0) & (F.pmod(fraction, F.lit(2).cast(EXACT_SUM_TYPE)) == 0), 1).otherwise(0)
    large = (quotient * bits + fraction + last.cast(EXACT_SUM_TYPE)).cast("double") / F.lit(float(2**54))
    return F.when(count_col > 0, F.when(small, sum_col.cast("double") / count_d).otherwise(large))
