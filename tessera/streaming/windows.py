"""Sliding event-time windows over the feed, as aggregations usable in stream and batch.

Windows are ``size`` long and start every ``slide``, aligned to the epoch,
covering ``[start, end)``; a row falls in ``size / slide`` windows. Spark
expands each row into its windows inside the generated code and aggregates
them partially before the shuffle, so the shuffle carries one partial row per
task and window, not one per row and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.integers import EXACT_SUM_TYPE, exact_mean
from tessera.functions.sketch import fm_bitmap, fm_estimate_from_bitmap
from tessera.operators.sketch import DEFAULT_HLL_LG_K

WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "1 second"


def windowed(df: DataFrame, ts: str = "ts", size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, watermark: str | None = None):
    """Group ``df`` by sliding window of ``ts``; an optional watermark bounds the state.

    With a watermark, rows older than the watermark are dropped and state of
    closed windows is released; without one every row counts and window
    state is kept for the life of the query.
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    return df.groupBy(F.window(ts, size, slide).alias("window"))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


# Aggregates kept in window state. Derived columns (means, estimates) are
# computed from them when the results are read.


def count_rows() -> Column:
    return F.count(F.lit(1)).alias("n_rows")


def value_aggregates(value: str = "value") -> list[Column]:
    """Count, max, exact sum and FM bitmap of the non-null values of a window."""
    v = F.col(value)
    return [
        F.count(v).alias("n_values"),
        F.max(v).alias("max_value"),
        F.sum(v.cast(EXACT_SUM_TYPE)).alias("sum_value"),
        fm_bitmap(v).alias("bitmap"),
    ]


#: Aggregates that combine partial results of one window, hour or other key.
MERGES = {
    "n_values": lambda c: F.sum(c).cast("bigint"),
    "max_value": F.max,
    "sum_value": lambda c: F.sum(c).cast(EXACT_SUM_TYPE),
    "bitmap": F.bit_or,
}


def merged_values(*names: str) -> list[Column]:
    """Aggregates that merge the named columns of :func:`value_aggregates`."""
    return [MERGES[name](F.col(name)).alias(name) for name in names]


def value_windows(batch: DataFrame, *names: str) -> DataFrame:
    """The named aggregates of a batch's non-null values in each sliding window that holds one.

    Rows are added up by second first, so only one row a second is repeated for
    the windows it lies in.
    """
    own = [a for name, a in zip(MERGES, value_aggregates()) if name in names]
    panes = batch.where("value is not null").groupBy(F.window("ts", PANE).alias("pane")).agg(*own)
    return pane_windows(panes).groupBy("window_start", "window_end").agg(*merged_values(*names))


def approx_distinct_state(value: str = "value", lg_k: int = DEFAULT_HLL_LG_K) -> Column:
    """A mergeable HyperLogLog sketch of the window's values."""
    return F.hll_sketch_agg(F.col(value), lg_k).alias("hll")


def finish_value_stats(df: DataFrame) -> DataFrame:
    """Add ``mean_value`` and ``fm_estimate`` from the kept aggregates; drop empty windows."""
    return (
        df.where(F.col("n_values") > 0)
        .withColumn("mean_value", exact_mean(F.col("sum_value"), F.col("n_values")))
        .withColumn("fm_estimate", fm_estimate_from_bitmap(F.col("bitmap")))
    )


# Panes: one-slide tumbling windows. A stream that keeps pane state updates
# one state row per input row instead of size / slide rows; sliding windows
# are rolled up from the panes when the sink is read. Every aggregate used
# here merges exactly (sums, maxima, bitwise ORs, HLL unions, value sets).

PANE = "1 second"


def pane_windows(panes: DataFrame, size_seconds: int = 10, slide_seconds: int = 1) -> DataFrame:
    """Each pane row repeated once per sliding window that contains it.

    Adds ``window_start`` and ``window_end``; the ``pane`` column is dropped.
    A pane starting at ``p`` lies in the windows starting at
    ``p - k * slide`` for ``k = 0 .. size / slide - 1``.
    """
    n = size_seconds // slide_seconds
    start = F.unix_seconds(F.col("pane.start"))
    shifted = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    window_start = start - F.col("_k") * F.lit(slide_seconds)
    return shifted.select(
        F.timestamp_seconds(window_start).alias("window_start"),
        F.timestamp_seconds(window_start + F.lit(size_seconds)).alias("window_end"),
        *[c for c in panes.columns if c != "pane"],
    )


def distinct_by_window(panes: DataFrame) -> DataFrame:
    """Distinct values and their bitmap in each ten-second window: ``(window_start, window_end, n_distinct, bitmap)``.

    ``panes (pane, value)`` are one second long. The ten windows that start in one
    ten-second block share a span of two blocks. A value has one row per span, whose
    bits are the seconds that hold it, instead of a row for every window it is in.
    """
    second = F.unix_seconds("pane.start")
    block = F.struct(F.timestamp_seconds(second - F.pmod(second, F.lit(10))).alias("start"))
    spans = pane_windows(panes.select(block.alias("pane"), "value", second.alias("second")), 20, 10)
    start = F.unix_seconds("window_start")
    place = (F.col("second") - start).cast("int")
    held = spans.groupBy(start.alias("start"), "value").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place)).alias("seconds"))
    windows = []
    for k in range(10):
        inside = F.col("seconds").bitwiseAND(0b1111111111 << k) != 0
        bitmap = fm_bitmap(F.when(inside, F.col("value")))
        windows.append(F.struct(F.count_if(inside).alias("n_distinct"), bitmap.alias("bitmap")))
    found = held.groupBy("start").agg(F.array(*windows).alias("windows"))
    each = found.select("start", F.posexplode("windows").alias("k", "window")).where("window.n_distinct > 0")
    return each.select(
        F.timestamp_seconds(F.col("start") + F.col("k")).alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.col("k") + 10).alias("window_end"),
        "window.n_distinct",
        "window.bitmap",
    )
