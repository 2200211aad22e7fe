"""Counts over heavily overlapping sliding windows, at a cost independent of the overlap.

Spark's ``window`` copies each row into every window that contains it: 720 copies for a one-hour
window sliding every five seconds. Here rows are first counted per *span*, the range of windows
they belong to. A span increments a key's count at its first window and decrements it after its
last, so a running sum over these deltas gives *intervals* of windows with a constant count. Only
the final counts are exploded.

Window ends are epoch microseconds until ``explode_spans`` converts them to timestamps.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from eventweir.functions.numbers import floor_to_multiple
from eventweir.functions.times import to_micros
from eventweir.operators.ranking import top_n
from eventweir.session import get_shuffle_partitions

# The running sum restarts after this many window lengths, which bounds the work per group.
WINDOW_LENGTHS_PER_BLOCK = 4


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of length ``size`` that start every ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(f"slide must be positive and at most the size: {self}")

    def first_end_after(self, timestamp: Column | str) -> Column:
        """Return the earliest window end strictly after ``timestamp``."""
        size = to_micros(self.size)
        slide = to_micros(self.slide)
        return floor_to_multiple(unix_micros(timestamp) - size, slide) + slide + size

    def last_end_holding(self, timestamp: Column | str) -> Column:
        """Return the end of the latest window that contains ``timestamp``."""
        return floor_to_multiple(
            unix_micros(timestamp), to_micros(self.slide)
        ) + to_micros(self.size)


def with_window_span(
    df: DataFrame, time_col: str, windows: SlidingWindows
) -> DataFrame:
    """Add ``first_end`` and ``last_end``, the ends of each row's first and last window."""
    return df.withColumns(
        {
            "first_end": windows.first_end_after(time_col),
            "last_end": windows.last_end_holding(time_col),
        }
    )


def clip_spans_after(
    spans: DataFrame, cutoff: Column | str, windows: SlidingWindows
) -> DataFrame:
    """Clip spans to the windows that end after ``cutoff``, dropping empty spans."""
    first_end = greatest("first_end", windows.first_end_after(cutoff))
    return spans.withColumn("first_end", first_end).filter("first_end <= last_end")


def clip_spans_until(
    spans: DataFrame, cutoff: Column | str, windows: SlidingWindows
) -> DataFrame:
    """Clip spans to the windows that end at or before ``cutoff``, dropping empty spans."""
    last_end = least(
        "last_end", windows.first_end_after(cutoff) - to_micros(windows.slide)
    )
    return spans.withColumn("last_end", last_end).filter("first_end <= last_end")


def count_spans(
    spans: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the rows per key and span, or sum their ``weight`` column if given."""
    count = F.sum(weight) if weight else F.count("*")
    return spans.groupBy(*keys, "first_end", "last_end").agg(count.alias("cnt"))


def explode_spans(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each span into one row per window, with ``window_start`` and ``window_end``."""
    window_ends = sequence(
        "first_end", "last_end", lit(to_micros(windows.slide)).cast("bigint")
    )
    bounds = {
        "window_start": timestamp_micros(col("_end") - to_micros(windows.size)),
        "window_end": timestamp_micros("_end"),
    }
    exploded = spans.withColumn("_end", explode(window_ends))
    return exploded.withColumns(bounds).drop("_end", "first_end", "last_end")


def count_per_window(
    span_counts: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Convert ``count_spans`` output to one count per key and non-empty window."""
    # Use an explicit partition count, because this small input is about to explode into many rows.
    num_partitions = get_shuffle_partitions(span_counts.sparkSession)
    deltas = _compute_count_deltas(span_counts, keys, windows).repartition(
        num_partitions, *keys, "block"
    )
    window_counts = explode_spans(
        _build_count_intervals(deltas, keys, windows), windows
    )
    return window_counts.select(*keys, "window_start", "window_end", "cnt")


def window_top_n(
    span_counts: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the ``n`` most frequent keys per window from ``count_spans`` output.

    Ties go to the smaller key. An interval outranked by ``n`` others over exactly the same windows
    can never be in the top ``n``, so it is pruned before the explode. The remaining row count
    depends on the number of windows, not the number of keys.
    """
    order_by = [desc("cnt"), key]
    intervals = _build_count_intervals(
        _compute_count_deltas(span_counts, [key], windows), [key], windows
    )
    candidates = top_n(intervals, ["first_end", "last_end"], order_by, n).drop("rn")
    pruned_candidates = _prune_top_n_candidates(candidates, order_by, windows, n)
    ranked = top_n(
        explode_spans(pruned_candidates, windows), ["window_end", "cell"], order_by, n
    )
    return ranked.select("window_start", "window_end", "rn", key, "cnt")


def count_in_selected_windows(
    span_counts: DataFrame,
    selected_windows: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
) -> DataFrame:
    """Compute counts from ``count_spans`` output for only the selected keys and ``window_end``s."""
    end_micros = unix_micros("window_end")
    probes = selected_windows.select(
        *keys,
        end_micros.alias("at"),
        _align_to_block(end_micros, windows).alias("block"),
    ).distinct()
    deltas = _compute_count_deltas(span_counts, keys, windows).unionByName(
        probes, allowMissingColumns=True
    )
    running_frame = Window.partitionBy(*keys, "block").orderBy("at")
    return (
        deltas.withColumn("cnt", coalesce(F.sum("by").over(running_frame), lit(0)))
        .filter(isnull("by"))
        .select(*keys, timestamp_micros("at").alias("window_end"), "cnt")
    )


def _build_count_intervals(
    deltas: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return the disjoint intervals between a key's deltas, each with its constant count."""
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    exclusive_end = coalesce(
        lead("at").over(block_window), col("block") + _block_length_micros(windows)
    )
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.select(
        *keys,
        col("at").alias("first_end"),
        (exclusive_end - to_micros(windows.slide)).alias("last_end"),
        F.sum("by").over(running_frame).alias("cnt"),
    ).filter("cnt > 0 AND first_end <= last_end")


def _prune_top_n_candidates(
    intervals: DataFrame,
    order_by: Sequence[Column | str],
    windows: SlidingWindows,
    n: int,
) -> DataFrame:
    """Split intervals into cells of a few windows; drop those outranked by ``n`` covering the cell."""
    slide = to_micros(windows.slide)
    cell_width = math.isqrt(windows.size // windows.slide) * slide
    first_cell = _align_window_end(col("first_end"), cell_width, windows)
    cells = sequence(first_cell, "last_end", lit(cell_width).cast("bigint"))
    cell_first_end = col("cell")
    cell_last_end = col("cell") + (cell_width - slide)
    covers_cell = (col("first_end") <= cell_first_end) & (
        col("last_end") >= cell_last_end
    )
    higher_ranked_frame = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped_bounds = {
        "first_end": greatest("first_end", cell_first_end),
        "last_end": least("last_end", cell_last_end),
    }
    return (
        intervals.withColumn("cell", explode(cells))
        .withColumn("beaten_by", count_if(covers_cell).over(higher_ranked_frame))
        .filter(col("beaten_by") < n)
        .withColumns(clipped_bounds)
    )


def _compute_count_deltas(
    span_counts: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return each key's count deltas, with the window end in ``at`` and the amount in ``by``."""
    first_end = col("first_end")
    count = col("cnt")
    exclusive_end = col("last_end") + to_micros(windows.slide)
    block_start = _align_to_block(exclusive_end, windows)

    def make_delta(window_end: Column, amount: Column) -> Column:
        return struct(window_end.alias("at"), amount.alias("by"))

    # A span that crosses a block boundary is added again at the start of the next block.
    span_deltas = array(
        make_delta(first_end, count),
        make_delta(when(block_start > first_end, block_start), count),
        make_delta(exclusive_end, -count),
    )
    deltas = span_counts.select(*keys, inline(span_deltas)).filter(isnotnull("at"))
    return deltas.withColumn("block", _align_to_block(col("at"), windows))


def _block_length_micros(windows: SlidingWindows) -> int:
    return (
        WINDOW_LENGTHS_PER_BLOCK
        * (windows.size // windows.slide)
        * to_micros(windows.slide)
    )


def _align_to_block(window_end: Column, windows: SlidingWindows) -> Column:
    return _align_window_end(window_end, _block_length_micros(windows), windows)


def _align_window_end(window_end: Column, step: int, windows: SlidingWindows) -> Column:
    """Round ``window_end`` down to the end of a window that starts at a multiple of ``step``."""
    size = to_micros(windows.size)
    return floor_to_multiple(window_end - size, step) + size
