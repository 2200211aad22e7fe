"""Tumbling, hopping, count and trailing-range windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    posexplode,
    unix_micros,
    when,
)

from eventweir.functions.numbers import floor_div, floor_to_multiple
from eventweir.functions.times import format_interval, to_micros, shift_timestamp
from eventweir.operators.ordered import KeyedOrder, running_max, running_count, running
from eventweir.plans.lookups import attach


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: timedelta,
    slide: timedelta | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a table or stream per key and time window; tumbling unless ``slide`` is given.

    Each row is replicated ``size / slide`` times. For counts over heavily overlapping windows, see
    ``eventweir.operators.sliding``.
    """
    window = F.window(time_col, format_interval(size), format_interval(slide or size))
    return (
        rows.groupBy(window, *keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(*window_bounds(), *keys, *aggregates)
    )


def window_bounds() -> list[Column]:
    """Flatten Spark's ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def count_distinct_per_window(
    rows: DataFrame, value_col: str, time_col: str, size: timedelta
) -> DataFrame:
    """Compute the exact distinct count per tumbling window, for a table or a stream.

    Rows are deduplicated by (window, value) first, so no task or state entry holds all of a
    window's distinct values.
    """
    distinct_df = rows.groupBy(
        F.window(time_col, format_interval(size)), value_col
    ).count()
    return (
        distinct_df.groupBy("window")
        .agg(count(value_col).alias("cnt"))
        .select(*window_bounds(), "cnt")
    )


def count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate every ``size`` consecutive rows per key, dropping an incomplete final window."""
    return aggregate_full_count_windows(
        running(rows, keys, order, row_no=running_count()), keys, size, **aggregates
    )


def aggregate_full_count_windows(
    numbered_df: DataFrame, keys: Sequence[str], size: int, **aggregates: Column
) -> DataFrame:
    """Aggregate like ``count_windows``, for input that already has a per-key ``row_no``."""
    window_no = (floor_div(col("row_no") - 1, size) + 1).alias("window_no")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = numbered_df.groupBy(*keys, window_no).agg(
        count("*").alias("_size"), *agg_exprs
    )
    return aggregated_df.filter(col("_size") == size).drop("_size")


def with_trailing_max(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    period: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the per-key maximum of ``value`` over the ``period`` ending at each row's timestamp.

    A RANGE frame would rescan the period for every row, in one task per key. Instead, time is
    bucketed into blocks of one period, so a frame is a prefix of its own block plus a suffix of
    the previous one. Both are running maxima over one row per distinct timestamp.
    """
    max_by_time_df = rows.groupBy(*keys, time_col).agg(F.max(value).alias("peak"))

    # Each value enters the frame at its own timestamp and expires one period later (inclusive).
    entry_exit_times = array(time_col, shift_timestamp(time_col, period))
    events_df = max_by_time_df.select(
        *keys, "peak", posexplode(entry_exit_times).alias("leaves", time_col)
    )
    block_window = Window.partitionBy(*keys, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = block_window.orderBy(time_col, "leaves")
    desc_window = block_window.orderBy(desc(time_col), desc("leaves"))
    prefix_max = F.max(when(col("leaves") == 0, col("peak"))).over(asc_window)
    suffix_max = F.max(when(col("leaves") == 1, col("peak"))).over(desc_window)
    trailing_max_df = (
        events_df.withColumn(
            "block", floor_to_multiple(unix_micros(time_col), to_micros(period))
        )
        .withColumn(output_col, greatest(prefix_max, suffix_max))
        .filter(col("leaves") == 0)
        .select(*keys, time_col, output_col)
    )
    return attach(rows, trailing_max_df, [*keys, time_col])


def with_cumulative_max(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    rows_max_col: str,
    range_max_col: str,
) -> DataFrame:
    """Add the per-key cumulative maximum of ``value`` over both a ROWS and a RANGE frame.

    ``rows_max_col`` ends at the current row; ``range_max_col`` also includes later rows with the
    same timestamp. Those peer rows may be in other slices, so their maximum is inserted as a
    synthetic row that sorts before them.
    """
    max_by_time_df = rows.groupBy(*keys, time_col).agg(F.max(value).alias("_peak"))
    combined_df = rows.withColumn("_value", value).unionByName(
        max_by_time_df, allowMissingColumns=True
    )
    ordered = KeyedOrder.of(rows, keys, [time_col, "seq"]).over(combined_df)
    max_exprs = {
        rows_max_col: running_max(col("_value")),
        range_max_col: running_max(col("_peak")),
    }
    return (
        ordered.with_running(**max_exprs)
        .rows.filter(isnotnull("seq"))
        .drop("_value", "_peak")
    )
