"""Helpers that maintain state across micro-batches for order-dependent operators.

Each helper expects rows that sort after those of earlier batches: the output of
``MicroBatch.settle`` for event-time order, or of ``filter_in_order_rows`` for ``seq`` order.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, struct

from eventweir.functions.times import shift_timestamp
from eventweir.operators.lateness import with_row_watermark
from eventweir.operators.ordered import (
    RunningAggregate,
    merge_totals,
    resume_running_aggregates,
)
from eventweir.operators.patterns import find_expired_timers
from eventweir.operators.ranking import top_n
from eventweir.plans.lookups import attach
from eventweir.streaming.incremental import MicroBatch

LAST_SEQ_COLUMN = "_last"

# Splits rows joined with their key's ``LAST_SEQ_COLUMN`` into (in-order, out-of-order) DataFrames.
SplitFunction = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def with_lookback_rows(
    batch: MicroBatch, finalized_df: DataFrame, time_col: str, lookback: timedelta
) -> DataFrame:
    """Union newly finalized rows with earlier rows from up to ``lookback`` before them."""
    rows = batch.with_carried("recent", finalized_df)
    batch.carry(
        "recent", rows.filter(shift_timestamp(time_col, lookback) >= batch.watermark)
    )
    return rows


def filter_in_order_rows(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    seq_col: str = "seq",
    needed: Column | None = None,
    split: SplitFunction | None = None,
) -> DataFrame:
    """Return the rows whose ``seq_col`` exceeds their key's maximum from earlier batches.

    Out-of-order rows go to ``late``, because results for later rows have already been emitted.
    Keys that fail the ``needed`` condition may be evicted from state. Pre-aggregated rows can be
    partially out of order and require a custom ``split``.
    """

    def default_split(joined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_out_of_order = (col(seq_col) <= col(LAST_SEQ_COLUMN)).eqNullSafe(True)
        return joined_df.filter(~is_out_of_order), joined_df.filter(is_out_of_order)

    if batch.number:
        seq_df = rows.select(*keys, col(seq_col).alias(LAST_SEQ_COLUMN))
        last_seq_df = batch.recall("arrivals", keys, like=seq_df)
        in_order_df, late_df = (split or default_split)(
            batch.reuse(attach(rows, last_seq_df, keys, "left"))
        )
        batch.append(late=late_df.drop(LAST_SEQ_COLUMN))
        rows = in_order_df.drop(LAST_SEQ_COLUMN)
    max_seq_df = rows.groupBy(*keys).agg(F.max(seq_col).alias(LAST_SEQ_COLUMN))
    batch.remember("arrivals", keys, max_seq_df, needed)
    return rows


def with_previous_n_rows(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int = 1,
) -> DataFrame:
    """Union new rows with the previous ``n`` rows for each of their keys, regardless of age."""
    previous_df = batch.recall("last_rows", keys, like=rows)
    # Cache so that each pass over the result does not repeat the key scan and state lookup.
    combined_df = rows.unionByName(
        batch.reuse(previous_df) if batch.number else previous_df
    )
    last_n_df = top_n(combined_df, keys, [desc(name) for name in order], n, rank="_age")
    batch.remember("last_rows", keys, last_n_df.drop("_age"))
    return combined_df


def continue_running(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split: SplitFunction | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates across batches, like ``operators.ordered.running``.

    The first column in ``order`` must be the arrival sequence number.
    """
    values_df = filter_in_order_rows(
        batch, rows, keys, order[0], split=split
    ).withColumns({name: spec.value for name, spec in aggregates.items()})
    new_df = values_df.select(*keys, *aggregates)
    totals_df = batch.recall("totals", keys, like=new_df)
    batch.remember(
        "totals", keys, merge_totals(new_df.union(totals_df), keys, aggregates)
    )
    return resume_running_aggregates(values_df, totals_df, keys, order, aggregates)


def with_running_watermark(
    batch: MicroBatch, time_col: str, delay: timedelta, rows: DataFrame | None = None
) -> DataFrame:
    """Add the ``watermark`` in effect when each row arrived, accounting for earlier batches.

    ``rows`` defaults to all rows of the batch.
    """
    watermarked_df = with_row_watermark(
        batch.rows if rows is None else rows, time_col, delay
    )
    watermark = greatest("watermark", batch.previous_watermark)
    return watermarked_df.withColumn("watermark", watermark).drop("latest_time")


def get_expired_timers(
    batch: MicroBatch,
    finalized_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    starts_timer: Column,
    cancels_timer: Column,
    timeout: timedelta,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the timers whose deadline the watermark reached in this batch.

    This is the incremental version of ``find_expired_timers``. Only events that belong to active
    timers are kept in state.
    """
    events_df = finalized_df.filter(starts_timer | cancels_timer).select(
        *keys, time_col, "seq", *fields, starts_timer.eqNullSafe(True).alias("arms")
    )
    events_df = batch.reuse(batch.with_carried("armed", events_df))
    is_start = col("arms")
    timers_df = find_expired_timers(
        events_df, keys, time_col, is_start, ~is_start, timeout, fields, batch.reuse
    )
    timers_df = batch.reuse(timers_df)
    active_df = timers_df.filter(col("deadline") > batch.watermark).select(
        struct(*keys).alias("_key"), struct("first_time", "first_seq").alias("_since")
    )
    join_condition = (struct(*keys) == col("_key")) & (
        struct(time_col, "seq") >= col("_since")
    )
    # An active timer must have started less than ``timeout`` before the watermark.
    recent_df = events_df.filter(shift_timestamp(time_col, timeout) > batch.watermark)
    batch.carry("armed", recent_df.join(active_df, join_condition, "left_semi"))
    return timers_df.filter(col("deadline") <= batch.watermark)
