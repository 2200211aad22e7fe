"""Streaming tumbling windows with allowed lateness."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, timestamp_micros, when

from eventweir.functions.times import shift_timestamp
from eventweir.operators.lateness import LatenessPolicy
from eventweir.operators.ordered import (
    RunningAggregate,
    merge_totals,
    resume_running_aggregates,
)
from eventweir.operators.sliding import SlidingWindows
from eventweir.streaming.incremental import MicroBatch
from eventweir.streaming.ordered import with_running_watermark


def update_windows_with_lateness(
    batch: MicroBatch,
    keys: Sequence[str],
    time_col: str,
    size: timedelta,
    policy: LatenessPolicy,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return this batch's window results: keys, window bounds, ``late_seq`` and ``aggregates``.

    Each row is checked against the watermark in effect when it arrived. A window first emits the
    aggregate of its on-time rows when the watermark reaches its end. Each row within the allowed
    lateness then emits an updated result, identified by its ``late_seq``. Rows beyond the allowed
    lateness go to ``late``. A window is kept as a single state row until its lateness expires.
    """
    window_end = timestamp_micros(SlidingWindows(size, size).last_end_holding(time_col))
    window_keys = [*keys, "window_end"]
    expires_at = shift_timestamp("window_end", policy.lateness)
    windowed_df = with_running_watermark(batch, time_col, policy.delay).withColumn(
        "window_end", window_end
    )
    cached_df = batch.reuse(windowed_df)
    batch.append(late=cached_df.filter(col("watermark") >= expires_at))

    accepted_df = cached_df.filter(col("watermark") < expires_at).select(
        *window_keys,
        when(col("watermark") >= col("window_end"), col("seq")).alias("late_seq"),
        *(spec.value.alias(name) for name, spec in aggregates.items()),
    )
    late_df = accepted_df.filter(isnotnull("late_seq"))
    on_time_df = batch.with_carried(
        "windows", accepted_df.filter(isnull("late_seq")).drop("late_seq")
    )
    # The watermark is monotonic, so all on-time rows of a window precede its late rows.
    totals_df = batch.reuse(merge_totals(on_time_df, window_keys, aggregates))
    unexpired_df = totals_df.unionByName(late_df.drop("late_seq")).filter(
        expires_at > batch.watermark
    )
    batch.carry("windows", merge_totals(unexpired_df, window_keys, aggregates))

    has_ended = col("window_end") <= batch.watermark
    newly_ended_df = totals_df.filter(
        has_ended & (col("window_end") > batch.previous_watermark)
    )
    base_totals_df = totals_df.join(late_df, window_keys, "left_semi")
    updates_df = resume_running_aggregates(
        late_df, base_totals_df, window_keys, ["late_seq"], aggregates
    )
    window_start = shift_timestamp("window_end", -size).alias("window_start")
    output_df = updates_df.unionByName(newly_ended_df, allowMissingColumns=True)
    return output_df.select(*keys, window_start, "window_end", "late_seq", *aggregates)
