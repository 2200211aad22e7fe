"""Compare candidate watermark delays by the number of late rows each would drop."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from eventweir.functions.times import shift_timestamp
from eventweir.jobs.clicks.counts import WINDOW_SIZE
from eventweir.jobs.clicks.feed import register_clicks_view, load_clicks
from eventweir.operators.lateness import is_late_for_all_windows, with_max_event_time
from eventweir.operators.sliding import SlidingWindows
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import USER_CLICKS

CANDIDATE_DELAYS_MS = (0, 500, 1000, 2000, 3000, 5000, 10000)


def count_late_rows_by_delay(
    df: DataFrame, time_col: str, window_size: timedelta, delays_ms: Sequence[int]
) -> DataFrame:
    """Count rows behind the watermark and rows whose window had closed, per candidate delay.

    All candidates are aggregated in a single pass, so rows are not duplicated per candidate.
    """
    if not delays_ms or min(delays_ms) < 0:
        raise ValueError(
            f"give at least one delay, and none that is negative: {delays_ms}"
        )

    def build_late_counts(delay_ms: int) -> Column:
        watermark = shift_timestamp("latest_time", -timedelta(milliseconds=delay_ms))
        is_dropped = is_late_for_all_windows(
            time_col, watermark, SlidingWindows(window_size, window_size)
        )
        return struct(
            lit(delay_ms).cast("bigint").alias("delay_ms"),
            count("*").alias("total_rows"),
            count_if(col(time_col) < watermark).alias("behind_rows"),
            count_if(is_dropped).alias("dropped_rows"),
        )

    candidates = array(*map(build_late_counts, delays_ms)).alias("candidates")
    return (
        with_max_event_time(df, time_col).agg(candidates).select(inline("candidates"))
    )


def compare_click_delays(
    spark: SparkSession,
    source: str,
    output: str,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> None:
    """Write how many clicks the per-minute aggregation would drop under each candidate delay."""
    clicks = register_clicks_view(USER_CLICKS.read(spark, source)).kept
    overwrite_outputs(
        output,
        losses=count_late_rows_by_delay(clicks, "event_time", WINDOW_SIZE, delays_ms),
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored clicks that per-minute windows would drop at each default candidate delay."""
    return count_late_rows_by_delay(
        load_clicks(spark, data_dir), "event_time", WINDOW_SIZE, CANDIDATE_DELAYS_MS
    )
