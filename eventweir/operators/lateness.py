"""Per-row watermarks, which make lateness independent of batch boundaries."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from eventweir.functions.times import shift_timestamp
from eventweir.operators.ordered import running_max, running
from eventweir.operators.sliding import SlidingWindows


class LatenessPolicy(NamedTuple):
    """The watermark delay and the allowed lateness (how long an ended window accepts updates)."""

    delay: timedelta
    lateness: timedelta


def with_max_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``latest_time``: the running maximum event time in arrival order, including this row."""
    return running(df, [], ["seq"], latest_time=running_max(col(time_col)))


def with_row_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Add ``latest_time`` and ``watermark``, which is ``latest_time`` minus ``delay``.

    A row that advances the maximum event time is ahead of its own watermark, so including its
    time never makes it late.
    """
    return with_max_event_time(df, time_col).withColumn(
        "watermark", shift_timestamp("latest_time", -delay)
    )


def is_late_for_all_windows(
    time_col: str,
    watermark: Column | str,
    windows: SlidingWindows,
    allowed_lateness: timedelta = timedelta(0),
) -> Column:
    """Return whether ``watermark`` is at least ``allowed_lateness`` past the row's last window."""
    return unix_micros(
        shift_timestamp(watermark, -allowed_lateness)
    ) >= windows.last_end_holding(time_col)
