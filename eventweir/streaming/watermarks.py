"""Watermark helpers that retain rows whose event time equals the watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, timestamp_micros

from eventweir.functions.times import format_interval

# Spark treats a row exactly at the watermark as late. An extra millisecond of delay retains it.
WATERMARK_TICK = timedelta(milliseconds=1)


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Add a watermark that accepts rows up to ``delay`` late, inclusive. Use zero for ordered input."""
    return df.withWatermark(time_col, format_interval(delay + WATERMARK_TICK))


def clamp_after_epoch(time_col: Column | str) -> Column:
    """Clamp ``time_col`` to at least one microsecond after the epoch, Spark's initial watermark.

    Deduplication, joins and custom stateful operators would otherwise drop rows at or before the
    epoch in the first batch.
    """
    return greatest(time_col, timestamp_micros(lit(1)))
