"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, session_window, unix_micros, when

from eventweir.functions.numbers import floor_to_multiple
from eventweir.functions.times import format_interval, to_micros, shift_timestamp
from eventweir.operators.ordered import KeyedOrder, running_max

# Makes a streaming query merge each task's sessions before the shuffle, which reduces key skew.
MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def count_per_session(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    counted: Column | str = "*",
) -> DataFrame:
    """Count the non-null ``counted`` values per session of a batch or streaming DataFrame.

    A session ends ``gap`` after its last event. Events exactly ``gap`` apart share a session.
    """
    count = F.count(counted).alias("cnt")
    if df.isStreaming:
        sessions = df.groupBy(
            *keys, session_window(time_col, format_interval(gap))
        ).agg(count)
        return sessions.select(
            *keys,
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "cnt",
        )

    # Events in the same gap-wide time bucket always share a session. Pre-aggregating them before
    # the shuffle limits even the hottest key to one row per bucket.
    buckets = df.groupBy(
        *keys, floor_to_multiple(unix_micros(time_col), to_micros(gap)).alias("cell")
    ).agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"), count
    )
    key_window = Window.partitionBy(*keys).orderBy("cell")
    new_session_start = _new_session_start(
        lag("last_time").over(key_window), col("first_time"), gap
    )
    return (
        buckets.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(key_window))
        .groupBy(*keys, "session_start")
        .agg(
            shift_timestamp(F.max("last_time"), gap).alias("session_end"),
            F.sum("cnt").alias("cnt"),
        )
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to every row, for aggregations that need row-level data."""
    return (
        KeyedOrder.of(df, keys, [time_col, "seq"])
        .with_neighbours(
            lambda window: {"_previous": lag(time_col).over(window)}, before=1
        )
        .with_running(
            session_start=running_max(
                _new_session_start(col("_previous"), col(time_col), gap)
            )
        )
        .rows.drop("_previous")
    )


def _new_session_start(
    previous_time: Column, event_time: Column, gap: timedelta
) -> Column:
    return when(
        previous_time.isNull() | (event_time > shift_timestamp(previous_time, gap)),
        event_time,
    )
