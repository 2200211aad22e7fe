"""Sliding-window counts of user actions per app promotion channel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from eventweir.functions.times import from_epoch_millis
from eventweir.operators.lateness import is_late_for_all_windows
from eventweir.operators.screening import Screened
from eventweir.operators.sliding import SlidingWindows
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import MARKET_ACTIONS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun
from eventweir.streaming.sliding import count_closed_windows

CHANNEL_WINDOWS = SlidingWindows(size=timedelta(hours=1), slide=timedelta(seconds=5))
GROUP_KEYS = ["channel", "behavior"]


def validate_actions(actions: DataFrame) -> Screened:
    """Filter out uninstalls and reject actions with an invalid timestamp."""
    non_uninstalls = actions.filter(~col("behavior").eqNullSafe("uninstall"))
    with_event_time = non_uninstalls.withColumn(
        "event_time", from_epoch_millis(col("ts_ms"))
    )
    return Screened(with_event_time, {"unusable ts_ms": isnotnull("event_time")})


def stream_channel_counts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    delay: timedelta = timedelta(0),
) -> None:
    """Append action counts per channel and behaviour (one-hour window, five-second slide)."""
    actions = validate_actions(run.read(spark, MARKET_ACTIONS, source))

    def process_batch(batch: MicroBatch) -> None:
        is_late = is_late_for_all_windows(
            "event_time", batch.previous_watermark, CHANNEL_WINDOWS
        )
        on_time_actions = batch.divert(is_late)
        counts = count_closed_windows(
            batch, on_time_actions, GROUP_KEYS, "event_time", CHANNEL_WINDOWS
        )
        batch.append(counts=counts)

    run_incrementally(
        run, actions, process_batch, output, EventClock("event_time", delay)
    )


def channel_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marketing actions through ``stream_channel_counts`` and return the counts."""
    output = replay(
        spark, stream_channel_counts, data_dir, [MARKET_ACTIONS], ["ts_ms", "seq"]
    )
    return read_output(spark, f"{output}/counts")
