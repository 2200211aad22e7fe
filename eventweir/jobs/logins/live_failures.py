"""Streaming login failure detectors that tolerate slightly out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from eventweir.jobs.logins.failures import (
    BURST_WINDOW,
    MIN_FAILURES,
    build_episode_warnings,
    is_failure,
    find_failure_pairs,
    find_failure_windows,
    validate_logins,
    is_success,
)
from eventweir.sinks.folders import append_stream, read_output
from eventweir.sources.feeds import LOGIN_LOG
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import get_expired_timers, with_lookback_rows
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

LOGIN_WATERMARK_DELAY = timedelta(seconds=3)


def stream_failure_pairs(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    within: timedelta = BURST_WINDOW,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Emit warnings for consecutive failures once the watermark rules out an attempt in between."""
    logins = validate_logins(run.read(spark, LOGIN_LOG, source))

    def process_batch(batch: MicroBatch) -> None:
        finalized = batch.settle("event_time")
        pairs = find_failure_pairs(
            with_lookback_rows(batch, finalized, "event_time", within), within
        )
        is_new = timestamp_seconds("last_ts_s") >= batch.previous_watermark
        batch.append(warnings=pairs.filter(is_new))

    run_incrementally(
        run, logins, process_batch, output, EventClock("event_time", delay)
    )


def stream_failure_windows(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    threshold: int = MIN_FAILURES,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Emit a warning for each closed two-second window with repeated failures and no success."""
    logins = validate_logins(run.read(spark, LOGIN_LOG, source))
    warnings = find_failure_windows(
        run.watermarked(logins.kept, "event_time", delay), threshold
    )
    run.execute(
        spark,
        warnings=append_stream(warnings, f"{output}/warnings"),
        rejected=append_stream(logins.rejected, f"{output}/rejected"),
    )


def stream_failure_episodes(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    threshold: int = MIN_FAILURES,
    horizon: timedelta = BURST_WINDOW,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Emit a warning when a failure's timer expires with repeated failures and no success."""
    logins = validate_logins(run.read(spark, LOGIN_LOG, source))

    def process_batch(batch: MicroBatch) -> None:
        finalized = batch.settle("event_time")
        episodes = get_expired_timers(
            batch,
            finalized,
            ["user_id"],
            "event_time",
            is_failure(),
            is_success(),
            horizon,
        )
        batch.append(warnings=build_episode_warnings(episodes, threshold))

    run_incrementally(
        run, logins, process_batch, output, EventClock("event_time", delay)
    )


def login_consecutive_failures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log through ``stream_failure_pairs`` and return the warnings."""
    output = replay(spark, stream_failure_pairs, data_dir, [LOGIN_LOG], ["ts_s", "seq"])
    return read_output(spark, f"{output}/warnings")


def login_failure_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log through ``stream_failure_windows`` and return the warnings."""
    output = replay(
        spark, stream_failure_windows, data_dir, [LOGIN_LOG], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/warnings")


def login_failure_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log through ``stream_failure_episodes`` and return the warnings."""
    output = replay(
        spark, stream_failure_episodes, data_dir, [LOGIN_LOG], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/warnings")
