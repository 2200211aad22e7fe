"""Sensor windows with allowed lateness: emitted on close and updated for each late row."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.jobs.sensors.disorder import SENSOR_WATERMARK_DELAY, SPAN_WINDOW
from eventweir.jobs.sensors.readings import SENSOR_KEYS
from eventweir.operators.lateness import LatenessPolicy
from eventweir.operators.ordered import running_max, lowest, running_count
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.revising import update_windows_with_lateness
from eventweir.streaming.run import StreamRun


def stream_window_revisions(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    size: timedelta = SPAN_WINDOW,
    delay: timedelta = SENSOR_WATERMARK_DELAY,
    lateness: timedelta = timedelta(seconds=2),
) -> None:
    """Append each sensor's window on close, and again for each late row within ``lateness``."""
    events = validate_events(
        run.read(spark, SENSOR_READINGS, source), require_non_null("sensor_id")
    )
    event_time = col("event_time")
    policy = LatenessPolicy(delay, lateness)
    aggregates = {
        "cnt": running_count(),
        "first_time": lowest(event_time),
        "last_time": running_max(event_time),
    }

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            windows=update_windows_with_lateness(
                batch, SENSOR_KEYS, "event_time", size, policy, aggregates
            )
        )

    run_incrementally(
        run, events, process_batch, output, EventClock("event_time", delay)
    )


def sensor_window_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through ``stream_window_revisions`` and return every emitted result."""
    output = replay(
        spark, stream_window_revisions, data_dir, [SENSOR_READINGS], ["seq"]
    )
    return read_output(spark, f"{output}/windows")
