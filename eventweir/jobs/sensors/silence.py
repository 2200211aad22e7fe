"""Detect inactive sensors using keyed state and event-time timers."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventweir.jobs.sensors.readings import READING_WATERMARK_DELAY, SENSOR_KEYS
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.sinks.folders import append_stream, read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.keyed import (
    KeyContext,
    KeyedProcess,
    get_keyed_process_settings,
)
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

INACTIVITY_TIMEOUT = timedelta(minutes=1)
ALERT_SCHEMA = "sensor_id STRING, last_ts_s BIGINT, alert_ts_s BIGINT, cnt BIGINT"

_MILLISECOND = timedelta(milliseconds=1)


def postpone_alert(sensor: KeyContext, instant: Row, silence: timedelta) -> None:
    """Add one timestamp's row count to the state and reset the timer to ``silence`` after it."""
    *_, event_time_ms, row_count = instant
    _, previous_count = sensor.state or (None, 0)
    sensor.state = event_time_ms, previous_count + row_count
    sensor.timers = {event_time_ms + silence // _MILLISECOND}


def raise_alert(sensor: KeyContext, deadline: int) -> Iterator[tuple]:
    """Emit an inactivity alert for the sensor and clear its state."""
    (last_seen_ms, count), sensor.state = sensor.state, None
    yield *sensor.key, last_seen_ms // 1000, deadline // 1000, count


def stream_silence_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    silence: timedelta = INACTIVITY_TIMEOUT,
    delay: timedelta = READING_WATERMARK_DELAY,
) -> None:
    """Alert when a sensor is inactive for ``silence``. Invalid temperatures count as activity."""
    events = validate_events(
        run.read(spark, SENSOR_READINGS, source), require_non_null("sensor_id")
    )
    inactivity_detector = KeyedProcess(
        SENSOR_KEYS,
        "event_time",
        summary={"cnt": F.count("*")},
        on_row=partial(postpone_alert, silence=silence),
        on_timer=raise_alert,
        state_schema="last BIGINT, cnt BIGINT",
        schema=ALERT_SCHEMA,
    )
    alerts_df = inactivity_detector.on_stream(
        run, events.kept.select(*SENSOR_KEYS, "event_time"), delay
    )
    run.execute(
        spark,
        get_keyed_process_settings(spark),
        alerts=append_stream(alerts_df, f"{output}/alerts"),
        rejected=append_stream(events.rejected, f"{output}/rejected"),
    )


def keyed_timer_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through ``stream_silence_alerts`` and return the alerts."""
    output = replay(
        spark, stream_silence_alerts, data_dir, [SENSOR_READINGS], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/alerts")
