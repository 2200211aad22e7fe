"""Sensor temperature alerts for sudden jumps and sustained rises."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_seconds

from eventweir.jobs.sensors.readings import (
    EVENT_ORDER,
    READING_WATERMARK_DELAY,
    SENSOR_KEYS,
    load_readings,
    load_timed_readings,
    validate_readings,
    validate_timed_readings,
)
from eventweir.operators.ordered import KeyedOrder
from eventweir.operators.patterns import find_expired_timers
from eventweir.plans.staging import materialize
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import (
    get_expired_timers,
    filter_in_order_rows,
    with_previous_n_rows,
)
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

JUMP_THRESHOLD = 10.0
RISE_INTERVAL = timedelta(seconds=10)


def with_previous_temperature(
    readings: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add each sensor's ``previous_temperature``, with readings ordered by ``order_cols``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_temperature": lag("temperature").over(window)}

    return (
        KeyedOrder.of(readings, SENSOR_KEYS, order_cols)
        .with_neighbours(build_lag_columns, before=1)
        .rows
    )


def detect_jumps(readings: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Return readings that differ from the sensor's previous arrival by more than ``threshold``."""
    lagged_readings = with_previous_temperature(readings, ["seq"])
    return lagged_readings.filter(F.abs(_temperature_delta()) > threshold).select(
        "seq", "sensor_id", "previous_temperature", "temperature"
    )


def detect_sustained_rises(
    readings: DataFrame, interval: timedelta = RISE_INTERVAL
) -> DataFrame:
    """Return temperature rises that are not followed by a drop within ``interval``."""
    lagged_readings = with_previous_temperature(readings, EVENT_ORDER)
    changes = materialize(
        _filter_temperature_changes(lagged_readings, "event_time"), "moves"
    )
    is_rise = col("rises")
    return _build_rise_alerts(
        find_expired_timers(
            changes, SENSOR_KEYS, "event_time", is_rise, ~is_rise, interval
        )
    )


def detect_batch_sustained_rises(
    batch: MicroBatch, finalized_rows: DataFrame, time_col: str, interval: timedelta
) -> DataFrame:
    """Return rises whose ``time_col`` timer expired in this batch, with the ``temperature`` reached."""
    order_cols = [time_col, "seq"]
    is_rise = col("rises")
    with_history = with_previous_n_rows(
        batch,
        finalized_rows.select(*SENSOR_KEYS, *order_cols, "temperature"),
        SENSOR_KEYS,
        order_cols,
    )
    changes = _filter_temperature_changes(
        with_previous_temperature(with_history, order_cols), time_col, "temperature"
    )
    return get_expired_timers(
        batch,
        changes,
        SENSOR_KEYS,
        time_col,
        is_rise,
        ~is_rise,
        interval,
        ["temperature"],
    )


def stream_jump_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    threshold: float = JUMP_THRESHOLD,
) -> None:
    """Alert when a reading differs from its sensor's previous arrival by more than the threshold.

    A reading that arrives after one with a higher seq from the same sensor goes to the late output.
    """
    readings = validate_readings(run.read(spark, SENSOR_READINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        in_order_rows = filter_in_order_rows(batch, batch.rows, SENSOR_KEYS).drop(
            "ts_s", "arrived_at"
        )
        batch.append(
            alerts=detect_jumps(
                with_previous_n_rows(batch, in_order_rows, SENSOR_KEYS, ["seq"]),
                threshold,
            )
        )

    run_incrementally(run, readings, process_batch, output)


def stream_rise_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    interval: timedelta = RISE_INTERVAL,
    delay: timedelta = READING_WATERMARK_DELAY,
) -> None:
    """Alert when no drop follows a rise within the interval, even if the sensor stops reporting."""
    readings = validate_timed_readings(run.read(spark, SENSOR_READINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        expired_timers = detect_batch_sustained_rises(
            batch, batch.settle("event_time"), "event_time", interval
        )
        batch.append(alerts=_build_rise_alerts(expired_timers))

    run_incrementally(
        run, readings, process_batch, output, EventClock("event_time", delay)
    )


def sensor_value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings that differ from their sensor's previous one by over ten degrees."""
    return detect_jumps(load_readings(spark, data_dir))


def sensor_sustained_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature rises in the stored feed with no drop in the next ten seconds."""
    return detect_sustained_rises(load_timed_readings(spark, data_dir))


def sensor_value_jumps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_jump_alerts`` and return its alerts."""
    output = replay(spark, stream_jump_alerts, data_dir, [SENSOR_READINGS], ["seq"])
    return read_output(spark, f"{output}/alerts")


def sensor_sustained_rise_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_rise_alerts`` and return its alerts."""
    output = replay(
        spark, stream_rise_alerts, data_dir, [SENSOR_READINGS], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/alerts")


def _temperature_delta() -> Column:
    return col("temperature") - col("previous_temperature")


def _filter_temperature_changes(lagged_readings: DataFrame, *columns: str) -> DataFrame:
    """Keep strict rises and drops. An unchanged temperature neither starts nor cancels a timer."""
    changes = lagged_readings.filter(_temperature_delta() != 0)
    return changes.select(
        *SENSOR_KEYS, "seq", *columns, (_temperature_delta() > 0).alias("rises")
    )


def _build_rise_alerts(expired_timers: DataFrame) -> DataFrame:
    return expired_timers.select(
        "sensor_id",
        col("first_seq").alias("rise_seq"),
        unix_seconds("first_time").alias("rise_ts_s"),
        unix_seconds("deadline").alias("alert_ts_s"),
    )
