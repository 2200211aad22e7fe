"""Sensor monitoring based on processing time rather than event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventweir.jobs.sensors.alerts import RISE_INTERVAL, detect_batch_sustained_rises
from eventweir.jobs.sensors.readings import SENSOR_KEYS, validate_readings
from eventweir.jobs.sensors.windows import ARRIVAL_SLIDE, ARRIVAL_WINDOW
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import ProcessingTimeClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

_COLUMNS = ("sensor_id", "start_time", "end_time", "temperature")


def stream_arrival_monitor(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    interval: timedelta = RISE_INTERVAL,
    size: timedelta = ARRIVAL_WINDOW,
    slide: timedelta = ARRIVAL_SLIDE,
    delay: timedelta = timedelta(0),
) -> None:
    """Emit sustained-rise alerts and sliding-window minimums based on arrival time.

    Arrival time is arrived_at or, if missing, the time this job ingests the reading. The delay
    allows for clock skew between collectors; readings further behind go to the late output.
    """
    readings = validate_readings(run.read(spark, SENSOR_READINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        finalized_rows = batch.settle("arrived_at")
        rises = detect_batch_sustained_rises(
            batch, finalized_rows, "arrived_at", interval
        )
        alerts = rises.select("sensor_id", "first_time", "deadline", "temperature")
        minimums = _compute_closed_window_minimums(batch, finalized_rows, size, slide)
        batch.append(alerts=alerts.toDF(*_COLUMNS), minimums=minimums.toDF(*_COLUMNS))

    run_incrementally(
        run, readings, process_batch, output, ProcessingTimeClock("arrived_at", delay)
    )


def sensor_arrival_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``stream_arrival_monitor`` alerts and minimums for the stored feed, tagged by ``kind``."""
    order_cols = ["arrived_at", "seq"]
    output = replay(
        spark, stream_arrival_monitor, data_dir, [SENSOR_READINGS], order_cols
    )
    alerts, minimums = (
        read_output(spark, f"{output}/{name}").select(
            lit(kind).alias("kind"), *_COLUMNS
        )
        for kind, name in (("rise", "alerts"), ("minimum", "minimums"))
    )
    return alerts.union(minimums)


def _compute_closed_window_minimums(
    batch: MicroBatch, finalized_rows: DataFrame, size: timedelta, slide: timedelta
) -> DataFrame:
    """Return the minimums of windows closed by this batch, and keep open windows in state.

    Each open window is restored as a single reading with its minimum at the window start, so one
    aggregation covers both state and new rows. This is safe because every open window containing
    that start time also contains the readings that the minimum was computed from.
    """
    new_readings = finalized_rows.withColumnsRenamed(
        {"arrived_at": "window_start", "temperature": "lowest"}
    )
    readings = batch.with_carried(
        "open_windows", new_readings.select(*SENSOR_KEYS, "window_start", "lowest")
    )
    min_temperature = F.min("lowest")
    windows = aggregate_windows(
        readings, SENSOR_KEYS, "window_start", size, slide, lowest=min_temperature
    )
    pending_windows = windows.filter(col("window_end") > batch.previous_watermark)
    minimums = batch.reuse(
        pending_windows.select(*SENSOR_KEYS, "window_start", "window_end", "lowest")
    )
    batch.carry("open_windows", minimums.filter(col("window_end") > batch.watermark))
    return minimums.filter(col("window_end") <= batch.watermark)
