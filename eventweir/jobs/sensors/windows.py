"""Temperature statistics over time windows and short row-based window frames."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, timestamp_micros, window

from eventweir.functions.times import format_interval
from eventweir.jobs.sensors.readings import (
    EVENT_ORDER,
    READING_WATERMARK_DELAY,
    SENSOR_KEYS,
    load_readings,
    load_timed_readings,
    validate_timed_readings,
)
from eventweir.operators.ordered import KeyedOrder
from eventweir.operators.sliding import SlidingWindows
from eventweir.operators.window_apply import WindowContext, apply_per_window
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.folders import append_stream, read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

STATS_WINDOW = timedelta(seconds=10)
ARRIVAL_WINDOW = timedelta(seconds=15)
ARRIVAL_SLIDE = timedelta(seconds=3)
OUTLIER_WINDOW = timedelta(minutes=1)
OUTLIER_THRESHOLD = 10.0
MOVING_AVERAGE_PRECEDING_ROWS = 2
READINGS_VIEW = "timed_readings"

_TUMBLING_STATS_SQL = f"""
    SELECT sensor_id, window.start AS window_start, window.end AS window_end,
           count(*) AS cnt, avg(temperature) AS avg_temperature
    FROM {READINGS_VIEW}
    GROUP BY sensor_id, window(event_time, :size)
"""

_MOVING_AVERAGE_SQL = f"""
    SELECT seq, sensor_id, ts_s, cnt, avg_temperature
    FROM (
        SELECT *, count(*) OVER recent AS cnt, avg(temperature) OVER recent AS avg_temperature
        FROM {{slices}}
        WINDOW recent AS (
            PARTITION BY sensor_id, slice_no ORDER BY event_time, seq
            ROWS BETWEEN {MOVING_AVERAGE_PRECEDING_ROWS} PRECEDING AND CURRENT ROW
        )
    )
    WHERE NOT is_copy
"""


def compute_tumbling_stats(
    readings: DataFrame, size: timedelta = STATS_WINDOW
) -> DataFrame:
    """Compute the reading count and mean temperature per sensor and tumbling window.

    The input can be batch or streaming and is registered as the temp view ``timed_readings``.
    """
    readings.createOrReplaceTempView(READINGS_VIEW)
    return readings.sparkSession.sql(
        _TUMBLING_STATS_SQL, {"size": format_interval(size)}
    )


def compute_moving_average(readings: DataFrame) -> DataFrame:
    """Compute the count and mean over each reading and the two preceding it in event time.

    The input is registered as the temp view ``timed_readings``, with one row per reading. The query
    runs on overlapping slices of that view to spread a skewed sensor across tasks.
    """
    spark = readings.sparkSession
    readings.createOrReplaceTempView(READINGS_VIEW)
    ordered = KeyedOrder.of(spark.table(READINGS_VIEW), SENSOR_KEYS, EVENT_ORDER)
    return spark.sql(
        _MOVING_AVERAGE_SQL,
        slices=ordered.overlapping(before=MOVING_AVERAGE_PRECEDING_ROWS),
    )


def far_from_median(_: WindowContext, values: pa.Table) -> pa.Table:
    """Return temperatures more than ``OUTLIER_THRESHOLD`` from the window's lower median.

    Each input row is weighted by ``cnt``, its number of readings.
    """
    temperatures = values["temperature"].to_numpy()
    counts = values["cnt"].to_numpy()
    sort_order = temperatures.argsort()
    cum_counts = counts[sort_order].cumsum()
    median = temperatures[
        sort_order[cum_counts.searchsorted((cum_counts[-1] + 1) // 2)]
    ]
    outlier_temps = temperatures[abs(temperatures - median) > OUTLIER_THRESHOLD]
    return pa.table(
        {
            "temperature": outlier_temps,
            "median_temperature": np.full_like(outlier_temps, median),
        }
    )


def outliers(readings: DataFrame, size: timedelta = OUTLIER_WINDOW) -> DataFrame:
    """Return readings that are outliers relative to the median of their sensor and window.

    Readings are pre-aggregated by distinct temperature so that a high-volume sensor does not
    overload a Python worker. The outlier temperatures are then joined back to the readings.
    """
    window_start = window("event_time", format_interval(size))["start"].alias(
        "window_start"
    )
    windowed = readings.select("seq", "sensor_id", window_start, "temperature")
    keys = ["sensor_id", "window_start", "temperature"]
    value_counts = windowed.groupBy(keys).agg(count("*").alias("cnt"))
    output_schema = "temperature DOUBLE, median_temperature DOUBLE"
    outlier_temps = apply_per_window(
        value_counts, SENSOR_KEYS, "window_start", size, far_from_median, output_schema
    )
    return windowed.join(outlier_temps, keys).select(
        "seq",
        "sensor_id",
        "window_start",
        "window_end",
        "temperature",
        "median_temperature",
    )


def stream_window_minima(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    size: timedelta = STATS_WINDOW,
    delay: timedelta = timedelta(milliseconds=500),
    by_arrival: bool = False,
) -> None:
    """Append the minimum temperature and last-arriving reading's timestamp per sensor and window.

    Windows use event time, or the collector's arrival time if ``by_arrival`` is set.
    """
    readings = validate_timed_readings(run.read(spark, SENSOR_READINGS, source))
    time_col = "arrived_at" if by_arrival else "event_time"
    minima = aggregate_windows(
        run.watermarked(readings.kept, time_col, delay),
        SENSOR_KEYS,
        time_col,
        size,
        min_temperature=F.min("temperature"),
        last_ts_s=max_by("ts_s", "seq"),
    ).select("sensor_id", "window_start", "window_end", "min_temperature", "last_ts_s")
    run.execute(
        spark,
        minima=append_stream(minima, f"{output}/minima"),
        rejected=append_stream(readings.rejected, f"{output}/rejected"),
    )


def stream_window_stats(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    size: timedelta = STATS_WINDOW,
    delay: timedelta = READING_WATERMARK_DELAY,
) -> None:
    """Append each sensor's reading count and mean temperature as each window closes."""
    readings = validate_timed_readings(run.read(spark, SENSOR_READINGS, source))
    stats = compute_tumbling_stats(
        run.watermarked(readings.kept, "event_time", delay), size
    )
    run.execute(
        spark,
        stats=append_stream(stats, f"{output}/stats"),
        rejected=append_stream(readings.rejected, f"{output}/rejected"),
    )


def stream_outliers(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    size: timedelta = OUTLIER_WINDOW,
    delay: timedelta = READING_WATERMARK_DELAY,
) -> None:
    """Append the outliers relative to each window's median as the window closes."""
    readings = validate_timed_readings(run.read(spark, SENSOR_READINGS, source))
    window_end = SlidingWindows(size, size).last_end_holding("event_time")

    def process_batch(batch: MicroBatch) -> None:
        # Use the window's last microsecond as the row time so its rows are finalized together.
        batch.append(
            outliers=outliers(batch.settle(timestamp_micros(window_end - 1)), size)
        )

    run_incrementally(
        run, readings, process_batch, output, EventClock("event_time", delay)
    )


def sensor_tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reading count and mean temperature per 10-second event-time window."""
    return compute_tumbling_stats(load_timed_readings(spark, data_dir))


def sensor_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's moving average temperature over its last three readings."""
    return compute_moving_average(load_timed_readings(spark, data_dir))


def sensor_arrival_sliding_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per 15-second arrival window (3-second slide)."""
    return aggregate_windows(
        load_readings(spark, data_dir),
        SENSOR_KEYS,
        "arrived_at",
        ARRIVAL_WINDOW,
        ARRIVAL_SLIDE,
        min_temperature=F.min("temperature"),
    ).select("sensor_id", "window_start", "window_end", "min_temperature")


def window_apply_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than ten degrees from their sensor's median for that minute."""
    return outliers(load_timed_readings(spark, data_dir))


def sensor_tumbling_min_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_window_minima`` and return the minima."""
    output = replay(
        spark, stream_window_minima, data_dir, [SENSOR_READINGS], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/minima")
