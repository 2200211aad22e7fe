"""Streaming versions of the rolling sensor statistics."""

from datetime import timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from eventweir.jobs.sensors import rolling
from eventweir.jobs.sensors.readings import (
    EVENT_ORDER,
    READING_WATERMARK_DELAY,
    SENSOR_KEYS,
    validate_readings,
    validate_timed_readings,
)
from eventweir.jobs.sensors.windows import (
    MOVING_AVERAGE_PRECEDING_ROWS,
    compute_moving_average,
)
from eventweir.operators.changelog import apply_changes, diff_snapshots
from eventweir.operators.ordered import KeyedOrder, running_count
from eventweir.operators.windows import aggregate_full_count_windows
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import continue_running, with_previous_n_rows
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun


class Statistic(str, Enum):
    """The statistics that ``stream_rolling_statistic`` can compute."""

    LOWEST = "lowest"
    HOTTEST = "hottest"
    COUNT_WINDOWS = "count-windows"
    AVERAGE_CHANGES = "average-changes"
    TOP_VALUE_CHANGES = "top-value-changes"


def _update_running_min(batch: MicroBatch) -> DataFrame:
    return rolling.compute_running_min(batch.rows, partial(continue_running, batch))


def _update_running_max(batch: MicroBatch) -> DataFrame:
    return rolling.compute_running_max(batch.rows, partial(continue_running, batch))


def _update_count_windows(batch: MicroBatch) -> DataFrame:
    window_size = rolling.COUNT_WINDOW_SIZE
    numbered_df = batch.reuse(
        continue_running(
            batch, batch.rows, SENSOR_KEYS, ["seq"], row_no=running_count()
        )
    )
    # Carry over only window_size - 1 rows so a window that was already emitted cannot fill again.
    buffered_df = with_previous_n_rows(
        batch, numbered_df, SENSOR_KEYS, ["seq"], window_size - 1
    )
    return aggregate_full_count_windows(
        buffered_df, SENSOR_KEYS, window_size, **rolling.get_count_window_aggregates()
    )


def _update_average_changelog(batch: MicroBatch) -> DataFrame:
    sums_df = continue_running(
        batch, batch.rows, SENSOR_KEYS, ["seq"], **rolling.get_running_sum_aggregates()
    )
    versions_df = batch.reuse(sums_df.withColumn("added_in", lit(batch.number)))
    ordered = KeyedOrder.of(
        with_previous_n_rows(batch, versions_df, SENSOR_KEYS, ["seq"]),
        SENSOR_KEYS,
        ["seq"],
    )
    return rolling.build_changelog_from_sums(
        ordered, is_new=col("added_in") == batch.number
    )


def _update_top_values_changelog(batch: MicroBatch) -> DataFrame:
    batch_top_df = rolling.get_top_temperatures(batch.rows)
    previous_top_df = batch.recall("top_values", SENSOR_KEYS, like=batch_top_df)
    current_top_df = batch.reuse(
        rolling.get_top_temperatures(previous_top_df.unionByName(batch_top_df))
    )
    batch.remember("top_values", SENSOR_KEYS, current_top_df)
    return diff_snapshots(previous_top_df, current_top_df)


_BATCH_HANDLERS = {
    Statistic.LOWEST: _update_running_min,
    Statistic.HOTTEST: _update_running_max,
    Statistic.COUNT_WINDOWS: _update_count_windows,
    Statistic.AVERAGE_CHANGES: _update_average_changelog,
    Statistic.TOP_VALUE_CHANGES: _update_top_values_changelog,
}


def stream_rolling_statistic(
    spark: SparkSession, run: StreamRun, source: str, output: str, statistic: Statistic
) -> None:
    """Compute a rolling statistic per sensor in arrival order and append it to the output."""
    readings = validate_readings(run.read(spark, SENSOR_READINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        batch.append(statistic=_BATCH_HANDLERS[statistic](batch))

    run_incrementally(run, readings, process_batch, output)


def stream_moving_average(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    delay: timedelta = READING_WATERMARK_DELAY,
) -> None:
    """Append each reading's three-row moving average once the watermark passes its event time."""
    readings = validate_timed_readings(run.read(spark, SENSOR_READINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        finalized_df = batch.settle("event_time")
        recent_df = with_previous_n_rows(
            batch, finalized_df, SENSOR_KEYS, EVENT_ORDER, MOVING_AVERAGE_PRECEDING_ROWS
        )
        is_new = timestamp_seconds("ts_s") >= batch.previous_watermark
        batch.append(averages=compute_moving_average(recent_df).filter(is_new))

    run_incrementally(
        run, readings, process_batch, output, EventClock("event_time", delay)
    )


def sensor_rolling_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each reading with its sensor's running minimum temperature."""
    return _replay_statistic(spark, data_dir, Statistic.LOWEST)


def sensor_rolling_max_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each reading with its sensor's running maximum record."""
    return _replay_statistic(spark, data_dir, Statistic.HOTTEST)


def sensor_count_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-reading count windows, each emitted by the micro-batch that completes it."""
    return _replay_statistic(spark, data_dir, Statistic.COUNT_WINDOWS)


def sensor_average_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the changelog of retracted and added running averages."""
    return _replay_statistic(spark, data_dir, Statistic.AVERAGE_CHANGES)


def sensor_top_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest temperatures, materialized from the streamed changelog."""
    changelog_df = _replay_statistic(spark, data_dir, Statistic.TOP_VALUE_CHANGES)
    return apply_changes(changelog_df, ["sensor_id", "rn", "temperature"])


def sensor_moving_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through ``stream_moving_average`` and return the averages."""
    output = replay(
        spark, stream_moving_average, data_dir, [SENSOR_READINGS], ["ts_s", "seq"]
    )
    return read_output(spark, f"{output}/averages")


def _replay_statistic(
    spark: SparkSession, data_dir: str, statistic: Statistic
) -> DataFrame:
    job = partial(stream_rolling_statistic, statistic=statistic)
    output = replay(spark, job, data_dir, [SENSOR_READINGS], ["seq"])
    return read_output(spark, f"{output}/statistic")
