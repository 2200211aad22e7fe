"""Late-data analysis of the sensor feed, using a per-row watermark in arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from eventweir.jobs.sensors.readings import SENSOR_KEYS
from eventweir.operators.lateness import is_late_for_all_windows, with_row_watermark
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.operators.sliding import SlidingWindows
from eventweir.operators.windows import aggregate_windows
from eventweir.plans.staging import cached
from eventweir.sinks.folders import read_output, overwrite_outputs
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import with_running_watermark
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

SENSOR_WATERMARK_DELAY = timedelta(seconds=10)
SPAN_WINDOW = timedelta(seconds=3)


def audit_lateness(
    readings: DataFrame, delay: timedelta = SENSOR_WATERMARK_DELAY
) -> DataFrame:
    """Return each row with the running max event time, the watermark and whether the row is late."""
    return with_row_watermark(readings, "event_time", delay).select(
        "seq",
        "sensor_id",
        "ts_s",
        unix_seconds("latest_time").alias("max_ts_s"),
        unix_seconds("watermark").alias("watermark_s"),
        (col("event_time") < col("watermark")).alias("is_behind"),
    )


def is_window_closed(watermark: Column | str = "watermark") -> Column:
    """Return whether ``watermark`` has reached the end of a row's three-second window."""
    return is_late_for_all_windows(
        "event_time", watermark, SlidingWindows(SPAN_WINDOW, SPAN_WINDOW)
    )


def compute_window_spans(readings: DataFrame) -> DataFrame:
    """Compute the row count and min and max event time per sensor and three-second window."""
    return aggregate_windows(
        readings,
        SENSOR_KEYS,
        "event_time",
        SPAN_WINDOW,
        cnt=count("*"),
        first_time=F.min("event_time"),
        last_time=F.max("event_time"),
    ).select(
        "sensor_id", "window_start", "window_end", "cnt", "first_time", "last_time"
    )


def report_window_spans(
    spark: SparkSession,
    source: str,
    output: str,
    delay: timedelta = SENSOR_WATERMARK_DELAY,
) -> None:
    """Write each window's aggregates as of when the watermark closed it, and the late rows."""
    readings = validate_events(
        SENSOR_READINGS.read(spark, source), require_non_null("sensor_id")
    )
    with cached(with_row_watermark(readings.kept, "event_time", delay)) as watermarked:
        overwrite_outputs(
            output,
            spans=compute_window_spans(watermarked.filter(~is_window_closed())),
            late=watermarked.filter(is_window_closed()),
            rejected=readings.rejected,
        )


def stream_window_spans(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    delay: timedelta = SENSOR_WATERMARK_DELAY,
) -> None:
    """Append each window's aggregates when the watermark closes it, and output late rows separately."""
    readings = validate_events(
        run.read(spark, SENSOR_READINGS, source), require_non_null("sensor_id")
    )

    def process_batch(batch: MicroBatch) -> None:
        watermarked = batch.reuse(with_running_watermark(batch, "event_time", delay))
        buffered = batch.with_carried("open", watermarked.filter(~is_window_closed()))
        is_closed = is_window_closed(batch.watermark)
        batch.append(
            spans=compute_window_spans(buffered.filter(is_closed)),
            late=watermarked.filter(is_window_closed()),
        )
        batch.carry("open", buffered.filter(~is_closed))

    run_incrementally(
        run, readings, process_batch, output, EventClock("event_time", delay)
    )


def sensor_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every row with a valid timestamp against a ten-second watermark."""
    return audit_lateness(
        validate_events(SENSOR_READINGS.load(spark, data_dir), {}).kept
    )


def sensor_window_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each three-second window's aggregates as of when a ten-second watermark closed it."""
    readings = validate_events(
        SENSOR_READINGS.load(spark, data_dir), require_non_null("sensor_id")
    ).kept
    watermarked = with_row_watermark(readings, "event_time", SENSOR_WATERMARK_DELAY)
    return compute_window_spans(watermarked.filter(~is_window_closed()))


def sensor_window_spans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_window_spans`` and return its spans."""
    output = replay(spark, stream_window_spans, data_dir, [SENSOR_READINGS], ["seq"])
    return read_output(spark, f"{output}/spans")
