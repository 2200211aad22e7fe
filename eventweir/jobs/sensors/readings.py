"""Validate and load sensor readings, and query the feed through a temporary view."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from eventweir.functions.numbers import is_finite
from eventweir.operators.screening import Screened, require_non_null, validate_events
from eventweir.sinks.console import preview
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import SENSOR_READINGS

SENSOR_KEYS = ["sensor_id"]
EVENT_ORDER = ["event_time", "seq"]
FEED_VIEW = "sensor_feed"

# Default tolerance for out-of-order events in most streaming sensor jobs.
READING_WATERMARK_DELAY = timedelta(seconds=1)


def validate_readings(df: DataFrame) -> Screened:
    """Require a sensor ID and a finite temperature, for jobs that ignore event time."""
    return Screened(df, _get_reading_rules())


def validate_timed_readings(df: DataFrame) -> Screened:
    """Validate readings and their timestamps, and add an ``event_time`` column."""
    return validate_events(df, _get_reading_rules())


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings without checking their timestamps."""
    return validate_readings(SENSOR_READINGS.load(spark, data_dir)).kept


def load_timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings that also have a valid timestamp."""
    return validate_timed_readings(SENSOR_READINGS.load(spark, data_dir)).kept


def register_feed_view(spark: SparkSession, source: str) -> None:
    """Register the unfiltered feed at ``source`` as the temporary view ``sensor_feed``."""
    SENSOR_READINGS.read(spark, source).createOrReplaceTempView(FEED_VIEW)


def select_from_feed(
    spark: SparkSession, columns: Sequence[Column | str], condition: Column | str
) -> DataFrame:
    """Query the registered feed view. Columns and condition accept SQL strings or ``Column``s."""
    select_exprs = [
        expr(column) if isinstance(column, str) else column for column in columns
    ]
    return spark.table(FEED_VIEW).filter(condition).select(select_exprs)


def query_sensors(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = ("*",),
    condition: str = "true",
    output: str | None = None,
    label: str | None = None,
) -> None:
    """Query the sensor feed; write the result to ``output``, preview it under ``label``, or both."""
    if output is None and label is None:
        raise ValueError(
            "give an output to write to, a label to preview under, or both"
        )
    register_feed_view(spark, source)
    result_df = select_from_feed(spark, columns, condition)
    if label is not None:
        preview(result_df, label)
    if output is not None:
        overwrite_outputs(output, selection=result_df)


def sensor_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every temperature reported by ``sensor_1``."""
    register_feed_view(spark, SENSOR_READINGS.path_in(data_dir))
    return select_from_feed(
        spark, ["sensor_id AS id", "temperature"], "sensor_id = 'sensor_1'"
    )


def _get_reading_rules() -> dict[str, Column]:
    return {
        **require_non_null("sensor_id"),
        "unusable temperature": is_finite(col("temperature")),
    }
