"""The click feed as a temporary view with an event-time column."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.times import parse_iso_time
from eventweir.operators.screening import Screened, validate_timestamp_strings
from eventweir.sources.feeds import USER_CLICKS

# Default tolerance for out-of-order events in the streaming click jobs.
CLICK_WATERMARK_DELAY = timedelta(seconds=2)


def register_clicks_view(clicks: DataFrame, view: str = "timed_clicks") -> Screened:
    """Parse the ``eventtime`` string into ``event_time`` and register the result as ``view``.

    Accepts batch or streaming DataFrames. Clicks with an unparseable timestamp are rejected.
    """
    return validate_timestamp_strings(clicks, "eventtime", "event_time").as_view(view)


def load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored clicks that have a valid timestamp."""
    return register_clicks_view(USER_CLICKS.load(spark, data_dir)).kept


def get_event_order() -> list[Column | str]:
    """Return the sort keys for replaying stored clicks in event-time order, so none is late."""
    return [parse_iso_time(col("eventtime")), "seq"]
