"""Maximum listing price per item type over time-range, row and cumulative window frames."""

from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventweir.functions.numbers import is_finite
from eventweir.operators.ordered import KeyedOrder
from eventweir.operators.screening import Screened, validate_timestamp_strings
from eventweir.operators.windows import with_cumulative_max, with_trailing_max
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import SHOP_LISTINGS

LISTINGS_VIEW = "timed_listings"
PARTITION_KEYS = ["item_type"]
PRICE_PERIOD = timedelta(minutes=2)
PRECEDING_ROWS = 2


class FrameType(str, Enum):
    """Window frame type: a trailing time range, a fixed number of rows, or cumulative."""

    PERIOD = "period"
    ROWS = "rows"
    SO_FAR = "so-far"


def finite_price() -> Column:
    """Return the price, or null if it is not finite."""
    return when(is_finite(col("price")), col("price"))


def register_listings_view(listings: DataFrame, view: str = LISTINGS_VIEW) -> Screened:
    """Parse ``eventtime`` into ``listed_at`` and register the result as ``view``.

    Supports batch and streaming input. Listings with an unparseable timestamp are rejected.
    """
    return validate_timestamp_strings(listings, "eventtime", "listed_at").as_view(view)


def with_max_price_over_period(
    listings: DataFrame, period: timedelta = PRICE_PERIOD
) -> DataFrame:
    """Add ``max_price`` per item type over the trailing ``period``, including timestamp ties."""
    with_max = with_trailing_max(
        listings, PARTITION_KEYS, "listed_at", finite_price(), period, "max_price"
    )
    return with_max.drop("eventtime")


def with_max_price_over_rows(
    listings: DataFrame, preceding: int = PRECEDING_ROWS
) -> DataFrame:
    """Add ``max_price`` per item type over the current row and ``preceding`` rows before it."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "max_price": F.max(finite_price()).over(window.rowsBetween(-preceding, 0))
        }

    ordered = KeyedOrder.of(
        listings, PARTITION_KEYS, ["listed_at", "seq"], reach=preceding
    )
    return ordered.with_neighbours(build_window_columns, before=preceding).rows.drop(
        "eventtime"
    )


def with_running_max_price(listings: DataFrame) -> DataFrame:
    """Add the running maximum price per item type, up to the current row and its timestamp."""
    with_max = with_cumulative_max(
        listings,
        PARTITION_KEYS,
        "listed_at",
        finite_price(),
        "max_price_by_row",
        "max_price_by_time",
    )
    return with_max.drop("eventtime")


def with_max_price(
    listings: DataFrame, frame: FrameType, period: timedelta = PRICE_PERIOD
) -> DataFrame:
    """Add the maximum price over ``frame``; ``period`` applies only to ``FrameType.PERIOD``."""
    if frame == FrameType.PERIOD:
        return with_max_price_over_period(listings, period)
    return (
        with_max_price_over_rows(listings)
        if frame == FrameType.ROWS
        else with_running_max_price(listings)
    )


def price_listings(
    spark: SparkSession,
    source: str,
    output: str,
    frame: FrameType = FrameType.PERIOD,
    period: timedelta = PRICE_PERIOD,
) -> None:
    """Write each listing with the maximum price for its item type over the chosen window frame."""
    listings = register_listings_view(SHOP_LISTINGS.read(spark, source))
    with_max = with_max_price(listings.kept, frame, period)
    overwrite_outputs(output, listings=with_max, rejected=listings.rejected)


def listing_range_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with the maximum price per item type over the preceding two minutes."""
    return with_max_price_over_period(_load_listings(spark, data_dir))


def listing_rows_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with the maximum price per item type over the current and two prior rows."""
    return with_max_price_over_rows(_load_listings(spark, data_dir))


def listing_cumulative_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with the running maximum price per item type, by row and by time."""
    return with_running_max_price(_load_listings(spark, data_dir))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_listings_view(SHOP_LISTINGS.load(spark, data_dir)).kept
