"""Schemas and readers for the shop's event feeds, stored as Parquet.

``seq`` is a sequence number that increases in arrival order. ``ts_s`` and ``ts_ms`` are event time
in epoch seconds and milliseconds, and ``arrived_at`` is the ingestion time at the collector.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Ingestion metadata columns, which are not part of the record payload.
TRANSPORT_COLUMNS = ("seq", "arrived_at")


@dataclass(frozen=True)
class Feed:
    """A named feed and its DDL schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the feed from a Parquet file or directory."""
        return spark.read.schema(self.schema).parquet(path)

    def path_in(self, data_dir: str) -> str:
        """Return the feed's path under ``data_dir``, the root directory for all feeds."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed from ``data_dir``, the root directory for all feeds."""
        return self.read(spark, self.path_in(data_dir))


USER_BEHAVIOR = Feed(
    "user_behavior",
    "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts_s BIGINT",
)
ACCESS_LOG = Feed("access_log", "seq BIGINT, line STRING")
TOPIC_MESSAGES = Feed(
    "topic_messages", "seq BIGINT, topic STRING, payload STRING, arrived_at TIMESTAMP"
)
AD_CLICKS = Feed(
    "ad_clicks",
    "seq BIGINT, user_id STRING, ad_id STRING, province STRING, city STRING, ts_s BIGINT",
)
MARKET_ACTIONS = Feed(
    "market_actions",
    "seq BIGINT, user_id STRING, behavior STRING, channel STRING, ts_ms BIGINT",
)
LOGIN_LOG = Feed(
    "login_log", "seq BIGINT, user_id STRING, ip STRING, event_type STRING, ts_s BIGINT"
)
ORDER_LOG = Feed(
    "order_log",
    "seq BIGINT, order_id BIGINT, order_type STRING, tx_id STRING, ts_s BIGINT",
)
RECEIPT_LOG = Feed(
    "receipt_log", "seq BIGINT, tx_id STRING, channel STRING, ts_s BIGINT"
)
USER_CLICKS = Feed(
    "user_clicks",
    "seq BIGINT, username STRING, click_url STRING, eventtime STRING, arrived_at TIMESTAMP",
)
SHOP_LISTINGS = Feed(
    "shop_listings",
    "seq BIGINT, item_id STRING, item_type STRING, eventtime STRING, price DOUBLE",
)
SENSOR_READINGS = Feed(
    "sensor_readings",
    "seq BIGINT, sensor_id STRING, ts_s BIGINT, temperature DOUBLE, arrived_at TIMESTAMP",
)
RESIDENTS = Feed("residents", "seq BIGINT, person_name STRING, age INT, address STRING")
DOCUMENTS = Feed("documents", "doc_id BIGINT, text STRING")

ALL_FEEDS = (
    USER_BEHAVIOR,
    ACCESS_LOG,
    TOPIC_MESSAGES,
    AD_CLICKS,
    MARKET_ACTIONS,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
    USER_CLICKS,
    SHOP_LISTINGS,
    SENSOR_READINGS,
    RESIDENTS,
    DOCUMENTS,
)


def get_feed_by_name(name: str) -> Feed:
    """Return the feed with the given name, or raise ``ValueError`` if it is unknown."""
    feeds_by_name = {feed.name: feed for feed in ALL_FEEDS}
    if name not in feeds_by_name:
        raise ValueError(
            f"unknown feed {name!r}; choose from {', '.join(feeds_by_name)}"
        )
    return feeds_by_name[name]
