"""Metrics on invalid timestamps, duplicates and out-of-order rows for feeds with ``ts_s``."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from eventweir.functions.times import is_valid_epoch
from eventweir.operators.ordered import running_max, running
from eventweir.sources import feeds

CHECKED_FEEDS = (
    feeds.USER_BEHAVIOR,
    feeds.AD_CLICKS,
    feeds.LOGIN_LOG,
    feeds.ORDER_LOG,
    feeds.RECEIPT_LOG,
    feeds.SENSOR_READINGS,
)

QUALITY_METRICS = (
    "total_rows",
    "bad_time_rows",
    "resent_rows",
    "out_of_order_rows",
    "max_lag_s",
)


def compute_record_metrics(df: DataFrame) -> DataFrame:
    """Return a single row with the total, invalid-timestamp and duplicate row counts."""
    payload_cols = [name for name in df.columns if name not in feeds.TRANSPORT_COLUMNS]
    record_counts = df.groupBy(payload_cols).agg(count("*").alias("copies"))
    copies = col("copies")
    return record_counts.agg(
        F.sum(copies).alias("total_rows"),
        F.sum(when(is_valid_epoch(col("ts_s")), 0).otherwise(copies)).alias(
            "bad_time_rows"
        ),
        F.sum(copies - 1).alias("resent_rows"),
    )


def compute_out_of_order_metrics(timestamps: DataFrame) -> DataFrame:
    """Compute the out-of-order row count and maximum event-time lag per ``feed``."""
    valid_timestamps = timestamps.filter(is_valid_epoch(col("ts_s")))
    lag = col("latest") - col("ts_s")
    return (
        running(valid_timestamps, ["feed"], ["seq"], latest=running_max(col("ts_s")))
        .groupBy("feed")
        .agg(
            count_if(lag > 0).alias("out_of_order_rows"), F.max(lag).alias("max_lag_s")
        )
    )


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of ``QUALITY_METRICS`` per named table, with zeros for an empty table."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    timestamp_dfs = [
        df.select(lit(name).alias("feed"), "seq", "ts_s") for name, df in tables.items()
    ]
    record_metric_dfs = [
        compute_record_metrics(df).withColumn("feed", lit(name))
        for name, df in tables.items()
    ]
    metrics = reduce(
        union,
        record_metric_dfs,
        compute_out_of_order_metrics(reduce(union, timestamp_dfs)),
    )
    agg_exprs = [coalesce(F.max(name), lit(0)).alias(name) for name in QUALITY_METRICS]
    return metrics.groupBy("feed").agg(*agg_exprs)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality report for the six stored feeds with epoch-second timestamps."""
    return build_quality_report(
        {feed.name: feed.load(spark, data_dir) for feed in CHECKED_FEEDS}
    )
