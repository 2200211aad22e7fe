"""Order-to-payment delay statistics, used to tune the payment timeout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    timestamp_seconds,
)

from eventweir.functions.times import to_local_date
from eventweir.jobs.payments.orders import validate_orders
from eventweir.sources.feeds import ORDER_LOG

PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def compute_payment_delays(events: DataFrame) -> DataFrame:
    """Compute seconds from each paid order's earliest create to its first payment at or after it."""
    creates = (
        events.filter(col("order_type") == "create")
        .groupBy("order_id")
        .agg(F.min("ts_s").alias("created_s"))
    )
    payments = (
        events.filter(col("order_type") == "pay").select("order_id", "ts_s").distinct()
    )
    delay = col("ts_s") - col("created_s")
    return (
        payments.join(creates, "order_id")
        .filter(delay >= 0)
        .groupBy("order_id", "created_s")
        .agg(F.min(delay).alias("delay_s"))
    )


def compute_daily_delay_quantiles(
    delays: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate delay percentiles per UTC creation date using a mergeable quantile sketch."""
    fractions = [pct / 100 for pct in percentiles]
    daily_stats = delays.groupBy(
        to_local_date(timestamp_seconds("created_s")).alias("order_day")
    ).agg(
        percentile_approx("delay_s", fractions, RANK_ACCURACY).alias("delays"),
        count("*").alias("paid_orders"),
    )
    delay_by_percentile = map_from_arrays(lit(list(percentiles)), "delays")
    return daily_stats.select(
        "order_day", explode(delay_by_percentile).alias("pct", "delay_s"), "paid_orders"
    )


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate daily p50, p90 and p99 of the order-to-payment delay."""
    events = validate_orders(ORDER_LOG.load(spark, data_dir)).kept
    return compute_daily_delay_quantiles(compute_payment_delays(events))
