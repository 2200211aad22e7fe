"""Abuse investigation reports that combine results across detectors and accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, timestamp_seconds

from eventweir.functions.times import to_local_date
from eventweir.jobs.logins.failures import is_failure, find_failure_pairs, load_logins
from eventweir.jobs.marketing.ads import (
    CAP_KEYS,
    CLICK_CAP,
    SHOP_UTC_OFFSET,
    validate_clicks,
)
from eventweir.operators.components import connected_components
from eventweir.plans.lookups import attach
from eventweir.plans.staging import materialize
from eventweir.sources.feeds import AD_CLICKS, LOGIN_LOG


def build_daily_watchlist(
    logins: DataFrame, clicks: DataFrame, cap: int = CLICK_CAP
) -> DataFrame:
    """Count login alerts, ads over ``cap`` and dropped clicks per account and shop-local day."""
    alert_day = to_local_date(timestamp_seconds("last_ts_s"), SHOP_UTC_OFFSET)
    alerts = find_failure_pairs(logins).select(
        "user_id", alert_day.alias("local_day"), "last_seq"
    )
    excess = (
        clicks.groupBy(CAP_KEYS)
        .agg((count("*") - cap).alias("excess"))
        .filter("excess > 0")
    )
    return (
        alerts.unionByName(excess, allowMissingColumns=True)
        .groupBy("user_id", "local_day")
        .agg(
            count("last_seq").alias("login_alerts"),
            count("ad_id").alias("capped_ads"),
            coalesce(F.sum("excess"), lit(0)).alias("dropped_clicks"),
        )
    )


def find_failure_rings(logins: DataFrame) -> DataFrame:
    """Group accounts into connected components (rings) by the IPs their failed logins share.

    Each account is linked only to an IP's anchor, its minimum ``user_id``. This gives the same
    components as linking every pair of accounts, with only one edge per (account, IP).
    """
    failures = logins.filter(is_failure()).select("user_id", "ip").dropna().distinct()
    anchors = failures.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        attach(failures, anchors, ["ip"]).select("user_id", "anchor"), "ring-links"
    )

    # Each IP has exactly one anchor, so counting a ring's self-loops counts its distinct IPs.
    anchored_ip_count = count_if(col("user_id") == col("anchor")).alias("anchored")
    rings = connected_components(edges).toDF("user_id", "ring_id")
    members = (
        edges.groupBy("user_id")
        .agg(anchored_ip_count)
        .join(rings, "user_id", "left")
        .withColumn("ring_id", coalesce("ring_id", "user_id"))
    )
    ring_sizes = members.groupBy("ring_id").agg(
        count("*").alias("ring_users"), F.sum("anchored").alias("ring_ips")
    )
    return attach(members.drop("anchored"), ring_sizes, ["ring_id"])


def abuse_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts flagged each day by the login detector, the ad click cap or both."""
    clicks = validate_clicks(AD_CLICKS.load(spark, data_dir)).kept
    return build_daily_watchlist(load_logins(spark, data_dir), clicks)


def login_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account that has a failed login, with its ring ID and ring size."""
    return find_failure_rings(LOGIN_LOG.load(spark, data_dir))
