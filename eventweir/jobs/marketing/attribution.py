"""Last-click attribution of purchases to ad clicks, excluding clicks over the fraud cap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from eventweir.jobs.marketing.ads import CLICK_CAP, get_first_clicks, validate_clicks
from eventweir.jobs.shop.views import BUY
from eventweir.operators.ordered import running_max, running
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.plans.staging import materialize
from eventweir.sinks.folders import create_outputs
from eventweir.sources.feeds import AD_CLICKS, USER_BEHAVIOR

LOOKBACK = timedelta(days=1)


def attribute_to_last_click(
    behavior: DataFrame,
    clicks: DataFrame,
    lookback: timedelta = LOOKBACK,
    cap: int = CLICK_CAP,
) -> DataFrame:
    """Return each purchase with the buyer's last accepted click, if less than ``lookback`` old.

    Clicks within the cap are unioned with purchases, and the latest click is forward-filled per
    account. This avoids a join, which would pair every purchase with every click by its buyer.
    """
    accepted_clicks = get_first_clicks(validate_clicks(clicks).kept, cap).select(
        col("user_id").alias("account"),
        *("ts_s", "seq", lit(False).alias("is_purchase")),
        struct("ts_s", "seq", "ad_id", "province").alias("click"),
    )
    buy_events = validate_events(
        behavior.filter(col("behavior") == BUY), require_non_null("user_id")
    ).kept
    purchases = buy_events.select(
        col("user_id").cast("string").alias("account"),
        *("ts_s", "seq", lit(True).alias("is_purchase"), "user_id", "item_id"),
    )
    history = materialize(
        accepted_clicks.unionByName(purchases, allowMissingColumns=True), "history"
    )
    order_by = ["ts_s", "is_purchase", "seq"]
    with_latest_click = running(
        history, ["account"], order_by, latest=running_max(col("click"))
    )
    click = when(
        col("ts_s") - col("latest.ts_s") < lookback.total_seconds(), col("latest")
    )
    return with_latest_click.filter("is_purchase").select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("ts_s").alias("buy_ts_s"),
        click["seq"].alias("click_seq"),
        click["ad_id"].alias("ad_id"),
        click["province"].alias("province"),
        click["ts_s"].alias("click_ts_s"),
    )


def attribute_purchases(
    spark: SparkSession,
    behavior: str,
    clicks: str,
    output: str,
    lookback: timedelta = LOOKBACK,
    cap: int = CLICK_CAP,
) -> None:
    """Write each purchase with its attributed ad click to a new output directory."""
    inputs = USER_BEHAVIOR.read(spark, behavior), AD_CLICKS.read(spark, clicks)
    create_outputs(output, purchases=attribute_to_last_click(*inputs, lookback, cap))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's last accepted click in the preceding 24 hours."""
    inputs = USER_BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    return attribute_to_last_click(*inputs)
