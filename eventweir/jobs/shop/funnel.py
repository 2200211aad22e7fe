"""Per-item conversion funnel from view to cart to purchase."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from eventweir.functions.times import is_within
from eventweir.jobs.shop.views import BUY, CART, VIEW
from eventweir.operators.ordered import KeyedOrder
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.sources.feeds import USER_BEHAVIOR


def compute_item_funnel(
    behavior: DataFrame, conversion_window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count each item's views, and how many converted to a cart event and then to a purchase.

    Each view is matched to the same user's next cart event for the item, and that event to the
    next purchase. Both must occur less than ``conversion_window`` after the view. Matching uses
    backward scans, which avoids joining each view to every candidate event.
    """
    action = col("behavior")
    events = validate_events(behavior, require_non_null("user_id", "item_id")).kept
    ordered = KeyedOrder.of(events, ["user_id", "item_id"], ["event_time", "seq"])

    # Match carts to purchases in a separate pass without the views, which far outnumber both.
    with_next_buy = ordered.over(events.filter(action.isin(CART, BUY))).with_next(
        "buy", action == BUY
    )
    carts = with_next_buy.rows.filter(action == CART)
    views_and_carts = events.filter(action == VIEW).unionByName(
        carts, allowMissingColumns=True
    )
    with_next_cart = ordered.over(views_and_carts).with_next(
        "cart", action == CART, "buy"
    )
    views = with_next_cart.rows.filter(action == VIEW)
    return views.groupBy("item_id").agg(
        count("*").alias("view_cnt"),
        count_if(is_within("event_time", "cart.event_time", conversion_window)).alias(
            "carted_cnt"
        ),
        count_if(
            is_within("event_time", "cart.buy.event_time", conversion_window)
        ).alias("bought_cnt"),
    )


def view_to_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's view-to-cart-to-purchase funnel with a one-hour conversion window."""
    return compute_item_funnel(USER_BEHAVIOR.load(spark, data_dir))
