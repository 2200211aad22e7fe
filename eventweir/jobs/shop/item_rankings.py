"""Item rankings by view count."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr, inline

from eventweir.jobs.shop.views import load_views, validate_views
from eventweir.operators import sliding
from eventweir.operators.ranking import format_leaderboard, compute_rank_changes, top_n
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import USER_BEHAVIOR

HOUR = timedelta(hours=1)
ITEM_WINDOWS = sliding.SlidingWindows(size=HOUR, slide=timedelta(minutes=5))
TOP_N_ITEMS = 5


def count_item_spans(views: DataFrame) -> DataFrame:
    """Pre-aggregate views per item and five-minute slide for the sliding-window counts."""
    return sliding.count_spans(
        sliding.with_window_span(views, "event_time", ITEM_WINDOWS), ["item_id"]
    )


def item_ranking(views: DataFrame, top: int = TOP_N_ITEMS) -> DataFrame:
    """Return the ``top`` most viewed items per one-hour window, sliding every five minutes."""
    return sliding.window_top_n(count_item_spans(views), "item_id", ITEM_WINDOWS, top)


def rank_items_by_category(views: DataFrame, top: int = TOP_N_ITEMS) -> DataFrame:
    """Return the ``top`` most viewed items per category and hour, with distinct viewer counts."""
    counts = aggregate_windows(
        views,
        ["category_id", "item_id"],
        "event_time",
        HOUR,
        cnt=count("*"),
        viewers=count_distinct("user_id"),
    )
    ranked = top_n(
        counts, ["window_start", "category_id"], [desc("cnt"), "item_id"], top
    )
    return ranked.select(
        "window_start", "window_end", "category_id", "rn", "item_id", "cnt", "viewers"
    )


def find_frequent_items(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each hour's heavy hitters with a fixed-size frequent-items sketch.

    The result includes every item with at least ``min_share`` of the hour's views and none with
    less than half that share. The sketch avoids keeping a count per item. With ``n`` counters its
    error is below ``3.5 / n`` of the views, which here is under a quarter of ``min_share``.
    """
    num_counters = math.ceil(20 / min_share)
    num_candidates = math.ceil(2 / min_share)
    hourly_top_k = aggregate_windows(
        views,
        [],
        "event_time",
        HOUR,
        items=expr(f"approx_top_k(item_id, {num_candidates}, {num_counters})"),
        total_views=count("*"),
    )
    estimates = hourly_top_k.select(
        "window_start",
        "window_end",
        inline("items").alias("item_id", "cnt"),
        "total_views",
    )
    return estimates.filter(col("cnt") >= 0.75 * min_share * col("total_views"))


def rank_items(
    spark: SparkSession, source: str, output: str, top: int = TOP_N_ITEMS
) -> None:
    """Write the most viewed items per one-hour window, sliding every five minutes."""
    views = validate_views(USER_BEHAVIOR.read(spark, source), "item_id")
    overwrite_outputs(
        output, rankings=item_ranking(views.kept, top), rejected=views.rejected
    )


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every five minutes."""
    return item_ranking(load_views(spark, data_dir, "item_id"))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's view count per one-hour window, sliding every five minutes."""
    spans = count_item_spans(load_views(spark, data_dir, "item_id"))
    return sliding.count_per_window(spans, ["item_id"], ITEM_WINDOWS)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's hot item ranking as an aligned text leaderboard."""
    return format_leaderboard(hot_items(spark, data_dir), "item_id", "item", "views")


def hot_items_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that entered, left or moved in the ranking between consecutive windows."""
    return compute_rank_changes(
        hot_items(spark, data_dir), "item_id", ITEM_WINDOWS.slide
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour."""
    return rank_items_by_category(load_views(spark, data_dir, "item_id"))


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least one percent of each hour's views."""
    return find_frequent_items(load_views(spark, data_dir, "item_id"))
