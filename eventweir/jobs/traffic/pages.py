"""Sliding-window page view counts and rankings, with late data handling.

The log is processed in arrival order. The watermark is the maximum event time seen so far minus a
delay. A window fires when the watermark reaches its end, and accepts late updates until the allowed
lateness expires.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.times import shift_timestamp
from eventweir.jobs.traffic.requests import (
    REQUEST_COLUMNS,
    is_page_view,
    load_page_requests,
    parse_log,
    exclude_static_assets,
)
from eventweir.operators import sliding
from eventweir.operators.lateness import is_late_for_all_windows, with_row_watermark
from eventweir.operators.ordered import running_count, running
from eventweir.operators.ranking import format_leaderboard
from eventweir.plans.staging import materialize
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import ACCESS_LOG

PAGE_WINDOWS = sliding.SlidingWindows(
    size=timedelta(minutes=10), slide=timedelta(seconds=5)
)
WATERMARK_DELAY = timedelta(seconds=1)
ALLOWED_LATENESS = timedelta(minutes=1)
TOP_N_PAGES = 3


def get_watermarked_views(
    page_requests: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return page views with the watermark at arrival. Requests of any HTTP method advance it."""
    # Materialize so that the running maximum does not re-parse the log on each of its passes.
    parsed = materialize(page_requests, "page-requests")
    return with_row_watermark(parsed, "event_time", delay).filter(is_page_view())


def with_accepted_spans(
    views: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Add the span of each view's windows that were still accepting updates when it arrived."""
    spans = sliding.with_window_span(views, "event_time", PAGE_WINDOWS)
    return sliding.clip_spans_after(
        spans, shift_timestamp("watermark", -lateness), PAGE_WINDOWS
    )


def page_ranking(
    views: DataFrame, top: int = TOP_N_PAGES, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the ``top`` pages per window, including views within the allowed lateness."""
    span_counts = sliding.count_spans(with_accepted_spans(views, lateness), ["url"])
    return sliding.window_top_n(span_counts, "url", PAGE_WINDOWS, top)


def get_dropped_late_views(
    views: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the views that exceeded the allowed lateness for all of their windows."""
    is_dropped = is_late_for_all_windows(
        "event_time", "watermark", PAGE_WINDOWS, lateness
    )
    return views.filter(is_dropped).select(*REQUEST_COLUMNS, "watermark")


def compute_count_revisions(views: DataFrame) -> DataFrame:
    """Return the updated count for each late view and each fired window that accepts it.

    The watermark never decreases, so a window's on-time views all precede its late ones. An updated
    count is therefore the on-time count plus the view's row number among the late views.
    """
    spans = with_accepted_spans(views).select(
        "seq", "url", "watermark", "first_end", "last_end"
    )
    on_time_counts = sliding.count_spans(
        sliding.clip_spans_after(spans, "watermark", PAGE_WINDOWS), ["url"]
    )
    late_spans = materialize(
        sliding.clip_spans_until(spans, "watermark", PAGE_WINDOWS), "late-spans"
    )

    late_updates = sliding.explode_spans(late_spans, PAGE_WINDOWS)
    numbered = running(
        late_updates, ["url", "window_end"], ["seq"], place=running_count()
    )
    initial_counts = sliding.count_in_selected_windows(
        on_time_counts, late_updates, ["url"], PAGE_WINDOWS
    )
    return numbered.join(initial_counts, ["url", "window_end"]).select(
        "seq",
        "url",
        "window_start",
        "window_end",
        (col("cnt") + col("place")).alias("cnt"),
    )


def rank_pages(
    spark: SparkSession,
    source: str,
    output: str,
    top: int = TOP_N_PAGES,
    zone: str = "UTC",
    delay: timedelta = WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Write the most viewed pages per ten-minute window, sliding every five seconds."""
    parsed = parse_log(ACCESS_LOG.read(spark, source), zone)
    views = get_watermarked_views(exclude_static_assets(parsed.kept), delay)
    rankings = page_ranking(views, top, lateness)
    late_views = get_dropped_late_views(views, lateness)
    overwrite_outputs(
        output, rankings=rankings, late=late_views, rejected=parsed.rejected
    )


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in ten-minute windows sliding every five seconds, however late."""
    views = load_page_requests(spark, data_dir).filter(is_page_view())
    span_counts = sliding.count_spans(
        sliding.with_window_span(views, "event_time", PAGE_WINDOWS), ["url"]
    )
    return sliding.count_per_window(span_counts, ["url"], PAGE_WINDOWS)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed pages per window, with one minute of allowed lateness."""
    requests = load_page_requests(spark, data_dir).select(
        "seq", "event_time", "method", "url"
    )
    return page_ranking(get_watermarked_views(requests))


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's page ranking as an aligned text leaderboard."""
    return format_leaderboard(hot_pages(spark, data_dir), "url", "page", "views")


def late_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views that arrived too late for every window they belong to."""
    return get_dropped_late_views(
        get_watermarked_views(load_page_requests(spark, data_dir))
    )


def page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count updates that late views trigger in windows that have already fired."""
    return compute_count_revisions(
        get_watermarked_views(load_page_requests(spark, data_dir))
    )
