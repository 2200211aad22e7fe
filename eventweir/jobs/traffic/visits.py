"""Sessionize page views into visits by IP address."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by, struct

from eventweir.jobs.traffic.requests import is_page_view, load_page_requests
from eventweir.operators.sessions import with_session_start
from eventweir.plans.staging import materialize

VISIT_GAP = timedelta(seconds=30)


def sessionize_by_ip(views: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit, with its entry page, exit page and page view counts."""
    parsed = materialize(views.select("seq", "ip", "event_time", "url"), "page-views")
    sort_key = struct("event_time", "seq")
    return (
        with_session_start(parsed, ["ip"], "event_time", gap)
        .groupBy("ip", col("session_start").alias("first_time"))
        .agg(
            F.max("event_time").alias("last_time"),
            min_by("url", sort_key).alias("entry_url"),
            max_by("url", sort_key).alias("exit_url"),
            count("*").alias("cnt"),
            count_distinct("url").alias("distinct_urls"),
        )
    )


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored log, ending a visit after more than 30 seconds of inactivity."""
    return sessionize_by_ip(load_page_requests(spark, data_dir).filter(is_page_view()))
