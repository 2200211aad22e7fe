"""DuckDB SQL equivalents of the data quality queries."""

from eventweir.jobs.clicks.plain_sql import TIMED_CLICKS
from eventweir.jobs.quality.feeds import CHECKED_FEEDS
from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE


def _build_feed_quality_sql(feed: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, count(*) AS total_rows, count(*) - count(lag) AS bad_time_rows,
               count(*) - (
                   SELECT count(*) FROM (
                       SELECT DISTINCT COLUMNS(lambda c: c NOT IN ('seq', 'arrived_at')) FROM {feed}
                   )
               ) AS resent_rows,
               count(*) FILTER (lag > 0) AS out_of_order_rows, coalesce(max(lag), 0) AS max_lag_s
        FROM (
            SELECT if({VALID_TIME_PREDICATE}, ts_s, NULL) AS good,
                   max(good) OVER (ORDER BY seq) - good AS lag
            FROM {feed}
        )
    """


FEED_QUALITY = " UNION ALL ".join(
    _build_feed_quality_sql(feed.name) for feed in CHECKED_FEEDS
)

DELAY_LOSSES = f"""
    SELECT delay_ms, count(event_time) AS total_rows,
           count(*) FILTER (event_time < latest - to_milliseconds(delay_ms)) AS behind_rows,
           count(*) FILTER (
               latest - to_milliseconds(delay_ms)
                   >= date_trunc('minute', event_time) + INTERVAL 1 MINUTE
           ) AS dropped_rows
    FROM (
        SELECT *, unnest([0, 500, 1000, 2000, 3000, 5000, 10000])::BIGINT AS delay_ms
        FROM (
            SELECT event_time, max(event_time) OVER (
                ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
            FROM ({TIMED_CLICKS})
            UNION ALL
            SELECT NULL, NULL
        )
    )
    GROUP BY delay_ms
"""
