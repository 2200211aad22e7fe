"""DuckDB reference implementations of the click queries."""

from eventweir.jobs.sql_fragments import PARSED_EVENTTIME, build_timestamp_sql

TIMED_CLICKS = f"""
    SELECT *, {PARSED_EVENTTIME} AS event_time FROM user_clicks WHERE event_time IS NOT NULL
"""

TUMBLING_COUNTS = f"""
    SELECT date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end, username, count(click_url) AS cnt
    FROM ({TIMED_CLICKS})
    GROUP BY ALL
"""

ARRIVAL_COUNTS = """
    SELECT date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end, username, count(click_url) AS cnt
    FROM user_clicks
    GROUP BY ALL
"""

HOPPING_COUNTS = f"""
    SELECT {build_timestamp_sql("(epoch_us(event_time) // 30000000 - step) * 30")} AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end, username, count(username) AS cnt
    FROM (SELECT *, unnest([0, 1]) AS step FROM ({TIMED_CLICKS}))
    GROUP BY ALL
"""

SESSIONS = f"""
    WITH flagged AS (
        SELECT *, coalesce(event_time > lag(event_time) OVER (
            PARTITION BY username ORDER BY event_time, seq) + INTERVAL 30 SECOND, true) AS opens
        FROM ({TIMED_CLICKS})
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY username ORDER BY event_time, seq) AS number
        FROM flagged
    )
    SELECT username, min(event_time) AS session_start,
           max(event_time) + INTERVAL 30 SECOND AS session_end, count(click_url) AS cnt
    FROM numbered
    GROUP BY username, number
"""
