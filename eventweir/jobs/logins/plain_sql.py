"""DuckDB SQL reference implementations of the login queries."""

from eventweir.jobs.marketing.plain_sql import NUMBERED_AD_CLICKS
from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE, build_timestamp_sql

_ATTEMPTS = f"""
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS place
    FROM login_log WHERE user_id IS NOT NULL AND {VALID_TIME_PREDICATE}
"""

FAILURE_WINDOWS = f"""
    SELECT user_id, {build_timestamp_sql("start_s")} AS window_start,
           {build_timestamp_sql("start_s + 2")} AS window_end,
           min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s, count(*) AS fail_count
    FROM (SELECT *, unnest([ts_s - 1, ts_s]) AS start_s FROM ({_ATTEMPTS}))
    GROUP BY user_id, start_s
    HAVING count(*) >= 2 AND count(*) FILTER (event_type = 'success') = 0
"""

CONSECUTIVE_FAILURES = f"""
    WITH attempts AS ({_ATTEMPTS})
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.ts_s AS first_ts_s, b.ts_s AS last_ts_s, 'login fail' AS message
    FROM attempts a JOIN attempts b ON b.user_id = a.user_id AND b.place = a.place + 1
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.ts_s - a.ts_s < 2
"""

TAKEOVERS = f"""
    WITH attempts AS ({_ATTEMPTS})
    SELECT a.user_id, a.seq AS first_seq, a.ts_s AS first_ts_s,
           c.seq AS success_seq, c.ts_s AS success_ts_s, c.ip AS success_ip
    FROM attempts a
    JOIN attempts b ON b.user_id = a.user_id AND b.place = a.place + 1
    JOIN attempts c ON c.user_id = a.user_id AND c.place = a.place + 2
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'success'
      AND c.ts_s - a.ts_s < 10
"""

# A recursive CTE iterates over each account's attempts in order and assigns each to an episode.
FAILURE_EPISODES = f"""
    WITH RECURSIVE attempts AS MATERIALIZED (
        SELECT user_id, seq, ts_s, event_type = 'fail' AS failed,
               row_number() OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS place
        FROM login_log
        WHERE user_id IS NOT NULL AND {VALID_TIME_PREDICATE} AND event_type IN ('fail', 'success')
    ),
    walk AS (
        SELECT *, seq AS first_seq, ts_s AS first_ts_s FROM attempts WHERE place = 1
        UNION ALL
        SELECT a.*,
               if(w.failed AND a.ts_s < w.first_ts_s + 2, w.first_seq, a.seq),
               if(w.failed AND a.ts_s < w.first_ts_s + 2, w.first_ts_s, a.ts_s)
        FROM walk w JOIN attempts a ON a.user_id = w.user_id AND a.place = w.place + 1
    )
    SELECT user_id, first_seq, first_ts_s, max(ts_s) AS last_ts_s, count(*) AS fail_count
    FROM walk
    GROUP BY ALL
    HAVING bool_and(failed) AND count(*) >= 2
"""

ABUSE_WATCHLIST = f"""
    WITH alerts AS (
        SELECT user_id, {build_timestamp_sql("last_ts_s + 8 * 3600")}::DATE AS local_day,
               count(*) AS alerts
        FROM ({CONSECUTIVE_FAILURES})
        GROUP BY ALL
    ),
    excess AS (
        SELECT user_id, local_day, count(DISTINCT ad_id) AS ads, count(*) AS clicks
        FROM ({NUMBERED_AD_CLICKS})
        WHERE click_no > 10
        GROUP BY ALL
    )
    SELECT user_id, local_day, coalesce(alerts, 0) AS login_alerts,
           coalesce(ads, 0) AS capped_ads, coalesce(clicks, 0) AS dropped_clicks
    FROM alerts FULL JOIN excess USING (user_id, local_day)
"""

# Finds connected components by propagating the minimum user_id through the account-IP graph.
ABUSE_RINGS = """
    WITH RECURSIVE failures AS MATERIALIZED (
        SELECT DISTINCT user_id, ip FROM login_log
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL
    ),
    edges AS MATERIALIZED (
        SELECT 'u' || user_id AS here, 'i' || ip AS there FROM failures
        UNION ALL
        SELECT 'i' || ip, 'u' || user_id FROM failures
    ),
    labels (node, ring_id) USING KEY (node) AS (
        SELECT DISTINCT 'u' || user_id, user_id FROM failures
        UNION ALL
        SELECT there, min(labels.ring_id)
        FROM labels
        JOIN edges ON here = labels.node
        LEFT JOIN recurring.labels known ON known.node = there
        WHERE known.ring_id IS NULL OR labels.ring_id < known.ring_id
        GROUP BY there
    )
    SELECT DISTINCT user_id, ring_id,
           count(DISTINCT user_id) OVER ring AS ring_users,
           count(DISTINCT ip) OVER ring AS ring_ips
    FROM failures JOIN labels ON node = 'u' || user_id
    WINDOW ring AS (PARTITION BY ring_id)
"""
