"""DuckDB SQL reference implementations of the marketing queries."""

from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE, build_timestamp_sql

NUMBERED_AD_CLICKS = f"""
    SELECT *, {build_timestamp_sql("ts_s + 8 * 3600")}::DATE AS local_day,
           row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY seq)::INT AS click_no
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND {VALID_TIME_PREDICATE}
"""

CAPPED_AD_CLICKS = f"SELECT * FROM ({NUMBERED_AD_CLICKS}) WHERE click_no <= 10"

AD_CLICK_BLACKLIST = f"""
    SELECT user_id, ad_id, local_day, seq, ts_s, 'Click ad over 10 times today.' AS message
    FROM ({NUMBERED_AD_CLICKS})
    WHERE click_no = 11
"""

PROVINCE_CLICK_COUNTS = f"""
    SELECT {build_timestamp_sql("(ts_s // 3600 + step - 24) * 3600")} AS window_start,
           {build_timestamp_sql("(ts_s // 3600 + step) * 3600")} AS window_end,
           province, count(*) AS cnt
    FROM (SELECT *, unnest(range(1, 25)) AS step FROM ({CAPPED_AD_CLICKS}))
    GROUP BY ALL
"""

CHANNEL_COUNTS = f"""
    SELECT {build_timestamp_sql("(ts_ms // 5000 + step) * 5 - 3600")} AS window_start,
           {build_timestamp_sql("(ts_ms // 5000 + step) * 5")} AS window_end,
           channel, behavior, count(*) AS cnt
    FROM (
        SELECT *, unnest(range(1, 721)) AS step
        FROM market_actions
        WHERE ts_ms >= 0 AND ts_ms < 10000000000000 AND behavior IS DISTINCT FROM 'uninstall'
    )
    GROUP BY ALL
"""

CLICK_VERDICTS = f"""
    WITH periods AS (
        SELECT *, unnest(['lifetime', 'day']) AS cap_period FROM ({NUMBERED_AD_CLICKS})
    ),
    dated AS (
        SELECT cap_period, seq, user_id, ad_id, ts_s,
               if(cap_period = 'day', {build_timestamp_sql("ts_s - 5 * 3600")}::DATE, NULL) AS local_day
        FROM periods
    )
    SELECT *,
           CASE sign(row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY seq) - 11)
                WHEN -1 THEN 'passed' WHEN 0 THEN 'warned' ELSE 'dropped' END AS verdict
    FROM dated
"""

CREDITED_PURCHASES = f"""
    SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts_s AS buy_ts_s,
           c.seq AS click_seq, c.ad_id, c.province, c.ts_s AS click_ts_s
    FROM (FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND {VALID_TIME_PREDICATE}) b
    LEFT JOIN ({CAPPED_AD_CLICKS}) c
      ON c.user_id = b.user_id::VARCHAR AND c.ts_s BETWEEN b.ts_s - 86399 AND b.ts_s
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts_s DESC, c.seq DESC) = 1
"""
