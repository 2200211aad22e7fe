"""DuckDB SQL reference implementations of the traffic queries."""

from eventweir.jobs.sql_fragments import build_leaderboards_sql, build_timestamp_sql

_REQUESTS = r"""
    SELECT seq, field[1] AS ip, field[2] AS user_id,
           try_strptime(field[4], '%d/%m/%Y:%H:%M:%S') AS event_time,
           field[6] AS method, field[7] AS url
    FROM (SELECT seq, string_split(line, ' ') AS field FROM access_log)
    WHERE ip <> '' AND method <> '' AND url <> ''
      AND regexp_full_match(field[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND year(event_time) BETWEEN 1970 AND 2285
"""

_PAGE_VIEWS = rf"""
    SELECT *,
           max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 SECOND AS watermark,
           epoch_us(event_time) // 5000000 * 5 AS pane_s
    FROM ({_REQUESTS})
    WHERE NOT regexp_matches(url, '\.(css|js|ico|png|gif|svg|html|ttf|jpg)$')
    QUALIFY method = 'GET'
"""

_VIEWS_BY_WINDOW = f"""
    SELECT seq, url, watermark,
           {build_timestamp_sql("pane_s + 5 * step - 600")} AS window_start,
           {build_timestamp_sql("pane_s + 5 * step")} AS window_end
    FROM (SELECT *, unnest(range(1, 121)) AS step FROM ({_PAGE_VIEWS}))
"""

ACCESS_LOG_LINES = f"""
    SELECT seq, ip IS NOT NULL AS is_valid, ip, user_id, event_time, method, url
    FROM access_log LEFT JOIN ({_REQUESTS}) USING (seq)
"""

PAGE_VIEW_COUNTS = f"""
    SELECT url, window_start, window_end, count(*) AS cnt FROM ({_VIEWS_BY_WINDOW}) GROUP BY ALL
"""

HOT_PAGES = f"""
    SELECT window_start, window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url)::INT AS rn, url, cnt
    FROM (
        SELECT url, window_start, window_end, count(*) AS cnt
        FROM ({_VIEWS_BY_WINDOW})
        WHERE watermark IS NULL OR watermark < window_end + INTERVAL 60 SECOND
        GROUP BY ALL
    )
    QUALIFY rn <= 3
"""

HOT_PAGES_REPORT = build_leaderboards_sql(HOT_PAGES, "url", "page")

LATE_PAGE_REQUESTS = f"""
    SELECT seq, ip, user_id, event_time, method, url, watermark
    FROM ({_PAGE_VIEWS})
    WHERE watermark >= {build_timestamp_sql("pane_s + 600 + 60")}
"""

PAGE_COUNT_REVISIONS = f"""
    SELECT seq, url, window_start, window_end,
           count(*) OVER (PARTITION BY url, window_end ORDER BY seq) AS cnt
    FROM ({_VIEWS_BY_WINDOW})
    QUALIFY watermark >= window_end AND watermark < window_end + INTERVAL 60 SECOND
"""

WEB_VISITS = f"""
    WITH flagged AS (
        SELECT *, coalesce(event_time > lag(event_time) OVER (
            PARTITION BY ip ORDER BY event_time, seq) + INTERVAL 30 SECOND, true) AS opens
        FROM ({_PAGE_VIEWS})
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time, seq) AS visit
        FROM flagged
    )
    SELECT ip, min(event_time) AS first_time, max(event_time) AS last_time,
           first(url ORDER BY event_time, seq) AS entry_url,
           last(url ORDER BY event_time, seq) AS exit_url,
           count(*) AS cnt, count(DISTINCT url) AS distinct_urls
    FROM numbered
    GROUP BY ip, visit
"""
