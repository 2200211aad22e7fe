"""DuckDB SQL reference implementations of the shop queries."""

from eventweir.jobs.sql_fragments import (
    VALID_TIME_PREDICATE,
    build_leaderboards_sql,
    build_timestamp_sql,
)

_VIEWS = f"""
    SELECT * FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND {VALID_TIME_PREDICATE}
"""

_HOUR_BOUNDS = f"""
    {build_timestamp_sql("ts_s // 3600 * 3600")} AS window_start,
    {build_timestamp_sql("ts_s // 3600 * 3600 + 3600")} AS window_end
"""


def _build_sliding_counts_sql(views_sql: str) -> str:
    return f"""
        SELECT item_id,
               {build_timestamp_sql("(ts_s // 300 + step) * 300 - 3600")} AS window_start,
               {build_timestamp_sql("(ts_s // 300 + step) * 300")} AS window_end,
               count(*) AS cnt
        FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({views_sql}))
        GROUP BY ALL
    """


def _build_ranking_sql(views_sql: str) -> str:
    return f"""
        SELECT window_start, window_end,
               row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INT AS rn,
               item_id, cnt
        FROM ({_build_sliding_counts_sql(views_sql)})
        QUALIFY rn <= 5
    """


def build_item_leaderboards_sql(views_sql: str) -> str:
    """Build SQL that ranks the items in ``views_sql`` and formats them as text leaderboards."""
    return build_leaderboards_sql(
        _build_ranking_sql(views_sql), "item_id::VARCHAR", "item"
    )


ITEM_VIEW_COUNTS = _build_sliding_counts_sql(_VIEWS)

HOT_ITEMS = _build_ranking_sql(_VIEWS)

HOT_ITEMS_AFTER_RETRACTIONS = f"""
    SELECT item_id, window_start, window_end, cnt, rn FROM ({HOT_ITEMS})
"""

HOT_ITEMS_REPORT = build_item_leaderboards_sql(_VIEWS)

HOT_ITEMS_RANK_CHANGES = f"""
    WITH ranking AS (SELECT window_end, item_id, rn FROM ({HOT_ITEMS})),
    previous AS (
        SELECT window_end + INTERVAL 5 MINUTE AS window_end, item_id, rn AS previous_rn
        FROM ranking
    )
    SELECT window_end, item_id, previous_rn, rn,
           CASE WHEN previous_rn IS NULL THEN 'entered' WHEN rn IS NULL THEN 'left'
                WHEN rn < previous_rn THEN 'up' ELSE 'down' END AS movement
    FROM ranking FULL JOIN previous USING (window_end, item_id)
    WHERE previous_rn IS DISTINCT FROM rn
"""

HOT_ITEMS_BY_CATEGORY = f"""
    SELECT window_start, window_end, category_id,
           row_number() OVER (
               PARTITION BY window_start, category_id ORDER BY cnt DESC, item_id
           )::INT AS rn,
           item_id, cnt, viewers
    FROM (
        SELECT {_HOUR_BOUNDS}, category_id, item_id,
               count(*) AS cnt, count(DISTINCT user_id) AS viewers
        FROM ({_VIEWS})
        GROUP BY ALL
    )
    QUALIFY rn <= 5
"""

BEHAVIOR_RECORDS = """
    WITH messages AS (
        SELECT DISTINCT seq, string_split(payload, ',') AS field
        FROM topic_messages WHERE topic = 'hotitems'
    ),
    records AS (
        SELECT seq, TRY_CAST(field[1] AS BIGINT) AS user_id,
               TRY_CAST(field[2] AS BIGINT) AS item_id,
               TRY_CAST(field[3] AS BIGINT) AS category_id,
               field[4] AS behavior, TRY_CAST(field[5] AS BIGINT) AS ts_s
        FROM messages
        WHERE regexp_full_match(
            array_to_string(field[1:5], ','), '([+-]?[0-9]+,){3}[^,]*,[0-9]{1,10}')
          AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    )
    SELECT seq, ts_s IS NOT NULL AS is_valid, user_id, item_id, category_id, behavior, ts_s
    FROM messages LEFT JOIN records USING (seq)
"""

HOT_ITEMS_FROM_TOPIC = _build_ranking_sql(
    f"SELECT * FROM ({BEHAVIOR_RECORDS}) WHERE behavior = 'pv'"
)

BEHAVIOR_MESSAGES = """
    SELECT 'hotitems' AS topic, NULL::VARCHAR AS message_key,
           concat(user_id, ',', item_id, ',', category_id, ',', behavior, ',', ts_s) AS payload
    FROM user_behavior
"""

UNIQUE_VISITORS = f"""
    SELECT {_HOUR_BOUNDS}, count(DISTINCT user_id) AS visitors
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND {VALID_TIME_PREDICATE}
    GROUP BY ALL
"""

VIEW_TO_BUY_FUNNEL = f"""
    WITH events AS (
        SELECT *, row_number() OVER (ORDER BY ts_s, seq) AS place
        FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {VALID_TIME_PREDICATE}
    )
    SELECT pv.item_id, count(*) AS view_cnt,
           count(*) FILTER (cart.ts_s - pv.ts_s < 3600) AS carted_cnt,
           count(*) FILTER (buy.ts_s - pv.ts_s < 3600) AS bought_cnt
    FROM (FROM events WHERE behavior = 'pv') pv
    ASOF LEFT JOIN (FROM events WHERE behavior = 'cart') cart
        ON pv.user_id = cart.user_id AND pv.item_id = cart.item_id AND pv.place < cart.place
    ASOF LEFT JOIN (FROM events WHERE behavior = 'buy') buy
        ON pv.user_id = buy.user_id AND pv.item_id = buy.item_id AND cart.place < buy.place
    GROUP BY pv.item_id
"""
