"""DuckDB reference implementations of the listing queries."""

from eventweir.jobs.sql_fragments import PARSED_EVENTTIME

_LISTINGS = f"""
    SELECT seq, item_id, item_type, {PARSED_EVENTTIME} AS listed_at, price
    FROM shop_listings WHERE listed_at IS NOT NULL
"""

_TOP_PRICE = "max(if(isfinite(price), price, NULL))"

MAX_PRICE_OVER_PERIOD = f"""
    SELECT *, {_TOP_PRICE} OVER (
        PARTITION BY item_type ORDER BY listed_at RANGE INTERVAL 2 MINUTE PRECEDING) AS max_price
    FROM ({_LISTINGS})
"""

MAX_PRICE_OVER_ROWS = f"""
    SELECT *, {_TOP_PRICE} OVER (
        PARTITION BY item_type ORDER BY listed_at, seq ROWS 2 PRECEDING) AS max_price
    FROM ({_LISTINGS})
"""

MAX_PRICE_SO_FAR = f"""
    SELECT *,
           {_TOP_PRICE} OVER (PARTITION BY item_type ORDER BY listed_at, seq) AS max_price_by_row,
           {_TOP_PRICE} OVER (PARTITION BY item_type ORDER BY listed_at) AS max_price_by_time
    FROM ({_LISTINGS})
"""
