"""DuckDB SQL equivalents of the payment queries."""

from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE

_PAYMENTS = f"""
    SELECT tx_id, seq AS pay_seq, order_id, ts_s AS pay_ts_s
    FROM order_log WHERE order_type = 'pay' AND tx_id <> '' AND {VALID_TIME_PREDICATE}
"""

_RECEIPTS = f"""
    SELECT tx_id, seq AS receipt_seq, channel, ts_s AS receipt_ts_s
    FROM receipt_log WHERE tx_id <> '' AND {VALID_TIME_PREDICATE}
"""

_LATEST_PER_TX = "QUALIFY seq = max(seq) OVER (PARTITION BY tx_id)"

_WITHIN_TOLERANCE = "receipt_ts_s - pay_ts_s BETWEEN -3 AND 5"

_STATUS = """
    CASE WHEN receipt_seq IS NULL THEN 'unmatched_pay'
         WHEN pay_seq IS NULL THEN 'unmatched_receipt' ELSE 'matched' END
"""

_CREATES = f"""
    WITH events AS (
        SELECT *, row_number() OVER (ORDER BY ts_s, seq) AS place
        FROM order_log WHERE order_id IS NOT NULL AND {VALID_TIME_PREDICATE}
    )
    SELECT c.seq AS create_seq, c.order_id, c.ts_s AS create_ts_s,
           if(p.ts_s - c.ts_s < 900, p.ts_s, NULL) AS pay_ts_s,
           if(p.ts_s - c.ts_s < 900, p.tx_id, NULL) AS tx_id
    FROM (FROM events WHERE order_type = 'create') c
    ASOF LEFT JOIN (FROM events WHERE order_type = 'pay') p
        ON c.order_id = p.order_id AND c.place < p.place
"""

ORDER_TIMEOUTS = f"""
    SELECT create_seq, order_id, create_ts_s, if(pay_ts_s IS NULL, 'timeout', 'paid') AS status,
           coalesce(pay_ts_s, create_ts_s + 900) AS decided_ts_s
    FROM ({_CREATES})
"""

ORDER_SETTLEMENTS = f"""
    SELECT create_seq, order_id,
           CASE WHEN pay_ts_s IS NULL THEN 'timeout'
                WHEN receipt_seq IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status,
           c.tx_id, pay_ts_s, channel
    FROM ({_CREATES}) c LEFT JOIN ({_RECEIPTS}) r ON r.tx_id = c.tx_id AND {_WITHIN_TOLERANCE}
    QUALIFY row_number() OVER (PARTITION BY create_seq ORDER BY receipt_ts_s, receipt_seq) = 1
"""

PAYMENT_RECEIPT_PAIRS = f"""
    SELECT pay_seq, receipt_seq, tx_id, order_id, pay_ts_s, channel, receipt_ts_s
    FROM ({_PAYMENTS}) JOIN ({_RECEIPTS}) USING (tx_id)
    WHERE {_WITHIN_TOLERANCE}
"""

RECONCILED_PAYMENTS = f"""
    SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, {_STATUS} AS status,
           order_id, pay_ts_s, channel, receipt_ts_s
    FROM ({_PAYMENTS} {_LATEST_PER_TX}) p
    FULL JOIN ({_RECEIPTS} {_LATEST_PER_TX}) r ON r.tx_id = p.tx_id AND {_WITHIN_TOLERANCE}
"""

RECONCILED_PAYMENTS_BY_ID = f"""
    SELECT tx_id, {_STATUS} AS status, order_id, pay_ts_s, channel, receipt_ts_s,
           receipt_ts_s - pay_ts_s AS delay_s
    FROM ({_PAYMENTS} {_LATEST_PER_TX}) FULL JOIN ({_RECEIPTS} {_LATEST_PER_TX}) USING (tx_id)
"""

# The recursive CTE scans each transaction's rows in order, flagging those that match a pending row.
RECONCILED_PAYMENTS_IN_ORDER = f"""
    WITH RECURSIVE events AS MATERIALIZED (
        SELECT *, pay_seq IS NULL AS is_receipt, coalesce(pay_ts_s, receipt_ts_s) AS ts_s,
               coalesce(pay_ts_s + 5, receipt_ts_s + 3) AS waits_until,
               row_number() OVER (
                   PARTITION BY tx_id ORDER BY ts_s, is_receipt, pay_seq, receipt_seq) AS place
        FROM ({_PAYMENTS} UNION ALL BY NAME {_RECEIPTS})
    ),
    walk AS (
        SELECT *, false AS matches FROM events WHERE place = 1
        UNION ALL
        SELECT e.*, NOT w.matches AND e.is_receipt <> w.is_receipt AND e.ts_s <= w.waits_until
        FROM walk w JOIN events e ON e.tx_id = w.tx_id AND e.place = w.place + 1
    ),
    unreplaced AS (
        SELECT * FROM walk
        WINDOW later AS (PARTITION BY tx_id ORDER BY place)
        QUALIFY matches OR lead(matches) OVER later
             OR coalesce(lead(ts_s) OVER later > waits_until, true)
    )
    SELECT tx_id, {_STATUS} AS status,
           pay_seq, order_id, pay_ts_s, receipt_seq, channel, receipt_ts_s
    FROM (
        SELECT tx_id, max(pay_seq) AS pay_seq, max(order_id) AS order_id,
               max(pay_ts_s) AS pay_ts_s, max(receipt_seq) AS receipt_seq,
               max(channel) AS channel, max(receipt_ts_s) AS receipt_ts_s
        FROM unreplaced
        GROUP BY tx_id, place - matches::INT
    )
"""
