"""DuckDB SQL equivalents of the sensor queries."""

from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE, build_timestamp_sql

_READINGS = "SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND isfinite(temperature)"
_TIMED_READINGS = f"{_READINGS} AND {VALID_TIME_PREDICATE}"
_TIMED_ROWS = f"SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND {VALID_TIME_PREDICATE}"
_ARRIVAL_WINDOW = "WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)"
_TAG = "if(temperature > 30, 'high', 'low')"


def _build_tumbling_bounds_sql(seconds: int) -> str:
    start = build_timestamp_sql(f"ts_s // {seconds} * {seconds}")
    return f"{start} AS window_start, {start} + INTERVAL {seconds} SECOND AS window_end"


FIRST_SENSOR_TEMPERATURES = """
    SELECT sensor_id AS id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_1'
"""

ID_HASHES = """
    WITH hashed AS (
        SELECT *, list_reduce(
            list_prepend(0::BIGINT, flatten(list_transform(
                list_transform(regexp_extract_all(sensor_id, '(?s).'), lambda c: unicode(c)),
                lambda p: if(p < 65536, [p], [55232 + (p >> 10), 56320 + (p & 1023)])
            ))),
            lambda h, unit: (31 * h + unit) & 4294967295
        ) AS hash
        FROM sensor_readings
    )
    SELECT seq, sensor_id, ts_s,
           if(sensor_id IS NULL, NULL,
              ((hash * 20 + 1 + 2147483648) & 4294967295) - 2147483648)::INT AS id_hash
    FROM hashed
"""

ID_PIECES = """
    SELECT seq, piece_no::INT AS piece_no, sensor_id, ts_s, word, length(word)::INT AS word_length
    FROM (
        SELECT *, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS piece_no
        FROM (
            SELECT *, string_split(rtrim(sensor_id, '_'), '_') AS pieces
            FROM sensor_readings WHERE rtrim(sensor_id, '_') <> ''
        )
    )
"""

AVERAGES = f"""
    SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temperature
    FROM ({_READINGS}) GROUP BY ALL
"""

LOWEST_SO_FAR = f"""
    SELECT seq, sensor_id, ts_s, min(temperature) OVER arrival AS min_temperature
    FROM ({_READINGS}) {_ARRIVAL_WINDOW}
"""

HOTTEST_SO_FAR = f"""
    SELECT r.seq, r.sensor_id, best.seq AS max_seq, best.ts_s AS max_ts_s,
           best.temperature AS max_temperature
    FROM (
        SELECT *, (min({{'coldness': -temperature, 'seq': seq}}) OVER arrival).seq AS best_seq
        FROM ({_READINGS}) {_ARRIVAL_WINDOW}
    ) r
    JOIN sensor_readings best ON best.seq = r.best_seq
"""

COUNT_WINDOWS = f"""
    SELECT sensor_id, (place + 9) // 10 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
           min(temperature) AS min_temperature
    FROM (SELECT *, row_number() OVER arrival AS place FROM ({_READINGS}) {_ARRIVAL_WINDOW})
    GROUP BY ALL
    HAVING count(*) = 10
"""

AVERAGE_CHANGELOG = f"""
    SELECT seq, true AS is_add, sensor_id,
           count(*) OVER arrival AS cnt, avg(temperature) OVER arrival AS avg_temperature
    FROM ({_READINGS}) {_ARRIVAL_WINDOW}
    UNION ALL
    SELECT seq, false, sensor_id, count(*) OVER earlier AS cnt, avg(temperature) OVER earlier
    FROM ({_READINGS})
    WINDOW earlier AS (
        PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY cnt > 0
"""

TOP_TEMPERATURES = f"""
    SELECT sensor_id,
           row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC)::INT AS rn,
           temperature
    FROM ({_READINGS})
    QUALIFY rn <= 2
"""

TUMBLING_STATS = f"""
    SELECT sensor_id, {_build_tumbling_bounds_sql(10)}, count(*) AS cnt, avg(temperature) AS avg_temperature
    FROM ({_TIMED_READINGS}) GROUP BY ALL
"""

TUMBLING_MINIMA = f"""
    SELECT sensor_id, {_build_tumbling_bounds_sql(10)},
           min(temperature) AS min_temperature, arg_max(ts_s, seq) AS last_ts_s
    FROM ({_TIMED_READINGS}) GROUP BY ALL
"""

MOVING_AVERAGES = f"""
    SELECT seq, sensor_id, ts_s,
           count(*) OVER recent AS cnt, avg(temperature) OVER recent AS avg_temperature
    FROM ({_TIMED_READINGS})
    WINDOW recent AS (PARTITION BY sensor_id ORDER BY ts_s, seq ROWS 2 PRECEDING)
"""

ARRIVAL_SLIDING_MINIMA = f"""
    SELECT sensor_id,
           time_bucket(INTERVAL 3 SECOND, make_timestamp(epoch_us(arrived_at)))
               - to_seconds(3 * step) AS window_start,
           window_start + INTERVAL 15 SECOND AS window_end, min(temperature) AS min_temperature
    FROM (SELECT *, unnest(range(5)) AS step FROM ({_READINGS}))
    GROUP BY ALL
"""

OUTLIERS = f"""
    SELECT seq, sensor_id, {_build_tumbling_bounds_sql(60)}, temperature,
           quantile_disc(temperature, 0.5) OVER (
               PARTITION BY sensor_id, ts_s // 60) AS median_temperature
    FROM ({_TIMED_READINGS})
    QUALIFY abs(temperature - median_temperature) > 10
"""

LATENESS_AUDIT = f"""
    SELECT seq, sensor_id, ts_s, max(ts_s) OVER (ORDER BY seq) AS max_ts_s,
           max_ts_s - 10 AS watermark_s, ts_s < watermark_s AS is_behind
    FROM sensor_readings WHERE {VALID_TIME_PREDICATE}
"""

WINDOW_SPANS = f"""
    SELECT sensor_id, {_build_tumbling_bounds_sql(3)}, count(*) AS cnt,
           {build_timestamp_sql("min(ts_s)")} AS first_time, {build_timestamp_sql("max(ts_s)")} AS last_time
    FROM (
        SELECT *, max(ts_s) OVER (
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS watermark_s
        FROM ({_TIMED_ROWS})
    )
    WHERE watermark_s IS NULL OR watermark_s < ts_s // 3 * 3 + 3
    GROUP BY ALL
"""

VALUE_JUMPS = f"""
    SELECT seq, sensor_id, lag(temperature) OVER arrival AS previous_temperature, temperature
    FROM ({_READINGS}) {_ARRIVAL_WINDOW}
    QUALIFY abs(temperature - previous_temperature) > 10
"""


def _build_sustained_rises_sql(readings_sql: str, time_expr: str, interval: int) -> str:
    """Build a query for temperature rises that are not followed by a fall within ``interval``.

    A recursive CTE labels each rise between two falls with the rise that started its timer.
    """
    return f"""
        WITH RECURSIVE moves AS (
            SELECT *, {time_expr} AS t, temperature - lag(temperature) OVER (
                PARTITION BY sensor_id ORDER BY {time_expr}, seq) AS change
            FROM ({readings_sql})
        ),
        rises AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY sensor_id, run ORDER BY t, seq) AS place,
                   struct_pack(seq, t, temperature) AS own
            FROM (
                SELECT sensor_id, seq, t, temperature,
                       count(if(change < 0, 1, NULL)) OVER later AS run,
                       min(if(change < 0, t, NULL)) OVER later AS fall_t
                FROM moves
                WINDOW later AS (PARTITION BY sensor_id ORDER BY t DESC, seq DESC)
                QUALIFY change > 0
            )
        ),
        walk AS (
            SELECT *, own AS rise FROM rises WHERE place = 1
            UNION ALL
            SELECT r.*, if(r.t < w.rise.t + {interval}, w.rise, r.own)
            FROM walk w
            JOIN rises r ON r.sensor_id = w.sensor_id AND r.run = w.run AND r.place = w.place + 1
        )
        SELECT DISTINCT sensor_id, rise.seq, rise.t, rise.temperature
        FROM walk
        WHERE fall_t IS NULL OR fall_t >= rise.t + {interval}
    """


SUSTAINED_RISES = f"""
    SELECT sensor_id, seq AS rise_seq, t AS rise_ts_s, t + 10 AS alert_ts_s
    FROM ({_build_sustained_rises_sql(_TIMED_READINGS, "ts_s", 10)})
"""

RISES_AND_MINIMA_BY_ARRIVAL = f"""
    SELECT 'rise' AS kind, sensor_id, make_timestamp(t) AS start_time,
           start_time + INTERVAL 10 SECOND AS end_time, temperature
    FROM ({_build_sustained_rises_sql(_READINGS, "epoch_us(arrived_at)", 10_000_000)})
    UNION ALL
    SELECT 'minimum', * FROM ({ARRIVAL_SLIDING_MINIMA})
"""

WINDOW_REVISIONS = f"""
    SELECT sensor_id, {_build_tumbling_bounds_sql(3)}, seq AS late_seq, count(*) OVER so_far AS cnt,
           {build_timestamp_sql("min(ts_s) OVER so_far")} AS first_time,
           {build_timestamp_sql("max(ts_s) OVER so_far")} AS last_time
    FROM (SELECT *, max(ts_s) OVER (ORDER BY seq) - 10 AS watermark_s FROM ({_TIMED_ROWS}))
    WINDOW so_far AS (PARTITION BY sensor_id, ts_s // 3 ORDER BY seq)
    QUALIFY watermark_s - (ts_s // 3 * 3 + 3) IN (0, 1)
    UNION ALL BY NAME
    FROM ({WINDOW_SPANS})
"""

SILENCES = f"""
    SELECT sensor_id, ts_s AS last_ts_s, ts_s + 60 AS alert_ts_s,
           place - lag(place, 1, 0) OVER (PARTITION BY sensor_id ORDER BY ts_s) AS cnt
    FROM (
        SELECT *, row_number() OVER heard AS place
        FROM ({_TIMED_ROWS})
        WINDOW heard AS (PARTITION BY sensor_id ORDER BY ts_s, seq)
        QUALIFY coalesce(lead(ts_s) OVER heard - ts_s >= 60, true)
    )
"""

SELECTED_READINGS = f"""
    SELECT unnest([{_TAG}, 'all']) AS selection, seq, {_TAG} AS tag, sensor_id, ts_s, temperature
    FROM ({_READINGS})
"""

ROUTED_READINGS = f"""
    SELECT seq, {_TAG} AS route, sensor_id, ts_s, temperature FROM ({_READINGS})
"""

HOTTEST_FIRST = """
    SELECT row_number() OVER (
               ORDER BY if(isfinite(temperature), temperature, NULL) DESC NULLS LAST, seq
           ) AS row_no,
           seq, sensor_id, ts_s, temperature
    FROM sensor_readings
"""

CSV_TABLE_ROWS = """
    SELECT sensor_id AS id, ts_s AS ts, rounded AS temperature
    FROM (SELECT *, TRY_CAST(temperature::VARCHAR AS DECIMAL(5, 2)) AS rounded FROM sensor_readings)
    WHERE length(sensor_id) <= 20 AND ts_s IS NOT NULL
      AND (temperature IS NULL OR rounded IS NOT NULL)
"""

TIMED_READINGS = f"SELECT sensor_id, ts_s, temperature FROM ({_TIMED_READINGS})"

LATEST_TEMPERATURES = f"""
    SELECT sensor_id, arg_max(temperature, seq) AS temperature FROM ({_READINGS}) GROUP BY ALL
"""

COUNTS_OF_SHORT_IDS = """
    SELECT sensor_id AS id, count(*) AS cnt
    FROM sensor_readings WHERE length(sensor_id) <= 20 GROUP BY ALL
"""

TOPIC_READINGS = rf"""
    SELECT seq, field[1] AS sensor_id, field[2]::BIGINT AS ts_s, field[3]::DOUBLE AS temperature,
           {build_timestamp_sql("field[2]")} AS event_time
    FROM (
        SELECT DISTINCT seq, string_split(payload, ',') AS field
        FROM topic_messages WHERE topic = 'sensor'
    )
    WHERE field[1] <> '' AND regexp_full_match(field[2], '[0-9]{{1,10}}')
      AND regexp_full_match(field[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(field[3] AS DOUBLE))
"""

TOPIC_COUNTS = f"""
    SELECT sensor_id AS message_key, concat(sensor_id, ',', count(*)) AS payload, count(*) AS cnt
    FROM ({TOPIC_READINGS}) GROUP BY sensor_id
"""
