"""DuckDB SQL fragments shared by the ``plain_sql`` modules of several packages."""

VALID_TIME_PREDICATE = "ts_s >= 0 AND ts_s < 10000000000"

PARSED_EVENTTIME = r"""
    CASE WHEN regexp_full_match(
                  eventtime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND left(eventtime, 4) BETWEEN '1970' AND '2285'
         THEN TRY_CAST(eventtime AS TIMESTAMP) END
"""


def build_timestamp_sql(seconds_expr: str) -> str:
    """Build SQL that converts an expression in epoch seconds to a timestamp."""
    return f"make_timestamp(CAST({seconds_expr} AS BIGINT) * 1000000)"


def build_leaderboards_sql(ranking_sql: str, key_expr: str, label: str) -> str:
    """Build SQL that formats a ranking as one text leaderboard per window.

    ``key_expr`` must evaluate to a string.
    """
    return f"""
        SELECT window_end,
               'Window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.%g') || string_agg(
                   concat(chr(10), 'NO', rn, ': ', chr(9), '{label} = ', {key_expr},
                          repeat(' ', 11 - length({key_expr})), chr(9), 'views = ', cnt),
                   '' ORDER BY rn
               ) AS report
        FROM ({ranking_sql})
        GROUP BY window_end
    """
