"""Streaming SQL over clicks that arrive as headerless CSV files."""

from datetime import timedelta

from pyspark.sql import SparkSession

from eventweir.jobs.ingest.live_sql import FILE_WATERMARK_DELAY, stream_csv_query
from eventweir.streaming.run import StreamRun

CLICK_SCHEMA = "username STRING, click_url STRING, eventtime STRING"

CLICKS_PER_MINUTE_SQL = """
    SELECT window.start AS window_start, window.end AS window_end, username,
           count(click_url) AS cnt
    FROM click_files
    GROUP BY window(event_time, '1 minute'), username
"""


def stream_click_files(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    sql: str = CLICKS_PER_MINUTE_SQL,
    delay: timedelta = FILE_WATERMARK_DELAY,
) -> None:
    """Run SQL over incoming CSVs (view click_files); by default, count clicks per minute."""
    table_args = "click_files", CLICK_SCHEMA, "eventtime"
    stream_csv_query(spark, run, source, output, *table_args, sql, delay)
