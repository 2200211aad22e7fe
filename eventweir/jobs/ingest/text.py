"""Ingestion of text lines as input for the other jobs.

Each line contains a feed's columns as comma-separated values in schema order, excluding ``seq``
and ``arrived_at``. For the access log and documents feeds, the whole line is the value.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructField, StructType

from eventweir.functions.numbers import parse_epoch_seconds, parse_finite, parse_integer
from eventweir.operators.screening import Screened
from eventweir.sinks.console import preview_stream
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sinks.topics import open_topic
from eventweir.sources.feeds import (
    ACCESS_LOG,
    DOCUMENTS,
    TRANSPORT_COLUMNS,
    Feed,
    get_feed_by_name,
)
from eventweir.sources.lines import (
    assign_sequence_numbers,
    read_numbered_lines,
    read_socket,
)
from eventweir.sources.records import Field, RecordLayout, any_text
from eventweir.sources.topics import read_topic
from eventweir.storage import create_scratch_dir
from eventweir.streaming.run import StreamRun

_PARSERS = {
    "string": any_text,
    "bigint": parse_integer,
    "int": lambda text: parse_integer(text).try_cast("int"),
    "double": parse_finite,
}


def decode_lines(lines: DataFrame, feed: Feed) -> dict[str, DataFrame]:
    """Parse ``seq`` and ``line`` rows into a feed's ``records`` and the ``rejected`` lines.

    Any additional columns are treated as source metadata and preserved in both outputs.
    """
    schema = StructType.fromDDL(feed.schema)
    metadata_columns = lines.columns[2:]
    if feed in (ACCESS_LOG, DOCUMENTS):
        decoded = Screened(lines.toDF(*schema.names, *metadata_columns), {})
    else:
        payload_columns = [
            column for column in schema if column.name not in TRANSPORT_COLUMNS
        ]
        fields = [
            Field(column.name, index, _get_parser(column))
            for index, column in enumerate(payload_columns)
        ]
        timestamped_df = lines.withColumn("arrived_at", current_timestamp())
        decoded = RecordLayout(",", fields).decode(timestamped_df, "line")
    return {
        "records": decoded.kept.select(*schema.names, *metadata_columns),
        "rejected": decoded.rejected,
    }


def _get_parser(column: StructField) -> Callable[[Column], Column]:
    if column.name == "ts_s":
        return parse_epoch_seconds
    return _PARSERS[column.dataType.simpleString()]


def import_text(spark: SparkSession, source: str, output: str, feed: str) -> None:
    """Import text files into the named feed, using file and line order as the arrival order.

    Both records and rejected lines include file_name and line_no. A rerun overwrites both outputs
    and assigns each line the same seq as before.
    """
    overwrite_outputs(
        output,
        **decode_lines(read_numbered_lines(spark, source), get_feed_by_name(feed)),
    )


def append_socket_batch(batch_df: DataFrame, feed: Feed, output: str) -> None:
    """Append one micro-batch of socket lines to the outputs of ``capture_socket``."""
    for name, df in decode_lines(assign_sequence_numbers(batch_df), feed).items():
        df.write.mode("append").parquet(f"{output}/{name}")


def capture_socket(
    spark: SparkSession,
    host: str,
    port: int,
    output: str,
    feed: str,
    trigger: timedelta = timedelta(seconds=1),
) -> None:
    """Continuously append socket lines to the named feed, which multiple jobs can stream from.

    In-flight lines are lost when the job stops, so it does not resume from a checkpoint.
    """
    target_feed = get_feed_by_name(feed)
    writer = read_socket(spark, host, port).writeStream.foreachBatch(
        lambda batch_df, _: append_socket_batch(batch_df, target_feed, output)
    )
    StreamRun(create_scratch_dir(spark, "socket"), trigger=trigger).execute(
        spark, capture=writer
    )


def publish_text(
    spark: SparkSession,
    source: str,
    target: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish each line of the source text files as a message with a null key."""
    messages = spark.read.text(source).select(
        lit(None).cast("string").alias("message_key"), col("value").alias("payload")
    )
    open_topic(target, topic, options).publish(messages)


def watch_topic(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Print the first messages of each micro-batch of a topic."""
    messages = read_topic(spark, run, source, topic, options)
    run.execute(spark, preview=preview_stream(messages, topic))
