"""Ingest sensor messages from a topic into a typed table, or publish counts to another topic."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from eventweir.functions.text import to_delimited
from eventweir.functions.times import from_epoch_seconds
from eventweir.jobs.sensors.stores import count_rows_by_sensor
from eventweir.sinks.folders import read_output, register_output
from eventweir.sinks.topics import open_topic
from eventweir.sources.feeds import TOPIC_MESSAGES
from eventweir.sources.records import SENSOR_LAYOUT
from eventweir.sources.topics import make_message_deduplicator, read_topic
from eventweir.storage import create_scratch_dir
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

SENSOR_TOPIC = "sensor"
COUNTS_TOPIC = "sensor_counts"
READINGS_TABLE = "topic_readings"
READINGS_SCHEMA = "seq BIGINT, sensor_id STRING, ts_s BIGINT, temperature DOUBLE, event_time TIMESTAMP"
BROKER_ORDER = ["arrived_at", "seq"]


def stream_topic_to_table(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    topic: str = SENSOR_TOPIC,
    table: str = READINGS_TABLE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Decode sensor messages into a typed table, and quarantine malformed ones.

    The table is stored at ``<output>/<table>`` and registered in the session catalog.
    """
    register_output(spark, table, f"{output}/{table}", READINGS_SCHEMA)
    records = SENSOR_LAYOUT.decode(
        read_topic(spark, run, source, topic, options), "payload"
    )

    def process_batch(batch: MicroBatch) -> None:
        event_time = from_epoch_seconds(col("ts_s")).alias("event_time")
        batch.append(
            **{table: batch.rows.select("seq", *SENSOR_LAYOUT.names, event_time)}
        )
        batch.afterwards(partial(spark.catalog.refreshTable, table))

    run_incrementally(
        run, records, process_batch, output, admit=make_message_deduplicator(source)
    )


def stream_counts_to_topic(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    target: str,
    topic: str = SENSOR_TOPIC,
    counts_topic: str = COUNTS_TOPIC,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish each sensor's running message count to another topic, keyed by sensor ID.

    Each micro-batch sends at most one update per key and batches are sent sequentially, so the
    latest message for a key always holds its current count.
    """
    records = SENSOR_LAYOUT.decode(
        read_topic(spark, run, source, topic, options), "payload"
    )
    sink = open_topic(target, counts_topic, options)

    def process_batch(batch: MicroBatch) -> None:
        batch_counts_df = count_rows_by_sensor(batch.rows)
        combined_df = batch_counts_df.union(
            batch.recall("counts", ["id"], like=batch_counts_df)
        )
        totals_df = batch.reuse(
            combined_df.groupBy("id").agg(F.sum("cnt").alias("cnt"))
        )
        batch.remember("counts", ["id"], totals_df)
        sink.publish(
            totals_df.select("id", to_delimited("id", "cnt")).toDF(
                "message_key", "payload"
            )
        )

    run_incrementally(
        run, records, process_batch, output, admit=make_message_deduplicator(source)
    )


def sensor_topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages through ``stream_topic_to_table`` and return the table's rows."""
    table = f"{READINGS_TABLE}_{uuid.uuid4().hex}"
    job = partial(stream_topic_to_table, table=table)
    try:
        output = replay(spark, job, data_dir, [TOPIC_MESSAGES], BROKER_ORDER)
    finally:
        # The files are deleted when the application exits, so don't leave a stale catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return read_output(spark, f"{output}/{table}")


def sensor_topic_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_counts_to_topic`` and return the latest update for each sensor."""
    target = create_scratch_dir(spark, "topics")
    job = partial(stream_counts_to_topic, target=target)
    replay(spark, job, data_dir, [TOPIC_MESSAGES], BROKER_ORDER)
    count = substring_index("payload", ",", -1).cast("bigint").alias("cnt")
    latest_updates_df = open_topic(target, COUNTS_TOPIC).read_compacted(spark)
    return latest_updates_df.select("message_key", "payload", count)
