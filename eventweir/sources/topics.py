"""Read a topic from Kafka or from a directory of stored messages."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft

from eventweir.sources.feeds import TOPIC_MESSAGES
from eventweir.streaming.incremental import MicroBatch
from eventweir.streaming.run import StreamRun

KAFKA_SCHEME = "kafka://"

# Offsets are unique only within a partition, so the partition ID is packed into seq's low bits.
PARTITION_BITS = 16


def read_topic(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a stream with ``seq``, ``topic``, ``payload`` and ``arrived_at`` columns.

    ``source`` is ``kafka://host:port[,host:port]`` or a path to stored messages. ``options``
    are passed to Spark's Kafka connector, which the deployment must provide.
    """
    if not source.startswith(KAFKA_SCHEME):
        return run.read(spark, TOPIC_MESSAGES, source).filter(col("topic") == topic)
    kafka_options = build_kafka_read_options(run, source, topic, options or {})
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def build_kafka_read_options(
    run: StreamRun, source: str, topic: str, options: Mapping[str, str]
) -> dict[str, str]:
    """Build the Kafka source options for subscribing to ``topic``."""
    if any(name.lower() == "maxoffsetspertrigger" for name in options):
        raise ValueError(
            "limit batches with max_messages, so that a final run knows of the limit"
        )
    rate_limit = (
        {"maxOffsetsPerTrigger": str(run.max_messages)} if run.max_messages else {}
    )
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
        **rate_limit,
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the stored message schema."""
    return kafka_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq"),
        "topic",
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
    )


def make_message_deduplicator(source: str) -> Callable[[MicroBatch], DataFrame]:
    """Return a function that drops redelivered messages from each micro-batch of ``source``.

    Kafka needs no deduplication because Spark reads each offset once. Stored messages can be
    redelivered after any delay, so every ``seq`` is kept in state. A message is never treated as
    a duplicate based on its age.
    """
    return (
        (lambda batch: batch.rows)
        if source.startswith(KAFKA_SCHEME)
        else _drop_redelivered_messages
    )


def _drop_redelivered_messages(batch: MicroBatch) -> DataFrame:
    seq_df = batch.rows.select("seq")
    # The range filter lets Parquet min/max statistics skip state outside the batch's seq range.
    in_range = col("seq").between(*seq_df.agg(F.min("seq"), F.max("seq")).first())
    seen_df = batch.recall("messages", ["seq"], like=seq_df).filter(in_range)
    new_df = batch.reuse(
        batch.rows.dropDuplicates(["seq"]).join(seen_df, "seq", "left_anti")
    )
    batch.remember("messages", ["seq"], new_df.select("seq"))
    return new_df
