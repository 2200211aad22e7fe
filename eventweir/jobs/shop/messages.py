"""Encode and decode the behavior feed as comma-separated topic messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir.functions.text import to_delimited
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sinks.topics import open_topic
from eventweir.sources.feeds import TOPIC_MESSAGES, USER_BEHAVIOR
from eventweir.sources.records import BEHAVIOR_LAYOUT
from eventweir.storage import create_scratch_dir

BEHAVIOR_TOPIC = "hotitems"


def get_distinct_payloads(
    messages: DataFrame, topic: str = BEHAVIOR_TOPIC
) -> DataFrame:
    """Return ``seq`` and ``payload`` for each message on ``topic``, deduplicating redeliveries."""
    return messages.filter(col("topic") == topic).select("seq", "payload").distinct()


def decode_behavior(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = BEHAVIOR_TOPIC,
    strict: bool = False,
) -> None:
    """Decode stored messages into the behavior feed.

    Malformed records are quarantined with their payload, or fail the job if ``strict`` is set.
    """
    payloads = get_distinct_payloads(TOPIC_MESSAGES.read(spark, source), topic)
    columns = ["seq", *BEHAVIOR_LAYOUT.names]
    if strict:
        records = BEHAVIOR_LAYOUT.decode_strictly(payloads, "payload")
        overwrite_outputs(output, records=records.select(columns))
    else:
        decoded = BEHAVIOR_LAYOUT.decode(payloads, "payload")
        overwrite_outputs(
            output, records=decoded.kept.select(columns), rejected=decoded.rejected
        )


def publish_behavior(
    spark: SparkSession,
    source: str,
    target: str,
    topic: str = BEHAVIOR_TOPIC,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish every row of the behavior feed as a text message with a null key."""
    messages = USER_BEHAVIOR.read(spark, source).select(
        lit(None).cast("string").alias("message_key"),
        to_delimited(*BEHAVIOR_LAYOUT.names).alias("payload"),
    )
    open_topic(target, topic, options).publish(messages)


def behavior_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored behavior message into typed columns with an ``is_valid`` flag."""
    payloads = get_distinct_payloads(TOPIC_MESSAGES.load(spark, data_dir))
    return BEHAVIOR_LAYOUT.mark(payloads, "payload").drop("payload")


def behavior_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``publish_behavior`` against a new topic and return the published messages."""
    target = create_scratch_dir(spark, "topics")
    publish_behavior(spark, USER_BEHAVIOR.path_in(data_dir), target)
    return open_topic(target, BEHAVIOR_TOPIC).read(spark)
