"""Topic sinks that publish text messages from the ``message_key`` and ``payload`` columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir.operators.ranking import latest_per_key
from eventweir.sinks.folders import BATCH_COLUMN, BatchLog
from eventweir.sources.topics import KAFKA_SCHEME


def to_kafka_records(messages_df: DataFrame, topic: str) -> DataFrame:
    """Serialize messages to Kafka records with UTF-8 encoded keys and values."""
    return messages_df.select(
        lit(topic).alias("topic"),
        col("message_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic sink. Delivery is at-least-once, and a rejected message fails the job."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def publish(self, messages_df: DataFrame) -> None:
        records_df = to_kafka_records(messages_df, self.name)
        records_df.write.format("kafka").options(**self.write_options()).save()


@dataclass
class FolderTopic(BatchLog):
    """A topic sink on shared storage that stores the same records a broker would receive."""

    name: str

    def publish(self, messages_df: DataFrame) -> None:
        self.append(to_kafka_records(messages_df, self.name))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as ``topic``, ``message_key`` and ``payload`` columns."""
        return self._messages(spark).drop(BATCH_COLUMN)

    def read_compacted(self, spark: SparkSession) -> DataFrame:
        """Read the latest message for each key."""
        return latest_per_key(
            self._messages(spark), ["message_key"], [BATCH_COLUMN]
        ).drop(BATCH_COLUMN)

    def _messages(self, spark: SparkSession) -> DataFrame:
        return self.history(spark).select(
            "topic",
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("payload"),
            BATCH_COLUMN,
        )


def open_topic(
    target: str, name: str, options: Mapping[str, str] | None = None
) -> FolderTopic | KafkaTopic:
    """Return a sink for topic ``name`` on the brokers at a ``kafka://`` URL, or in a directory."""
    if target.startswith(KAFKA_SCHEME):
        return KafkaTopic(target.removeprefix(KAFKA_SCHEME), name, options or {})
    return FolderTopic(f"{target}/{name}", name)
