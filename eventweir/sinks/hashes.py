"""Key-value hash sinks that write the ``field_name`` and ``field_value`` columns."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from eventweir.sinks.keyed_tables import FolderTable

FIELDS_PER_COMMAND = 1_000


@dataclass(frozen=True)
class RedisHash:
    """A Redis hash sink. Each task opens one client with ``connect`` and sets fields in bulk."""

    connect: Callable[[], Any]
    name: str

    def set_fields(self, fields_df: DataFrame) -> None:
        """Upsert the given fields, leaving others unchanged. Field names must be unique."""
        fields_df.select("field_name", "field_value").foreachPartition(self._send)

    def _send(self, rows: Iterator[Row]) -> None:
        with self.connect() as client:
            while chunk := dict(islice(rows, FIELDS_PER_COMMAND)):
                client.hset(self.name, mapping=chunk)


@dataclass(frozen=True)
class FolderHash:
    """A hash sink backed by a directory on shared storage."""

    folder: str
    name: str

    def set_fields(self, fields_df: DataFrame) -> None:
        """Upsert the given fields, leaving others unchanged. Field names must be unique."""
        FolderTable(self.folder, ["field_name"]).upsert(
            fields_df.select("field_name", "field_value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        fields_df = FolderTable(self.folder, ["field_name"]).read(spark)
        return fields_df.select(
            lit(self.name).alias("hash_name"), "field_name", "field_value"
        )


def open_hash(
    target: str, name: str, options: Mapping[str, str] | None = None
) -> FolderHash | RedisHash:
    """Return a sink for hash ``name`` at a ``redis://`` or ``rediss://`` URL, or in a directory."""
    if target.startswith(("redis://", "rediss://")):
        return RedisHash(
            partial(_create_redis_client, target, dict(options or {})), name
        )
    return FolderHash(f"{target}/{name}", name)


def _create_redis_client(url: str, options: Mapping[str, str]) -> Any:
    try:
        import redis
    except ImportError as exc:
        raise ImportError(
            "a Redis target needs the redis package on every executor"
        ) from exc
    return redis.Redis.from_url(url, **options)
