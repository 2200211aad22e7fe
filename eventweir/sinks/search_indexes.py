"""Search index sinks that write the ``doc_id`` and ``document`` (JSON string) columns.

Documents with an ID are upserted. Documents with a null ID are always appended.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)

from eventweir.operators.ranking import latest_per_key
from eventweir.sinks.folders import BATCH_COLUMN, BatchLog

DOCUMENTS_PER_REQUEST = 1_000
REQUEST_TIMEOUT_SECONDS = 60


class BulkIndexError(RuntimeError):
    """Raised when the index rejects one or more documents."""


@dataclass(frozen=True)
class BulkIndex:
    """An index sink that uses the Elasticsearch or OpenSearch bulk API.

    ``post`` sends a request body and returns the parsed response. Any rejected document fails the
    task. A retry resends the whole partition, so delivery is at-least-once for documents without
    an ID.
    """

    post: Callable[[bytes], dict]
    name: str

    def put(self, documents: DataFrame) -> None:
        metadata = struct(lit(self.name).alias("_index"), col("doc_id").alias("_id"))
        action = to_json(struct(metadata.alias("index")), {"ignoreNullFields": "true"})
        entries_df = documents.select(
            concat_ws("\n", action, "document").alias("entry")
        )
        entries_df.foreachPartition(self._send)

    def _send(self, entries: Iterator[Row]) -> None:
        while chunk := list(islice(entries, DOCUMENTS_PER_REQUEST)):
            response = self.post("".join(f"{row.entry}\n" for row in chunk).encode())
            if response["errors"]:
                raise BulkIndexError(
                    f"{self.name} refused {_find_first_error(response['items'])}"
                )


@dataclass
class FolderIndex(BatchLog):
    """An index sink backed by a directory on shared storage."""

    name: str

    def put(self, documents: DataFrame) -> None:
        self.append(documents.select("doc_id", "document"))

    def read(self, spark: SparkSession) -> DataFrame:
        history_df = self.history(spark)
        latest_df = latest_per_key(
            history_df.filter(isnotnull("doc_id")), ["doc_id"], [BATCH_COLUMN]
        )
        current_df = latest_df.unionByName(history_df.filter(isnull("doc_id")))
        return current_df.select(
            lit(self.name).alias("index_name"), "doc_id", "document"
        )


def open_index(
    target: str, name: str, headers: Mapping[str, str] | None = None
) -> BulkIndex | FolderIndex:
    """Return a sink for index ``name`` at an HTTP(S) URL (using ``headers``), or in a directory."""
    if target.startswith(("http://", "https://")):
        return BulkIndex(
            partial(_post, f"{target.rstrip('/')}/_bulk", dict(headers or {})), name
        )
    return FolderIndex(f"{target}/{name}", name)


def _post(url: str, headers: Mapping[str, str], body: bytes) -> dict:
    request = Request(url, body, {"Content-Type": "application/x-ndjson", **headers})
    with urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return json.load(response)


def _find_first_error(items: Iterable[dict]) -> dict | None:
    return next((item["index"] for item in items if "error" in item["index"]), None)
