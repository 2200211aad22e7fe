"""State shared between micro-batches, stored as Parquet directories under the checkpoint.

Short-lived (*carried*) state lasts only for a window or a delay and is rewritten in full by every
batch. Long-lived (*remembered*) state holds a few rows per key; each batch writes only the keys it
updated, as a delta layer on top of the earlier ones. A batch reads the state recorded by the
previous batch and writes only under its own batch ID, so retries are idempotent.

Each layer is sorted by key hash bucket and written in small row groups. A batch filters on the
buckets of its own keys, and predicate pushdown lets the Parquet reader skip the rest.

A run deletes the directories it created once they are superseded. It never deletes directories
created by an earlier run.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from eventweir.storage import OwnFolder, SharedPath

LAYER_COLUMN = "_layer"
LAYERS_BEFORE_MERGE = 8
NUM_KEY_BUCKETS = 4096

_BUCKET_COLUMN = "_key_bucket"
_PARQUET_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.row.count.limit": "2048",
}


@dataclass
class BatchProgress:
    """A job's clock state after a batch, and the batch IDs of its active layers."""

    clock: list[int]
    layers: dict[str, list[int]] = field(default_factory=dict)


class LayeredStateStore:
    """Manages a job's checkpointed state for a single run."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._checkpoint = spark, checkpoint
        self._own: dict[str, OwnFolder] = {}
        self._superseded: dict[int, list[str]] = defaultdict(list)

    def carried(self, batch_id: int) -> str:
        return f"{self._checkpoint}/carried/{batch_id}"

    def layer(self, name: str, batch_id: int) -> str:
        return f"{self._remembered(name)}/{LAYER_COLUMN}={batch_id}"

    def claim(self, path: str) -> str:
        """Create the directory ``path``, unless it exists from a failed attempt at the same batch."""
        if not SharedPath(self._spark, path).exists():
            self._own[path] = OwnFolder(self._spark, path)
        return path

    def progress_after(self, batch_id: int) -> BatchProgress:
        return BatchProgress(**json.loads(self._progress_file(batch_id).read_text()))

    def finish(self, batch_id: int, progress: BatchProgress) -> None:
        """Save a batch's progress and delete state superseded by the previous, committed batch."""
        self._progress_file(batch_id).write_text(json.dumps(asdict(progress)))
        self._superseded[batch_id].append(self.carried(batch_id - 1))
        for path in self._superseded.pop(batch_id - 1, []):
            if owned_dir := self._own.pop(path, None):
                owned_dir.remove()

    def read_layers(
        self,
        name: str,
        batch_ids: Sequence[int],
        like: DataFrame,
        only: Column | None = None,
    ) -> DataFrame:
        """Read the given layers using the schema of ``like``, plus a column with each layer's ID.

        ``only`` is an optional predicate from ``build_bucket_filter``.
        """
        metadata_fields = (
            StructField(column, LongType()) for column in (_BUCKET_COLUMN, LAYER_COLUMN)
        )
        schema = StructType([*like.schema, *metadata_fields])
        reader = like.sparkSession.read.schema(schema).option(
            "basePath", self._remembered(name)
        )
        state_df = reader.parquet(
            *(self.layer(name, batch_id) for batch_id in batch_ids)
        )
        return (state_df if only is None else state_df.filter(only)).drop(
            _BUCKET_COLUMN
        )

    def take_for_merge(self, name: str, layers: list[int], batch_id: int) -> list[int]:
        """Pop and return the newest ``layers`` for batch ``batch_id`` to compact.

        Nothing is selected until there are ``LAYERS_BEFORE_MERGE`` layers. Compaction is size-tiered:
        an older layer is included only if the newer ones total at least half its size. Large layers
        are therefore rarely rewritten, and the layer count grows logarithmically with total size.
        """
        if len(layers) < LAYERS_BEFORE_MERGE:
            return []
        sizes = [
            SharedPath(self._spark, self.layer(name, layer)).size() for layer in layers
        ]
        to_merge = [layers.pop()]
        while layers and sizes[len(layers) - 1] <= 2 * sum(sizes[len(layers) :]):
            to_merge.append(layers.pop())
        self._superseded[batch_id] += [self.layer(name, layer) for layer in to_merge]
        return to_merge

    def _remembered(self, name: str) -> str:
        return f"{self._checkpoint}/remembered/{name}"

    def _progress_file(self, batch_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self.carried(batch_id)}/progress")


def build_layer_writer(rows: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer that clusters files and Parquet pages by the hash bucket of ``keys``."""
    bucketed_df = rows.withColumn(_BUCKET_COLUMN, _bucket(keys)).repartitionByRange(
        _BUCKET_COLUMN
    )
    return bucketed_df.sortWithinPartitions(_BUCKET_COLUMN).write.options(
        **_PARQUET_DATA_SKIPPING_OPTIONS
    )


def build_bucket_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that limits a layer scan to the key buckets present in ``rows``.

    Collects at most ``NUM_KEY_BUCKETS`` values to the driver. A layer written without buckets is
    read in full.
    """
    buckets = rows.agg(collect_set(_bucket(keys))).first()[0]
    # Building the list as SQL text takes one JVM call instead of one per bucket.
    in_list = ", ".join(f"{bucket}L" for bucket in buckets)
    return (
        expr(f"{_BUCKET_COLUMN} IN ({in_list}) OR {_BUCKET_COLUMN} IS NULL")
        if buckets
        else lit(False)
    )


def get_latest_layer_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer that contains the key."""
    layer_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(LAYER_COLUMN)))
    return (
        rows.withColumn(LAYER_COLUMN, layer_rank)
        .filter(col(LAYER_COLUMN) == 1)
        .drop(LAYER_COLUMN)
    )


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(struct(*keys)), lit(NUM_KEY_BUCKETS))
