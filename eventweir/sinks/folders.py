"""Parquet directory sinks for batch and streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventweir.session import get_shuffle_partitions
from eventweir.storage import SharedPath

BATCH_COLUMN = "batch"

# Spark pads part numbers to five digits; beyond that, file names no longer sort numerically.
MAX_ORDERED_FILES = 100_000


@dataclass
class BatchLog:
    """An append-only directory partitioned by batch ID, continued across runs. Single writer only."""

    folder: str
    _last: int | None = field(default=None, init=False, repr=False, compare=False)

    def append(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next batch partition. Only the first call lists the directory."""
        if self._last is None:
            names = SharedPath(rows.sparkSession, self.folder).child_names()
            batch_ids = [
                name.partition("=")[2]
                for name in names
                if name.startswith(f"{BATCH_COLUMN}=")
            ]
            self._last = max(map(int, batch_ids), default=-1)
        self._last += 1
        rows.write.parquet(f"{self.folder}/{BATCH_COLUMN}={self._last}")

    def history(self, spark: SparkSession) -> DataFrame:
        """Read all appended rows, including the ``batch`` partition column."""
        return spark.read.parquet(self.folder)


def create_outputs(output: str, **tables: DataFrame) -> None:
    """Write each table to ``<output>/<name>``, failing if that path already exists."""
    for name, df in tables.items():
        df.write.parquet(f"{output}/{name}")


def overwrite_outputs(output: str, **tables: DataFrame) -> None:
    """Write each table to ``<output>/<name>``, overwriting any existing data."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{output}/{name}")


def write_sorted(rows: DataFrame, sort_col: str, folder: str) -> None:
    """Overwrite ``folder`` with files globally sorted by ``sort_col`` when read in name order."""
    num_files = min(get_shuffle_partitions(rows.sparkSession), MAX_ORDERED_FILES)
    sorted_df = rows.repartitionByRange(num_files, sort_col).sortWithinPartitions(
        sort_col
    )
    sorted_df.write.mode("overwrite").parquet(folder)


def append_stream(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that appends a stream to ``folder`` with exactly-once semantics."""
    return rows.writeStream.format("parquet").option("path", folder)


def update_stream(
    aggregated_df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn`` with the aggregate rows each micro-batch updates.

    The rows hold totals rather than deltas, so replaying a batch to a keyed sink is idempotent.
    """
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda rows, _: write_fn(rows)
    )


def write_batch(rows: DataFrame, folder: str, number: int) -> None:
    """Write the partition for batch ``number``, unless a previous attempt completed it.

    Completed files are never rewritten, since a consumer may already have read them. The rows are
    still computed, using the ``noop`` sink, because that commits a streaming query's state.
    """
    batch_path = f"{folder}/{BATCH_COLUMN}={number}"
    is_complete = SharedPath(rows.sparkSession, f"{batch_path}/_SUCCESS").exists()
    rows.write.format("noop" if is_complete else "parquet").mode("overwrite").save(
        batch_path
    )


def register_output(spark: SparkSession, table: str, folder: str, schema: str) -> None:
    """Register an output directory in the catalog as an external table, if not yet registered."""
    location = SharedPath(spark, folder)
    if not spark.catalog.tableExists(table):
        location.make_folder()
        spark.catalog.createTable(
            table,
            location.uri,
            "parquet",
            StructType.fromDDL(schema),
            recursiveFileLookup="true",
        )
    metadata_json = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [table]
    ).first()[0]
    if (
        SharedPath(spark, unquote(json.loads(metadata_json)["location"])).uri
        != location.uri
    ):
        raise ValueError(f"the table {table} exists and is not stored in {folder}")


def read_output(spark: SparkSession, *folders: str) -> DataFrame:
    """Read and union output directories that share a schema, dropping the ``batch`` column."""
    return reduce(DataFrame.unionByName, map(spark.read.parquet, folders)).drop(
        BATCH_COLUMN
    )
