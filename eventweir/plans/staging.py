"""Materialization and caching helpers that avoid recomputation per row, per job or across jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from eventweir.session import scoped_settings
from eventweir.storage import OwnFolder, create_scratch_dir

# Once a table is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Use small row groups and check their size on every row, so files with multi-MB rows stay splittable.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and later passes benefit
    from column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


class Scratch:
    """Context manager for intermediate tables on shared storage, which are deleted on exit.

    Any result needed after the ``with`` block must be passed to ``materialize`` inside it.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Write ``rows``, clean up the upstream shuffle files, and read the result back."""
        spark = rows.sparkSession
        scratch_dir = OwnFolder.in_scratch(spark, label)
        with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.mode("append").options(**_PARQUET_WRITE_OPTIONS).parquet(
                scratch_dir.path
            )
        stored_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
        self._folders[stored_df] = scratch_dir
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the ``with`` block to exit."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, e.g. to write several outputs."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the values are emitted by a single-row generator.
    """
    record = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(record)))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it has fewer partitions than that.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )
