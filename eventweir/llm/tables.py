"""Loaders and column helpers for the corpus tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_to_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, with null as empty, so even malformed text can reach Python."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold in ``[0, n_folds)`` from the CRC32 of ``doc_id``, reproducible in any system."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
