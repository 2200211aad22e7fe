"""Skew-tolerant join of a per-key aggregate back to rows that may contain hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` (one row per key) so that adaptive execution can split skewed partitions.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, and it
    would skip the shuffle for a DataFrame that was just grouped by ``keys``. Using a struct as
    the join key preserves that shuffle and also makes the join null-safe.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )
