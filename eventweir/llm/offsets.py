"""Distributed prefix sums that compute row offsets without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.plans.lookups import attach


def with_start_offset(
    df: DataFrame,
    size_col: str,
    bucket: Column,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` per ``keys`` in ``order_by`` order.

    ``bucket`` must be non-decreasing in that order. Rows are sorted only within buckets, and the
    task that processes a whole key sees just one total per bucket.
    """
    bucketed = df.withColumn("_bucket", bucket)
    bucket_totals = bucketed.groupBy(*keys, "_bucket").agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets = bucket_totals.select(
        *keys,
        "_bucket",
        _exclusive_prefix_sum(size_col, keys, ["_bucket"]).alias("_base")
    )
    start = col("_base") + _exclusive_prefix_sum(size_col, [*keys, "_bucket"], order_by)
    joined = attach(bucketed, bucket_offsets, [*keys, "_bucket"])
    return joined.withColumn("start", start).drop("_bucket", "_base")


def _exclusive_prefix_sum(
    size_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(size_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(size_col)
