"""Range-based salting for order-dependent operations: hot keys are split into contiguous slices.

A random salt would break the ordering that running totals and pattern matching depend on. Here
the salt is the index of the range containing the row, with range boundaries taken from a small
sample. Any set of split points gives the same result; the sample only affects load balancing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from eventweir.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

# Avoid over-splitting a small input when the session has many shuffle partitions.
BASE_SLICES, WORTHWHILE_SLICE_ROWS = 32, 10_000

# Caps the sample, the split point list and every per-slice aggregate, regardless of input size.
MAX_SLICES = 16_384

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SplitPoints:
    """Range boundaries on the ``order`` columns that split each hot key into slices."""

    keys: Sequence[str]
    order: Sequence[str]
    hot_hashes: Sequence[int]
    points: Sequence[str]
    point_type: StructType

    def __len__(self) -> int:
        return len(self.points)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _key_hash(self.keys).isin(list(self.hot_hashes))

    def with_slice_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice number that increases in sort order for hot keys and is 0 for other keys."""
        sliced_df = df.withColumn(output_col, lit(0))
        if not self.points:
            return sliced_df
        points_json = lit(f"[{','.join(self.points)}]")
        points = from_json(
            points_json, ArrayType(self.point_type), _LOSSLESS_JSON_OPTIONS
        )
        position = when(self.is_hot(), _position(self.keys, self.order)).cast(
            self.point_type
        )
        sliced_df = sliced_df.withColumn("_position", position)
        slice_no = col(output_col)

        # Binary search with one projection per step. A higher-order function would be interpreted
        # rather than code-generated, which is much slower.
        for stride in (1 << bit for bit in reversed(range(len(self).bit_length()))):
            should_advance = get(points, slice_no + (stride - 1)) <= col("_position")
            sliced_df = sliced_df.withColumn(
                output_col, slice_no + when(should_advance, stride).otherwise(0)
            )
        return sliced_df.drop("_position")


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: int | None = None,
    min_rows: int = 1,
    total: int | None = None,
) -> SplitPoints:
    """Sample ``df`` and compute split points for every key larger than a shuffle partition.

    Each slice holds about ``1 / slices`` of the input. Split points are sampled rows, so every
    slice except a key's last has at least ``min_rows`` rows if ``order`` is unique within a key.
    If ``keys`` is empty, the whole input is treated as one hot key. Pass the row count as
    ``total`` to avoid a ``count()``.
    """
    total = df.count() if total is None else total
    slices = slices or _choose_slice_count(
        total, get_shuffle_partitions(df.sparkSession)
    )
    samples_per_slice = max(SAMPLES_PER_SLICE, min_rows)
    sample_size = min(slices * samples_per_slice, MAX_SLICES * SAMPLES_PER_SLICE)
    positions_df = df.sample(min(1.0, sample_size / max(total, 1)), seed=0).select(
        _position(keys, order).alias("position")
    )
    sample = (
        positions_df.orderBy("position")
        .limit(2 * sample_size)
        .select(
            "position.key_hash",
            to_json("position", _LOSSLESS_JSON_OPTIONS).alias("point"),
        )
        .collect()
    )
    hot_hashes, points = [], []
    for key_hash, key_rows in groupby(sample, key=lambda row: row.key_hash):
        key_points = [row.point for row in key_rows]
        if not keys or len(key_points) > samples_per_slice * SLICES_PER_PARTITION:
            hot_hashes.append(key_hash)
            points += key_points[samples_per_slice::samples_per_slice]
    return SplitPoints(
        keys, order, hot_hashes, points, positions_df.schema[0].dataType.toNullable()
    )


def _choose_slice_count(row_count: int, num_partitions: int) -> int:
    return min(
        num_partitions * SLICES_PER_PARTITION,
        max(BASE_SLICES, row_count // WORTHWHILE_SLICE_ROWS),
    )


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("key_hash"), *order)


def _key_hash(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags (a, null) and (null, a) would collide.
    return xxhash64(lit(0), *keys, *(isnull(key) for key in keys))
