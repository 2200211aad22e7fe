"""Apply a user-defined function to the rows of each key and time window."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from eventweir.functions.numbers import floor_to_multiple
from eventweir.functions.times import to_micros

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class WindowContext(NamedTuple):
    """The key and window bounds passed to the user-defined function. Bounds are in UTC."""

    key: tuple
    start: datetime
    end: datetime


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: timedelta,
    func: Callable[[WindowContext, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each key and tumbling window, passed as an Arrow table.

    ``func`` may return any number of rows matching ``schema``; the key and window bound columns
    are prepended. Each (key, window) group must fit in a worker's memory, so filter or
    pre-aggregate the input where the function allows it.
    """
    size_micros = to_micros(size)
    group_cols = [*keys, "_start"]
    input_cols = df.columns
    result_schema = StructType.fromDDL(schema)

    # There are many small windows, and applyInArrow would open an Arrow stream for each one.
    windowed_df = df.withColumn(
        "_start", floor_to_multiple(unix_micros(time_col), size_micros)
    )
    sized_df = windowed_df.withColumn(
        "_size", count("*").over(Window.partitionBy(*group_cols))
    )
    output_schema = StructType(
        windowed_df.select(*group_cols).schema.fields + result_schema.fields
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_groups(batches):
            group_keys = table.select(group_cols).take(offsets[:-1])
            values = table.select(input_cols)
            results = []
            for group_key, (start_offset, end_offset) in zip(
                group_keys.to_pylist(), pairwise(offsets)
            ):
                window_start = _EPOCH + timedelta(microseconds=group_key.pop("_start"))
                context = WindowContext(
                    tuple(group_key.values()), window_start, window_start + size
                )
                results.append(
                    func(context, values.slice(start_offset, end_offset - start_offset))
                )
            repeated_keys = group_keys.take(
                np.repeat(np.arange(len(results)), list(map(len, results)))
            )
            result_table = pa.concat_tables(results).select(result_schema.names)
            yield from pa.table(
                repeated_keys.columns + result_table.columns, output_schema.names
            ).to_batches()

    return (
        sized_df.sortWithinPartitions(*group_cols)
        .mapInArrow(process_partition, output_schema)
        .select(
            *keys,
            timestamp_micros("_start").alias("window_start"),
            timestamp_micros(col("_start") + size_micros).alias("window_end"),
            *result_schema.names,
        )
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield tables with the boundary offsets of their complete groups, buffering any partial group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        group_sizes, offsets = table["_size"], [0]
        while offsets[-1] < len(table):
            end_offset = offsets[-1] + group_sizes[offsets[-1]].as_py()
            if end_offset > len(table):
                break
            offsets.append(end_offset)
        pending = table.slice(offsets[-1]).to_batches()
        if len(offsets) > 1:
            yield table, offsets
