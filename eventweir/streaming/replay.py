"""Replay stored feeds through a streaming job for backfills or verification."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from eventweir.plans.slicing import find_split_points
from eventweir.session import (
    SHUFFLE_PARTITIONS_KEY,
    scoped_settings,
    get_shuffle_partitions,
)
from eventweir.sources.feeds import Feed
from eventweir.storage import SharedPath, create_scratch_dir
from eventweir.streaming.run import RunMode, StreamRun

ROWS_PER_BATCH_CONF = "spark.eventweir.replay.rowsPerBatch"
MIN_ROWS_PER_PARTITION = 50_000
MAX_ROWS_PER_PARTITION = 1_000_000
MIN_BATCHES = 2

# Each task of a stateful operator reports a metric per partition, so driver load is quadratic in
# the partition count. Only more cores raise this limit; more rows produce more batches instead.
MAX_STATE_PARTITIONS = 64


def replay(
    spark: SparkSession,
    job: Callable[..., None],
    data_dir: str,
    feeds: Sequence[Feed],
    order: Sequence[Column | str] = ("seq",),
) -> str:
    """Replay entire feeds through ``job``, close its windows and return its output directory.

    The job is called as ``job(spark, run, *sources, output)``. The feeds are range-partitioned by
    ``order``, and the job resumes from its checkpoint for each range, which keeps its state small.
    Even a small feed is split once, so that it follows the same code path as a large one. When
    ``order`` is event time, no stored row is late.
    """
    work_dir = create_scratch_dir(spark, "replay")
    checkpoint_dir = f"{work_dir}/checkpoint"
    output_dir = f"{work_dir}/output"
    staged = [f"{work_dir}/staged/{feed.name}" for feed in feeds]
    inboxes = [f"{work_dir}/inbox/{feed.name}" for feed in feeds]
    dfs = [feed.load(spark, data_dir) for feed in feeds]
    row_count = sum(df.count() for df in dfs)

    with scoped_settings(
        spark,
        {SHUFFLE_PARTITIONS_KEY: str(_choose_state_partition_count(spark, row_count))},
    ):
        last_range_id = _stage_ranges(dfs, staged, order, row_count)
        for range_id in range(last_range_id + 1):
            _deliver_staged_range(spark, range_id, staged, inboxes)
            run = StreamRun(
                checkpoint_dir,
                RunMode.FINAL if range_id == last_range_id else RunMode.CATCH_UP,
            )
            job(spark, run, *(f"{input_dir}/*" for input_dir in inboxes), output_dir)
    return output_dir


def _get_rows_per_batch(spark: SparkSession) -> int:
    default = MAX_ROWS_PER_PARTITION * get_shuffle_partitions(spark)
    return int(spark.conf.get(ROWS_PER_BATCH_CONF, str(default)))


def _choose_state_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose the number of state partitions from the row count and the available cores.

    Spark never coalesces a stream's partitions, and each commits its own files for every batch.
    """
    size_based_count = min(rows // MIN_ROWS_PER_PARTITION, MAX_STATE_PARTITIONS)
    target_count = max(size_based_count, spark.sparkContext.defaultParallelism)
    return min(target_count, get_shuffle_partitions(spark))


def _stage_ranges(
    dfs: Sequence[DataFrame],
    staging_dirs: Sequence[str],
    order: Sequence[Column | str],
    rows: int,
) -> int:
    """Write ``dfs`` partitioned by shared ranges of ``order`` and return the last range ID.

    ``rows`` is the total row count across all of ``dfs``.
    """
    num_ranges = max(
        math.ceil(rows / _get_rows_per_batch(dfs[0].sparkSession)), MIN_BATCHES
    )
    keyed_dfs = [df.withColumn("_place", struct(*order)) for df in dfs]
    sort_keys_df = reduce(DataFrame.union, (df.select("_place") for df in keyed_dfs))
    sampled_points = find_split_points(
        sort_keys_df, [], ["_place"], slices=num_ranges, total=rows
    )
    split_points = replace(
        sampled_points, points=sampled_points.points[: num_ranges - 1]
    )
    for df, staging_dir in zip(keyed_dfs, staging_dirs):
        ranged_df = split_points.with_slice_number(df, "range").drop("_place")
        # Each task writes one file per range it holds, so a shuffle only pays off with many ranges.
        output_df = (
            ranged_df.hint("rebalance", "range")
            if num_ranges > MIN_BATCHES
            else ranged_df
        )
        output_df.write.partitionBy("range").parquet(staging_dir, compression="zstd")
    return len(split_points)


def _deliver_staged_range(
    spark: SparkSession, number: int, staged: Sequence[str], inboxes: Sequence[str]
) -> None:
    for staging_dir, input_dir in zip(staged, inboxes):
        SharedPath(spark, input_dir).make_folder()
        partition_dir = SharedPath(spark, f"{staging_dir}/range={number}")
        if partition_dir.exists():
            partition_dir.move_to(SharedPath(spark, f"{input_dir}/{number}"))
