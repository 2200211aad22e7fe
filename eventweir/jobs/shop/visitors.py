"""Unique visitor counts: exact (batch or streaming) and approximate (HyperLogLog sketches)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from eventweir.jobs.shop.views import load_views, validate_views
from eventweir.operators.windows import aggregate_windows, count_distinct_per_window
from eventweir.sinks.folders import append_stream, read_output, overwrite_outputs
from eventweir.sources.feeds import USER_BEHAVIOR
from eventweir.storage import create_scratch_dir
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# 2^15 HyperLogLog registers: at most 32 KiB per hour, for a standard error of 0.6%.
SKETCH_PRECISION = 15


def count_hourly_visitors(views: DataFrame) -> DataFrame:
    """Return exact distinct user counts per hour for a batch or watermarked streaming input."""
    counts = count_distinct_per_window(views, "user_id", "event_time", HOUR)
    return counts.withColumnRenamed("cnt", "visitors")


def build_hourly_sketches(views: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of user IDs per hour."""
    sketch = hll_sketch_agg("user_id", SKETCH_PRECISION)
    return aggregate_windows(views, [], "event_time", HOUR, sketch=sketch)


def estimate_visitors(sketches: DataFrame, period: timedelta) -> DataFrame:
    """Merge hourly sketches to estimate distinct visitors per ``period`` of whole hours."""
    if period % HOUR:
        raise ValueError(f"hourly sketches cannot answer for periods of {period}")
    visitors = hll_sketch_estimate(hll_union_agg("sketch"))
    return aggregate_windows(sketches, [], "window_start", period, visitors=visitors)


def count_visitors(spark: SparkSession, source: str, output: str) -> None:
    """Write the exact number of distinct visitors per hour."""
    views = validate_views(USER_BEHAVIOR.read(spark, source), "user_id")
    overwrite_outputs(
        output, visitors=count_hourly_visitors(views.kept), rejected=views.rejected
    )


def sketch_visitors(spark: SparkSession, source: str, output: str) -> None:
    """Write hourly HyperLogLog sketches of visitors, which can be rolled up to longer periods."""
    views = validate_views(USER_BEHAVIOR.read(spark, source), "user_id")
    overwrite_outputs(output, sketches=build_hourly_sketches(views.kept))


def stream_visitors(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    delay: timedelta = timedelta(0),
) -> None:
    """Append each hour's exact visitor count when its window closes, then evict its state."""
    views = validate_views(run.read(spark, USER_BEHAVIOR, source), "user_id")
    visitors = count_hourly_visitors(run.watermarked(views.kept, "event_time", delay))
    run.execute(
        spark,
        visitors=append_stream(visitors, f"{output}/visitors"),
        rejected=append_stream(views.rejected, f"{output}/rejected"),
    )


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct visitors per hour."""
    return count_hourly_visitors(load_views(spark, data_dir, "user_id"))


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_visitors`` and return the hourly counts."""
    output = replay(spark, stream_visitors, data_dir, [USER_BEHAVIOR], ["ts_s", "seq"])
    return read_output(spark, f"{output}/visitors")


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily visitors from the sketches written by ``sketch_visitors``."""
    output = create_scratch_dir(spark, "visitors")
    sketch_visitors(spark, USER_BEHAVIOR.path_in(data_dir), output)
    sketches = read_output(spark, f"{output}/sketches")
    hourly = estimate_visitors(sketches, HOUR).select(lit("hour").alias("grain"), "*")
    daily = estimate_visitors(sketches, DAY).select(lit("day").alias("grain"), "*")
    return hourly.unionByName(daily)
