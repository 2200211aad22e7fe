"""Per-user, per-minute click counts by event time, ingestion time or processing time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp

from eventweir.jobs.clicks.feed import (
    CLICK_WATERMARK_DELAY,
    register_clicks_view,
    get_event_order,
    load_clicks,
)
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.folders import (
    append_stream,
    read_output,
    overwrite_outputs,
    update_stream,
)
from eventweir.sinks.keyed_tables import FolderTable
from eventweir.sources.feeds import USER_CLICKS
from eventweir.streaming.replay import replay
from eventweir.streaming.run import DISABLE_NO_DATA_BATCHES, StreamRun
from eventweir.streaming.watermarks import with_watermark

WINDOW_SIZE = timedelta(minutes=1)
WINDOW_SLIDE = timedelta(seconds=30)


def compute_tumbling_counts(
    clicks: DataFrame, time_column: str = "event_time"
) -> DataFrame:
    """Count each user's clicks with a non-null URL in one-minute windows of ``time_column``."""
    return aggregate_windows(
        clicks, ["username"], time_column, WINDOW_SIZE, cnt=count("click_url")
    )


def compute_hopping_counts(clicks: DataFrame) -> DataFrame:
    """Count each user's clicks in one-minute windows that slide every 30 seconds.

    Clicks with a null username get a count of 0.
    """
    return aggregate_windows(
        clicks,
        ["username"],
        "event_time",
        WINDOW_SIZE,
        WINDOW_SLIDE,
        cnt=count("username"),
    )


def count_clicks(
    spark: SparkSession, source: str, output: str, hopping: bool = False
) -> None:
    """Write per-user click counts in one-minute windows, sliding by 30 seconds if ``hopping``."""
    clicks = register_clicks_view(USER_CLICKS.read(spark, source))
    counts = (
        compute_hopping_counts(clicks.kept)
        if hopping
        else compute_tumbling_counts(clicks.kept)
    )
    overwrite_outputs(output, counts=counts, rejected=clicks.rejected)


def stream_click_counts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    hopping: bool = False,
    delay: timedelta = CLICK_WATERMARK_DELAY,
) -> None:
    """Append per-user click counts as each one-minute event-time window closes."""
    clicks = register_clicks_view(run.read(spark, USER_CLICKS, source))
    watermarked_df = run.watermarked(clicks.kept, "event_time", delay)
    counts = (
        compute_hopping_counts(watermarked_df)
        if hopping
        else compute_tumbling_counts(watermarked_df)
    )
    run.execute(
        spark,
        counts=append_stream(counts, f"{output}/counts"),
        rejected=append_stream(clicks.rejected, f"{output}/rejected"),
    )


def get_wall_clock_table(output: str) -> FolderTable:
    """Return the output table of ``stream_wall_clock_counts``."""
    return FolderTable(f"{output}/counts", ["window_start", "username"])


def stream_wall_clock_counts(
    spark: SparkSession, run: StreamRun, source: str, output: str
) -> None:
    """Upsert per-user click counts for one-minute processing-time windows as rows arrive.

    Each click is timestamped with the start of its micro-batch. Spark records that time in the
    checkpoint, so a retried batch is counted in the same window.
    """
    source_df = run.read(spark, USER_CLICKS, source, in_any_order=True)
    clicks = source_df.withColumn("seen_at", current_timestamp())
    counts = compute_tumbling_counts(
        with_watermark(clicks, "seen_at", WINDOW_SIZE), "seen_at"
    )
    counts_writer = update_stream(counts, get_wall_clock_table(output).upsert)
    run.execute(spark, DISABLE_NO_DATA_BATCHES, counts=counts_writer)


def click_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user click counts in one-minute tumbling event-time windows."""
    return compute_tumbling_counts(load_clicks(spark, data_dir))


def click_hopping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user click counts in one-minute event-time windows sliding every 30 seconds."""
    return compute_hopping_counts(load_clicks(spark, data_dir))


def click_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user click counts in one-minute windows of collector ingestion time."""
    return compute_tumbling_counts(USER_CLICKS.load(spark, data_dir), "arrived_at")


def click_tumbling_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_click_counts`` and return the counts."""
    output = replay(
        spark, stream_click_counts, data_dir, [USER_CLICKS], get_event_order()
    )
    return read_output(spark, f"{output}/counts")


def wall_clock_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_wall_clock_counts`` and return the counts.

    The windows depend on when the replay runs.
    """
    output = replay(spark, stream_wall_clock_counts, data_dir, [USER_CLICKS], ["seq"])
    return get_wall_clock_table(output).read(spark)
