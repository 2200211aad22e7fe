"""Streaming maximum listing price per item type over a window frame."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.times import parse_iso_time
from eventweir.jobs.listings.prices import (
    PARTITION_KEYS,
    PRECEDING_ROWS,
    PRICE_PERIOD,
    FrameType,
    register_listings_view,
    finite_price,
    with_max_price,
)
from eventweir.operators.ranking import top_n
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import SHOP_LISTINGS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import with_previous_n_rows, with_lookback_rows
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun


def stream_listing_prices(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    frame: FrameType = FrameType.PERIOD,
    period: timedelta = PRICE_PERIOD,
    delay: timedelta = timedelta(0),
) -> None:
    """Append each listing with its item type's recent max price once the watermark passes it."""
    listings = register_listings_view(run.read(spark, SHOP_LISTINGS, source))

    def process_batch(batch: MicroBatch) -> None:
        with_history_df = _with_listing_history(
            batch, batch.settle("listed_at"), frame, period
        )
        is_new = col("listed_at") >= batch.previous_watermark
        batch.append(
            listings=with_max_price(with_history_df, frame, period).filter(is_new)
        )

    run_incrementally(
        run, listings, process_batch, output, EventClock("listed_at", delay)
    )


def _with_listing_history(
    batch: MicroBatch, finalized_df: DataFrame, frame: FrameType, period: timedelta
) -> DataFrame:
    """Add the earlier listings that ``frame`` still needs and evict all others from state."""
    if frame == FrameType.PERIOD:
        return with_lookback_rows(batch, finalized_df, "listed_at", period)
    if frame == FrameType.ROWS:
        return with_previous_n_rows(
            batch, finalized_df, PARTITION_KEYS, ["listed_at", "seq"], PRECEDING_ROWS
        )
    listings = batch.with_carried("dearest", finalized_df)
    batch.carry(
        "dearest",
        top_n(listings, PARTITION_KEYS, [finite_price().desc()], 1).drop("rn"),
    )
    return listings


def listing_range_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored listings, adding each item type's max price over the last two minutes."""
    return _replay_frame(spark, data_dir, FrameType.PERIOD)


def listing_rows_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored listings, adding each item type's max price over the last three rows."""
    return _replay_frame(spark, data_dir, FrameType.ROWS)


def listing_cumulative_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored listings, adding each item type's cumulative max price."""
    return _replay_frame(spark, data_dir, FrameType.SO_FAR)


def _replay_frame(spark: SparkSession, data_dir: str, frame: FrameType) -> DataFrame:
    job = partial(stream_listing_prices, frame=frame)
    sort_keys = [parse_iso_time(col("eventtime")), "seq"]
    output = replay(spark, job, data_dir, [SHOP_LISTINGS], sort_keys)
    return read_output(spark, f"{output}/listings")
