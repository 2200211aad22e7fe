"""Daily ad click capping to limit click fraud, and per-province counts of accepted clicks."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from eventweir.functions.times import to_local_date, from_epoch_seconds, shift_timestamp
from eventweir.operators.lateness import is_late_for_all_windows
from eventweir.operators.ranking import top_n
from eventweir.operators.screening import Screened, require_non_null, validate_events
from eventweir.operators.sliding import SlidingWindows
from eventweir.plans.lookups import attach
from eventweir.plans.staging import cached
from eventweir.sinks.folders import read_output, overwrite_outputs
from eventweir.sources.feeds import AD_CLICKS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import filter_in_order_rows
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun
from eventweir.streaming.sliding import count_closed_windows

CLICK_CAP = 10
SHOP_UTC_OFFSET = timedelta(hours=8)
PROVINCE_WINDOWS = SlidingWindows(size=timedelta(days=1), slide=timedelta(hours=1))
CAP_KEYS = ["user_id", "ad_id", "local_day"]


def validate_clicks(
    clicks: DataFrame, utc_offset: timedelta | None = SHOP_UTC_OFFSET
) -> Screened:
    """Validate clicks and add the cap's ``local_day``; with no offset it is null (lifetime cap)."""
    local_day = lit(None).cast("date") if utc_offset is None else _local_day(utc_offset)
    return validate_events(
        clicks.withColumn("local_day", local_day), require_non_null("user_id", "ad_id")
    )


def get_daily_replay_order(utc_offset: timedelta) -> list[Column | str]:
    """Return replay sort keys that keep arrival order within a day and bound lateness to a day."""
    return [_local_day(utc_offset), "seq"]


def get_first_clicks(clicks: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` clicks per user, ad and day, ranked by arrival as ``click_no``."""
    return top_n(clicks, CAP_KEYS, ["seq"], n, rank="click_no")


def build_cap_warnings(
    numbered_clicks: DataFrame, cap: int, period: str = "today"
) -> DataFrame:
    """Build a warning for the first click that exceeds ``cap`` per user, ad and day."""
    message = lit(f"Click ad over {cap} times {period}.").alias("message")
    return numbered_clicks.filter(col("click_no") == cap + 1).select(
        *CAP_KEYS, "seq", "ts_s", message
    )


def cap_ad_clicks(
    spark: SparkSession, source: str, output: str, cap: int = CLICK_CAP
) -> None:
    """Write the clicks within the daily cap, and a warning for each user and ad that exceeds it."""
    clicks = validate_clicks(AD_CLICKS.read(spark, source))
    with cached(get_first_clicks(clicks.kept, cap + 1)) as numbered_clicks:
        overwrite_outputs(
            output,
            clicks=numbered_clicks.filter(col("click_no") <= cap),
            blacklist=build_cap_warnings(numbered_clicks, cap),
            rejected=clicks.rejected,
        )


def stream_province_counts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    cap: int = CLICK_CAP,
    delay: timedelta = timedelta(seconds=5),
) -> None:
    """Append cap warnings and per-province accepted click counts (one-day window, hourly slide).

    A delayed click counts toward its windows that are still open, or goes to the late output if
    none are. A day's counts therefore stay in state until its last click's last window has closed.
    """
    clicks = validate_clicks(run.read(spark, AD_CLICKS, source))

    def process_batch(batch: MicroBatch) -> None:
        is_late = is_late_for_all_windows(
            "event_time", batch.previous_watermark, PROVINCE_WINDOWS
        )
        state_cutoff = shift_timestamp(batch.previous_watermark, -PROVINCE_WINDOWS.size)
        should_retain = col("local_day") >= to_local_date(state_cutoff, SHOP_UTC_OFFSET)
        _, numbered_clicks = number_clicks(
            batch, batch.divert(is_late), cap, should_retain
        )
        accepted_clicks = numbered_clicks.filter(col("click_no") <= cap)
        counts = count_closed_windows(
            batch, accepted_clicks, ["province"], "event_time", PROVINCE_WINDOWS
        )
        batch.append(blacklist=build_cap_warnings(numbered_clicks, cap), counts=counts)

    run_incrementally(
        run, clicks, process_batch, output, EventClock("event_time", delay)
    )


def number_clicks(
    batch: MicroBatch, clicks: DataFrame, cap: int, should_retain: Column
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's in-order clicks, and the subset numbered by ``click_no`` up to ``cap + 1``.

    The count per user, ad and day is kept in state for as long as ``should_retain`` holds.
    """
    in_order_clicks = filter_in_order_rows(
        batch, clicks, CAP_KEYS, needed=should_retain
    )
    first_clicks = get_first_clicks(in_order_clicks, cap + 1)
    state_template = in_order_clicks.select(*CAP_KEYS, lit(0).alias("earlier"))
    with_state = attach(
        first_clicks,
        batch.recall("tallies", CAP_KEYS, state_template),
        CAP_KEYS,
        "left",
    )
    click_no = col("click_no") + coalesce("earlier", lit(0))
    renumbered = with_state.withColumn("click_no", click_no).select(
        first_clicks.columns
    )
    numbered_clicks = batch.reuse(renumbered.filter(col("click_no") <= cap + 1))
    click_counts = numbered_clicks.groupBy(CAP_KEYS).agg(
        F.max("click_no").alias("earlier")
    )
    batch.remember("tallies", CAP_KEYS, click_counts, should_retain)
    return in_order_clicks, numbered_clicks


def _local_day(utc_offset: timedelta) -> Column:
    return to_local_date(from_epoch_seconds(col("ts_s")), utc_offset)


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten clicks per user, ad and day."""
    clicks = validate_clicks(AD_CLICKS.load(spark, data_dir)).kept
    return get_first_clicks(clicks, CLICK_CAP).drop("event_time")


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than ten clicks."""
    clicks = validate_clicks(AD_CLICKS.load(spark, data_dir)).kept
    return build_cap_warnings(get_first_clicks(clicks, CLICK_CAP + 1), CLICK_CAP)


def province_click_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ad clicks through ``stream_province_counts`` and return the counts.

    Clicks are replayed day by day, so a one-day watermark delay ensures that none are late.
    """
    job = partial(stream_province_counts, delay=timedelta(days=1))
    output = replay(
        spark, job, data_dir, [AD_CLICKS], get_daily_replay_order(SHOP_UTC_OFFSET)
    )
    return read_output(spark, f"{output}/counts")
