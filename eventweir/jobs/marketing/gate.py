"""Streaming ad click filter that enforces a lifetime cap or one that resets at local midnight."""

from datetime import timedelta
from enum import Enum
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir.functions.times import to_local_date
from eventweir.jobs.marketing.ads import (
    CLICK_CAP,
    SHOP_UTC_OFFSET,
    get_daily_replay_order,
    build_cap_warnings,
    number_clicks,
    validate_clicks,
)
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import AD_CLICKS
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

_OUTPUT_BY_VERDICT = {"passed": "clicks", "warned": "blacklist", "dropped": "dropped"}


class CapPeriod(str, Enum):
    """Period over which a user's clicks on an ad count toward the cap."""

    DAY = "day"
    LIFETIME = "lifetime"


def stream_click_gate(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    cap: int = CLICK_CAP,
    period: CapPeriod = CapPeriod.DAY,
    day_offset: timedelta = SHOP_UTC_OFFSET,
    retention: timedelta = timedelta(days=30),
) -> None:
    """Accept clicks up to the cap per user and ad, warn on the next one, and drop the rest.

    The day offset is the UTC offset that defines day boundaries. A day's counts stay in state for
    the retention period after it ends; older clicks cannot be checked and go to the late output.
    """
    is_daily = period == CapPeriod.DAY
    clicks = validate_clicks(
        run.read(spark, AD_CLICKS, source), day_offset if is_daily else None
    )

    def process_batch(batch: MicroBatch) -> None:
        oldest_day = to_local_date(batch.previous_watermark, day_offset)
        is_expired = (col("local_day") < oldest_day).eqNullSafe(True)
        in_order_clicks, numbered_clicks = number_clicks(
            batch, batch.divert(is_expired), cap, ~is_expired
        )
        batch.append(
            clicks=numbered_clicks.filter(col("click_no") <= cap),
            blacklist=build_cap_warnings(
                numbered_clicks, cap, "today" if is_daily else "in all"
            ),
            dropped=in_order_clicks.join(numbered_clicks, "seq", "left_anti"),
        )

    run_incrementally(
        run, clicks, process_batch, output, EventClock("event_time", retention)
    )


def ad_click_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ad clicks and return their verdicts under the lifetime and daily (UTC-5) caps."""
    offset, verdicts = timedelta(hours=-5), []
    for period, order in {
        CapPeriod.LIFETIME: ["seq"],
        CapPeriod.DAY: get_daily_replay_order(offset),
    }.items():
        job = partial(stream_click_gate, period=period, day_offset=offset)
        output = replay(spark, job, data_dir, [AD_CLICKS], order)
        verdicts += [
            read_output(spark, f"{output}/{name}").select(
                lit(period.value).alias("cap_period"),
                *("seq", "user_id", "ad_id", "ts_s", "local_day"),
                lit(verdict).alias("verdict"),
            )
            for verdict, name in _OUTPUT_BY_VERDICT.items()
        ]
    return reduce(DataFrame.union, verdicts)
