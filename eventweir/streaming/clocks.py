"""Clocks that track the watermark across micro-batches. Times are epoch microseconds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    current_timestamp,
    expr,
    isnotnull,
    unix_micros,
    when,
)

from eventweir.functions.times import to_micros
from eventweir.streaming.run import END_OF_INPUT, StreamRun

START_OF_INPUT = -END_OF_INPUT


class Clock:
    """No-op base clock for jobs without a watermark. Clock state is a short list of integers."""

    def attach(self, run: StreamRun, df: DataFrame) -> DataFrame:
        """Add the control rows and columns that this clock needs to the input stream."""
        return df

    def detach(self, df: DataFrame) -> DataFrame:
        """Remove the control rows and columns added by ``attach`` from a micro-batch."""
        return df

    def heeding(self, condition: Column) -> "Clock":
        """Return a clock that ignores the event times of rows that fail ``condition``."""
        return self

    def start(self) -> list[int]:
        return [START_OF_INPUT]

    def advance(self, state: Sequence[int], df: DataFrame) -> list[int]:
        """Return the clock state after processing the micro-batch ``df``."""
        return list(state)

    def watermark(self, state: Sequence[int]) -> int:
        return min(state)


@dataclass(frozen=True)
class EventClock(Clock):
    """An event-time clock whose watermark is the maximum ``time`` seen minus ``delay``.

    ``feeds`` holds one condition per input, selecting the rows that advance that input's
    watermark. If a stream merges several inputs, the minimum of their watermarks is used.
    """

    time: str
    delay: timedelta
    feeds: Sequence[Column | str] = ("true",)

    def attach(self, run: StreamRun, df: DataFrame) -> DataFrame:
        return run.with_end_marker(df, self.time)

    def detach(self, df: DataFrame) -> DataFrame:
        return df.filter(~unix_micros(self.time).eqNullSafe(END_OF_INPUT))

    def heeding(self, condition: Column) -> "EventClock":
        return replace(self, feeds=[feed & condition for feed in self._conditions()])

    def start(self) -> list[int]:
        return [START_OF_INPUT] * len(self.feeds)

    def advance(self, state: Sequence[int], df: DataFrame) -> list[int]:
        event_time = unix_micros(self.time)
        feed_aggs = [F.max(when(feed, event_time)) for feed in self._conditions()]
        overall_max, *feed_maxes = df.agg(F.max(event_time), *feed_aggs).first()
        if overall_max == END_OF_INPUT:
            return [END_OF_INPUT] * len(self.feeds)
        return [
            _advance_watermark(watermark, max_time, self.delay)
            for watermark, max_time in zip(state, feed_maxes)
        ]

    def _conditions(self) -> list[Column]:
        return [expr(feed) if isinstance(feed, str) else feed for feed in self.feeds]


@dataclass(frozen=True)
class ProcessingTimeClock(Clock):
    """A processing-time clock that uses the arrival time in ``time``, or else the system clock.

    While rows have no recorded arrival time, the watermark follows the system clock even if the
    source is idle: a heartbeat stream forces a batch on every trigger. Recorded arrival times may
    be in the past, so a watermark based on them advances only when new rows arrive.
    """

    time: str
    delay: timedelta

    def attach(self, run: StreamRun, df: DataFrame) -> DataFrame:
        now = current_timestamp()
        time_cols = {
            "_recorded": isnotnull(self.time),
            self.time: coalesce(self.time, now),
        }
        heartbeat_df = df.sparkSession.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        marked_df = run.with_end_marker(df.withColumns(time_cols), self.time)
        return marked_df.unionByName(
            heartbeat_df.select(now.alias("_now")), allowMissingColumns=True
        )

    def detach(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("_recorded")).drop("_recorded", "_now")

    def start(self) -> list[int]:
        return [START_OF_INPUT, True]

    def advance(self, state: Sequence[int], df: DataFrame) -> list[int]:
        time_aggs = [F.max(unix_micros(self.time)), F.max(unix_micros("_now"))]
        max_time, now, all_recorded = df.agg(*time_aggs, bool_and("_recorded")).first()
        if max_time == END_OF_INPUT:
            return [END_OF_INPUT, True]
        all_recorded = state[1] if all_recorded is None else all_recorded
        return [
            _advance_watermark(state[0], max_time if all_recorded else now, self.delay),
            all_recorded,
        ]

    def watermark(self, state: Sequence[int]) -> int:
        return state[0]


def _advance_watermark(watermark: int, max_time: int | None, delay: timedelta) -> int:
    return (
        watermark if max_time is None else max(watermark, max_time - to_micros(delay))
    )
