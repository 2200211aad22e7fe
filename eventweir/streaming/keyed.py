"""Run user callbacks per key in event-time order, using Spark's keyed state and timers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import timestamp_millis, unix_millis
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from eventweir.session import ROCKSDB_STATE_CONF
from eventweir.streaming.run import StreamRun
from eventweir.streaming.watermarks import WATERMARK_TICK, clamp_after_epoch

_TICK_MS = WATERMARK_TICK // timedelta(milliseconds=1)
_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def get_keyed_process_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a job that uses a ``KeyedProcess``.

    Each (key, timestamp) aggregate is written to state once and deleted once. Tracking the state
    row count would cost an extra RocksDB lookup both times, so it is disabled unless the
    deployment enables it.
    """
    return {
        **ROCKSDB_STATE_CONF,
        _TRACK_STATE_ROWS_CONF: spark.conf.get(_TRACK_STATE_ROWS_CONF, "false"),
    }


@dataclass
class KeyContext:
    """The state and timers of one key, passed to user callbacks. Times are epoch milliseconds.

    ``state`` is a tuple matching the state schema, or None. Add a timestamp to ``timers`` to
    register a timer, or discard it to cancel. A key with no state and no timers is evicted.
    """

    key: tuple
    state: tuple | None = None
    timers: set[int] = field(default_factory=set)


OnRow = Callable[[KeyContext, Row], Iterable[tuple] | None]
OnTimer = Callable[[KeyContext, int], Iterable[tuple] | None]


@dataclass(frozen=True)
class KeyedProcess:
    """Calls ``on_row`` for each distinct timestamp of a key, and ``on_timer`` when a timer fires.

    Rows with the same key and millisecond are pre-aggregated into one row using ``summary``, first
    within each task and then globally. State size and Python calls therefore scale with a key's
    distinct timestamps rather than its row count. Spark emits each aggregate only after the
    watermark has passed it, so callbacks run in event-time order. A timer fires before a row with
    the same timestamp.

    ``on_row`` receives the keys, ``time`` and the ``summary`` columns. Both callbacks may return or
    yield tuples matching ``schema``. The job must use the RocksDB state store; see
    ``get_keyed_process_settings``.
    """

    keys: Sequence[str]
    time: str
    summary: Mapping[str, Column]
    on_row: OnRow
    on_timer: OnTimer
    state_schema: str
    schema: str

    def on_stream(self, run: StreamRun, df: DataFrame, delay: timedelta) -> DataFrame:
        """Process a stream whose rows may be out of order by up to ``delay``."""
        event_time = clamp_after_epoch(timestamp_millis(unix_millis(self.time)))
        watermarked_df = run.watermarked(
            df.withColumn(self.time, event_time), self.time, delay
        )
        agg_exprs = [expr.alias(name) for name, expr in self.summary.items()]
        aggregated_df = watermarked_df.groupBy(*self.keys, self.time).agg(*agg_exprs)
        # Spark serializes rows to Python field by field, so send the timestamp once, as an integer.
        # The aggregation has already dropped late rows, and timers need only the watermark.
        time_ms = unix_millis(self.time).alias(self.time)
        output_cols = StructType.fromDDL(self.schema).names
        processor = _KeyedStatefulProcessor(
            self.time, self.on_row, self.on_timer, self.state_schema, output_cols
        )
        grouped = aggregated_df.select(*self.keys, time_ms, *self.summary).groupBy(
            *self.keys
        )
        return grouped.transformWithState(processor, self.schema, "Append", "EventTime")


@dataclass
class _KeyedStatefulProcessor(StatefulProcessor):
    """Loads a key's state and timers from Spark once per batch and writes back the changes."""

    time: str
    on_row: OnRow
    on_timer: OnTimer
    state_schema: str
    columns: Sequence[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            "state", self.state_schema
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        return self._resume(key, sorted(rows, key=itemgetter(self.time)), timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._resume(key, [], timerValues)

    def _resume(
        self, key: tuple, rows: list[Row], timer_values: TimerValues
    ) -> Iterator[Row]:
        # Spark's watermark lags the job's by one tick, so timers are registered one tick early.
        stored_timers = {expiry + _TICK_MS for expiry in self._handle.listTimers()}
        stored_state = self._state.get()
        context = KeyContext(key, stored_state, set(stored_timers))
        for row in rows:
            # Most rows neither fire a timer nor emit output, so avoid creating generators for them.
            if context.timers and min(context.timers) <= row[self.time]:
                yield from self._fire_until(context, row[self.time])
            if emitted := self.on_row(context, row):
                yield from self._named(emitted)
        yield from self._fire_until(
            context, timer_values.getCurrentWatermarkInMs() + _TICK_MS
        )

        for removed_timer in stored_timers - context.timers:
            self._handle.deleteTimer(removed_timer - _TICK_MS)
        for new_timer in context.timers - stored_timers:
            self._handle.registerTimer(new_timer - _TICK_MS)
        if context.state is not None:
            self._state.update(context.state)
        elif stored_state is not None:
            self._state.clear()

    def _fire_until(self, context: KeyContext, time_ms: int) -> Iterator[Row]:
        """Fire all timers that expire at or before ``time_ms``, in order.

        Spark fires timers only after a batch's rows, too late for those due between two rows.
        """
        while context.timers and (expiry := min(context.timers)) <= time_ms:
            context.timers.remove(expiry)
            yield from self._named(self.on_timer(context, expiry))

    def _named(self, emitted: Iterable[tuple] | None) -> Iterator[Row]:
        return (Row(**dict(zip(self.columns, values))) for values in emitted or ())
