"""Tests for the arrival monitor: restarts, edge-case rows and avoiding recomputation in a batch."""

import math

import pytest
from pyspark.sql.functions import udf

from eventweir.jobs.sensors.arrivals import stream_arrival_monitor
from eventweir.operators import patterns
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.incremental import MicroBatch
from eventweir.streaming.state import LayeredStateStore
from tests.support import sort_rows, get_physical_plan, seconds

pytestmark = pytest.mark.usefixtures("few_partitions")


def readings(*rows):
    return [
        (seq, sensor, None, value, arrival_s * 10**6)
        for seq, sensor, value, arrival_s in rows
    ]


def test_windows_and_timers_survive_restarts_and_edge_case_rows(live):
    first_batch = [
        (1, "a", -5.0, -2),
        (2, "a", 1.0, 1),
        (2, "a", 1.0, 1),
        (3, "a", 2.0, 3),
    ]
    first_batch += [(4, "", 7.0, 4)]
    second_batch = [(5, "a", 3.0, 4), (6, "", 8.0, 5), (7, "a", 4.0, 6)]
    third_batch = [(8, "a", 0.0, 11), (9, "", 6.0, 14)]
    invalid_rows = [(10, None, -9.0, 2), (11, "a", None, 2), (12, "a", math.nan, 2)]
    job = live(
        stream_arrival_monitor, SENSOR_READINGS, size=seconds(7), slide=seconds(3)
    )
    job.deliver(readings(*first_batch, *invalid_rows))
    job.deliver(readings(*second_batch, (13, "a", -9.0, 3)))
    job.finish(readings(*third_batch))

    expected_mins = {}
    for _, sensor, value, arrival_s in first_batch + second_batch + third_batch:
        for start in (
            start for start in range(arrival_s - 6, arrival_s + 1) if start % 3 == 0
        ):
            window = sensor, start, start + 7
            expected_mins[window] = min(value, expected_mins.get(window, value))
    assert job.rows("minimums") == sort_rows(
        (*window, value) for window, value in expected_mins.items()
    )
    assert job.rows("alerts") == [("a", 1, 11, 1.0)]
    assert job.rows("rejected", "seq") == [(10,), (11,), (12,)]
    assert job.rows("late", "seq") == [(13,)]


def test_batch_reads_state_and_computes_windows_and_timers_once(
    spark, live, monkeypatch
):
    job = live(stream_arrival_monitor, SENSOR_READINGS)
    job.deliver(readings((1, "a", 1.0, 100), (2, "a", 2.0, 101)))
    state_reads = spark.sparkContext.accumulator(0)
    plans = {}
    cached_flags = []
    original_read_layers = LayeredStateStore.read_layers
    original_append = MicroBatch.append
    original_with_pending = patterns._with_pending_deadline

    @udf("boolean")
    def count_state_read(seq):
        state_reads.add(1)
        return True

    def spy_read_layers(*args, **kwargs):
        return original_read_layers(*args, **kwargs).filter(count_state_read("seq"))

    def spy_append(batch, **tables):
        plans.update({name: get_physical_plan(df) for name, df in tables.items()})
        original_append(batch, **tables)

    def spy_with_pending(blocks, *args):
        cached_flags.append(blocks.is_cached)
        return original_with_pending(blocks, *args)

    monkeypatch.setattr(LayeredStateStore, "read_layers", spy_read_layers)
    monkeypatch.setattr(MicroBatch, "append", spy_append)
    monkeypatch.setattr(patterns, "_with_pending_deadline", spy_with_pending)
    job.finish(readings((3, "a", 3.0, 102)))
    assert job.rows("alerts") == [("a", 101, 111, 2.0)]
    assert (state_reads.value, plans["minimums"].count("Exchange"), cached_flags) == (
        1,
        1,
        [True],
    )
