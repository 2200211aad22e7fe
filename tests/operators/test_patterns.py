"""Test event pattern matching against row-by-row reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from eventweir.operators import patterns
from eventweir.operators.patterns import (
    match_consecutive,
    match_followed_by,
    find_expired_timers,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, seconds

SCHEMA = "k STRING, t BIGINT, seq BIGINT, kind STRING"


def make_events():
    rng = random.Random(5)
    kinds = ["go"] * 7 + ["stop", "other", None]
    keys = ["hot"] * 4 + [None, "a", "b", "c"]
    for seq in range(900):
        yield rng.choice(keys), rng.randrange(300), seq, rng.choice(kinds)


EVENTS = list(make_events())
EVENTS_PER_KEY = [
    list(events) for _, events in groupby(sort_rows(EVENTS), key=lambda event: event[0])
]


def kind_is(kind):
    return col("kind") == kind


def test_consecutive_steps_match_adjacent_events_only(spark):
    expected = [
        (a[0], a[2], c[2])
        for history in EVENTS_PER_KEY
        for a, b, c in zip(history, history[1:], history[2:])
        if (a[3], b[3], c[3]) == ("go", "go", "stop") and c[1] - a[1] < 3
    ]
    steps = {"a": kind_is("go"), "b": kind_is("go"), "c": kind_is("stop")}
    matches_df = match_consecutive(
        make_df(spark, SCHEMA, EVENTS), ["k"], "t", steps, seconds(3)
    )
    assert (
        collect_sorted_rows(matches_df.select("k", "a.seq", "c.seq"))
        == sort_rows(expected)
        != []
    )


def test_followed_by_returns_next_match_within_time_limit(spark):
    expected = []
    for history in EVENTS_PER_KEY:
        for index, (_, time, seq, kind) in enumerate(history):
            stop_seqs = (
                e[2] for e in history[index:] if e[3] == "stop" and e[1] - time < 6
            )
            if kind == "go":
                expected.append((seq, next(stop_seqs, None)))
    events_df = make_df(spark, SCHEMA, EVENTS)
    matches_df = match_followed_by(
        events_df, ["k"], "t", kind_is("go"), kind_is("stop"), seconds(6)
    )
    assert collect_sorted_rows(matches_df.select("seq", "follower.seq")) == sort_rows(
        expected
    )


def simulate_timers(history, timeout):
    pending = []
    for event in [*history, (None, float("inf"), None, None)]:
        if pending and event[1] >= pending[0][1] + timeout:
            yield pending[0][0], pending[0][2], pending[-1][1], len(pending)
            pending = []
        if event[3] == "go":
            pending.append(event)
        elif event[3] == "stop":
            pending = []


@pytest.mark.parametrize("horizon", [1, 4])
@pytest.mark.parametrize("per_block", [1, patterns.HORIZONS_PER_BLOCK])
def test_timer_rearming_and_cancellation_match_row_by_row_simulation(
    spark, monkeypatch, horizon, per_block
):
    monkeypatch.setattr(patterns, "HORIZONS_PER_BLOCK", per_block)
    uncancelled_events = [
        ("endless", time, 10_000 + time, "go") for time in range(3000) if time % 7 % 3
    ]
    expected = [
        timer
        for history in [*EVENTS_PER_KEY, uncancelled_events]
        for timer in simulate_timers(history, horizon)
    ]
    events_df = make_df(spark, SCHEMA, [*EVENTS, *uncancelled_events])
    expired_df = find_expired_timers(
        events_df, ["k"], "t", kind_is("go"), kind_is("stop"), seconds(horizon)
    )
    assert collect_sorted_rows(
        expired_df, "k", "first_seq", "last_time", "cnt"
    ) == sort_rows(expected)
