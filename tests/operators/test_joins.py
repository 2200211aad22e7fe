"""Test interval joins and reconciliation against brute-force reference implementations."""

import random

import pytest

from eventweir.operators import joins
from tests.support import make_df, sort_rows, collect_sorted_rows, seconds

SCHEMA = "k STRING, t BIGINT, seq BIGINT"
BAND = joins.JoinInterval(before=seconds(3), after=seconds(5))


def make_join_rows(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 3 + ["a", "b", "c", f"only {seed}"]
    return [(rng.choice(keys), rng.randrange(400), seq) for seq in range(300)]


LEFT, RIGHT = make_join_rows(1), make_join_rows(2)


@pytest.fixture
def left(spark):
    return make_df(spark, SCHEMA, LEFT)


@pytest.fixture
def right(spark):
    return make_df(spark, SCHEMA, RIGHT)


def find_expected_matches(key, time, before=3, after=5):
    return sorted(
        (t, seq) for k, t, seq in RIGHT if k == key and -before <= t - time <= after
    )


@pytest.mark.parametrize("before, after", [(3, 5), (0, 0), (-2, 9)])
def test_interval_join_returns_each_pair_once(left, right, before, after):
    interval = joins.JoinInterval(seconds(before), seconds(after))
    joined_df = joins.interval_join(
        left, right.toDF("k", "u", "other"), "k", "t", "u", interval
    )
    assert collect_sorted_rows(joined_df, "seq", "other") == sort_rows(
        (seq, right_seq)
        for key, time, seq in LEFT
        for _, right_seq in find_expected_matches(key, time, before, after)
    )


def test_each_left_row_gets_earliest_match_or_null(left, right):
    joined_df = joins.with_first_match_in_interval(left, right, "k", "t", "t", BAND)
    assert collect_sorted_rows(joined_df.select("seq", "partner.seq")) == sort_rows(
        (
            seq,
            next(
                (right_seq for _, right_seq in find_expected_matches(key, time)), None
            ),
        )
        for key, time, seq in LEFT
    )


def test_reconcile_in_order_matches_row_by_row_simulation(left, right):
    events = [(t, 0, seq, k) for k, t, seq in LEFT] + [
        (t, 1, seq, k) for k, t, seq in RIGHT
    ]
    pending, expected = {}, []
    for time, side, seq, key in sorted(events):
        deadline, pair = pending.pop(key, (time, [None, None]))
        if time > deadline:
            expected.append(tuple(pair))
            pair = [None, None]
        pair[side] = seq
        if None in pair:
            pending[key] = time + (5, 3)[side], pair
        else:
            expected.append(tuple(pair))
    expected += [tuple(pair) for _, pair in pending.values()]

    reconciled_df = joins.reconcile_in_order(
        joins.union_sides(left, right), "k", "t", BAND
    )
    assert collect_sorted_rows(
        reconciled_df.select("left.seq", "right.seq")
    ) == sort_rows(expected)


def test_rejects_empty_interval():
    with pytest.raises(ValueError, match="empty"):
        joins.JoinInterval(seconds(-5), seconds(3))
