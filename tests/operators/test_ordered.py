"""Test that sliced windows match native Spark windows while splitting hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, lit, row_number, udf, when

from eventweir.operators.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    running_max,
    lowest,
    running_count,
    running,
    total,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

ORDER_COLUMNS = ["t", "seq"]


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys differing only in null position and a burst at one timestamp."""
    rng = random.Random(3)
    rows = []
    for seq in range(1500):
        key = rng.choice([("x", None), (None, "x"), (f"k{seq % 40}", "y")])
        time = rng.choice([50, rng.randrange(100)])
        rows.append((*key, time, seq, rng.choice([None, seq % 97, -seq])))
    return make_df(spark, "a STRING, b STRING, t BIGINT, seq BIGINT, v BIGINT", rows)


@pytest.fixture(params=[["a", "b"], []], ids=["keyed", "global"])
def keys(request):
    return request.param


def test_running_aggregates_match_native_windows(events, keys):
    value = col("v")
    sliced = KeyedOrder.of(events, keys, ORDER_COLUMNS).with_running(
        low=lowest(value), high=running_max(value), sum=total(value), n=running_count()
    )
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    expected_columns = [
        aggregate(value).over(window) for aggregate in (F.min, F.max, F.sum)
    ]
    assert sliced.cuts
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(
        events.select("*", *expected_columns, row_number().over(window))
    )


def test_neighbours_chained_with_lookahead_match_native_windows(events, keys):
    def build_rolling_sum(window):
        return {"near": F.sum("v").over(window.rowsBetween(-3, 2))}

    is_rare = col("near") % 97 == 0
    with_rolling_sum = KeyedOrder.of(events, keys, ORDER_COLUMNS).with_neighbours(
        build_rolling_sum, before=3, after=2
    )
    actual_df = with_rolling_sum.with_next("rare", is_rare).rows.withColumn(
        "rare", col("rare.seq")
    )

    native_window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    lookahead_window = native_window.rowsBetween(0, Window.unboundedFollowing)
    next_rare = first(when(is_rare, col("seq")), ignorenulls=True).over(
        lookahead_window
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.withColumns(build_rolling_sum(native_window)).select("*", next_rare)
    )


def test_slices_are_sized_for_large_window_offsets(events):
    def build_lag_column(window):
        return {"earlier": lag("seq", 70).over(window)}

    sliced = KeyedOrder.of(events, [], ORDER_COLUMNS, reach=70).with_neighbours(
        build_lag_column, before=70
    )
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(
        events.withColumns(build_lag_column(Window.orderBy(*ORDER_COLUMNS)))
    )
    with pytest.raises(ValueError, match="70 rows"):
        sliced.overlapping(after=71)


def test_hot_key_is_split_when_all_rows_share_a_timestamp(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("key"),
        lit(7).alias("t"),
        col("id").alias("seq"),
    )
    slice_counts = (
        KeyedOrder.of(df, ["key"], ORDER_COLUMNS)
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 300_000 / 12


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    df = spark.range(20_000).select((col("id") % 5000).alias("key"), "id")
    plan = get_physical_plan(
        KeyedOrder.of(df, ["key"], ["id"]).with_running(n=running_count()).rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_rows_without_hot_keys_are_evaluated_once(spark):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def compute_key(row_id):
        evaluation_count.add(1)
        return row_id % 2 or None

    df = spark.range(6).withColumn("k", compute_key("id"))
    numbered_df = running(df, ["k"], ["id"], may_be_hot=False, row_no=running_count())
    assert collect_sorted_rows(numbered_df, "id", "row_no") == [
        (n, n // 2 + 1) for n in range(6)
    ]
    assert evaluation_count.value == 6
