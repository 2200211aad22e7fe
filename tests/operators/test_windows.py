"""Tests for time, count and session windows."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.operators import sliding, windows
from eventweir.operators.ranking import format_leaderboard, compute_rank_changes, top_n
from eventweir.operators.sessions import count_per_session
from eventweir.operators.window_apply import apply_per_window
from eventweir.session import scoped_settings
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    seconds,
)


def make_random_events(count, span):
    rng = random.Random(count)
    keys = ["a", "a", "b", "c", None]
    return [(rng.choice(keys), rng.randrange(span)) for _ in range(count)]


@pytest.mark.parametrize("size, slide", [(10, 10), (12, 3), (10, 4), (7, 5)])
def test_sliding_counts_and_rankings_match_brute_force(spark, size, slide):
    events = make_random_events(150, 300)
    counts = Counter(
        (key, start, start + size)
        for key, time in events
        for start in range(time - size + 1, time + 1)
        if start % slide == 0
    )
    window_spec = sliding.SlidingWindows(seconds(size), seconds(slide))
    df = make_df(spark, "k STRING, t BIGINT", events)
    span_counts_df = sliding.count_spans(
        sliding.with_window_span(df, "t", window_spec), ["k"]
    )
    window_counts_df = sliding.count_per_window(span_counts_df, ["k"], window_spec)
    assert collect_sorted_rows(window_counts_df) == sort_rows(
        (*window, count) for window, count in counts.items()
    )

    selected_counts_df = sliding.count_in_selected_windows(
        span_counts_df, window_counts_df, ["k"], window_spec
    )
    assert collect_sorted_rows(selected_counts_df) == sort_rows(
        (key, end, n) for (key, _, end), n in counts.items()
    )

    expected_ranking = []
    for end in {end for _, _, end in counts}:
        entries = sort_rows(
            (-n, key) for (key, _, window_end), n in counts.items() if window_end == end
        )
        expected_ranking += [
            (end, rank, key) for rank, (_, key) in enumerate(entries[:2], start=1)
        ]
    ranking_df = sliding.window_top_n(span_counts_df, "k", window_spec, 2)
    assert collect_sorted_rows(ranking_df, "window_end", "rn", "k") == sort_rows(
        expected_ranking
    )


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        sliding.SlidingWindows(seconds(5), seconds(6))


def test_events_exactly_one_gap_apart_share_a_session(spark):
    df = make_df(
        spark, "k STRING, t DOUBLE", [(None, 0), (None, 30), (None, 60.5), ("b", 45)]
    )
    assert collect_sorted_rows(count_per_session(df, ["k"], "t", seconds(30))) == [
        (None, 0, 60, 2),
        (None, 60.5, 90.5, 1),
        ("b", 45, 75, 1),
    ]


def test_trailing_max_matches_brute_force(spark):
    events = [
        (*event, n * 37 % 101 or None)
        for n, event in enumerate(make_random_events(300, 200))
    ]

    def compute_expected_max(key, time):
        window_values = [
            v
            for k, t, v in events
            if k == key and time - 7 <= t <= time and v is not None
        ]
        return max(window_values, default=None)

    df = make_df(spark, "k STRING, t BIGINT, v BIGINT", events)
    result_df = windows.with_trailing_max(df, ["k"], "t", col("v"), seconds(7), "top")
    assert collect_sorted_rows(result_df) == sort_rows(
        (*event, compute_expected_max(*event[:2])) for event in events
    )


def test_incomplete_count_window_emits_no_row(spark):
    df = make_df(
        spark, "k STRING, seq BIGINT", [*(("a", n) for n in range(7)), ("b", 9)]
    )
    result_df = windows.count_windows(df, ["k"], ["seq"], 3, last=F.max("seq"))
    assert collect_sorted_rows(result_df) == [("a", 1, 2), ("a", 2, 5)]


def test_apply_per_window_passes_complete_windows_across_arrow_batches(spark):
    def describe_window(window, table):
        description = (
            f"{window.key} {window.start:%M:%S}-{window.end:%M:%S} {table.column_names}"
        )
        return pa.table({"about": [description] * 2, "n": [len(table)] * 2}).slice(
            0, len(table) % 3
        )

    events = make_random_events(400, 120)
    window_counts = Counter((key, time // 60) for key, time in events)
    df = make_df(spark, "k STRING, t BIGINT", events)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = apply_per_window(
            df, ["k"], "t", seconds(60), describe_window, "about STRING, n BIGINT"
        )
        assert collect_sorted_rows(result_df) == sort_rows(
            (
                key,
                60 * m,
                60 * m + 60,
                f"{(key,)} 0{m}:00-0{m + 1}:00 ['k', 't']",
                count,
            )
            for (key, m), count in window_counts.items()
            for _ in range(count % 3)
        )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    ranked_df = top_n(spark.range(100).withColumn("k", col("id") % 2), ["k"], ["id"], 3)
    assert "3, Partial" in get_physical_plan(ranked_df)


def test_leaderboard_pads_keys_without_truncating(spark):
    entries = [(1741487400, 2, "a-rather-long-key", 1), (1741487400, 1, "short🌡", 12)]
    ranking_df = make_df(spark, "t BIGINT, rn INT, k STRING, cnt BIGINT", entries)
    report_df = format_leaderboard(
        ranking_df.withColumnRenamed("t", "window_end"), "k", "page", "views"
    )
    assert report_df.first().report.split("\n") == [
        "Window end: 2025-03-09 02:30:00.000",
        "NO1: \tpage = short🌡     \tviews = 12",
        "NO2: \tpage = a-rather-long-key\tviews = 1",
    ]


def test_rank_changes_include_windows_with_empty_ranking(spark):
    entries = [(5, "a", 1), (5, "b", 2), (10, "b", 1), (10, "a", 2), (15, "b", 1)]
    ranking_df = make_df(spark, "t BIGINT, k STRING, rn INT", entries).toDF(
        "window_end", "k", "rn"
    )
    assert collect_sorted_rows(
        compute_rank_changes(ranking_df, "k", seconds(5)), "window_end", "k", "movement"
    ) == [
        (5, "a", "entered"),
        (5, "b", "entered"),
        (10, "a", "down"),
        (10, "b", "up"),
        (15, "a", "left"),
        (20, "b", "left"),
    ]
