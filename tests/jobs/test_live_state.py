"""Tests that streaming jobs lose no rows, handle redelivery, and write only updated state."""

import os
from datetime import timedelta

import pytest

from eventweir.jobs.marketing import ads, gate
from eventweir.jobs.sensors import (
    alerts,
    arrivals,
    live_rolling,
    revisions,
    silence,
    topics,
)
from eventweir.jobs.shop import live_rankings, visitors
from eventweir.session import ROCKSDB_STATE_CONF, scoped_settings
from eventweir.sinks.topics import open_topic
from eventweir.sources import feeds
from eventweir.streaming import state
from eventweir.streaming.run import RunMode, StreamRun
from tests.support import count_rows_per_layer, collect_sorted_rows, seconds, write_feed

pytestmark = pytest.mark.usefixtures("few_partitions")

HOUR_S, DAY_S = 3600, 86_400
TEN_O_CLOCK = 10 * HOUR_S * 10**6
EIGHT_O_CLOCK = 8 * HOUR_S * 10**6
LAGGING_DELIVERIES = (
    [(1, "sensor", "a,5,1.5", TEN_O_CLOCK)],
    [(2, "sensor", "a,6,1.5", TEN_O_CLOCK)],
    [
        (1, "sensor", "a,5,1.5", TEN_O_CLOCK),
        (3, "sensor", "b,7,2.5", EIGHT_O_CLOCK),
        (4, "sensor", "garbled", EIGHT_O_CLOCK),
    ],
)


def test_messages_with_old_timestamps_are_ingested_once(spark, live):
    job = live(topics.stream_topic_to_table, feeds.TOPIC_MESSAGES, table="lagging")
    for delivery in LAGGING_DELIVERIES:
        job.deliver(delivery)
    assert collect_sorted_rows(spark.table("lagging"), "seq") == [(1,), (2,), (3,)]
    assert job.rows("rejected", "payload") == [("garbled",)]


def test_messages_with_old_timestamps_are_counted_once(spark, live, tmp_path):
    target = str(tmp_path / "topics")
    job = live(topics.stream_counts_to_topic, feeds.TOPIC_MESSAGES, target=target)
    for delivery in LAGGING_DELIVERIES:
        job.deliver(delivery)
        job.lose_last_commit("incremental")
    updates_df = open_topic(target, topics.COUNTS_TOPIC).read_compacted(spark)
    assert collect_sorted_rows(updates_df, "payload") == [("a,2",), ("b,1",)]


def test_every_view_message_is_counted_rejected_or_late(live):
    def make_view(seq, event_time):
        return seq, "hotitems", f"1,{seq},1,pv,{event_time}", 0

    job = live(live_rankings.stream_item_rankings, feeds.TOPIC_MESSAGES)
    job.deliver([make_view(1, 6001)])
    job.finish(
        [
            make_view(1, 6001),
            make_view(2, 5999),
            make_view(3, 2700),
            *[make_view(4, 2699), make_view(5, "?")] * 2,
        ]
    )
    rankings = job.rows("rankings", "item_id", "cnt")
    assert rankings == [(1, 1)] * 12 + [(2, 1)] * 11 + [(3, 1)]
    assert job.rows("late", "seq") == [(4,)] and job.rows("rejected", "seq") == [(5,)]


def test_click_delayed_across_midnight_is_counted_and_capped(live):
    job = live(ads.stream_province_counts, feeds.AD_CLICKS, cap=1)
    midnight = 16 * HOUR_S
    job.deliver(
        [
            (1, "u", "ad", "far", "", midnight - 2),
            (2, "v", "ad", "far", "", midnight + 6),
        ]
    )
    job.finish(
        [
            (3, "w", "ad", "west", "", midnight - 1),
            (4, "u", "ad", "west", "", midnight - 1),
        ]
    )
    assert job.rows("counts", "province", "cnt").count(("west", 1)) == 23
    assert job.rows("blacklist", "seq") == [(4,)] and job.rows("late") == []


@pytest.mark.parametrize(
    ("period", "passed", "warned", "dropped"),
    [
        (gate.CapPeriod.DAY, [1, 4], [2, 5], [3]),
        (gate.CapPeriod.LIFETIME, [1], [2], [3, 4, 5]),
    ],
)
def test_click_cap_resets_at_local_midnight_only_for_daily_period(
    live, period, passed, warned, dropped
):
    options = {"cap": 1, "period": period, "day_offset": timedelta(hours=-5)}
    job = live(gate.stream_click_gate, feeds.AD_CLICKS, **options)
    midnight = DAY_S + 5 * HOUR_S
    clicks = [(seq, "u", "ad", "", "", midnight + seq - 4) for seq in range(1, 6)]
    job.deliver(clicks[:2])
    job.deliver(clicks[2:])
    for output, expected_seqs in {
        "clicks": passed,
        "blacklist": warned,
        "dropped": dropped,
    }.items():
        assert job.rows(output, "seq") == [(seq,) for seq in expected_seqs]


def test_out_of_order_reading_is_late_and_does_not_duplicate_alerts(live):
    job = live(alerts.stream_jump_alerts, feeds.SENSOR_READINGS)
    job.deliver([(1, "a", 0, 0.0), (2, "b", 0, 0.0), (5, "a", 0, 50.0)])
    job.deliver([(3, "a", 0, 20.0), (4, "b", 0, 20.0), (6, "a", 0, 45.0)])
    assert job.rows("alerts") == [(4, "b", 0.0, 20.0), (5, "a", 0.0, 50.0)]
    assert job.rows("late", "seq") == [(3,)]


def test_rate_limited_run_rejects_files_with_out_of_order_mtimes(spark, tmp_path):
    for mtime_offset, seq in enumerate([1, 3, 2]):
        path = write_feed(
            feeds.SENSOR_READINGS, tmp_path / "in" / f"{seq}.parquet", [(seq, "a")]
        )
        os.utime(path, (1000 + mtime_offset, 1000 + mtime_offset))
    rate_limited_run = StreamRun(
        str(tmp_path / "checkpoint"), RunMode.CATCH_UP, max_files=1
    )
    with pytest.raises(ValueError, match="not written in the order of seq"):
        alerts.stream_jump_alerts(
            spark, rate_limited_run, str(tmp_path / "in"), str(tmp_path / "out")
        )


def test_small_batches_write_only_updated_keys_and_keep_one_full_snapshot(live):
    statistic = live_rolling.Statistic.LOWEST
    job = live(
        live_rolling.stream_rolling_statistic,
        feeds.SENSOR_READINGS,
        statistic=statistic,
    )
    job.deliver([(seq, f"s{seq}", 0, 5.0) for seq in range(1, 100_001)])
    job.deliver(
        [(200_000 + n, f"s{n}", 0, float(n)) for n in range(1, 11)]
        + [(0, "s1", 0, -9.0)]
    )
    job.deliver([(300_000, "s1", 0, 7.0), (300_001, "s11", 0, 7.0)])
    assert count_rows_per_layer(job.checkpoint, "totals") == {0: 100_000, 1: 10, 2: 2}
    assert job.rows("statistic", "seq", "min_temperature")[-2:] == [
        (300_000, 1.0),
        (300_001, 5.0),
    ]
    assert job.rows("late", "seq") == [(0,)]


def test_small_state_layers_are_compacted_without_rewriting_large_layer(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(state, "LAYERS_BEFORE_MERGE", 3)
    batches = [[(-seq, f"s{seq}", 0, 0.0) for seq in range(20_000)]]
    batches += [[(n, f"s{n % 4}", 0, float(n))] for n in range(1, 6)]
    for batch_id, rows in enumerate(batches):
        path = write_feed(
            feeds.SENSOR_READINGS, tmp_path / "in" / f"{batch_id}.parquet", rows
        )
        os.utime(path, (1000 + batch_id, 1000 + batch_id))
    run = StreamRun(str(tmp_path / "checkpoint"), RunMode.CATCH_UP, max_files=1)
    statistic = live_rolling.Statistic.TOP_VALUE_CHANGES
    live_rolling.stream_rolling_statistic(
        spark, run, str(tmp_path / "in"), str(tmp_path), statistic
    )
    assert count_rows_per_layer(tmp_path / "checkpoint", "top_values") == {
        0: 20_000,
        3: 6,
        4: 2,
        5: 8,
    }
    last_batch_df = spark.read.parquet(str(tmp_path / "statistic" / "batch=5")).filter(
        "is_add"
    )
    assert collect_sorted_rows(last_batch_df, "rn", "temperature") == [
        (1, 5.0),
        (2, 1.0),
    ]


def test_hot_key_state_and_handler_calls_scale_with_distinct_timestamps(
    spark, live, monkeypatch
):
    def count_calls(sensor, instant, silence):
        _, call_count = sensor.state or (None, 0)
        sensor.state, sensor.timers = (instant.event_time, call_count + 1), {
            instant.event_time + 60_000
        }

    monkeypatch.setattr(silence, "postpone_alert", count_calls)
    job = live(silence.stream_silence_alerts, feeds.SENSOR_READINGS, delay=seconds(100))
    job.deliver([(seq, "hot", 1000 + seq % 5) for seq in range(100_000)])
    with scoped_settings(spark, ROCKSDB_STATE_CONF):
        assert job.state("alerts", "value.count", operatorId=1) == [(20_000,)] * 5
    job.finish([])
    assert job.rows("alerts") == [("hot", 1004, 1064, 5)]


def test_rows_dropped_by_watermark_are_logged(live, caplog):
    job = live(visitors.stream_visitors, feeds.USER_BEHAVIOR)
    job.deliver([(1, 7, 1, 1, "pv", 9000)])
    job.deliver([(2, 8, 1, 1, "pv", 10)])
    assert "discarded 1 late rows" in caplog.text


def test_closed_window_is_revised_until_allowed_lateness_expires(live):
    job = live(revisions.stream_window_revisions, feeds.SENSOR_READINGS)

    def get_emitted_revisions():
        return [row[3:] for row in job.rows("windows") if row[0] == "a"]

    job.deliver([(1, "a", 100), (2, "clock", 111), (3, "a", 100)])
    assert get_emitted_revisions() == []
    job.deliver([(4, "clock", 112), (5, "a", 99)])
    assert get_emitted_revisions() == [(None, 2, 100, 100), (5, 3, 99, 100)]
    job.deliver([(6, "clock", 113), (7, "a", 101), (8, "clock", 114), (9, "a", 100)])
    assert get_emitted_revisions()[2:] == [(7, 4, 99, 101)]
    assert job.rows("late", "seq") == [(9,)]
    assert job.carried("windows", "sensor_id") == [("clock",)] * 2


def test_processing_time_timers_fire_without_new_input(live):
    short_interval = seconds(0.2)
    options = {
        "interval": short_interval,
        "size": short_interval,
        "slide": short_interval,
    }
    job = live(arrivals.stream_arrival_monitor, feeds.SENSOR_READINGS, **options)
    job.deliver([(1, "a", None, 1.0), (2, "a", None, 2.0)])
    assert job.rows("alerts") == job.rows("minimums") == []
    job.deliver()
    assert job.rows("alerts", "sensor_id", "temperature") == [("a", 2.0)]
    assert job.rows("minimums", "sensor_id", "temperature") == [("a", 1.0)]


def test_recorded_arrival_times_take_precedence_over_wall_clock(live):
    job = live(arrivals.stream_arrival_monitor, feeds.SENSOR_READINGS)
    job.deliver([(1, "a", None, 1.0, 100 * 10**6), (2, "a", None, 2.0, 101 * 10**6)])
    job.deliver()
    job.deliver([(3, "a", None, 0.0, 111 * 10**6)])
    assert job.rows("alerts") == [("a", 101, 111, 2.0)] and job.rows("late") == []
    assert job.rows("minimums", "end_time", "temperature") == [
        (n, 1.0) for n in range(102, 112, 3)
    ]
