"""Test the incremental output and state of streaming jobs. Each input batch restarts the job."""

import os
import time

import pytest

from eventweir.jobs.clicks import counts, sessions
from eventweir.jobs.listings.live_prices import stream_listing_prices
from eventweir.jobs.logins.live_failures import stream_failure_pairs
from eventweir.jobs.marketing import ads, channels
from eventweir.jobs.payments import live_receipts, orders
from eventweir.jobs.sensors import (
    alerts,
    exports,
    routing,
    silence,
    stores,
    topics,
    windows,
)
from eventweir.jobs.shop import live_rankings, visitors
from eventweir.jobs.traffic import live_pages
from eventweir.jobs.words import totals
from eventweir.operators.changelog import apply_changes
from eventweir.session import ROCKSDB_STATE_CONF, scoped_settings
from eventweir.sinks.folders import register_output
from eventweir.sinks.keyed_tables import open_table
from eventweir.sinks.search_indexes import open_index
from eventweir.sources import feeds
from eventweir.streaming import state
from eventweir.streaming.replay import ROWS_PER_BATCH_CONF
from eventweir.streaming.run import RunMode, StreamRun
from tests.support import count_rows_per_layer, collect_sorted_rows, run_sql, write_feed

pytestmark = pytest.mark.usefixtures("few_partitions")


def format_time_of_day(ts_s):
    return f"{ts_s // 3600:02}:{ts_s // 60 % 60:02}:{ts_s % 60:02}"


def make_access_log_row(seq, ts_s, url):
    return seq, f"192.0.2.1 - - 01/01/1970:{format_time_of_day(ts_s)} +0000 GET {url}"


def test_idle_orders_time_out_and_are_evicted_from_state(live):
    job = live(orders.stream_order_decisions, feeds.ORDER_LOG)
    job.deliver(
        [
            (1, 1, "create", "", 100),
            (2, 2, "create", "", 100),
            (3, 9, "modify", "", 101),
        ]
    )
    assert job.carried("open", "order_id") == [(1,), (2,)]

    job.deliver(
        [(4, 1, "pay", "t", 999), (5, 9, "modify", "", 1000), (6, 3, "create", "", 50)]
    )
    job.lose_last_commit("incremental")
    job.deliver()
    assert job.rows("paid", "order_id", "decided_ts_s") == [(1, 999)]
    assert job.rows("timeout", "order_id", "decided_ts_s") == [(2, 1000)]
    assert job.rows("late", "seq") == [(6,)]
    assert job.carried("open") == []


def test_out_of_order_success_interrupts_consecutive_failures(live):
    job = live(stream_failure_pairs, feeds.LOGIN_LOG)
    job.deliver(
        [(1, "a", "", "fail", 10), (2, "a", "", "fail", 11), (3, "b", "", "fail", 13)]
    )
    job.deliver(
        [
            (4, "a", "", "success", 10),
            (5, "b", "", "fail", 12),
            (6, "c", "", "fail", 16),
        ]
    )
    assert job.rows("warnings") == []
    job.finish([(7, None, "", "fail", 16)])
    assert job.rows("warnings", "user_id", "first_seq", "last_seq") == [("b", 5, 3)]
    assert job.rows("rejected", "seq", "reason") == [(7, "missing user_id")]


def test_reconciliation_waits_for_lagging_feed(live):
    job = live(live_receipts.stream_reconciliation, feeds.ORDER_LOG, feeds.RECEIPT_LOG)
    payments = [
        (1, 1, "pay", "a", 100),
        (2, 2, "pay", "b", 100),
        (3, 3, "pay", "c", 500),
    ]
    job.deliver(payments, [(1, "x", "bank", 102)])
    assert job.carried("waiting", "tx_id") == [("a",), ("b",)]

    job.deliver([], [(2, "a", "bank", 105), (3, "y", "bank", 200)])
    assert job.rows("matched", "tx_id") == [("a",)]
    assert job.rows("unmatched_pay", "tx_id") == [("b",)]
    assert job.rows("unmatched_receipt", "tx_id") == [("x",)]
    assert job.carried("waiting") == []


def test_stream_join_matches_across_restart_and_evicts_expired_state(live):
    job = live(live_receipts.stream_payment_pairs, feeds.ORDER_LOG, feeds.RECEIPT_LOG)
    job.deliver([(1, 1, "pay", "a", 100)], [(1, "b", "bank", 100)])
    job.deliver(
        [(2, 2, "pay", "b", 103), (3, 3, "pay", "y", 900)],
        [(2, "a", "bank", 105), (3, "z", "bank", 900)],
    )
    job.deliver([], [(4, "z", "bank", 901)])
    assert job.rows("pairs", "pay_seq", "receipt_seq") == [(1, 2), (2, 1)]
    assert job.state("pairs", "value.pay_seq", joinSide="left") == [(3,)]
    assert job.state("pairs", "value.receipt_seq", joinSide="right") == [(3,), (4,)]


def test_late_request_updates_emitted_page_ranking(spark, live):
    job = live(live_pages.stream_page_rankings, feeds.ACCESS_LOG, top=1)

    def read_top_pages():
        return collect_sorted_rows(
            live_pages.get_ranking_table(job.output).read(spark),
            "window_end",
            "url",
            "cnt",
        )

    job.deliver(
        [make_access_log_row(1, 1001, "/b"), make_access_log_row(2, 1007, "/c")]
    )
    assert read_top_pages() == [(1005, "/b", 1)]

    job.deliver(
        [
            make_access_log_row(3, 1002, "/c"),
            make_access_log_row(4, 1003, "/c"),
            make_access_log_row(5, 300, "/old"),
        ]
    )
    job.lose_last_commit("incremental")
    job.deliver()
    assert read_top_pages() == [(1005, "/c", 2)]
    assert job.rows("late", "url") == [("/old",)]

    job.deliver([make_access_log_row(6, 1666, "/d")])
    assert job.carried("spans", "url") == [("/d",)]


def test_every_ranking_retraction_matches_earlier_insert(spark, live):
    job = live(live_rankings.stream_ranking_changes, feeds.USER_BEHAVIOR, top=1)
    job.deliver([(1, 1, 20, 1, "pv", 4000)])
    job.deliver([(2, 1, 30, 1, "pv", 4001), (3, 1, 30, 1, "pv", 4300)])
    changelog_df = spark.read.parquet(f"{job.output}/changes")
    ranking = set()
    for _, is_add, *row in collect_sorted_rows(
        changelog_df, "batch", "is_add", "window_end", "item_id", "cnt"
    ):
        (ranking.add if is_add else ranking.remove)(tuple(row))
    updated_rows = {(end, 30, 2) for end in range(4500, 7501, 300)}
    assert ranking == {(4200, 20, 1), *updated_rows, (7800, 30, 1)}


def test_very_late_views_do_not_create_duplicate_ranks(spark, live):
    job = live(live_rankings.stream_ranking_changes, feeds.USER_BEHAVIOR, top=1)
    job.deliver([(1, 1, 20, 1, "pv", 4000), (2, 1, 99, 1, "pv", 90_000)])
    job.deliver([(seq, 1, 30, 1, "pv", 4000) for seq in (3, 4)])
    job.deliver([(seq, 1, 40, 1, "pv", 4000) for seq in (5, 6, 7)])
    changelog_df = spark.read.parquet(f"{job.output}/changes")
    window_ends = collect_sorted_rows(
        apply_changes(changelog_df, live_rankings.RANKING_COLUMNS), "window_end"
    )
    assert len(window_ends) == len(set(window_ends)) == 24
    assert job.carried("ranking", "item_id") == [(99,)] * 12


def test_hourly_visitor_count_is_emitted_once_and_state_is_evicted(live):
    job = live(visitors.stream_visitors, feeds.USER_BEHAVIOR)
    job.deliver([(1, 7, 1, 1, "pv", 10), (2, 8, 1, 1, "pv", 20)])
    job.deliver([(3, 7, 1, 1, "pv", 15), (4, 9, 1, 1, "pv", 3601)])
    assert job.rows("visitors") == [(0, 3600, 2)]
    assert job.state("visitors", "key.user_id", operatorId=1) == [(9,)]


def test_out_of_order_click_merges_two_open_sessions(live):
    job = live(sessions.stream_click_sessions, feeds.USER_CLICKS)
    job.deliver(
        [(1, "a", "/", "1970-01-01 00:01:40"), (2, "a", "/", "1970-01-01 00:02:11")]
    )
    job.deliver(
        [(3, "a", None, "1970-01-01 00:02:09"), (4, "b", "/", "1970-01-01 00:05:00")]
    )
    assert job.rows("sessions") == [("a", 100, 161, 2)]


def test_late_action_is_counted_only_in_open_windows(live):
    job = live(channels.stream_channel_counts, feeds.MARKET_ACTIONS)
    job.deliver(
        [(1, "d", "view", "web", 10_000_000), (2, "d", "view", "app", 10_010_000)]
    )
    assert job.rows("counts", "window_end", "cnt") == [(10_005, 1), (10_010, 1)]
    job.finish([(3, "d", "view", "web", 10_001_000), (4, "d", "view", "web", 1_000)])
    web_counts = [
        count
        for channel, count in job.rows("counts", "channel", "cnt")
        if channel == "web"
    ]
    assert web_counts == [1] * 2 + [2] * 718
    assert job.rows("late", "seq") == [(4,)]


def test_click_cap_warns_once_per_day_across_restarts(live, monkeypatch):
    job = live(ads.stream_province_counts, feeds.AD_CLICKS, cap=2)
    midnight = 16 * 3600

    def make_clicks(seqs, ts_s):
        return [(seq, "u", "ad", "north", "town", ts_s) for seq in seqs]

    job.deliver(make_clicks([1, 2], midnight - 9))
    job.deliver(make_clicks([3, 4], midnight - 8))
    job.deliver(make_clicks([5], midnight - 1) + make_clicks([6, 7, 8], midnight + 5))
    assert job.rows("blacklist", "seq") == [(3,), (8,)]
    assert job.rows("counts", "window_end", "cnt") == [(midnight, 2)]
    assert count_rows_per_layer(job.checkpoint, "tallies") == {0: 1, 1: 1, 2: 1}

    job.deliver(make_clicks([9], midnight + 86_405))
    monkeypatch.setattr(state, "LAYERS_BEFORE_MERGE", 4)
    job.deliver([])
    # Compaction drops the first of the three days because its last window has closed.
    assert count_rows_per_layer(job.checkpoint, "tallies")[4] == 2


def test_listings_outside_lookback_period_are_evicted_from_state(live):
    job = live(stream_listing_prices, feeds.SHOP_LISTINGS)
    times = {1: "00:00:00", 2: "00:02:00", 3: "00:04:00"}
    job.deliver(
        [(seq, "i", "hat", f"1970-01-01 {ts}", 9.0 - seq) for seq, ts in times.items()]
    )
    assert job.rows("listings", "seq", "max_price") == [(1, 8.0), (2, 8.0)]
    assert job.carried("recent", "seq") == [(2,)]


def test_rise_alert_fires_while_sensor_is_idle(live):
    job = live(alerts.stream_rise_alerts, feeds.SENSOR_READINGS)
    job.deliver([(1, "a", 100, 1.0), (2, "a", 101, 2.0), (3, "b", 111, 5.0)])
    assert job.rows("alerts") == []
    job.deliver([(4, "b", 112, 5.0)])
    assert job.rows("alerts") == [("a", 2, 101, 111)]
    assert job.carried("armed") == []


def test_pending_silence_timer_is_restored_after_restart(spark, live):
    job = live(silence.stream_silence_alerts, feeds.SENSOR_READINGS)
    job.deliver([(1, "a", 100), (2, "a", 100), (3, "b", 160)])
    job.deliver([(4, "b", 161)])
    assert job.rows("alerts") == [("a", 100, 160, 2)]
    with scoped_settings(spark, ROCKSDB_STATE_CONF):
        assert job.state("alerts", "key.sensor_id", stateVarName="state") == []
        assert job.state("alerts", "key.sensor_id", operatorId=1) == [("b",)] * 2


def test_replayed_batch_does_not_duplicate_or_rewrite_routed_output(live, tmp_path):
    job = live(routing.stream_routed_readings, feeds.SENSOR_READINGS, threshold=20.0)
    job.deliver([(1, "a", 1, 20.0), (2, "a", 2, 20.5)])
    initial_files = set((tmp_path / "output").rglob("*.parquet"))
    job.lose_last_commit("incremental")
    job.deliver([(3, "a", 3, 25.0)])
    assert initial_files < set((tmp_path / "output").rglob("*.parquet"))
    assert job.rows("high", "seq") == [(2,), (3,)]
    assert job.rows("low") == [(1, "a", 1, 20.0)]


def test_replayed_batch_is_appended_to_csv_table_once(spark, live):
    job = live(exports.stream_reading_files, feeds.SENSOR_READINGS)
    job.deliver([(1, "", 1, 0.1)])
    job.lose_last_commit("readings")
    job.deliver([(2, "b", 2, 0.2)])
    table = exports.get_readings_csv_table(job.output)
    assert collect_sorted_rows(table.read(spark)) == [("", 1, 0.1), ("b", 2, 0.2)]


def test_upsert_ignores_lower_seq_in_later_batch(spark, live, tmp_path):
    target = str(tmp_path / "database")
    job = live(stores.stream_latest_to_table, feeds.SENSOR_READINGS, target=target)
    job.deliver([(5, "a", 1, 5.0), (6, "b", 1, 6.0), (7, "c", 1, 7.0)])
    job.deliver([(4, "a", 2, 4.0), (8, "b", 0, 8.0)])
    table = open_table(target, stores.LATEST_TABLE, "sensor_id")
    assert collect_sorted_rows(table.read(spark)) == [
        ("a", 5.0),
        ("b", 8.0),
        ("c", 7.0),
    ]


def test_count_document_upsert_is_idempotent_on_batch_replay(spark, live, tmp_path):
    target = str(tmp_path / "indexes")
    job = live(stores.stream_counts_to_index, feeds.SENSOR_READINGS, target=target)
    job.deliver([(1, "a"), (2, "b")])
    job.lose_last_commit("documents")
    job.deliver([(3, "a"), (4, None)])
    documents = collect_sorted_rows(
        open_index(target, stores.INDEX_NAME).read(spark), "document"
    )
    assert documents == [('{"id":"a","cnt":2}',), ('{"id":"b","cnt":1}',)]


def test_redelivered_message_is_deduplicated_after_restart(spark, live):
    job = live(topics.stream_topic_to_table, feeds.TOPIC_MESSAGES, table="cellar")
    valid = (1, "sensor", "a,5,1.5", 5_000_000)
    malformed = (2, "sensor", "a;6", 6_000_000)
    job.deliver([valid, malformed])
    job.lose_last_commit("incremental")
    job.deliver([valid, malformed, (3, "sensor", "a,5,1.5", 7_000_000)])
    assert collect_sorted_rows(spark.table("cellar")) == [
        (1, "a", 5, 1.5, 5),
        (3, "a", 5, 1.5, 5),
    ]
    assert job.rows("rejected", "payload", "reason") == [("a;6", "malformed ts_s")]


def test_raises_when_table_exists_at_different_location(spark, live, tmp_path):
    register_output(spark, "attic", str(tmp_path / "other place"), "seq BIGINT")
    with pytest.raises(ValueError, match="attic exists"):
        live(topics.stream_topic_to_table, feeds.TOPIC_MESSAGES, table="attic").deliver(
            []
        )


def test_out_of_order_view_is_counted_once_before_ranking_is_emitted(live):
    job = live(live_rankings.stream_item_rankings, feeds.TOPIC_MESSAGES)
    first = (1, "hotitems", "1,20,1,pv,290", 0)
    delayed = (2, "hotitems", "1,20,1,pv,10", 0)
    job.deliver([first])
    job.lose_last_commit("incremental")
    job.deliver(
        [first, delayed, (3, "hotitems", "1,30,1,pv,301", 0), (4, "hotitems", "?", 0)]
    )
    assert job.rows("rankings", "window_end", "item_id", "cnt") == [(300, 20, 2)]
    assert job.rows("rejected", "payload") == [("?",)]


def test_window_minima_can_use_ingestion_time(live):
    job = live(windows.stream_window_minima, feeds.SENSOR_READINGS, by_arrival=True)
    job.finish([(1, "a", 500, 2.0, 11_000_000), (2, "a", 100, 3.0, 19_000_000)])
    assert job.rows("minima") == [("a", 10, 20, 2.0, 100)]


def test_only_updated_word_counts_are_emitted(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    run = StreamRun(str(tmp_path / "checkpoint"), RunMode.CATCH_UP)
    for name, text in [("first", "to be\nor not to"), ("second", "be")]:
        (input_dir / name).write_text(text)
        totals.stream_word_counts(spark, run, str(input_dir), output)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/counts/batch=1")) == [
        ("be", 2)
    ]
    totals_df = totals.open_totals_table(output).read(spark)
    assert dict(collect_sorted_rows(totals_df)) == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_processing_time_windows_overlap_run_and_count_every_click(spark, awkward_dir):
    start_time = time.time()
    result_df = counts.wall_clock_windows_stream(spark, awkward_dir)
    for start, end in collect_sorted_rows(result_df, "window_start", "window_end"):
        assert end - start == 60 and start_time < end and start <= time.time()
    expected = run_sql(
        "SELECT username, count(click_url) FROM user_clicks GROUP BY 1", awkward_dir
    )
    assert collect_sorted_rows(
        result_df.groupBy("username").sum("cnt")
    ) == collect_sorted_rows(expected)


def test_multi_batch_replay_handles_feed_that_starts_late(spark, tmp_path):
    payments = [(seq, seq, "pay", f"tx{seq}", seq) for seq in range(100)]
    write_feed(feeds.ORDER_LOG, tmp_path / "order_log.parquet", payments)
    write_feed(
        feeds.RECEIPT_LOG, tmp_path / "receipt_log.parquet", [(1, "tx99", "bank", 99)]
    )
    with scoped_settings(spark, {ROWS_PER_BATCH_CONF: "50"}):
        result_df = live_receipts.payment_reconcile_stream(spark, str(tmp_path))
    assert collect_sorted_rows(result_df.groupBy("status").count()) == [
        ("matched", 1),
        ("unmatched_pay", 99),
    ]
    assert any("batch=1" in path for path in result_df.inputFiles())


def test_rate_limited_final_run_closes_only_after_last_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    output = tmp_path / "output"
    for seq, order_type in enumerate(["create", "modify", "pay"]):
        path = write_feed(
            feeds.ORDER_LOG,
            input_dir / f"{seq}.parquet",
            [(seq, 1, order_type, "t", seq)],
        )
        os.utime(path, (1000 + seq, 1000 + seq))

    def run_job(mode):
        rate_limited_run = StreamRun(str(checkpoint), mode, max_files=1)
        orders.stream_order_decisions(
            spark, rate_limited_run, str(input_dir), str(output)
        )

    run_job(RunMode.FINAL)
    assert collect_sorted_rows(
        spark.read.parquet(str(output / "paid")), "order_id", "batch"
    ) == [(1, 3)]
    assert sorted(path.name for path in (checkpoint / "carried").iterdir()) == [
        "2",
        "3",
    ]
    with pytest.raises(ValueError, match="already closed"):
        run_job(RunMode.CATCH_UP)
