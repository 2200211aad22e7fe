"""Tests for the batch entry points, invoked through the CLI."""

import importlib
import inspect
import json
import math
import pkgutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from eventweir import cli, jobs
from eventweir.jobs.clicks import plain_sql as clicks_sql
from eventweir.jobs.listings import plain_sql as listings_sql
from eventweir.jobs.logins import plain_sql as logins_sql
from eventweir.jobs.marketing import plain_sql as marketing_sql
from eventweir.jobs.payments import plain_sql as payments_sql
from eventweir.jobs.sensors import exports, stores
from eventweir.jobs.sensors import plain_sql as sensors_sql
from eventweir.jobs.shop import plain_sql as shop_sql
from eventweir.jobs.traffic import plain_sql as traffic_sql
from eventweir.sinks.folders import read_output
from eventweir.sinks.topics import open_topic
from eventweir.sources import feeds
from eventweir.sources.csv_table import CsvTable
from tests.support import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    write_feed,
)

# (command, input feed, reference SQL by output name). Only some outputs have reference SQL.
COMMANDS = [
    ("rank-items", "user_behavior", {"rankings": shop_sql.HOT_ITEMS}),
    ("count-visitors", "user_behavior", {"visitors": shop_sql.UNIQUE_VISITORS}),
    (
        "rank-pages",
        "access_log",
        {"rankings": traffic_sql.HOT_PAGES, "late": traffic_sql.LATE_PAGE_REQUESTS},
    ),
    ("cap-ad-clicks", "ad_clicks", {"blacklist": marketing_sql.AD_CLICK_BLACKLIST}),
    (
        "detect-failure-windows --threshold 3",
        "login_log",
        {"warnings": f"FROM ({logins_sql.FAILURE_WINDOWS}) WHERE fail_count >= 3"},
    ),
    (
        "detect-failure-pairs",
        "login_log",
        {"warnings": logins_sql.CONSECUTIVE_FAILURES},
    ),
    ("detect-failure-episodes", "login_log", {"warnings": logins_sql.FAILURE_EPISODES}),
    (
        "decide-orders",
        "order_log",
        {
            status: f"FROM ({payments_sql.ORDER_TIMEOUTS}) WHERE status = '{status}'"
            for status in ("paid", "timeout")
        },
    ),
    ("count-clicks", "user_clicks", {"counts": clicks_sql.TUMBLING_COUNTS}),
    ("count-clicks --hopping", "user_clicks", {"counts": clicks_sql.HOPPING_COUNTS}),
    ("sessionize-clicks", "user_clicks", {"sessions": clicks_sql.SESSIONS}),
    (
        "price-listings",
        "shop_listings",
        {"listings": listings_sql.MAX_PRICE_OVER_PERIOD},
    ),
    ("report-window-spans", "sensor_readings", {"spans": sensors_sql.WINDOW_SPANS}),
    (
        "decode-behavior",
        "topic_messages",
        {
            "records": f"SELECT * EXCLUDE is_valid FROM ({shop_sql.BEHAVIOR_RECORDS}) WHERE is_valid"
        },
    ),
]


class CommandRunner:
    """Runs CLI commands against a shared output directory and reads their results."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = base_dir / "output"

    def feed(self, feed, rows):
        return write_feed(feed, self.folder / f"{feed.name}.parquet", rows)

    def run(self, command, *extra_args):
        cli.main([*command.split(), *extra_args, "--output", str(self.output)])

    def read(self, name):
        return read_output(self.spark, str(self.output / name))

    def rows(self, name, *columns):
        return collect_sorted_rows(self.read(name), *columns)


@pytest.fixture
def terminal(spark, tmp_path):
    return CommandRunner(spark, tmp_path)


@pytest.mark.parametrize(
    "line, feed, expected", COMMANDS, ids=[row[0] for row in COMMANDS]
)
def test_command_writes_results_and_rejected_rows(
    terminal, awkward_dir, line, feed, expected
):
    terminal.run(line, "--source", feeds.get_feed_by_name(feed).path_in(awkward_dir))
    for name, sql in expected.items():
        assert assert_matches_sql(terminal.read(name), sql, awkward_dir) > 0
    assert terminal.rows("rejected", "reason")


def test_rerun_overwrites_outputs(terminal):
    views = [(1, 1, 10, 1, "pv", 0), (2, 1, 20, 1, "pv", 0), (3, 1, 30, 1, "buy", None)]
    views += [(4, 1, None, 1, "pv", 0), (5, 1, 10, 1, "pv", -1)]
    source = terminal.feed(feeds.USER_BEHAVIOR, views)
    terminal.run("rank-items --source", source)
    terminal.run("rank-items --top 1 --source", source)
    assert terminal.rows("rankings", "item_id") == [(10,)] * 12
    assert terminal.rows("rejected", "seq", "reason") == [
        (4, "missing item_id"),
        (5, "unusable ts_s"),
    ]


def test_payments_are_reconciled_into_three_outputs(terminal):
    payments = [(1, 1, "pay", "a", 10), (2, 2, "pay", "b", 10), (3, 3, "pay", "", 10)]
    receipts = [(1, "a", "bank", 7), (2, "b", "bank", 16)]
    input_args = ["--orders", terminal.feed(feeds.ORDER_LOG, payments)]
    input_args += ["--receipts", terminal.feed(feeds.RECEIPT_LOG, receipts)]
    terminal.run("reconcile-payments", *input_args)
    assert terminal.rows("matched", "tx_id") == [("a",)]
    assert terminal.rows("unmatched_pay", "tx_id") == [("b",)]
    assert terminal.rows("unmatched_receipt", "tx_id") == [("b",)]
    assert terminal.rows("rejected_payments", "seq") == [(3,)]
    terminal.run("pair-payments --before 2.5 --after 6", *input_args)
    assert terminal.rows("pairs", "tx_id") == [("b",)]


def test_log_timestamps_are_parsed_in_given_time_zone(terminal):
    lines = [(1, "192.0.2.1 - - 01/01/1970:09:00:00 +0000 GET /"), (2, "# rotated")]
    terminal.run(
        "ingest-access-log --zone +08:00 --source",
        terminal.feed(feeds.ACCESS_LOG, lines),
    )
    assert terminal.rows("requests", "event_time") == [(3600,)]
    assert terminal.rows("rejected", "line") == [("# rotated",)]


def test_strict_decoding_fails_on_malformed_record(terminal):
    valid = (1, "hotitems", "1,2,3,pv,4", 0)
    malformed = (2, "hotitems", "1,2", 0)
    terminal.run(
        "decode-behavior --strict --source",
        terminal.feed(feeds.TOPIC_MESSAGES, [valid]),
    )
    assert terminal.rows("records") == [(1, 1, 2, 3, "pv", 4)]
    source = terminal.feed(feeds.TOPIC_MESSAGES, [valid, malformed])
    with pytest.raises(Exception, match="malformed record: 1,2"):
        terminal.run("decode-behavior --strict --source", source)


def test_login_pattern_steps_are_configurable(terminal):
    attempts = [
        (1, "a", "x", "locked", 1),
        (2, "a", "y", "success", 5),
        (3, "a", "y", "locked", 6),
    ]
    source = terminal.feed(feeds.LOGIN_LOG, attempts)
    step_args = ["--steps", "event_type = 'locked'", "ip = 'y'"]
    terminal.run("detect-login-pattern --within 5 --source", source, *step_args)
    assert collect_sorted_rows(
        terminal.read("matches").select("step_1.seq", "step_2.ip")
    ) == [(1, "y")]


def test_candidate_watermark_delays_are_configurable(terminal):
    clicks = [
        (1, "a", "/", "2025-03-03 10:01:01"),
        (2, "a", "/", "2025-03-03 10:00:59"),
    ]
    source = terminal.feed(feeds.USER_CLICKS, clicks)
    terminal.run("compare-click-delays --delays-ms 1000 1500 2000 --source", source)
    assert terminal.rows("losses") == [
        (1000, 2, 1, 1),
        (1500, 2, 1, 0),
        (2000, 2, 0, 0),
    ]


def test_readings_are_split_into_three_outputs(terminal):
    source = terminal.feed(
        feeds.SENSOR_READINGS, [(1, "a", 1, 30.0), (2, "a", 2, 30.1)]
    )
    terminal.run("split-readings --source", source)
    outputs = [terminal.rows(name, "seq") for name in ("low", "high", "all")]
    assert outputs == [[(1,)], [(2,)], [(1,), (2,)]]


def test_sensor_query_prints_schema_and_labelled_preview(terminal, capsys):
    source = terminal.feed(
        feeds.SENSOR_READINGS, [(1, "attic", 1, 31.0), (2, "cellar", 2, 9.0)]
    )
    query_args = ["--columns", "sensor_id AS id", "--condition", "temperature > 30"]
    terminal.run("query-sensors --label warm --source", source, *query_args)
    stdout = capsys.readouterr().out
    assert stdout.startswith("warm>") and "id: string" in stdout and "attic" in stdout
    assert terminal.rows("selection") == [("attic",)]


def test_insert_appends_rows_and_records_rejection_reasons(spark, terminal):
    rows = [
        (1, "", 1, 1.005),
        (2, "x" * 21, 1, 1.0),
        (3, "a", None, 1.0),
        (4, "a", 1, 999.995),
    ]
    source = terminal.feed(feeds.SENSOR_READINGS, [*rows, (5, "a", 1, math.nan)])
    terminal.run("insert-readings --source", source)
    assert terminal.rows("rejected", "seq", "reason") == [
        (2, "id is longer than 20"),
        (3, "missing ts"),
        (4, "temperature does not fit DECIMAL(5,2)"),
        (5, "temperature does not fit DECIMAL(5,2)"),
    ]
    terminal.run("insert-readings --source", source)
    table = CsvTable(str(terminal.output / "table"), exports.TABLE_COLUMNS)
    assert collect_sorted_rows(table.read(spark)) == [("", 1, Decimal("1.01"))] * 2


def test_sorted_export_is_globally_ordered_by_file_name(terminal, awkward_dir):
    source = feeds.SENSOR_READINGS.path_in(awkward_dir)
    terminal.run("export-sorted-readings --source", source)
    files = sorted((terminal.output / "sorted").glob("*.parquet"))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, pq.read_metadata(source).num_rows + 1))


def test_text_files_are_counted_imported_and_published(spark, terminal, tmp_path):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    (input_dir / "b.txt").write_text("Zoé,20,old town\nno age\n", encoding="utf-8")
    (input_dir / "a.txt").write_text("Zoé,30,new town\n", encoding="utf-8")

    terminal.run("count-words --source", str(input_dir))
    assert dict(terminal.rows("counts"))["town"] == 2

    terminal.run("import-text --feed residents --source", str(input_dir))
    assert [row[1:] for row in terminal.rows("records")] == [
        ("Zoé", 30, "new town", "a.txt", 1),
        ("Zoé", 20, "old town", "b.txt", 1),
    ]
    assert terminal.rows("rejected", "line", "reason") == [("no age", "malformed age")]

    cli.main(
        [
            "publish-text",
            "--source",
            str(input_dir),
            "--target",
            str(tmp_path),
            "--topic",
            "t",
        ]
    )
    assert len(collect_sorted_rows(open_topic(str(tmp_path), "t").read(spark))) == 3


def test_query_can_be_exported_by_name(terminal, awkward_dir):
    terminal.run(
        "export-query --name sensors.rolling.sensor_top_values --data-dir", awkward_dir
    )
    exported_df = terminal.read("sensor_top_values")
    assert (
        assert_matches_sql(exported_df, sensors_sql.TOP_TEMPERATURES, awkward_dir) > 0
    )


@pytest.mark.usefixtures("few_partitions")
def test_streaming_command_accepts_checkpoint_and_mode_options(terminal, tmp_path):
    source = terminal.feed(feeds.SENSOR_READINGS, [(1, "a", 1, 1.0), (2, "a", 2, 3.5)])
    run_args = ["--checkpoint", str(tmp_path / "checkpoint"), "--mode", "catch-up"]
    terminal.run("stream-jump-alerts --threshold 2 --source", source, *run_args)
    assert terminal.rows("alerts") == [(2, "a", 1.0, 3.5)]


def test_every_entry_point_is_registered_in_cli():
    for module_info in pkgutil.walk_packages(jobs.__path__, "eventweir.jobs."):
        module = importlib.import_module(module_info.name)
        for _, function in inspect.getmembers(module, inspect.isfunction):
            parameters = set(inspect.signature(function).parameters)
            is_job = "spark" in parameters and parameters & {"output", "target", "run"}
            if is_job and function.__module__ == module_info.name:
                assert function in cli.ENTRY_POINTS


def test_connection_options_are_parsed_as_key_value_pairs():
    command = (
        "publish-behavior --source in --target kafka://broker:9092 --options a=1 b=x=y"
    )
    assert cli.build_parser().parse_args(command.split()).options == {
        "a": "1",
        "b": "x=y",
    }


def test_readings_round_trip_through_search_index(spark, awkward_dir):
    stored = collect_sorted_rows(stores.sensor_document_index(spark, awkward_dir))
    for index_name, sensor, ts, temperature, document in stored:
        fields = json.loads(document)
        assert (
            index_name == "sensor" and float(fields.pop("temperature")) == temperature
        )
        assert fields == {"id": sensor, "ts": ts}
    actual = sort_rows(
        (sensor, int(ts), temperature) for _, sensor, ts, temperature, _ in stored
    )
    assert actual == collect_sorted_rows(
        run_sql(sensors_sql.TIMED_READINGS, awkward_dir)
    )


@pytest.mark.usefixtures("few_partitions")
def test_count_documents_match_per_sensor_counts(spark, awkward_dir):
    stored = collect_sorted_rows(
        stores.sensor_count_document_upsert(spark, awkward_dir)
    )
    sql = """
        SELECT 'sensor', sensor_id, count(*) FROM sensor_readings
        WHERE sensor_id IS NOT NULL GROUP BY sensor_id
    """
    assert [row[:3] for row in stored] == collect_sorted_rows(run_sql(sql, awkward_dir))
    assert all(
        json.loads(doc) == {"id": sensor, "cnt": count}
        for _, sensor, count, doc in stored
    )


def test_hash_store_contains_latest_temperature_per_sensor(spark, awkward_dir):
    stored = collect_sorted_rows(stores.sensor_hash_store_write(spark, awkward_dir))
    latest = collect_sorted_rows(run_sql(sensors_sql.LATEST_TEMPERATURES, awkward_dir))
    assert [(field, float(text)) for _, field, text, _ in stored] == latest
    assert all(
        name == "sensor_temp" and float(text) == value
        for name, _, text, value in stored
    )
