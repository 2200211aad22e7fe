"""Tests for jobs that read raw text and CSV files."""

import pytest

from eventweir.jobs.clicks.csv_files import CLICK_SCHEMA
from eventweir.jobs.ingest.live_sql import stream_csv_query
from eventweir.jobs.ingest.text import import_text
from eventweir.jobs.shop.live_rankings import stream_item_boards
from eventweir.jobs.traffic.live_pages import get_leaderboard_table, stream_page_boards
from eventweir.session import scoped_settings
from eventweir.sources import feeds
from eventweir.streaming.run import RunMode
from tests.support import collect_sorted_rows, seconds

pytestmark = pytest.mark.usefixtures("few_partitions")

CLICK_TABLE_OPTIONS = {
    "table": "visits",
    "columns": CLICK_SCHEMA,
    "time_column": "eventtime",
}


def make_access_log_text(*requests):
    return "".join(
        f"192.0.2.1 - - 01/01/1970:00:{mm_ss} +0000 GET {url}\n"
        for mm_ss, url in requests
    )


def test_imported_line_numbers_are_independent_of_split_size(spark, tmp_path):
    files = {
        "day 10.csv": "\ufeff1,2,3,pv,4\r\n\r5,6,7,,8,more\n",
        "day+2.csv": "1,2,3,pv,-4\n9,9,9,buy,9",
        "day!.csv": "",
        "dé.csv": "0,0,0,fav,0\r",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    for split_bytes in ("7", "1m"):
        with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            import_text(spark, str(tmp_path / "in"), str(tmp_path), "user_behavior")
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "records"))) == [
            (1, 1, 2, 3, "pv", 4, "day 10.csv", 1),
            (3, 5, 6, 7, "", 8, "day 10.csv", 3),
            (5, 9, 9, 9, "buy", 9, "day+2.csv", 2),
            (6, 0, 0, 0, "fav", 0, "dé.csv", 1),
        ]
        rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
        rejected_rows = collect_sorted_rows(
            rejected_df, "seq", "line", "file_name", "line_no"
        )
        assert rejected_rows == [
            (2, "", "day 10.csv", 2),
            (4, "1,2,3,pv,-4", "day+2.csv", 1),
        ]


def test_item_leaderboard_is_emitted_once_when_window_closes(live):
    job = live(stream_item_boards, feeds.USER_BEHAVIOR, top=1)
    job.deliver_files({"a": "1,20,1,pv,4000\n1,30,1,pv,4001\n2,30,1,pv,4002\nheader\n"})
    job.deliver_files({"b": "1,20,1,buy,9000\n1,20,1,pv,4200"})
    job.lose_last_commit("incremental")
    job.deliver_files({"c": "1,20,1,pv,899\n"})
    leaderboard = (
        "Window end: 1970-01-01 01:10:00.000\nNO1: \titem = 30         \tviews = 2"
    )
    assert job.rows("boards") == [(4200, leaderboard)]
    assert job.rows("rejected", "file_name", "line") == [("a", "header")]
    assert job.rows("late", "line") == [("1,20,1,pv,899",)]


def test_page_leaderboard_is_updated_and_seq_continues_across_restarts(spark, live):
    job = live(
        stream_page_boards,
        feeds.ACCESS_LOG,
        top=2,
        delay=seconds(0),
        lateness=seconds(3),
    )
    job.deliver_files(
        {
            "2": make_access_log_text(("20:05", "/b")),
            "1": make_access_log_text(("20:01", "/a")) + "?\n",
        }
    )
    late_requests = [
        ("20:02", "/b"),
        ("20:08", "/b"),
        ("20:03", "/a"),
        ("01:00", "/old"),
    ]
    job.deliver_files({"0": make_access_log_text(*late_requests, ("59:00", "/x.js"))})
    initial_report = (
        "Window end: 1970-01-01 00:20:05.000\nNO1: \turl = /a         \tviews = 1"
    )
    updated_report = f"{initial_report}\nNO2: \turl = /b         \tviews = 1"
    assert job.rows("boards", "report") == [(initial_report,), (updated_report,)]
    assert collect_sorted_rows(get_leaderboard_table(job.output).read(spark)) == [
        (1205, updated_report)
    ]
    assert job.rows("rejected", "seq", "file_name", "line_no") == [(2, "1", 2)]
    assert job.rows("late", "seq", "url") == [(7, "/old")]


@pytest.mark.parametrize(
    ("sql", "updates", "expected"),
    [
        ("SELECT event_time FROM visits WHERE username = 'b,c'", False, [(30,)]),
        (
            "SELECT window.end, count(*) AS n FROM visits WHERE click_url = '/x'"
            " GROUP BY window(event_time, '1 minute')",
            False,
            [(60, 2), (120, 1)],
        ),
        ("SELECT count(*) AS n FROM visits", True, [(3,), (4,)]),
    ],
    ids=["selection", "filtered windows", "running total"],
)
def test_custom_sql_runs_on_csv_stream(live, sql, updates, expected):
    job = live(
        stream_csv_query,
        feeds.USER_CLICKS,
        sql=sql,
        updates=updates,
        **CLICK_TABLE_OPTIONS,
    )
    day = "1970-01-01"
    job.deliver_files(
        {"1": f'a,/x,{day} 00:00:10\r\n"b,c",,{day} 00:00:30\na,/x,{day} 00:01:01'}
    )
    job.deliver_files({"2": f"a,/x,{day} 00:00:59\na,/x,n/a\n"}, RunMode.FINAL)
    assert job.rows("results") == expected
    assert job.rows("rejected", "eventtime") == [("n/a",)]
