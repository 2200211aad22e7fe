"""Tests for sensor silence alerts: edge-case rows and processing cost per timestamp."""

import pytest

from eventweir.jobs.sensors import silence
from eventweir.session import scoped_settings
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming import run
from eventweir.streaming.keyed import get_keyed_process_settings

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_edge_case_and_late_rows_need_only_key_time_and_count_columns(
    live, monkeypatch
):
    original_postpone_alert = silence.postpone_alert

    def postpone_with_column_check(sensor, instant, silence):
        assert list(instant.asDict()) == ["sensor_id", "event_time", "cnt"]
        original_postpone_alert(sensor, instant, silence)

    monkeypatch.setattr(silence, "postpone_alert", postpone_with_column_check)
    job = live(silence.stream_silence_alerts, SENSOR_READINGS)
    invalid_rows = [(1, None, 5), (2, "a", None), (3, "a", -1)]
    job.deliver(
        [
            *invalid_rows,
            (4, "", 0),
            (5, "a", 100),
            (5, "a", 100),
            (6, "a", 160),
            (7, "b", 170),
        ]
    )
    job.finish([(8, "a", 120), (9, "a", 219), (10, "a", 169), (11, "b", 230)])
    assert job.rows("rejected", "seq") == [(1,), (2,), (3,)]
    assert job.rows("alerts") == [
        ("", 0, 60, 1),
        ("a", 100, 160, 2),
        ("a", 219, 279, 3),
        ("b", 170, 230, 1),
        ("b", 230, 290, 1),
    ]


def test_state_store_is_read_once_per_timestamp(live, monkeypatch):
    queries = set()
    monkeypatch.setattr(
        run, "_warn_of_late_rows", lambda query, after: queries.add(query)
    )
    job = live(silence.stream_silence_alerts, SENSOR_READINGS)
    job.finish([(second, "a", second) for second in range(1, 501)])
    assert job.rows("alerts") == [("a", 500, 560, 500)]
    progress_reports = [
        progress for query in queries for progress in query.recentProgress
    ]
    state_operators = [
        operator
        for progress in progress_reports
        for operator in progress.stateOperators
    ]
    assert (
        0
        < sum(operator.customMetrics["rocksdbGetCount"] for operator in state_operators)
        < 600
    )


def test_session_config_can_enable_state_row_count_tracking(spark):
    overrides = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with scoped_settings(spark, overrides):
        assert overrides.items() <= get_keyed_process_settings(spark).items()
