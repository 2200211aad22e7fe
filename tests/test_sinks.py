"""Tests for external sinks, using an in-process database and fake clients that write to files."""

import json
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from eventweir.sinks import hashes, keyed_tables, search_indexes, topics
from tests.support import make_df, collect_sorted_rows

COUNTS_SCHEMA = "id STRING, cnt BIGINT"
FIELDS_SCHEMA = "field_name STRING, field_value STRING"
DOCUMENTS_SCHEMA = "doc_id STRING, document STRING"


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database with an empty ``counts`` table and return its URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with keyed_tables.jdbc_transaction(spark, url, {}) as statement:
        statement.execute(
            "CREATE TABLE counts (id VARCHAR(20), cnt BIGINT CHECK (cnt > 0))"
        )
        statement.execute("CREATE TABLE counts_staging (id VARCHAR(20), cnt BIGINT)")
    return url


@pytest.mark.parametrize("target", ["database", "tmp_path"])
def test_upsert_updates_and_inserts_idempotently(spark, request, target):
    location = str(request.getfixturevalue(target))
    previous_run_table, table = (
        keyed_tables.open_table(location, "counts", "id") for _ in range(2)
    )
    previous_run_table.upsert(
        make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a ", 2), ("b", 3)])
    )
    for _ in range(2):
        table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 4), ("A", 5), ("b ", 6)]))
    assert dict(collect_sorted_rows(table.read(spark))) == {
        "a": 4,
        "a ": 2,
        "A": 5,
        "b": 3,
        "b ": 6,
    }


def test_failed_jdbc_upsert_rolls_back_and_does_not_affect_next_batch(spark, database):
    table = keyed_tables.open_table(database, "counts", "id")
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="check constraint"):
        table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 2), ("b", -1)]))
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("c", 3)]))
    assert collect_sorted_rows(table.read(spark)) == [("a", 1), ("c", 3)]


def test_file_backed_hash_preserves_other_fields(spark, tmp_path):
    store = hashes.open_hash(str(tmp_path), "temps")
    store.set_fields(make_df(spark, FIELDS_SCHEMA, [("a", "1"), ("b", "2")]))
    store.set_fields(make_df(spark, FIELDS_SCHEMA, [("a", "3")]))
    assert collect_sorted_rows(store.read(spark)) == [
        ("temps", "a", "3"),
        ("temps", "b", "2"),
    ]


def test_redis_hash_fields_are_sent_in_bounded_batches(spark, tmp_path):
    def fake_hset(name, mapping):
        (tmp_path / f"{name}-{uuid.uuid4().hex}").write_text(json.dumps(mapping))

    @contextmanager
    def connect():
        yield SimpleNamespace(hset=fake_hset)

    fields = {f"sensor {i}": str(i) for i in range(2500)}
    hashes.RedisHash(connect, "temps").set_fields(
        make_df(spark, FIELDS_SCHEMA, fields.items()).coalesce(1)
    )
    commands = [json.loads(path.read_text()) for path in tmp_path.glob("temps-*")]
    assert sorted(map(len, commands)) == [500, 1000, 1000]
    assert {
        name: value for command in commands for name, value in command.items()
    } == fields


def test_file_backed_index_upserts_by_id_and_appends_documents_without_id(
    spark, tmp_path
):
    index = search_indexes.open_index(str(tmp_path), "sensor")
    index.put(make_df(spark, DOCUMENTS_SCHEMA, [("a", "1"), (None, "2")]))
    index.put(make_df(spark, DOCUMENTS_SCHEMA, [("a", "3"), (None, "2")]))
    assert collect_sorted_rows(index.read(spark), "document") == [
        ("2",),
        ("2",),
        ("3",),
    ]


def test_bulk_index_sends_documents_as_ndjson(spark, tmp_path):
    def fake_post(body):
        (tmp_path / "body").write_bytes(body)
        return {"errors": False}

    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [('é"', '{"cnt":1}'), (None, '{"cnt":2}')]
    ).coalesce(1)
    search_indexes.BulkIndex(fake_post, "sensor").put(documents_df)
    assert (tmp_path / "body").read_text(encoding="utf-8").split("\n") == [
        '{"index":{"_index":"sensor","_id":"é\\""}}',
        '{"cnt":1}',
        '{"index":{"_index":"sensor"}}',
        '{"cnt":2}',
        "",
    ]


def test_rejected_document_fails_the_job(spark):
    def failing_post(_):
        return {
            "errors": True,
            "items": [{"index": {}}, {"index": {"error": "mapping clash"}}],
        }

    with pytest.raises(Exception, match="mapping clash"):
        search_indexes.BulkIndex(failing_post, "sensor").put(
            make_df(spark, DOCUMENTS_SCHEMA, [("a", "{}")])
        )


def test_compaction_keeps_latest_message_per_key(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path), "counts")
    for payload in ("é,1", "é,2"):
        topic.publish(
            make_df(spark, "message_key STRING, payload STRING", [("é", payload)])
        )
    assert collect_sorted_rows(topic.read(spark), "payload") == [("é,1",), ("é,2",)]
    assert collect_sorted_rows(topic.read_compacted(spark)) == [("counts", "é", "é,2")]


def test_url_scheme_selects_external_service_sink():
    topic = topics.open_topic("kafka://broker:9092", "counts", {"kafka.linger.ms": "5"})
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "kafka.linger.ms": "5",
    }
    assert isinstance(
        hashes.open_hash("redis://cache.example", "temps"), hashes.RedisHash
    )
    index = search_indexes.open_index("https://search.example", "sensor")
    assert isinstance(index, search_indexes.BulkIndex)
