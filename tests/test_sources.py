"""Tests for text, CSV and topic sources."""

import math

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from eventweir.jobs.ingest.text import append_socket_batch
from eventweir.jobs.listings.csv_files import register_listing_files
from eventweir.jobs.sensors import readings, windows
from eventweir.session import scoped_settings
from eventweir.sources import feeds, lines, topics
from eventweir.sources.csv_table import CsvColumn, CsvTable
from eventweir.streaming.run import StreamRun
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def test_lines_are_numbered_by_file_name_and_position_across_splits(spark, tmp_path):
    input_lines = [f"line {i}" for i in range(3000)]
    for name, file_lines in {
        "a": input_lines[:100],
        "b": input_lines[100:2500],
        "c": input_lines[2500:],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_lines = collect_sorted_rows(
            lines.read_numbered_lines(spark, str(tmp_path)), "seq", "line"
        )
    assert numbered_lines == list(enumerate(input_lines, 1))


def test_socket_lines_are_appended_to_feed_in_arrival_order(spark, tmp_path):
    socket_df = lines.read_socket(spark, "localhost", 7777)
    assert socket_df.isStreaming and socket_df.columns == ["value"]
    for batch in (["b,2,1.5", "a,1,warm", "a,1,2.5"], ["a,0,3.5"]):
        batch_df = make_df(spark, "value STRING", [(line,) for line in batch]).coalesce(
            1
        )
        append_socket_batch(batch_df, feeds.SENSOR_READINGS, str(tmp_path))
    records = collect_sorted_rows(
        feeds.SENSOR_READINGS.read(spark, str(tmp_path / "records"))
    )
    assert [row[1:4] for row in records] == [
        ("b", 2, 1.5),
        ("a", 1, 2.5),
        ("a", 0, 3.5),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "line"
    ) == [("a,1,warm",)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_table_round_trips_edge_case_strings_and_numbers(
    spark, tmp_path, multi_line
):
    texts = [
        "\ufeffmark",
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        '"a',
        "a,b",
        "\\",
        'a\\"',
        "#note",
    ]
    texts += [
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\t",
        "null",
        "\\N",
        "🌡é",
        "a\0b",
        "x" * 100_000,
    ]
    values = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 5e22]
    rows = [(text, values[index % len(values)]) for index, text in enumerate(texts)]
    input_df = make_df(spark, "text STRING, value DOUBLE", rows)
    columns = [CsvColumn("text", "STRING", required=True), CsvColumn("value", "DOUBLE")]
    table = CsvTable(str(tmp_path / "table"), columns, multi_line)
    is_writable = lit(multi_line) | ~col("text").rlike("[\r\n]")
    assert collect_sorted_rows(table.insert(input_df), "text") == collect_sorted_rows(
        input_df.filter(~is_writable), "text"
    )
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
        input_df.filter(is_writable)
    )


def test_single_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "all.csv").write_text(
        "".join(f'{n},"a,b",hat,,1\n' for n in range(2000))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        listings_df = register_listing_files(spark, str(tmp_path))
        rows = collect_sorted_rows(
            listings_df.select("seq", "item_id", spark_partition_id())
        )
    assert [row[:2] for row in rows] == [(n, "a,b") for n in range(2000)]
    assert len({partition_id for *_, partition_id in rows}) > 4


def test_readings_view_contains_each_reading_once_with_hot_sensor(spark):
    skewed_df = make_df(
        spark, feeds.SENSOR_READINGS.schema, [(n, "hot", n, 1.0) for n in range(5000)]
    )
    valid_df = readings.validate_timed_readings(skewed_df).kept
    assert "Union" in get_physical_plan(windows.compute_moving_average(valid_df))
    assert collect_sorted_rows(
        spark.table(windows.READINGS_VIEW)
    ) == collect_sorted_rows(valid_df)


def test_listing_files_are_registered_as_view_with_parsed_timestamp(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        '1,a,"hats, ""felt""",1970-01-01 00:01:00,9.5\n2,,x,n/a,\n'
    )
    register_listing_files(spark, str(tmp_path), view="offers")
    assert collect_sorted_rows(spark.table("offers")) == [
        (1, "a", 'hats, "felt"', "1970-01-01 00:01:00", 60, 9.5),
        (2, None, "x", "n/a", None, None),
    ]


def test_sql_query_matches_column_expressions_and_pushes_down_to_scan(
    spark, sample_dir
):
    sql_df = readings.sensor_sql_view(spark, sample_dir)
    columns = [col("sensor_id").alias("id"), col("temperature")]
    expression_df = readings.select_from_feed(
        spark, columns, col("sensor_id") == "sensor_1"
    )
    assert collect_sorted_rows(expression_df) == collect_sorted_rows(sql_df)
    assert "EqualTo(sensor_id,sensor_1)" in get_physical_plan(sql_df)
    assert "struct<sensor_id:string,temperature:double>" in get_physical_plan(sql_df)


def test_kafka_sequence_numbers_are_unique_across_partitions(spark):
    records_df = make_df(
        spark,
        "topic STRING, partition INT, offset BIGINT, value STRING, timestamp TIMESTAMP",
        [
            ("sensor", 0, 6, "third", 0),
            ("sensor", 1, 5, "é", 0),
            ("sensor", 0, 5, None, 0),
        ],
    ).withColumn("value", col("value").cast("binary"))
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, feeds.TOPIC_MESSAGES.schema, []).dtypes
    assert list(dict(collect_sorted_rows(messages_df, "seq", "payload")).values()) == [
        None,
        "é",
        "third",
    ]


def test_kafka_read_options_merge_user_options_and_run_config():
    run = StreamRun("unused", max_messages=500)
    user_options = {"startingOffsets": "latest"}
    assert topics.build_kafka_read_options(
        run, "kafka://a:1,b:2", "sensor", user_options
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "sensor",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="max_messages"):
        topics.build_kafka_read_options(
            run, "kafka://a:1", "sensor", {"maxOffsetsPerTrigger": "9"}
        )
