"""Tests for column expressions and registered SQL functions."""

import struct
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sequence, transform

from eventweir.functions import named, numbers, times
from eventweir.jobs.sensors.custom_functions import compute_average_temperatures
from eventweir.jobs.sensors.plain_sql import AVERAGES
from eventweir.jobs.sensors.readings import load_readings
from eventweir.operators.table_aggregate import TableAggregate
from tests.support import assert_matches_sql, make_df, collect_sorted_rows


def evaluate_column_function(spark, data_type, function, values):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("value", function(col("value")))))


def test_parse_iso_time_requires_valid_date_and_exact_format(spark):
    cases = {
        "1970-01-01 00:00:00": 0,
        "2025-03-09 02:30:00.25": 1741487400.25,
        "2024-02-29 00:00:00": 1709164800,
        "2025-02-29 00:00:00": None,
        "2025-03-09 02:30": None,
        " 2025-03-09 02:30:00": None,
        "2025-03-09 02:30:00Z": None,
        "2286-01-01 00:00:00": None,
    }
    assert (
        evaluate_column_function(spark, "STRING", times.parse_iso_time, cases) == cases
    )


def test_local_date_changes_at_local_midnight(spark):
    def to_shop_date(epoch_seconds):
        return times.to_local_date(
            times.from_epoch_seconds(epoch_seconds), timedelta(hours=8)
        )

    cases = {
        57_599: date(1970, 1, 1),
        57_600: date(1970, 1, 2),
        -1: None,
        2**63 - 1: None,
    }
    assert evaluate_column_function(spark, "BIGINT", to_shop_date, cases) == cases


def test_floor_division_is_exact_for_negative_and_large_values(spark):
    cases = {value: value // 7 for value in (-15, -14, -1, 0, 6, 2**63 - 1)}
    assert (
        evaluate_column_function(
            spark, "BIGINT", lambda value: numbers.floor_div(value, 7), cases
        )
        == cases
    )


def test_integers_are_parsed_strictly(spark):
    cases = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 1": None,
        "1.0": None,
    }
    assert (
        evaluate_column_function(spark, "STRING", numbers.parse_integer, cases) == cases
    )


def test_text_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    def compute_expected_hash(text, factor):
        hash_value = 0
        for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
            hash_value = 31 * hash_value + code_unit
        return (hash_value * factor + 1 + 2**31) % 2**32 - 2**31

    named.register_text_hash(spark)
    assert compute_expected_hash("sensor_1", 20) == -527502735
    for factor in (20, -(2**31)):
        texts = ["", "sensor_1", "fühler", "🌡\U0010ffff\uffff\0", "long " * 500]
        cases = {
            None: None,
            **{text: compute_expected_hash(text, factor) for text in texts},
        }
        hash_expr = expr(f"text_hash(value, {factor})")
        assert (
            evaluate_column_function(
                spark, "STRING", lambda _, hash_expr=hash_expr: hash_expr, cases
            )
            == cases
        )


def test_split_pieces_splits_on_regex_and_drops_only_trailing_empty_strings(spark):
    named.register_split_pieces(spark)
    texts_df = make_df(spark, "text STRING", [("-a_-🌡__",), ("_-",), ("",), (None,)])
    tokens_df = spark.sql(
        "SELECT p.* FROM {texts}, LATERAL split_pieces(text, '_|-') p", texts=texts_df
    )
    assert collect_sorted_rows(tokens_df) == [
        (1, "", 0),
        (2, "a", 1),
        (3, "", 0),
        (4, "🌡", 1),
    ]


def test_mean_of_ignores_nulls(spark):
    named.register_mean_of(spark)
    values_clause = "VALUES (1, 2), (1, NULL), (1, 4), (2, NULL) AS numbers(k, v)"
    means_df = spark.sql(f"SELECT k, mean_of(v) FROM {values_clause} GROUP BY k")
    assert collect_sorted_rows(means_df) == [(1, 3.0), (2, None)]


def test_mean_of_matches_sql_sensor_averages(spark, awkward_dir):
    readings_df = load_readings(spark.newSession(), awkward_dir)
    compute_average_temperatures(readings_df)
    averages_df = readings_df.groupBy("sensor_id").agg(
        expr("mean_of(temperature) AS avg_temperature")
    )
    expected_sql = f"SELECT sensor_id, avg_temperature FROM ({AVERAGES})"
    assert assert_matches_sql(averages_df, expected_sql, awkward_dir) > 0


def test_table_aggregate_emits_zero_or_more_rows_per_key(spark):
    def emit_multiples_of_ten(total):
        multiples = F.filter(sequence(lit(0), total), lambda n: (n > 0) & (n % 10 == 0))
        return transform(multiples, lambda n: F.struct(n.alias("reached")))

    aggregate = TableAggregate(
        lit(0), lambda a, b: a + b, lambda a, b: a + b, emit_multiples_of_ten
    )
    rows = [
        (-(2**62), "a", 9),
        (1, "a", 9),
        (2, "a", None),
        (2**40, "a", 3),
        (3, "b", 9),
    ]
    df = make_df(spark, "seq BIGINT, k STRING, v INT", rows)
    assert collect_sorted_rows(aggregate.per_key(df, ["k"], "v")) == [
        ("a", 10),
        ("a", 20),
    ]
