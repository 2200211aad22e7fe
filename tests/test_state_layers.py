"""Tests that a batch reads only the state buckets for its keys instead of scanning all state."""

import pytest
from pyspark.sql.functions import col, concat, lit, when

from eventweir.streaming.state import (
    LayeredStateStore,
    build_bucket_filter,
    build_layer_writer,
)

KEYS = ["user", "ad"]
NUM_STORED_KEYS = 1_000_000


def tallies(spark, num_keys):
    """Build a DataFrame with one row per key; the first row has a null user."""
    user = when(col("id") > 0, concat(lit("u"), "id"))
    return spark.range(num_keys).select(
        user.alias("user"), (col("id") % 7).alias("ad"), "id"
    )


def read_state_for_batch(state_store, batch_df):
    return state_store.read_layers(
        "tallies", [0], batch_df, only=build_bucket_filter(batch_df, KEYS)
    )


def count_scanned_rows(executed_df):
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def folders(spark, tmp_path):
    return LayeredStateStore(spark, str(tmp_path))


def test_small_batch_scans_small_fraction_of_layer(spark, folders):
    build_layer_writer(tallies(spark, NUM_STORED_KEYS), KEYS).parquet(
        folders.layer("tallies", 0)
    )
    state_df = read_state_for_batch(folders, tallies(spark, 10))
    assert {row.id for row in state_df.collect()} >= set(range(10))
    assert count_scanned_rows(state_df) < NUM_STORED_KEYS / 20


@pytest.mark.parametrize("wanted", [0, 1, 50, 20_000])
def test_bucket_filter_returns_all_batch_keys_for_any_batch_size(
    spark, folders, wanted
):
    build_layer_writer(tallies(spark, 20_000), KEYS).parquet(
        folders.layer("tallies", 0)
    )
    found_ids = {
        row.id
        for row in read_state_for_batch(folders, tallies(spark, wanted)).collect()
    }
    assert found_ids >= set(range(wanted)) and len(found_ids) <= 20 * wanted


def test_unbucketed_layer_is_read_in_full(spark, folders):
    tallies(spark, 100).write.parquet(folders.layer("tallies", 0))
    assert len(read_state_for_batch(folders, tallies(spark, 3)).collect()) == 100
