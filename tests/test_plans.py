"""Tests that the plan helpers produce the expected physical plans."""

from pyspark.sql.functions import col, when

from eventweir.jobs.sensors.rolling import sensor_average_changelog
from eventweir.jobs.shop.item_rankings import hot_items
from eventweir.jobs.traffic.pages import hot_pages
from eventweir.jobs.traffic.requests import load_page_requests
from eventweir.jobs.words.totals import running_word_count
from eventweir.plans.lookups import attach
from eventweir.plans.staging import Scratch, materialize, spread
from eventweir.session import scoped_settings
from eventweir.storage import SharedPath
from tests.support import get_physical_plan, collect_sorted_rows

# Lower the thresholds so AQE treats a few megabytes as it would a few gigabytes by default.
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def test_attach_allows_skew_join_optimization_for_hot_key(spark):
    join_key = when(col("id") % 2 == 0, col("id") % 5000)
    df = spark.range(200_000).withColumn("key", join_key)
    with scoped_settings(spark, SMALL_SKEW_THRESHOLDS):
        joined_df = attach(df, df.groupBy("key").count(), ["key"])
        group_sizes = {
            (key is None, count) for _, key, count in collect_sorted_rows(joined_df)
        }
        assert group_sizes == {(True, 100_000), (False, 40)}
        assert "skew=true" in get_physical_plan(joined_df)


def test_log_line_is_split_once_regardless_of_downstream_filters(spark, sample_dir):
    requests_df = load_page_requests(spark, sample_dir).filter(
        "method = 'GET' AND ip <> url"
    )
    assert get_physical_plan(requests_df).count("split(") == 1


def test_hot_items_pushes_down_page_view_filter_and_prunes_columns(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(hot_items(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert "Range" not in get_physical_plan(materialized_df) and collect_sorted_rows(
        materialized_df
    ) == [(0,), (1,), (2,)]


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with Scratch() as scratch:
        tables = [scratch.store(spark.range(3), "numbers") for _ in range(2)]
        released_path, retained_path = (
            SharedPath(spark, table.inputFiles()[0]) for table in tables
        )
        scratch.release(tables[0])
        assert not released_path.exists() and collect_sorted_rows(tables[1]) == [
            (0,),
            (1,),
            (2,),
        ]
    assert not retained_path.exists()


def test_expensive_inputs_are_materialized_once_with_only_required_columns(
    spark, sample_dir
):
    (staging_dir,) = {
        file.rpartition("/")[0] for file in hot_pages(spark, sample_dir).inputFiles()
    }
    assert spark.read.parquet(staging_dir).columns == [
        "seq",
        "event_time",
        "method",
        "url",
    ]
    assert "regexp_extract_all" not in get_physical_plan(
        running_word_count(spark, sample_dir)
    )


def test_hot_sensor_changelog_scans_sums_twice(spark, awkward_dir):
    assert (
        get_physical_plan(sensor_average_changelog(spark, awkward_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_spread_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(partitioned_df.coalesce(1)).rdd.getNumPartitions() == parallelism
