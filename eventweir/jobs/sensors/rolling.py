"""Rolling statistics over each sensor's readings in arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)

from eventweir.jobs.sensors.readings import SENSOR_KEYS, load_readings
from eventweir.operators.changelog import versions_to_changelog
from eventweir.operators.ordered import (
    RunningAggregator,
    KeyedOrder,
    RunningAggregate,
    lowest,
    running_count,
    running,
    total,
)
from eventweir.operators.ranking import top_n
from eventweir.operators.table_aggregate import TableAggregate
from eventweir.operators.windows import count_windows

COUNT_WINDOW_SIZE = 10
TOP_N_VALUES = 2


def compute_running_min(
    readings_df: DataFrame, aggregator: RunningAggregator = running
) -> DataFrame:
    """Return each reading's timestamp with its sensor's running minimum temperature."""
    running_min_df = aggregator(
        readings_df, SENSOR_KEYS, ["seq"], min_temperature=lowest(col("temperature"))
    )
    return running_min_df.select("seq", "sensor_id", "ts_s", "min_temperature")


def compute_running_max(
    readings_df: DataFrame, aggregator: RunningAggregator = running
) -> DataFrame:
    """Return each reading with its sensor's running maximum record, keeping the earliest on ties."""
    record = struct(
        (-col("temperature")).alias("coldness"), "seq", "ts_s", "temperature"
    )
    return aggregator(readings_df, SENSOR_KEYS, ["seq"], hottest=lowest(record)).select(
        "seq",
        "sensor_id",
        col("hottest.seq").alias("max_seq"),
        col("hottest.ts_s").alias("max_ts_s"),
        col("hottest.temperature").alias("max_temperature"),
    )


def get_count_window_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions computed for each count window."""
    return {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "min_temperature": F.min("temperature"),
    }


def get_running_sum_aggregates() -> dict[str, RunningAggregate]:
    """Return the count and sum aggregates needed to compute a running average."""
    return {"cnt": running_count(), "total": total(col("temperature"))}


def compute_average_changelog(readings_df: DataFrame) -> DataFrame:
    """Build a changelog where each reading retracts and replaces its sensor's count and average."""
    ordered = KeyedOrder.of(readings_df, SENSOR_KEYS, ["seq"])
    return build_changelog_from_sums(
        ordered.with_running(**get_running_sum_aggregates()).stored(), is_new=lit(True)
    )


def build_changelog_from_sums(running_sums: KeyedOrder, is_new: Column) -> DataFrame:
    """Build the average changelog from rows with the ``get_running_sum_aggregates`` columns."""
    avg_temperature = (col("total") / col("cnt")).alias("avg_temperature")
    return versions_to_changelog(
        running_sums, ["sensor_id", "cnt", avg_temperature], is_new
    )


def get_top_temperatures(readings_df: DataFrame, n: int = TOP_N_VALUES) -> DataFrame:
    """Return each sensor's ``n`` highest temperatures; ties get distinct ranks."""
    ranked_df = top_n(readings_df, SENSOR_KEYS, [desc("temperature")], n)
    return ranked_df.select("sensor_id", "rn", "temperature")


def build_top_n_aggregate(n: int, value_col: str) -> TableAggregate:
    """Build an aggregate that emits each key's top ``n`` doubles as ``rn``, ``value_col`` rows."""

    def merge(left: Column, right: Column) -> Column:
        return F.slice(sort_array(concat(left, right), asc=False), 1, n)

    def to_ranked_struct(value: Column, index: Column) -> Column:
        return struct((index + 1).alias("rn"), value.alias(value_col))

    return TableAggregate(
        empty=array().cast("array<double>"),
        add=lambda acc, value: merge(acc, array(value)),
        merge=merge,
        rows=lambda acc: transform(acc, to_ranked_struct),
    )


def sensor_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's running minimum temperature."""
    return compute_running_min(load_readings(spark, data_dir))


def sensor_rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the record holding its sensor's running maximum temperature."""
    return compute_running_max(load_readings(spark, data_dir))


def sensor_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per tumbling window of ten readings."""
    readings_df = load_readings(spark, data_dir)
    return count_windows(
        readings_df,
        SENSOR_KEYS,
        ["seq"],
        COUNT_WINDOW_SIZE,
        **get_count_window_aggregates()
    )


def sensor_average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running average as a changelog of retractions and additions."""
    return compute_average_changelog(load_readings(spark, data_dir))


def sensor_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest temperatures."""
    return get_top_temperatures(load_readings(spark, data_dir))


def table_aggregate_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest temperatures using a user-defined table aggregate."""
    aggregate = build_top_n_aggregate(TOP_N_VALUES, "temperature")
    return aggregate.per_key(load_readings(spark, data_dir), SENSOR_KEYS, "temperature")
