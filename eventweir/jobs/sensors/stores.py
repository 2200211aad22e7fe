"""Write sensor data to databases, key-value stores and search indexes.

``target`` is the service URL, or a directory that emulates the service, and ``options`` are its
connection settings. Rows that fail validation are written to ``rejected`` under ``output``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, json_tuple, length, lit, max_by

from eventweir.functions.text import to_json_object
from eventweir.jobs.sensors.readings import validate_readings, validate_timed_readings
from eventweir.operators.screening import Screened, require_non_null
from eventweir.sinks.folders import append_stream, overwrite_outputs, update_stream
from eventweir.sinks.hashes import open_hash
from eventweir.sinks.keyed_tables import open_table
from eventweir.sinks.search_indexes import open_index
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.storage import create_scratch_dir
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

LATEST_TABLE = "sensor_temp"
COUNT_TABLE = "sensor_count"
HASH_NAME = "sensor_temp"
INDEX_NAME = "sensor"
MAX_ID_LENGTH = 20


def get_latest_temperatures(readings_df: DataFrame) -> DataFrame:
    """Return each sensor's latest temperature by arrival order.

    Works on batch and streaming DataFrames, regardless of micro-batch order.
    """
    return readings_df.groupBy("sensor_id").agg(
        max_by("temperature", "seq").alias("temperature")
    )


def count_rows_by_sensor(df: DataFrame) -> DataFrame:
    """Return each sensor's ``id`` and row count, for a batch or streaming DataFrame."""
    return df.groupBy(col("sensor_id").alias("id")).agg(F.count("*").alias("cnt"))


def stream_latest_to_table(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    target: str,
    table: str = LATEST_TABLE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Upsert each sensor's latest temperature into a database table."""
    readings = validate_readings(
        run.read(spark, SENSOR_READINGS, source, in_any_order=True)
    )
    sink = open_table(target, table, "sensor_id", options)
    run.execute(
        spark,
        latest=update_stream(get_latest_temperatures(readings.kept), sink.upsert),
        rejected=append_stream(readings.rejected, f"{output}/rejected"),
    )


def stream_counts_to_table(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    target: str,
    table: str = COUNT_TABLE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Upsert each sensor's row count into a database table, rejecting IDs too long for its key."""
    id_length_rule = {
        f"sensor_id is longer than {MAX_ID_LENGTH}": length("sensor_id")
        <= MAX_ID_LENGTH
    }
    source_df = run.read(spark, SENSOR_READINGS, source, in_any_order=True)
    validated = Screened(source_df, {**require_non_null("sensor_id"), **id_length_rule})
    sink = open_table(target, table, "id", options)
    run.execute(
        spark,
        counts=update_stream(count_rows_by_sensor(validated.kept), sink.upsert),
        rejected=append_stream(validated.rejected, f"{output}/rejected"),
    )


def stream_counts_to_index(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    target: str,
    index: str = INDEX_NAME,
    options: Mapping[str, str] | None = None,
) -> None:
    """Upsert one document per sensor into a search index whenever its row count changes."""
    source_df = run.read(spark, SENSOR_READINGS, source, in_any_order=True)
    validated = Screened(source_df, require_non_null("sensor_id"))
    documents_df = count_rows_by_sensor(validated.kept).select(
        col("id").alias("doc_id"),
        to_json_object(id=col("id"), cnt=col("cnt")).alias("document"),
    )
    run.execute(
        spark,
        documents=update_stream(documents_df, open_index(target, index, options).put),
        rejected=append_stream(validated.rejected, f"{output}/rejected"),
    )


def store_latest_in_hash(
    spark: SparkSession,
    source: str,
    output: str,
    target: str,
    name: str = HASH_NAME,
    options: Mapping[str, str] | None = None,
) -> None:
    """Set each sensor's latest temperature as a field of one hash, with one write per sensor."""
    readings = validate_readings(SENSOR_READINGS.read(spark, source))
    fields_df = get_latest_temperatures(readings.kept).select(
        col("sensor_id").alias("field_name"),
        col("temperature").cast("string").alias("field_value"),
    )
    open_hash(target, name, options).set_fields(fields_df)
    overwrite_outputs(output, rejected=readings.rejected)


def index_readings(
    spark: SparkSession,
    source: str,
    output: str,
    target: str,
    index: str = INDEX_NAME,
    options: Mapping[str, str] | None = None,
) -> None:
    """Add every valid reading to a search index as a document with string fields."""
    readings = validate_timed_readings(SENSOR_READINGS.read(spark, source))
    document = to_json_object(
        id=col("sensor_id"),
        ts=col("ts_s").cast("string"),
        temperature=col("temperature").cast("string"),
    )
    null_id = lit(None).cast("string")
    documents_df = readings.kept.select(
        null_id.alias("doc_id"), document.alias("document")
    )
    open_index(target, index, options).put(documents_df)
    overwrite_outputs(output, rejected=readings.rejected)


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_latest_to_table`` into a temporary table and return its rows."""
    target = create_scratch_dir(spark, "database")
    replay(
        spark,
        partial(stream_latest_to_table, target=target),
        data_dir,
        [SENSOR_READINGS],
    )
    return open_table(target, LATEST_TABLE, "sensor_id").read(spark)


def sensor_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_counts_to_table`` into a temporary table and return its rows."""
    target = create_scratch_dir(spark, "database")
    replay(
        spark,
        partial(stream_counts_to_table, target=target),
        data_dir,
        [SENSOR_READINGS],
    )
    return open_table(target, COUNT_TABLE, "id").read(spark)


def sensor_count_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_counts_to_index`` into a temporary index and return its documents."""
    target = create_scratch_dir(spark, "indexes")
    replay(
        spark,
        partial(stream_counts_to_index, target=target),
        data_dir,
        [SENSOR_READINGS],
    )
    count = from_json("document", "cnt BIGINT")["cnt"].alias("cnt")
    index_df = open_index(target, INDEX_NAME).read(spark)
    return index_df.select("index_name", "doc_id", count, "document")


def sensor_hash_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``store_latest_in_hash`` against a temporary hash and return its fields."""
    target = create_scratch_dir(spark, "hashes")
    store_latest_in_hash(spark, SENSOR_READINGS.path_in(data_dir), target, target)
    hash_df = open_hash(target, HASH_NAME).read(spark)
    return hash_df.withColumn("temperature", col("field_value").cast("double"))


def sensor_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``index_readings`` against a temporary index and return its parsed documents."""
    target = create_scratch_dir(spark, "indexes")
    index_readings(spark, SENSOR_READINGS.path_in(data_dir), target, target)
    json_fields = json_tuple("document", "id", "ts", "temperature").alias(
        "id", "ts", "temperature"
    )
    index_df = (
        open_index(target, INDEX_NAME)
        .read(spark)
        .select("index_name", json_fields, "document")
    )
    return index_df.withColumn("temperature", col("temperature").cast("double"))
