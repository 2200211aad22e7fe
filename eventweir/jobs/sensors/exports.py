"""File exports of sensor readings: a streaming sink, a validated CSV table and a sorted export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eventweir.functions.numbers import is_finite
from eventweir.jobs.sensors.readings import validate_timed_readings
from eventweir.operators.ordered import running_count, running
from eventweir.sinks.folders import BatchLog, append_stream, read_output, write_sorted
from eventweir.sources.csv_table import CsvColumn, CsvTable
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.storage import create_scratch_dir
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

TEXT_COLUMNS = [
    CsvColumn("sensor_id", "STRING", required=True),
    CsvColumn("ts_s", "BIGINT", required=True),
    CsvColumn("temperature", "DOUBLE", required=True),
]

TABLE_COLUMNS = [
    CsvColumn("id", "STRING", required=True, max_length=20),
    CsvColumn("ts", "BIGINT", required=True),
    CsvColumn("temperature", "DECIMAL(5,2)"),
]


def get_readings_csv_table(output: str) -> CsvTable:
    """Return the table ``stream_reading_files`` writes. Ids may contain any text, even newlines."""
    return CsvTable(f"{output}/readings", TEXT_COLUMNS, multi_line=True)


def get_strict_csv_table(output: str) -> CsvTable:
    """Return the table ``insert_readings`` writes. Ids may contain any text, even newlines."""
    return CsvTable(f"{output}/table", TABLE_COLUMNS, multi_line=True)


def rank_by_temperature(readings: DataFrame) -> DataFrame:
    """Number rows by temperature descending, then arrival; null and non-finite values sort last."""
    temperature = col("temperature")
    sort_key = when(is_finite(temperature), 0.0 - temperature).otherwise(float("inf"))
    with_sort_key = readings.withColumn("coldness", sort_key)
    ranked = running(with_sort_key, [], ["coldness", "seq"], row_no=running_count())
    return ranked.select("row_no", "seq", "sensor_id", "ts_s", "temperature")


def export_sorted_readings(spark: SparkSession, source: str, output: str) -> None:
    """Write all rows globally sorted by descending temperature when read in filename order."""
    write_sorted(
        rank_by_temperature(SENSOR_READINGS.read(spark, source)),
        "row_no",
        f"{output}/sorted",
    )


def insert_readings(spark: SparkSession, source: str, output: str) -> None:
    """Append readings to a CSV table with a strict schema, and quarantine rows that violate it."""
    readings = SENSOR_READINGS.read(spark, source).withColumnsRenamed(
        {"sensor_id": "id", "ts_s": "ts"}
    )
    rejected = get_strict_csv_table(output).insert(readings)
    BatchLog(f"{output}/rejected").append(rejected)


def stream_reading_files(
    spark: SparkSession, run: StreamRun, source: str, output: str
) -> None:
    """Append readings to a directory of CSV files with exactly-once semantics."""
    readings = validate_timed_readings(
        run.read(spark, SENSOR_READINGS, source, in_any_order=True)
    )
    run.execute(
        spark,
        readings=get_readings_csv_table(output).stream_writer(readings.kept),
        rejected=append_stream(readings.rejected, f"{output}/rejected"),
    )


def sensor_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_sorted_readings`` on the stored feed and read back its output."""
    output = create_scratch_dir(spark, "sorted-export")
    export_sorted_readings(spark, SENSOR_READINGS.path_in(data_dir), output)
    return read_output(spark, f"{output}/sorted")


def sensor_csv_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored feed into a new CSV table with ``insert_readings`` and read it back."""
    output = create_scratch_dir(spark, "csv-table")
    insert_readings(spark, SENSOR_READINGS.path_in(data_dir), output)
    return get_strict_csv_table(output).read(spark)


def sensor_file_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_reading_files`` and read back its output."""
    output = replay(spark, stream_reading_files, data_dir, [SENSOR_READINGS])
    return get_readings_csv_table(output).read(spark)
