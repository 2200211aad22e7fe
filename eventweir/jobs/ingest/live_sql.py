"""User-supplied streaming SQL over a directory of incoming CSV files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from eventweir.operators.screening import validate_timestamp_strings
from eventweir.sinks.folders import append_stream, write_batch
from eventweir.sources.csv_table import CsvTable
from eventweir.streaming.run import DISABLE_NO_DATA_BATCHES, StreamRun

EVENT_TIME = "event_time"
FILE_WATERMARK_DELAY = timedelta(seconds=2)


def register_streaming_view(
    run: StreamRun, df: DataFrame, name: str, delay: timedelta
) -> None:
    """Register a stream as the temporary view ``name``, with a watermark on ``event_time``."""
    # Use a generator as a predicate pushdown barrier. Otherwise Spark would push user filters below
    # the watermark, where they would stop rows from advancing it and drop the end-of-stream marker.
    other_columns = struct(*(column for column in df.columns if column != EVENT_TIME))
    barrier_df = run.watermarked(df, EVENT_TIME, delay).select(
        EVENT_TIME, inline(array(other_columns))
    )
    barrier_df.select(df.columns).createOrReplaceTempView(name)


def stream_csv_query(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    table: str,
    columns: str,
    time_column: str,
    sql: str,
    delay: timedelta = FILE_WATERMARK_DELAY,
    updates: bool = False,
    multi_line: bool = False,
) -> None:
    """Run SQL over headerless CSV files as they arrive and write the output to ``results``.

    The files are registered as a view with the given DDL schema plus event_time, which is parsed
    from the time column. Rows with an unparseable timestamp are rejected. Non-aggregate results
    are appended immediately, and aggregations by window(event_time, ...) when the window closes.
    Other aggregations require ``updates`` (update mode), where each batch writes its changed rows.
    """
    source_df = CsvTable.declared(source, columns, multi_line).read_stream(spark, run)
    validated = validate_timestamp_strings(source_df, time_column, EVENT_TIME)
    register_streaming_view(run, validated.kept, table, delay)
    result_df = spark.sql(sql)
    results_dir = f"{output}/results"
    if updates:
        results_writer = result_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, results_dir, batch_id)
        )
    else:
        results_writer = append_stream(result_df, results_dir)
    rejected_writer = append_stream(validated.rejected, f"{output}/rejected")
    conf = DISABLE_NO_DATA_BATCHES if updates else {}
    run.execute(spark, conf, results=results_writer, rejected=rejected_writer)
