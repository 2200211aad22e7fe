"""Read text lines from files or a socket and assign sequence numbers for order-dependent jobs."""

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from eventweir.operators.ordered import running, total
from eventweir.plans.staging import materialize
from eventweir.streaming.incremental import MicroBatch

_FILE_COLUMNS = ["file_name", "file_path"]
_SPLIT_COLUMNS = [*_FILE_COLUMNS, "split_start"]


def select_lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` with its file and split offset from a batch or streaming text source."""
    # The file name is URI-encoded, so a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(
        col("value").alias("line"),
        file_name.alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into ``seq``, ``line``, ``file_name`` and ``line_no`` columns.

    Lines end at LF, CRLF or CR, and a leading byte order mark is dropped. Both numbers start at 1:
    ``line_no`` counts within a file, and ``seq`` counts across all files in file name order.
    Neither depends on how the files are split.
    """
    lines_df = select_lines_with_file_metadata(spark.read.text(path))
    splits_df = _with_split_offsets(materialize(_summarize_splits(lines_df), "splits"))
    return _assign_line_numbers(lines_df, materialize(splits_df, "splits"))


def number_new_lines(batch: MicroBatch) -> DataFrame:
    """Number the lines of a micro-batch, continuing ``seq`` from the previous batch.

    Expects rows from ``select_lines_with_file_metadata`` and numbers them the same way as
    ``read_numbered_lines``.
    """
    splits_df = batch.reuse(_summarize_splits(batch.rows))
    counts_df = splits_df.select("n_lines")
    seq_offset = sum(
        row.n_lines for row in batch.carried("lines_read", like=counts_df).collect()
    )
    total_lines = coalesce(F.sum("n_lines"), lit(0)) + seq_offset
    batch.carry("lines_read", counts_df.agg(total_lines.alias("n_lines")))
    return batch.reuse(
        _assign_line_numbers(batch.rows, _with_split_offsets(splits_df), seq_offset)
    )


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream the lines of a TCP connection as ``value``. A socket cannot be replayed."""
    # One partition keeps the lines of the single connection in order.
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )


def assign_sequence_numbers(batch: DataFrame) -> DataFrame:
    """Return ``seq`` and ``line`` for a single-partition micro-batch from a socket.

    Sequence numbers start at the current time in nanoseconds, so they keep increasing across
    batches and restarts.
    """
    seq = lit(time.time_ns()) + monotonically_increasing_id()
    return batch.select(seq.alias("seq"), col("value").alias("line"))


def _with_row_position(lines_df: DataFrame) -> DataFrame:
    """Add a row position that is consecutive within a split and stable across repeated scans."""
    return lines_df.withColumn("_place", monotonically_increasing_id())


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    first_pos = F.min("_place").alias("first_place")
    line_count = count("*").alias("n_lines")
    return (
        _with_row_position(lines_df).groupBy(_SPLIT_COLUMNS).agg(first_pos, line_count)
    )


def _with_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert a row position to ``seq`` and ``line_no``.

    Only the split summaries are sorted, never the lines.
    """
    totals_df = running(splits_df, [], _SPLIT_COLUMNS, in_all=total(col("n_lines")))
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy(_FILE_COLUMNS).orderBy("split_start")
    )
    last_pos = col("first_place") + col("n_lines") - 1
    to_seq = col("in_all") - last_pos
    to_line_no = last_line_no - last_pos
    return totals_df.select(
        *_SPLIT_COLUMNS, to_seq.alias("_to_seq"), to_line_no.alias("_to_line_no")
    )


def _assign_line_numbers(
    lines_df: DataFrame, splits_df: DataFrame, seq_offset: int = 0
) -> DataFrame:
    return (
        _with_row_position(lines_df)
        .join(splits_df, _SPLIT_COLUMNS)
        .select(
            (col("_place") + col("_to_seq") + seq_offset).alias("seq"),
            *(name for name in lines_df.columns if name not in _SPLIT_COLUMNS),
            "file_name",
            (col("_place") + col("_to_line_no")).alias("line_no"),
        )
    )
