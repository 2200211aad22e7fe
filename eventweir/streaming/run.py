"""Run configuration for streaming jobs: checkpointing, triggers and end-of-input handling."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    lag,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from eventweir.functions.times import EPOCH_SECONDS_LIMIT, format_interval
from eventweir.operators.ordered import KeyedOrder
from eventweir.session import scoped_settings
from eventweir.sources.feeds import Feed
from eventweir.storage import SharedPath
from eventweir.streaming.watermarks import with_watermark

# Sentinel event time, in epoch microseconds, that marks the end of a bounded input. It is far
# greater than any valid event time plus any window size or watermark delay.
END_OF_INPUT = 10 * EPOCH_SECONDS_LIMIT * 1_000_000

# For queries that emit nothing when only the watermark advances. State eviction is then deferred
# to the next micro-batch that has data.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_POLL_SECONDS = 1
_LOG = logging.getLogger(__name__)


class RunMode(str, Enum):
    """Controls when a run stops and how it handles open windows and timers."""

    CONTINUOUS = "continuous"
    """Run indefinitely."""

    CATCH_UP = "catch-up"
    """Process all available data and stop, retaining open state for the next run."""

    FINAL = "final"
    """Process all available data, then close every window and fire every timer."""


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job. Reusing a ``checkpoint`` resumes the previous run.

    ``max_files`` and ``max_messages`` limit the micro-batch size for file and message broker
    sources, respectively.
    """

    checkpoint: str
    mode: RunMode = RunMode.CONTINUOUS
    trigger: timedelta = timedelta(seconds=5)
    max_files: int | None = None
    max_messages: int | None = None

    def read(
        self, spark: SparkSession, feed: Feed, path: str, in_any_order: bool = False
    ) -> DataFrame:
        """Read a feed's Parquet files as a stream.

        With ``max_files`` set, Spark reads the oldest files first, so this raises ``ValueError`` if
        modification times do not follow sequence number order. Set ``in_any_order`` to skip the
        check for jobs that do not depend on row order.
        """
        if self.max_files and not in_any_order:
            _validate_file_mtime_order(feed.read(spark, path), path)
        return self.read_files(spark, path, format="parquet", schema=feed.schema)

    def read_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Read text files as a stream, with one line per row in the ``value`` column."""
        return self.read_files(spark, path, format="text")

    def read_files(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream each new file once, using the given ``format`` and other reader options."""
        return self._reader(spark).load(_to_file_stream_path(spark, path), **options)

    def with_end_marker(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Union in a source that, on a final run, emits one row with event time ``END_OF_INPUT``.

        Spark has no concept of a bounded stream. The marker is read from a separate source in the
        checkpoint directory, so the job's input is not modified.
        """
        spark = rows.sparkSession
        SharedPath(spark, self._end_folder).make_folder()
        end_time = timestamp_micros(col("value").cast("bigint")).alias(time_col)
        marker_df = spark.readStream.text(self._end_folder).select(end_time)
        # The marker's other columns are null. Make them nullable up front so that the state schema
        # does not change when it arrives.
        non_nullable_cols = [field.name for field in rows.schema if not field.nullable]
        always_true = isnull(time_col) | is_not_end_marker(time_col)
        nullable_exprs = {
            name: when(always_true, col(name)) for name in non_nullable_cols
        }
        return rows.withColumns(nullable_exprs).unionByName(
            marker_df, allowMissingColumns=True
        )

    def watermarked(
        self, rows: DataFrame, time_col: str, delay: timedelta
    ) -> DataFrame:
        """Add an event-time watermark that a final run advances past all events.

        Apply filters before calling this. Spark pushes any later filter that does not reference
        ``time_col`` below the watermark, where it would drop the end marker.
        """
        watermarked_df = with_watermark(
            self.with_end_marker(rows, time_col), time_col, delay
        )
        return watermarked_df.filter(is_not_end_marker(time_col))

    def execute(
        self,
        spark: SparkSession,
        settings: Mapping[str, str] | None = None,
        /,
        **writers: DataStreamWriter,
    ) -> None:
        """Run one query per writer concurrently. If any fails, stop them all and raise the error.

        Each writer's name determines its checkpoint location and must not change between runs.
        ``settings`` apply to the session only while the queries run.
        """
        end_marker = SharedPath(spark, f"{self._end_folder}/marker")
        if end_marker.exists() and self.mode != RunMode.FINAL:
            raise ValueError(f"a final run has already closed {self.checkpoint}")
        with scoped_settings(spark, settings or {}):
            if self.mode == RunMode.FINAL and not end_marker.exists():
                if self.max_files or self.max_messages:
                    # Drain the backlog first so the marker is not read before rate-limited rows.
                    self._run_queries(writers)
                # File sources skip hidden files, so renaming one publishes the marker atomically.
                temp_marker = SharedPath(spark, f"{self._end_folder}/_marker")
                temp_marker.write_text(str(END_OF_INPUT))
                temp_marker.move_to(end_marker)
            self._run_queries(writers)

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint}/end-of-input"

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def _run_queries(self, writers: Mapping[str, DataStreamWriter]) -> None:
        if self.mode == RunMode.CONTINUOUS:
            trigger = {"processingTime": format_interval(self.trigger)}
        else:
            trigger = {"availableNow": True}
        running, last_logged_batch = [], {}
        try:
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{self.checkpoint}/queries/{name}"
                )
                running.append(checkpointed_writer.trigger(**trigger).start())
            while polled := running:
                running = [
                    query
                    for query in polled
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                for query in polled:
                    last_logged_batch[query] = _warn_of_late_rows(
                        query, after=last_logged_batch.get(query, -1)
                    )
        finally:
            for query in running:
                query.stop()


def is_not_end_marker(time_col: str) -> Column:
    """Return a predicate that excludes the end-of-input marker."""
    return col(time_col) < timestamp_micros(lit(END_OF_INPUT))


def _validate_file_mtime_order(rows: DataFrame, path: str) -> None:
    seq_col = rows.columns[0]
    file_ranges = rows.groupBy(
        "_metadata.file_modification_time", "_metadata.file_path"
    ).agg(F.min(seq_col).alias("first"), F.max(seq_col).alias("last"))
    # Files with the same modification time are read in an undefined order, so assume the worst case.
    with_tiebreaker = file_ranges.withColumn("reversed", bitwise_not("first"))
    by_mtime = KeyedOrder.of(
        with_tiebreaker, [], ["file_modification_time", "reversed", "file_path"]
    )
    with_prior = by_mtime.with_neighbours(
        lambda window: {"prior": lag("last").over(window)}, before=1
    )
    if not with_prior.rows.filter("first < prior").isEmpty():
        raise ValueError(
            f"the files in {path} were not written in the order of {seq_col}, so taking a few at a"
            " time would change the result; run without max_files, or use streaming.replay"
        )


def _warn_of_late_rows(query: StreamingQuery, after: int) -> int:
    """Log rows dropped by the watermark since batch ``after``; return the last logged batch ID."""
    for progress in query.recentProgress:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and progress.batchId > after:
            message = (
                "batch %d of query %s discarded %d late rows or partial aggregates"
            )
            _LOG.warning(message, progress.batchId, query.id, num_dropped)
            after = progress.batchId
    return after


def _to_file_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams require a directory or a glob."""
    return (
        re.sub(r"(\w)$", r"[\1]", path) if SharedPath(spark, path).is_file() else path
    )
