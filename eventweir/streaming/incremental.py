"""Run order-dependent batch operators incrementally on a stream.

Spark does not support window functions on streams, and custom keyed state would route a hot key
through a single Python worker. These jobs instead apply the regular batch operator to each
micro-batch together with the state that earlier batches checkpointed; see ``streaming.state``.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, isnull, lit, struct, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from eventweir.operators.screening import Screened
from eventweir.plans.staging import cached
from eventweir.sinks.folders import write_batch
from eventweir.streaming.clocks import START_OF_INPUT, Clock
from eventweir.streaming.run import END_OF_INPUT, DISABLE_NO_DATA_BATCHES, StreamRun
from eventweir.streaming.state import (
    LAYER_COLUMN,
    BatchProgress,
    LayeredStateStore,
    build_bucket_filter,
    build_layer_writer,
    get_latest_layer_rows,
)


class MicroBatch:
    """The new ``rows`` of one micro-batch, with access to state shared across batches.

    The input rows are cached. Writes queued by ``append``, ``carry`` and ``remember`` run
    concurrently once the job has finished processing the batch.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        batch_id: int,
        output: str,
        state_store: LayeredStateStore,
        clock: Clock,
        exit_stack: ExitStack,
    ):
        self._output = output
        self._folders = state_store
        self._caches = exit_stack
        self._appended: dict[str, list[DataFrame]] = defaultdict(list)
        self._state: dict[str, DataFrameWriter] = {}
        self._before = (
            state_store.progress_after(batch_id - 1)
            if batch_id
            else BatchProgress(clock.start())
        )
        clock_state = clock.advance(self._before.clock, self.reuse(batch_df))
        self._after = BatchProgress(clock_state, dict(self._before.layers))
        self._previous_watermark = clock.watermark(self._before.clock)
        self._watermark = clock.watermark(clock_state)
        self.rows = clock.detach(batch_df)
        self.number = batch_id

    @property
    def previous_watermark(self) -> Column:
        """The watermark after the previous batch. Rows older than this are late."""
        return timestamp_micros(lit(self._previous_watermark))

    @property
    def watermark(self) -> Column:
        """The watermark after this batch. No further rows older than this are expected."""
        return timestamp_micros(lit(self._watermark))

    def append(self, **tables: DataFrame) -> None:
        """Append each DataFrame, exactly once, to the output table of the same name."""
        for name, df in tables.items():
            self._appended[name].append(df)

    def carry(self, name: str, df: DataFrame) -> None:
        """Carry ``df`` over to the next batch only. Rows that are not carried over are dropped."""
        if self._watermark != END_OF_INPUT:
            path = f"{self._folders.carried(self.number)}/{name}"
            # Rebalance so that rows carried over many batches do not accumulate small files.
            self._state[path] = df.hint("rebalance").write

    def carried(self, name: str, like: DataFrame) -> DataFrame:
        """Read the rows the previous batch carried over as ``name``, using ``like``'s schema."""
        if self.number == 0 or self._previous_watermark == END_OF_INPUT:
            return like.limit(0)
        path = f"{self._folders.carried(self.number - 1)}/{name}"
        return like.sparkSession.read.schema(like.schema).parquet(path)

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows that the previous batch carried over as ``name``."""
        return df.unionByName(self.carried(name, like=df)) if self.number else df

    def remember(
        self,
        name: str,
        keys: Sequence[str],
        df: DataFrame,
        needed: Column | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys`` into the state table ``name``, for all later batches to read.

        Keys that fail the ``needed`` condition may be evicted.
        """
        layers = list(self._before.layers.get(name, []))
        if layers_to_merge := self._folders.take_for_merge(name, layers, self.number):
            existing_df = self._folders.read_layers(name, layers_to_merge, like=df)
            df = get_latest_layer_rows(
                df.withColumn(LAYER_COLUMN, lit(self.number)).union(existing_df), keys
            )
        self._after.layers[name] = [*layers, self.number]
        path = self._folders.claim(self._folders.layer(name, self.number))
        self._state[path] = build_layer_writer(
            df if needed is None else df.filter(needed), keys
        )

    def recall(self, name: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
        """Look up the keys of ``like`` in the state table ``name``, using ``like``'s schema."""
        if not (layers := self._before.layers.get(name)):
            return like.limit(0)
        keys_df = like.select(struct(*keys).alias("_wanted")).distinct()
        state_df = self._folders.read_layers(
            name, layers, like, only=build_bucket_filter(like, keys)
        )
        matched_df = state_df.join(
            keys_df, struct(*keys) == col("_wanted"), "left_semi"
        )
        return (
            get_latest_layer_rows(matched_df, keys)
            if len(layers) > 1
            else matched_df.drop(LAYER_COLUMN)
        )

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends. Use this for results that feed several writes."""
        return self._caches.enter_context(cached(df))

    def afterwards(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run when the batch ends, after its writes."""
        self._caches.callback(callback)

    def divert(self, is_late: Column, df: DataFrame | None = None) -> DataFrame:
        """Route rows that are late by the previous watermark to ``late`` and return the rest."""
        df = self.rows if df is None else df
        if self._previous_watermark == START_OF_INPUT:
            return df
        self.append(late=df.filter(is_late))
        return df.filter(~is_late)

    def settle(self, time_col: Column | str) -> DataFrame:
        """Buffer out-of-order rows and return those that the watermark passed in this batch.

        Later batches only return rows with a later ``time_col``. Rows at or after the watermark
        stay buffered in the checkpoint, and late rows are routed to the ``late`` output.
        """
        time_col = col(time_col) if isinstance(time_col, str) else time_col
        pending_df = self.with_carried(
            "unsettled", self.divert(time_col < self.previous_watermark)
        )
        self.carry("unsettled", pending_df.filter(time_col >= self.watermark))
        return pending_df.filter(time_col < self.watermark)

    def _write(self) -> None:
        self._folders.claim(self._folders.carried(self.number))
        writes = [
            partial(writer.parquet, path, mode="overwrite")
            for path, writer in self._state.items()
        ]
        for name, dfs in self._appended.items():
            output_df = reduce(DataFrame.unionByName, dfs)
            writes.append(
                partial(write_batch, output_df, f"{self._output}/{name}", self.number)
            )
        # The threads inherit the stream's job group, so stopping the stream cancels their jobs.
        in_job_group = inheritable_thread_target(self.rows.sparkSession)
        with ThreadPoolExecutor() as pool:
            for future in [pool.submit(in_job_group(write)) for write in writes]:
                future.result()
        self._folders.finish(self.number, self._after)


def run_incrementally(
    run: StreamRun,
    source: Screened,
    handler: Callable[[MicroBatch], None],
    output: str,
    clock: Clock = Clock(),
    admit: Callable[[MicroBatch], DataFrame] = lambda batch: batch.rows,
) -> None:
    """Call ``handler`` with the valid rows of each micro-batch; invalid rows go to ``rejected``.

    ``admit`` first preprocesses all rows of a batch, for example to deduplicate them or assign
    sequence numbers.
    """

    def handle_valid_rows(batch: MicroBatch) -> None:
        preprocessed_df = admit(batch)
        batch.append(rejected=preprocessed_df.filter("reason IS NOT NULL"))
        batch.rows = preprocessed_df.filter("reason IS NULL").drop("reason")
        handler(batch)

    clock = clock.heeding(isnull("reason"))
    writer = build_incremental_writer(
        run, source.with_reason, handle_valid_rows, output, clock
    )
    run.execute(source.rows.sparkSession, DISABLE_NO_DATA_BATCHES, incremental=writer)


def build_incremental_writer(
    run: StreamRun,
    df: DataFrame,
    handler: Callable[[MicroBatch], None],
    output: str,
    clock: Clock = Clock(),
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` for each micro-batch. A job can have at most one."""
    state_store = LayeredStateStore(df.sparkSession, run.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as exit_stack:
            batch = MicroBatch(
                batch_df, batch_id, output, state_store, clock, exit_stack
            )
            handler(batch)
            batch._write()

    return clock.attach(run, df).writeStream.foreachBatch(process_batch)
