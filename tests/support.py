"""Helpers for writing test feeds and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import Feed
from eventweir.streaming.run import RunMode, StreamRun

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


def write_feed(feed: Feed, path: Path, rows: Iterable[tuple]) -> str:
    """Write rows to a single Parquet file, filling missing trailing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(feed.schema, rows), path)
    return str(path)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, converting any ``t`` column from epoch seconds to a timestamp."""
    df = spark.createDataFrame(_build_arrow_table(schema, rows))
    return df.withColumn("t", timestamp_seconds("t")) if "t" in df.columns else df


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in epoch seconds and NaN as a string."""
    if columns:
        result = result.select(list(columns))
    return sort_rows(zip(*map(_to_comparable_values, _to_arrow_table(result).columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        rows, key=lambda row: [(v is not None, isinstance(v, str), v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that ``result`` matches the DuckDB query output and return the row count.

    Columns and rows must match exactly, except that a final ``avg_*`` column has a 1e-9 tolerance.
    """
    actual = _to_arrow_table(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if actual.column_names[-1].startswith("avg_"):
        assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
        for actual_row, expected_row in zip(actual_rows, expected_rows):
            assert math.isclose(
                actual_row[-1], expected_row[-1], rel_tol=1e-9, abs_tol=1e-9
            ), actual_row
    else:
        assert actual_rows == expected_rows
    return len(expected_rows)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict]:
    """Yield a dict mapping each selected ``case`` in the module to a ``run_case(case)`` future.

    Small queries spend most of their time waiting, so concurrency speeds up the suite considerably.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in module_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def count_rows_per_layer(checkpoint_dir: Path, state_name: str) -> dict[int, int]:
    """Return the row count of each state layer, keyed by the ID of the batch that wrote it."""
    layers = (checkpoint_dir / "remembered" / state_name).iterdir()
    return {
        int(layer.name.partition("=")[2]): len(pq.read_table(layer)) for layer in layers
    }


class StreamingJobHarness:
    """Runs a streaming job step by step. Each step is a new run resuming from the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        job: Callable,
        *feeds: Feed,
        **options,
    ):
        self.spark = spark
        self.job = job
        self.feeds = feeds
        self.options = options
        self.inboxes = [base_dir / feed.name for feed in feeds]
        self.checkpoint = base_dir / "checkpoint"
        self.output = str(base_dir / "output")
        for input_dir in self.inboxes:
            input_dir.mkdir()

    def deliver(
        self, *rows_per_feed: Sequence[tuple], mode: RunMode = RunMode.CATCH_UP
    ) -> None:
        for feed, input_dir, rows in zip(self.feeds, self.inboxes, rows_per_feed):
            write_feed(
                feed, input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows
            )
        run = StreamRun(str(self.checkpoint), mode)
        self.job(self.spark, run, *map(str, self.inboxes), self.output, **self.options)

    def deliver_files(
        self, files: Mapping[str, str], mode: RunMode = RunMode.CATCH_UP
    ) -> None:
        """Write ``files`` (name to text) to the first input directory and run a raw-file job."""
        for name, text in files.items():
            (self.inboxes[0] / name).write_bytes(text.encode())
        self.deliver(mode=mode)

    def finish(self, *rows_per_feed: Sequence[tuple]) -> None:
        self.deliver(*rows_per_feed, mode=RunMode.FINAL)

    def lose_last_commit(self, query_name: str) -> None:
        """Delete the last commit to simulate a crash between a batch's writes and its commit."""
        commits_dir = self.checkpoint / "queries" / query_name / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def rows(self, output_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            read_output(self.spark, f"{self.output}/{output_name}"), *columns
        )

    def state(self, query_name: str, column: str, **options) -> list[tuple]:
        """Return one column from a query's Spark state store."""
        reader = self.spark.read.format("statestore").options(**options)
        return collect_sorted_rows(
            reader.load(str(self.checkpoint / "queries" / query_name)).select(column)
        )

    def carried(self, state_name: str, *columns: str) -> list[tuple]:
        """Return the state that the latest micro-batch saved for the next one."""
        latest_batch_dir = max(
            (self.checkpoint / "carried").iterdir(), key=lambda path: int(path.name)
        )
        return collect_sorted_rows(
            self.spark.read.parquet(str(latest_batch_dir / state_name)), *columns
        )


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _build_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        epoch_micros = column.cast(pa.int64()).to_pylist()
        return [
            None if micros is None else Fraction(micros, 1_000_000)
            for micros in epoch_micros
        ]
    return ["NaN" if value != value else value for value in column.to_pylist()]
