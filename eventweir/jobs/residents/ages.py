"""Running minimum age per resident name, in arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from eventweir.operators.ordered import RunningAggregator, lowest, running
from eventweir.operators.screening import Screened, require_non_null
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import RESIDENTS
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import continue_running
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun


def validate_residents(residents: DataFrame) -> Screened:
    """Reject batch or streaming registrations with a null name or age."""
    return Screened(residents, require_non_null("person_name", "age"))


def compute_running_min_age(
    residents: DataFrame, aggregator: RunningAggregator = running
) -> DataFrame:
    """Return the running minimum age per name for each registration, with two address columns.

    ``first_address`` comes from the name's first record, and ``min_address`` from the earliest
    record with the minimum age.
    """
    return aggregator(
        residents,
        ["person_name"],
        ["seq"],
        first=lowest(struct("seq", "address")),
        youngest=lowest(struct("age", "seq", "address")),
    ).select(
        "seq",
        "person_name",
        col("youngest.age").alias("min_age"),
        col("first.address").alias("first_address"),
        col("youngest.address").alias("min_address"),
    )


def stream_youngest(
    spark: SparkSession, run: StreamRun, source: str, output: str
) -> None:
    """Append each registration with the running minimum age for its name."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            youngest=compute_running_min_age(
                batch.rows, partial(continue_running, batch)
            )
        )

    run_incrementally(
        run,
        validate_residents(run.read(spark, RESIDENTS, source)),
        process_batch,
        output,
    )


def resident_rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored registration with the running minimum age for its name."""
    return compute_running_min_age(
        validate_residents(RESIDENTS.load(spark, data_dir)).kept
    )


def resident_rolling_min_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored registrations through ``stream_youngest`` and return its output."""
    output = replay(spark, stream_youngest, data_dir, [RESIDENTS], ["seq"])
    return read_output(spark, f"{output}/youngest")
