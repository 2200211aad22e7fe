"""Route high and low temperature readings to separate outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventweir.jobs.sensors.readings import load_readings, validate_readings
from eventweir.operators.routing import select_tags, with_selection, with_tag
from eventweir.sinks.folders import read_output, overwrite_outputs
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

HIGH_TEMPERATURE_THRESHOLD = 30.0
TAGS_BY_SELECTION = {"high": ["high"], "low": ["low"], "all": ["high", "low"]}


def tag_readings(
    readings_df: DataFrame, threshold: float = HIGH_TEMPERATURE_THRESHOLD
) -> DataFrame:
    """Tag readings above ``threshold`` as ``high`` and the others as ``low``."""
    return with_tag(
        readings_df, {"high": col("temperature") > threshold}, otherwise="low"
    )


def split_readings(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = HIGH_TEMPERATURE_THRESHOLD,
) -> None:
    """Write valid readings to the ``high``, ``low`` and ``all`` outputs."""
    readings = validate_readings(SENSOR_READINGS.read(spark, source))
    selections = select_tags(tag_readings(readings.kept, threshold), TAGS_BY_SELECTION)
    overwrite_outputs(output, **selections, rejected=readings.rejected)


def stream_routed_readings(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    threshold: float = HIGH_TEMPERATURE_THRESHOLD,
) -> None:
    """Append high readings to the main output and low ones, minus ``arrived_at``, to a side output."""

    def process_batch(batch: MicroBatch) -> None:
        routes = select_tags(tag_readings(batch.rows, threshold), TAGS_BY_SELECTION)
        batch.append(
            high=routes["high"].drop("tag"), low=routes["low"].drop("tag", "arrived_at")
        )

    source_df = run.read(spark, SENSOR_READINGS, source, in_any_order=True)
    run_incrementally(run, validate_readings(source_df), process_batch, output)


def sensor_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``high``, ``low`` and ``all`` selections as a single DataFrame."""
    selected_df = with_selection(
        tag_readings(load_readings(spark, data_dir)), TAGS_BY_SELECTION
    )
    return selected_df.select(
        "selection", "seq", "tag", "sensor_id", "ts_s", "temperature"
    )


def sensor_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_routed_readings`` and union both outputs, labeled by a ``route`` column."""
    output = replay(spark, stream_routed_readings, data_dir, [SENSOR_READINGS])

    def read_route(route: str) -> DataFrame:
        return read_output(spark, f"{output}/{route}").select(
            "seq", lit(route).alias("route"), "sensor_id", "ts_s", "temperature"
        )

    return read_route("high").unionByName(read_route("low"))
