"""SQL queries on the sensor feed using user-defined scalar, table and aggregate functions."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions import named
from eventweir.jobs.sensors.readings import FEED_VIEW, register_feed_view, load_readings
from eventweir.sources.feeds import SENSOR_READINGS

HASH_FACTOR = 20
ID_SEPARATOR = "_"

_HASH_IDS_SQL = f"""
    SELECT seq, sensor_id, ts_s, text_hash(sensor_id, :factor) AS id_hash
    FROM {FEED_VIEW}
"""

_SPLIT_IDS_SQL = f"""
    SELECT seq, piece_no, sensor_id, ts_s, word, word_length
    FROM {FEED_VIEW}, LATERAL split_pieces(sensor_id, :separator)
"""

_AVERAGE_SQL = """
    SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temperature
    FROM {readings}
    GROUP BY sensor_id
"""


def compute_average_temperatures(readings: DataFrame) -> DataFrame:
    """Compute each sensor's count and mean, and register the ``mean_of`` UDAF for use in SQL.

    The query uses the built-in ``avg``, which gives the same result with partial aggregation in
    the JVM, so it scales to a sensor with billions of readings.
    """
    named.register_mean_of(readings.sparkSession)
    return readings.sparkSession.sql(_AVERAGE_SQL, readings=readings)


def sensor_id_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with a 32-bit hash of its sensor id."""
    register_feed_view(spark, SENSOR_READINGS.path_in(data_dir))
    named.register_text_hash(spark)
    return spark.sql(_HASH_IDS_SQL, {"factor": HASH_FACTOR})


def sensor_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each row into one row per token of its sensor id, using a lateral join."""
    register_feed_view(spark, SENSOR_READINGS.path_in(data_dir))
    named.register_split_pieces(spark)
    return spark.sql(_SPLIT_IDS_SQL, {"separator": ID_SEPARATOR})


def sensor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and mean temperature per sensor."""
    return compute_average_temperatures(load_readings(spark, data_dir))
