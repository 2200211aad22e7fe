"""SparkSession setup and scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Applied only to keys that the deployment has not set. None of them affects results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch can generate more classes than the default of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session or create one; master and resources come from spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    app_conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    deployed_conf = SparkContext.getOrCreate(app_conf).getConf()
    defaults = {
        name: value
        for name, value in SQL_DEFAULTS.items()
        if not deployed_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before adaptive execution coalesces small ones."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
