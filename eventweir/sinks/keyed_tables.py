"""Upsert sinks for tables with one row per key."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from eventweir.operators.ranking import latest_per_key
from eventweir.sinks.folders import BATCH_COLUMN, BatchLog


@dataclass
class FolderTable(BatchLog):
    """A merge-on-read table on shared storage: upserts append, reads return the latest row per key."""

    keys: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        """Upsert the given rows, leaving other keys unchanged. Keys must be unique in ``df``."""
        self.append(df)

    def read(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(self.history(spark), self.keys, [BATCH_COLUMN]).drop(
            BATCH_COLUMN
        )


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table. ``options`` are Spark's JDBC options, such as ``user``.

    Executors insert the changes in parallel into ``<name>_staging``, which must exist with the
    same columns and a non-unique index on the key. A single transaction then merges them into the
    target table and clears the staging table, so each batch becomes visible atomically. A string
    key requires a case-sensitive collation.
    """

    url: str
    name: str
    key: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def staging(self) -> str:
        return f"{self.name}_staging"

    def upsert(self, df: DataFrame) -> None:
        """Upsert the given rows, leaving other keys unchanged. Keys must be unique in ``df``."""
        spark = df.sparkSession
        clear_staging_sql = f"DELETE FROM {self.staging}"
        # Only a failed run leaves rows in staging. This read also makes Spark load the JDBC jar.
        if not spark.read.jdbc(
            self.url, self.staging, properties=dict(self.options)
        ).isEmpty():
            self._transact(spark, clear_staging_sql)
        df.write.jdbc(self.url, self.staging, "append", dict(self.options))
        self._transact(spark, *self.merge_statements(df.schema), clear_staging_sql)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.name, properties=dict(self.options))

    def merge_statements(self, schema: StructType) -> list[str]:
        """Build an UPDATE for existing keys and an INSERT for new ones (MySQL, PostgreSQL, Derby).

        DISTINCT removes duplicate rows that a retried task may have staged.
        """
        staging_key = f"s.{self.key}"
        target_key = f"{self.name}.{self.key}"
        match_condition = f"{staging_key} = {target_key}"
        if isinstance(schema[self.key].dataType, StringType):
            # Most databases ignore trailing spaces in string comparisons.
            match_condition += f" AND LENGTH({staging_key}) = LENGTH({target_key})"
        from_staging = f"FROM {self.staging} s WHERE {match_condition}"
        value_cols = [name for name in schema.names if name != self.key]
        set_clause = ", ".join(
            f"{name} = (SELECT DISTINCT s.{name} {from_staging})" for name in value_cols
        )
        columns = ", ".join(schema.names)
        return [
            f"UPDATE {self.name} SET {set_clause} WHERE EXISTS (SELECT 1 {from_staging})",
            f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {self.staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} WHERE {match_condition})",
        ]

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        with jdbc_transaction(spark, self.url, self.options) as statement:
            for sql in statements:
                statement.executeUpdate(sql)


@contextmanager
def jdbc_transaction(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator:
    """Yield a ``java.sql.Statement``, committing on success and rolling back on error."""
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def open_table(
    target: str, name: str, key: str, options: Mapping[str, str] | None = None
) -> FolderTable | JdbcTable:
    """Return a sink for table ``name`` at a ``jdbc:`` URL, or in a directory."""
    if target.startswith("jdbc:"):
        return JdbcTable(target, name, key, options or {})
    return FolderTable(f"{target}/{name}", [key])
