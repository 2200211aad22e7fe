"""Read and append to directories of headerless CSV files as typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventweir.operators.screening import Screened
from eventweir.streaming.run import StreamRun

# RFC 4180 with every field quoted and no whitespace trimming, so strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}
_CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "5000000"}


class CsvColumn(NamedTuple):
    """A column definition. ``max_length`` is measured in code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    def requirements(self, multi_line: bool) -> dict[str, Column]:
        """Return validation rules keyed by rejection reason. Values are never truncated to fit."""
        value = col(self.name)
        rules = {f"missing {self.name}": value.isNotNull()} if self.required else {}
        if self.max_length is not None:
            is_valid_length = value.isNull() | (length(value) <= self.max_length)
            rules[f"{self.name} is longer than {self.max_length}"] = is_valid_length
        if not multi_line and self.type.upper() == "STRING":
            rules[f"{self.name} holds a line break"] = value.isNull() | ~value.rlike(
                "[\r\n]"
            )
        is_castable = value.isNull() | value.try_cast(self.type).isNotNull()
        return {**rules, f"{self.name} does not fit {self.type}": is_castable}


@dataclass(frozen=True)
class CsvTable:
    """A directory of CSV files with an explicit schema.

    Files are splittable across tasks unless ``multi_line`` is set. In that case values may
    contain line breaks, and each file must be read sequentially from the start.
    """

    folder: str
    columns: Sequence[CsvColumn]
    multi_line: bool = False

    @classmethod
    def declared(cls, folder: str, ddl: str, multi_line: bool = False) -> "CsvTable":
        """Define a table from a DDL schema string, such as ``name STRING, price DOUBLE``."""
        schema = StructType.fromDDL(ddl)
        columns = [
            CsvColumn(field.name, field.dataType.simpleString()) for field in schema
        ]
        return cls(folder, columns, multi_line)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Empty fields are read as null, except in required string columns."""
        return self._filled(spark.read.load(self.folder, **self._reading()))

    def read_stream(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        """Read the table as a file stream, with the same null handling as ``read``."""
        return self._filled(run.read_files(spark, self.folder, **self._reading()))

    def screen(self, df: DataFrame) -> Screened:
        """Validate ``df`` against the column definitions."""
        column_rules = [column.requirements(self.multi_line) for column in self.columns]
        return Screened(
            df,
            {reason: rule for rules in column_rules for reason, rule in rules.items()},
        )

    def insert(self, df: DataFrame) -> DataFrame:
        """Append the valid rows and return the rejected rows with a ``reason`` column."""
        validation = self.screen(df)
        writer = self._typed(validation.kept).write.mode("append")
        writer.options(**_CSV_WRITE_OPTIONS).csv(self.folder)
        return validation.rejected

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer. Readers see only files from committed batches."""
        writer = self._typed(df).writeStream.format("csv").option("path", self.folder)
        return writer.options(**_CSV_WRITE_OPTIONS)

    def _reading(self) -> dict[str, str]:
        schema = ", ".join(f"`{column.name}` {column.type}" for column in self.columns)
        multi_line_options = (
            {"multiLine": "true", "lineSep": "\n"} if self.multi_line else {}
        )
        return {"format": "csv", "schema": schema, **CSV_OPTIONS, **multi_line_options}

    def _filled(self, df: DataFrame) -> DataFrame:
        required_cols = [column.name for column in self.columns if column.required]
        return df.fillna("", required_cols) if required_cols else df

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(column.name).cast(column.type) for column in self.columns)
        )
