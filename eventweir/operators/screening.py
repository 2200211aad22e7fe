"""Row-level validation that splits input into valid and rejected rows."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from eventweir.functions.times import from_epoch_seconds, is_valid_epoch, parse_iso_time
from eventweir.plans.staging import with_columns_evaluated_once


@dataclass(frozen=True)
class Screened:
    """A batch or streaming DataFrame with validation rules, keyed by rejection reason.

    Every row is in exactly one of ``kept`` and ``rejected``; a rule that evaluates to null
    counts as failed.
    """

    rows: DataFrame
    requirements: Mapping[str, Column]

    @property
    def kept(self) -> DataFrame:
        """Rows that pass every rule. Simple predicates are pushed down to the scan."""
        return self.rows.filter(
            reduce(operator.and_, self.requirements.values(), lit(True))
        )

    @property
    def rejected(self) -> DataFrame:
        """Rows that fail at least one rule, each with its rejection ``reason``."""
        return self.with_reason.filter(isnotnull("reason"))

    @property
    def with_reason(self) -> DataFrame:
        """All rows with a ``reason`` column naming the first failed rule, or null if valid."""
        failures = [
            when(~rule.eqNullSafe(True), reason)
            for reason, rule in self.requirements.items()
        ]
        reason = coalesce(*failures, lit(None).cast("string"))
        return self.rows.withColumn("reason", reason)

    def as_view(self, name: str) -> "Screened":
        """Register all rows as the temp view ``name`` and return a ``Screened`` backed by it."""
        self.rows.createOrReplaceTempView(name)
        return Screened(self.rows.sparkSession.table(name), self.requirements)


def require_non_null(*columns: str) -> dict[str, Column]:
    """Return a not-null validation rule for each of ``columns``."""
    return {f"missing {name}": col(name).isNotNull() for name in columns}


def validate_events(df: DataFrame, rules: Mapping[str, Column]) -> Screened:
    """Derive ``event_time`` from ``ts_s`` and require a valid epoch in addition to ``rules``."""
    parsed_df = df.withColumn("event_time", from_epoch_seconds(col("ts_s")))
    return Screened(parsed_df, {**rules, "unusable ts_s": is_valid_epoch(col("ts_s"))})


def validate_timestamp_strings(
    df: DataFrame, input_col: str, output_col: str
) -> Screened:
    """Require a parseable timestamp in ``input_col`` and add it as ``output_col`` next to it."""
    insert_index = df.columns.index(input_col) + 1
    columns = [*df.columns[:insert_index], output_col, *df.columns[insert_index:]]
    parsed_df = with_columns_evaluated_once(
        df, **{output_col: parse_iso_time(col(input_col))}
    ).select(columns)
    return Screened(parsed_df, {f"unreadable {input_col}": isnotnull(output_col)})
