"""Parse delimited text records by field position, without quote handling or trimming."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    split,
    when,
)

from eventweir.functions.numbers import parse_epoch_seconds, parse_finite, parse_integer
from eventweir.functions.times import parse_log_time
from eventweir.operators.screening import Screened
from eventweir.plans.staging import with_columns_evaluated_once


def any_text(text: Column) -> Column:
    """Return the field unchanged, even if it is empty."""
    return text


def non_empty_text(text: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(text != "", text)


class Field(NamedTuple):
    """A field's name, zero-based position and parser, which returns null for invalid input."""

    name: str
    position: int
    parse: Callable[[Column], Column]


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a delimited record.

    A record is well-formed if all ``fields`` are present and parse. Extra fields are ignored.
    """

    separator: str
    fields: Sequence[Field]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def decode(self, df: DataFrame, text: str) -> Screened:
        """Add a column per field to a batch or streaming DataFrame and reject malformed records."""
        split_limit = max(field.position for field in self.fields) + 2
        split_df = with_columns_evaluated_once(
            df, _pieces=split(text, re.escape(self.separator), split_limit)
        )
        values = {
            name: parse(get("_pieces", position))
            for name, position, parse in self.fields
        }
        decoded_df = with_columns_evaluated_once(split_df, **values).drop("_pieces")
        return Screened(
            decoded_df, {f"malformed {name}": isnotnull(name) for name in self.names}
        )

    def decode_strictly(self, df: DataFrame, text: str) -> DataFrame:
        """Like ``decode``, but fail the job on the first malformed record."""
        error_message = concat(lit("malformed record: "), coalesce(text, lit("null")))
        assertion = assert_true(self._is_well_formed(), error_message)
        return self.decode(df, text).rows.filter(assertion.isNull())

    def mark(self, df: DataFrame, text: str) -> DataFrame:
        """Keep every record and add an ``is_valid`` flag. Malformed records get all-null fields."""
        flagged_df = self.decode(df, text).rows.withColumn(
            "is_valid", self._is_well_formed()
        )
        values = [when(col("is_valid"), col(name)).alias(name) for name in self.names]
        return flagged_df.select(*df.columns, "is_valid", *values)

    def value_of(self, name: str, text: str) -> Column:
        """Parse one field from the ``text`` column without validating the other fields."""
        field = self.fields[self.names.index(name)]
        return field.parse(get(split(text, re.escape(self.separator)), field.position))

    def _is_well_formed(self) -> Column:
        well_formed = lit(True)
        for name in self.names:
            well_formed &= isnotnull(name)
        return well_formed


BEHAVIOR_LAYOUT = RecordLayout(
    ",",
    [
        Field("user_id", 0, parse_integer),
        Field("item_id", 1, parse_integer),
        Field("category_id", 2, parse_integer),
        Field("behavior", 3, any_text),
        Field("ts_s", 4, parse_epoch_seconds),
    ],
)

SENSOR_LAYOUT = RecordLayout(
    ",",
    [
        Field("sensor_id", 0, non_empty_text),
        Field("ts_s", 1, parse_epoch_seconds),
        Field("temperature", 2, parse_finite),
    ],
)


def build_access_log_layout(zone: str = "UTC") -> RecordLayout:
    """Build the layout for access log lines, parsing timestamps in the time zone ``zone``.

    Example line: ``192.0.2.7 - - 04/03/2025:12:18:44 +0000 GET /shop``.
    """
    return RecordLayout(
        " ",
        [
            Field("ip", 0, non_empty_text),
            Field("user_id", 1, any_text),
            Field("event_time", 3, partial(parse_log_time, zone=zone)),
            Field("method", 5, non_empty_text),
            Field("url", 6, non_empty_text),
        ],
    )
