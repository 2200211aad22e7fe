"""Numeric expressions and strict parsers that return null instead of failing on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Both predicates push down to Parquet."""
    return (value > float("-inf")) & (value < float("inf"))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``; negative values round away from zero."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, exactly over the full BIGINT range."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a BIGINT."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as a BIGINT. The length limit rejects millisecond timestamps."""
    return when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a finite DOUBLE."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)
