"""Route the rows of a batch or streaming DataFrame to multiple outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when


def with_tag(
    df: DataFrame, conditions: Mapping[str, Column], otherwise: str
) -> DataFrame:
    """Add ``tag``: the name of the first matching condition, or ``otherwise`` if none matches."""
    tags = [when(condition, name) for name, condition in conditions.items()]
    return df.withColumn("tag", coalesce(*tags, lit(otherwise)))


def select_tags(
    tagged_df: DataFrame, selections: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per named selection, filtered to that selection's tags."""
    return {
        name: tagged_df.filter(col("tag").isin(*tags))
        for name, tags in selections.items()
    }


def with_selection(
    tagged_df: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per matching ``selection``; a single-pass form of ``select_tags``."""
    selection_exprs = [
        when(col("tag").isin(*tags), name) for name, tags in selections.items()
    ]
    exploded = tagged_df.withColumn("selection", explode(array(*selection_exprs)))
    return exploded.filter(isnotnull("selection"))


def split_by(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, DataFrame]:
    """Return one DataFrame for each of ``values``, filtered to that value of ``column``."""
    return {value: df.filter(col(column) == value) for value in values}
