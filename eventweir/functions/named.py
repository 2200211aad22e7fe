"""User-defined SQL functions: a scalar UDF, a table function (UDTF) and an aggregate (UDAF)."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

# Java's String.hashCode (h = 31 * h + unit, over UTF-16 code units), times a factor, plus one.
# Code points >= 65536 are hashed as surrogate pairs. The hash is masked to 32 bits in a BIGINT,
# and the outer shifts wrap the result to a signed INT.
_TEXT_HASH_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION text_hash(text STRING, factor INT)
    RETURNS INT
    RETURN CAST(shiftright(shiftleft(
        aggregate(split(text, ''), 0L, (hash, letter) -> 4294967295 & if(
            ascii(letter) < 65536,
            31 * hash + ascii(letter),
            31 * (31 * hash + 55232 + (ascii(letter) >> 10)) + 56320 + (ascii(letter) & 1023)
        )) * factor + 1,
    32), 32) AS INT)
"""

_TRIMMED_TEXT_EXPR = r"regexp_replace(text, concat('(?:', separator, r')+\z'), '')"

# Use if() rather than nullif(), which would make Spark plan the lateral call as a join.
_SPLIT_PIECES_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION split_pieces(text STRING, separator STRING)
    RETURNS TABLE (piece_no INT, word STRING, word_length INT)
    RETURN
        SELECT pos + 1, col, length(col)
        FROM posexplode(if({_TRIMMED_TEXT_EXPR} = '', NULL, split({_TRIMMED_TEXT_EXPR}, separator)))
"""


def register_text_hash(spark: SparkSession) -> None:
    """Register ``text_hash(text, factor)``, which computes Java's ``text.hashCode() * factor + 1``.

    This is a SQL UDF, so Spark inlines it and evaluates it entirely in the JVM.
    """
    spark.sql(_TEXT_HASH_SQL)


def register_split_pieces(spark: SparkSession) -> None:
    """Register the table function ``split_pieces(text, separator)`` for use with ``LATERAL``.

    ``separator`` is a regular expression. Empty tokens are kept, except for trailing ones.
    """
    spark.sql(_SPLIT_PIECES_SQL)


def register_mean_of(spark: SparkSession) -> None:
    """Register the aggregate ``mean_of(value)``: the mean of non-null values, or null if none.

    Spark passes an entire group to a Python UDAF at once, so this pattern only suits moderately
    sized groups. Use ``operators.table_aggregate`` for groups of any size.
    """

    @arrow_udf("double")
    def mean_of(values: pa.Array) -> float:
        return pc.mean(values.cast(pa.float64(), safe=False)).as_py()

    spark.udf.register("mean_of", mean_of)
