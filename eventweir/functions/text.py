"""String expressions for tokenization, file extensions and message serialization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    to_json,
)


def words(text: Column | str) -> Column:
    """Split ``text`` on spaces and line breaks into an ordered array of non-empty tokens."""
    return regexp_extract_all(text, lit(r"[^ \n\r]+"), 0)


def has_extension(path: Column, extensions: Iterable[str]) -> Column:
    """Check whether ``path`` ends with a dot and one of ``extensions`` (case-sensitive)."""
    return path.rlike(rf"\.({'|'.join(map(re.escape, extensions))})\z")


def to_delimited(*columns: str, separator: str = ",") -> Column:
    """Serialize the columns as an unquoted delimited record; nulls become empty fields."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return concat_ws(separator, *fields)


def to_json_object(**fields: Column) -> Column:
    """Serialize ``fields`` as a JSON object string, including null fields."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"})
