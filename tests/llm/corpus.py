"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_bucket _key block cell chunk class_id count guess ids kept n n_tokens node order position "
    "score segment size slot spans start tile weight odd.name"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing  ",
    "tabs\tand\r\nline ends\x0b\x0c \x1c here\n",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 日本語。\n次の行 😀 e\u0301",
    "wide\u00a0 spaces\u2003 \u3000 in\u0085 here \u2581 too",
    "it's they're 3.14, 1,000; wait... what?! <|endoftext|> end<|endoftext|>.",
    "1234 5678 !!! \x00 ???",
)


def make_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert ``table`` to a DataFrame with extra columns that expose name collisions."""
    return spark.createDataFrame(table).withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(spark, make_arrow_table(rows))


def write_table(data_dir: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_id = first_id + len(rows)
    duplicate_rows = [
        (duplicate_id, "said twice over"),
        (duplicate_id, "said twice over"),
    ]
    return [
        *rows,
        *duplicate_rows,
        (-7, "one text"),
        (-7, "another"),
        (None, "no id"),
        (None, None),
    ]


def make_random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(make_random_words(seed, num_words, vocabulary))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
