"""Tests for the corpus operators' CLI commands."""

import pyarrow as pa
import pytest

from eventweir.cli import main
from eventweir.llm.commands import COMMANDS
from tests.llm.corpus import ITEM_SCHEMA, make_arrow_table, write_table
from tests.support import collect_sorted_rows

# The password is a dummy value for testing.
TEXT = "the cat sat on the mat\npassword=made-up-value"
DOCUMENTS = [
    (1, TEXT, "en", "web"),
    (2, TEXT, "en", "web"),
    (3, "der Hund", "de", "books"),
]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a command on small tables and returns an output column reader."""
    embeddings = {
        "vec_id": [1, 2],
        "embedding": [[1.0, 0.0], [1.0, 0.4]],
        "label": ["x", "x"],
    }
    write_table(tmp_path, "documents", make_arrow_table(DOCUMENTS))
    write_table(
        tmp_path, "benchmark", make_arrow_table([(7, "Der Hund!")], ITEM_SCHEMA)
    )
    write_table(tmp_path, "embeddings", pa.table(embeddings))

    def run_command(command_line):
        main(
            [*command_line.format(tmp_path).split(), "--output", str(tmp_path / "out")],
            COMMANDS,
        )
        return lambda output_name, expr: collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / output_name)).selectExpr(expr)
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "output", "value", "expected"),
    [
        ("scan-secrets", "secrets", "size(spans)", [0, 1, 1]),
        (
            "identify-languages --labelled {0}/doc*",
            "languages",
            "lang_pred",
            ["de", "en", "en"],
        ),
        ("score-texts --training doc_id=1 --order 1", "scores", "n_known", [1, 8, 8]),
        ("dedup-lines", "documents", "text", ["", "der Hund", TEXT]),
        ("dedup-texts", "classes", "class_id", [1, 1, 3]),
        (
            "mix-sources --weights web=1/3 books=2/3 --slots 3",
            "documents",
            "doc_id",
            [1, 2, 3, 3],
        ),
        ("count-tokens", "sizes", "n_bytes", [8, len(TEXT), len(TEXT)]),
        ("write-tokens", "manifest", "sum(n_docs)", [3]),
    ],
)
def test_command_writes_expected_output(command, line, output, value, expected):
    read_output = command(f"{line} --source {{0}}/documents.parquet")
    assert read_output(output, value) == [(x,) for x in expected]


def test_dedup_embeddings_uses_given_threshold(command):
    read_output = command(
        "dedup-embeddings --source {0}/embeddings.parquet --threshold 0.9"
    )
    assert read_output("components", "component_id") == [(1,), (1,)]


def test_check_benchmark_searches_saved_index(command):
    command("index-corpus --source {0}/documents.parquet")
    read_output = command(
        "check-benchmark --index {0}/out/index --benchmark {0}/benchmark.parquet"
    )
    assert read_output("passages", "doc_id") == [(3,)] and read_output(
        "report", "sum(n_hit)"
    ) == [(2,)]
