"""Test the corpus pipeline stages on synthetic cases and edge-case rows."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    ITEM_SCHEMA,
    documents,
    make_edge_case_rows,
    read_rows,
    make_arrow_table,
    write_table,
)
from tests.support import collect_sorted_rows


def run_stages(spark, data_dir, docs, output_dir):
    """Run the stages in sequence and return each one's Parquet output in stored row order."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(pq.read_table(output_dir / name))
    return results


def test_each_stage_affects_only_its_target_rows(spark, sample_dir, tmp_path):
    sample = read_rows(sample_dir, "documents", "text", "lang")
    words = [
        word for text, lang in sample[:100] if lang == "en" for word in text.split()
    ]
    rng = random.Random(1)
    *clean_texts, benchmark_text = (
        " ".join(rng.choices(words, k=400)) for _ in range(301)
    )
    rows = [
        (n, text, "en", "hot" if n % 10 else "small")
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        *((400, None), (401, ""), (402, "12 34 !!"), (403, "совсем другой язык")),
        *((410, clean_texts[0]), (411, f"{clean_texts[1]} and a little more"), rows[2]),
        (
            420,
            f"{' '.join(rng.choices(words, k=30_000))} {benchmark_text[:200].upper()}",
        ),
        (None, " ".join(rng.choices(words, k=400))),
    ]
    data_dir = write_table(
        tmp_path, "benchmark", make_arrow_table([(1, benchmark_text)], ITEM_SCHEMA)
    )
    docs = documents(spark, rows)
    *doc_tables, token_table = run_stages(spark, data_dir, docs, tmp_path)

    assert all(table.column_names == docs.columns for table in doc_tables)
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in doc_tables
    )
    assert decontaminated == Counter([*range(300), None])
    assert deduplicated == decontaminated + Counter(
        [420]
    ) and language_filtered == deduplicated + Counter([410, 411, 2])
    source_counts = Counter(doc_tables[-1]["source"].to_pylist())
    assert (
        set(mixed) < set(decontaminated)
        and 2.6 < source_counts["hot"] / source_counts["small"] < 3.4
    )
    assert (
        token_table.sort_by("start")["doc_id"].to_pylist()
        == doc_tables[-1]["doc_id"].to_pylist()
    )


def test_pipeline_handles_edge_case_rows_and_persists_shards(spark, tmp_path):
    write_table(
        tmp_path,
        "benchmark",
        make_arrow_table([(None, None), (1, "no id")], ITEM_SCHEMA),
    )
    data_dir = write_table(
        tmp_path, "documents", make_arrow_table(make_edge_case_rows(0))
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    assert [id_ for (id_,) in collect_sorted_rows(result, "doc_id")] == [
        -7,
        -7,
        4,
        5,
        6,
        7,
        8,
        9,
        11,
    ]
    assert list((tmp_path / "tokens" / "shards").iterdir())


def test_each_stage_handles_empty_input(spark, tmp_path):
    data_dir = write_table(tmp_path, "benchmark", make_arrow_table([], ITEM_SCHEMA))
    assert not any(
        map(len, run_stages(spark, data_dir, documents(spark, []), tmp_path))
    )
