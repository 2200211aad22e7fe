"""Tests comparing chunk boundaries and deduplication with a pure-Python reference."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import length, xxhash64

from eventweir.llm import line_chunks
from eventweir.llm.line_chunks import line_dedup, remove_repeated_chunks
from tests.llm.corpus import documents, make_edge_case_rows, read_rows
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


def compute_line_hashes(spark, rows):
    lines = {line for _, text in rows for line in (text or "").split("\n")}
    hashes_df = documents(spark, enumerate(lines)).select(
        "text", xxhash64("text").alias("hash")
    )
    return {
        line: line_hash % 2**64 for line, line_hash in collect_sorted_rows(hashes_df)
    }


def reference_chunks(text, line_hashes, window, min_lines):
    lines = (text or "").split("\n")
    rolling_hashes = []
    for end in range(len(lines)):
        window_hash = 0
        for line in lines[max(end + 1 - window, 0) : end + 1]:
            window_hash = (
                window_hash << 1 | window_hash >> 63
            ) % 2**64 ^ line_hashes[line]
        rolling_hashes.append(window_hash - 2**64 * (window_hash >> 63))
    boundaries = [
        i + 1
        for i in range(min_lines - 1, len(lines) - min_lines)
        if min(rolling_hashes[i + 1 - min_lines : i])
        > rolling_hashes[i]
        <= min(rolling_hashes[i : i + min_lines])
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_deduplicate(spark, rows, window=2, min_lines=2):
    line_hashes = compute_line_hashes(spark, rows)
    seen_chunks = set()
    first_occurrences = {}
    results = {}
    for row in sort_rows(set(rows)):
        chunks, chunk_ranges, removed_indices = (
            reference_chunks(row[1], line_hashes, window, min_lines),
            [],
            set(),
        )
        lines = []
        for chunk in chunks:
            chunk_ranges.append(range(len(lines), len(lines) + len(chunk)))
            lines += chunk
            if (
                chunk in seen_chunks
                and sum(bool(line.encode().strip()) for line in chunk) > 1
            ):
                removed_indices.update(chunk_ranges[-1])
            seen_chunks.add(chunk)
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start, end in zip(non_blank_indices, non_blank_indices[min_lines - 1 :]):
            first_row, first_end = first_occurrences.setdefault(
                tuple(lines[start : end + 1]), (row, end)
            )
            if first_row is not row or first_end < start:
                removed_indices.update(range(start, end + 1))
        text = row[1] and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        num_removed_chunks = sum(map(removed_indices.issuperset, chunk_ranges))
        results[row] = (
            row[0],
            text,
            len(chunks),
            num_removed_chunks,
            len(removed_indices),
        )
    return sort_rows(map(results.get, rows))


def make_repetitive_rows():
    rng = random.Random(1)
    lines = ["", " \r", "é", "e", *(f"line {n}" for n in range(4))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(300)]
    long_text = "\n".join(f"row {n % 9000}" for n in range(30_000))
    duplicate_rows = [(900, "only\nhere\ntwice")] * 2
    texts += [*texts[:1] * 150, long_text, "same\n" * 50]
    return [*enumerate(texts), *duplicate_rows, *make_edge_case_rows(1000)]


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    deduplicated_df = line_dedup(spark, sample_dir)
    expected = reference_deduplicate(
        spark, read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(deduplicated_df) == expected and any(
        row[3] for row in expected
    )
    assert not any(
        keyword in get_physical_plan(deduplicated_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(("window", "min_lines"), [(2, 2), (3, 4)])
def test_repetitive_and_edge_case_rows_match_reference(spark, window, min_lines):
    rows = make_repetitive_rows()
    deduplicated_df = remove_repeated_chunks(documents(spark, rows), window, min_lines)
    assert collect_sorted_rows(deduplicated_df) == reference_deduplicate(
        spark, rows, window, min_lines
    )


def test_hash_collisions_are_resolved_by_chunk_content(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda content: length(content) % 3)
    rows = make_repetitive_rows()[:200]
    assert collect_sorted_rows(
        remove_repeated_chunks(documents(spark, rows))
    ) == reference_deduplicate(spark, rows)


def test_duplicate_passage_is_removed_at_any_offset(spark):
    passage = [f"shared {n}" for n in range(60)]
    rows = [
        (n, "\n".join([*(f"own {n} {i}" for i in range(n)), *passage]))
        for n in range(8)
    ]
    first_row, *other_rows = collect_sorted_rows(
        remove_repeated_chunks(documents(spark, rows))
    )
    assert first_row[:2] == rows[0]
    assert all(
        text.count("own") == doc_id and num_removed_lines == 60
        for doc_id, text, _, _, num_removed_lines in other_rows
    )


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_short_duplicate_passages_are_fully_removed_between_unique_lines(spark, gap):
    rows, expected = [], []
    for num_lines in range(1, 6):
        passage = gap.join(f"shared {num_lines} {i}" for i in range(num_lines))
        for copy_index in range(10):
            before = f"before {len(rows)}"
            after = f"after {len(rows)}"
            text = f"{before}\n{passage}\n{after}"
            expected.append(
                (
                    len(rows),
                    f"{before}\n{after}" if copy_index and num_lines > 1 else text,
                )
            )
            rows.append((len(rows), text))
    assert (
        collect_sorted_rows(
            remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_consecutive_identical_lines_keep_only_first_window(spark):
    deduplicated_df = remove_repeated_chunks(
        documents(spark, [(1, "same\n" * 9 + "end")])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "same\nsame\nend")
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_chunks(documents(spark, []))) == []
