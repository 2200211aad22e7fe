"""Tests comparing index-based contamination search with a brute-force reference scan."""

import hashlib
import re
from collections import defaultdict

from eventweir.llm import phrase_index
from eventweir.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    report_contamination,
)
from eventweir.llm.phrase_index import build_index, find_passages
from eventweir.plans.staging import materialize
from tests.llm.corpus import (
    ITEM_SCHEMA,
    documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    make_arrow_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def split_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def index_windows_by_first_word(items, window_size):
    windows = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            windows[words[start]].add(
                (item_id, tuple(words[start : start + window_size]))
            )
    return windows


def reference_contamination_report(text, windows, slop):
    words = split_words(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    for start, word in enumerate(words):
        for item_id, window in windows.get(word, ()):
            candidate_words = iter(words[start : start + len(window) + slop])
            if all(query_word in candidate_words for query_word in window):
                near_ids.add(item_id)
                if tuple(words[start : start + len(window)]) == window:
                    exact_ids.add(item_id)
                    hit_positions.update(range(start, start + len(window)))
    sorted_id_lists = (
        sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
    )
    return len(words), len(hit_positions), *sorted_id_lists


def benchmark(spark, items):
    return with_conflicting_columns(spark, make_arrow_table(items, ITEM_SCHEMA))


def test_sample_report_matches_reference(spark, sample_dir):
    windows = index_windows_by_first_word(
        read_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        n_words, n_hit, exact_ids, near_ids = reference_contamination_report(
            text, windows, 2
        )
        digest = hashlib.sha256(",".join(exact_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(exact_ids), digest, n_hit > 0, len(near_ids))
        )
    assert collect_sorted_rows(benchmark_contamination(spark, sample_dir)) == expected
    assert any(row[5] for row in expected)


def test_common_words_and_edge_cases_match_reference_across_segments_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 300)
    rows = [(n, make_random_text(n, n % 40, vocabulary=4)) for n in range(200)]
    rows += [
        *make_edge_case_rows(200),
        (300, f"{make_random_text(1, 50_000)} Ünïcödé, İSTANBUL!"),
        (301, "w1 " * 3000),
    ]
    items = [
        (n, make_random_text(1000 + n, 3 + n % 6, vocabulary=4)) for n in range(12)
    ]
    items += [*items[:2], (1, "w1 " * 50), (20, None), (21, "?!")]
    items += [(None, "NO ID"), (22, "İstanbul")]
    index_df = materialize(
        build_index(documents(spark, rows), segment_bytes=500), "index"
    )
    passages_df = find_passages(
        index_df, benchmark(spark, items), 5, slop=2, query_bytes=200
    )
    windows = index_windows_by_first_word(items, 5)
    expected = sort_rows(
        (doc_id, *reference_contamination_report(text, windows, 2))
        for doc_id, text in rows
    )
    assert collect_sorted_rows(report_contamination(index_df, passages_df)) == expected


def test_passages_are_merged_with_correct_offsets_and_never_span_documents(spark):
    texts = ["x A b c d, y a b", "c d", "a x b c x x d", "c b a"]
    docs_df = documents(spark, [(n, texts[n % 4]) for n in range(64)])
    index_df = materialize(build_index(docs_df), "index")
    passages_df = find_passages(index_df, benchmark(spark, [(7, "a b c d")]), 3, slop=1)
    actual = collect_sorted_rows(
        passages_df, "doc_id", "item_id", "exact", "start", "end"
    )
    assert actual == [
        (n, 7, *((False, 0, 4) if n % 4 else (True, 1, 5))) for n in range(0, 64, 2)
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(report_df) == [(1, 2, 0, [], [])]
