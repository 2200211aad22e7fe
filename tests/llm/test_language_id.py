"""Tests for rank-order n-gram language identification: reference parity and held-out accuracy."""

import unicodedata
from collections import Counter

from eventweir.llm.language_id import (
    identify_languages,
    filter_known_languages,
    language_id,
    learn_profiles,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_rows,
    make_arrow_table,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows

LABELLED_DOCUMENTS = [
    (1, "the quick brown fox jumps over the lazy dog and then the other one", "en"),
    (2, "Der schnelle Fuchs springt über den faulen Hund und schläft ein", "de"),
    (3, "text without a label", None),
    (4, None, "fr"),
]


def build_ngram_profile(text, profile_size):
    normalized_chars = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    counts = Counter()
    for word, frequency in Counter("".join(normalized_chars).split()).items():
        for n in (1, 2, 3):
            for start in range(len(word) + 3 - n):
                counts[f" {word} "[start : start + n]] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]


def reference_predict_language(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_profile = build_ngram_profile(text, 300)
    penalty = max(300, *map(len, profiles.values()))
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - i) if ngram in ranks else penalty
                for i, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, round(1 - distance / (penalty * len(doc_profile)), 9)


def test_predictions_match_reference_out_of_place_measure(spark, sample_dir):
    labelled_rows = read_rows(sample_dir, "documents", "doc_id", "text", "lang")[:150]
    profiles = {}
    for lang in {row[2] for row in labelled_rows}:
        ngrams = build_ngram_profile(
            " ".join(row[1] for row in labelled_rows if row[2] == lang), 1000
        )
        profiles[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}
    long_row = (9000, "\n".join(row[1] for row in labelled_rows))
    rows = [
        *(row[:2] for row in labelled_rows[:40]),
        *make_edge_case_rows(5000),
        long_row,
    ]
    predictions_df = identify_languages(
        documents(spark, rows), learn_profiles(documents(spark, labelled_rows))
    )
    expected = sort_rows(
        (doc_id, *reference_predict_language(text, profiles)) for doc_id, text in rows
    )
    assert [
        (doc_id, lang, round(score, 9))
        for doc_id, lang, score in collect_sorted_rows(predictions_df)
    ] == expected


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text", "lang"))
    predictions = collect_sorted_rows(language_id(spark, sample_dir))
    is_correct = [
        prediction[2] == row[2]
        for row, prediction in zip(rows, predictions)
        if prediction[1]
    ]
    assert len(is_correct) > 250 and sum(is_correct) / len(is_correct) > 0.97
    relabelled_rows = [
        (*row[:2], "xx" if prediction[1] else row[2])
        for row, prediction in zip(rows, predictions)
    ]
    relabelled_dir = write_table(
        tmp_path, "documents", make_arrow_table(relabelled_rows)
    )
    assert collect_sorted_rows(language_id(spark, relabelled_dir)) == predictions


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert collect_sorted_rows(
        identify_languages(docs_df, learn_profiles(docs_df))
    ) == [(1, "aa", 1), (2, "aa", 1)]


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark):
    docs_df = documents(
        spark,
        [*LABELLED_DOCUMENTS, (5, "другой язык"), (6, "12 + 30"), (None, "the dog")],
    )
    filtered_df = filter_known_languages(docs_df, learn_profiles(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (2,), (3,)]


def test_unlabelled_corpus_is_undetermined_and_filter_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "some words"), (2, "42"), (3, None)])
    profiles = learn_profiles(docs_df)
    assert collect_sorted_rows(identify_languages(docs_df, profiles)) == [
        (n, "und", 0) for n in (1, 2, 3)
    ]
    assert collect_sorted_rows(filter_known_languages(docs_df, profiles), "doc_id") == [
        (1,)
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            language_id(spark, write_table(tmp_path, "documents", make_arrow_table([])))
        )
        == []
    )
