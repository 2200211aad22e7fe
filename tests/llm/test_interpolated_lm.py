"""Tests for the interpolated language model: reference parity and gain on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventweir.llm.interpolated_lm import fit_mixture, lm_scores, score_corpus
from eventweir.llm.word_blocks import KeyRuns
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text, read_rows
from tests.support import sort_rows, collect_sorted_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    padded = ["start", "start", *tokenize(text)]
    end_offsets = range(3, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in (1, 2, 3)] for end in end_offsets]


def count_ngrams(texts):
    """Count n-grams and their contexts. A context is keyed with None as its last token."""
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_component_probabilities(text, counts, vocabulary_size, deleted=False):
    """Yield the bucket and component probabilities for each token."""
    excluded_counts = count_ngrams([text] if deleted else [])
    for ngrams in extract_ngrams(text):
        bucket, probs = (0, 0), [1 / vocabulary_size]
        for n, ngram in enumerate(ngrams, 1):
            context = (*ngram[:-1], None)
            if context_count := counts[context] - excluded_counts[context]:
                bucket = (n, context_count.bit_length() if n > 1 else 0)
                probs.append((counts[ngram] - excluded_counts[ngram]) / context_count)
        yield bucket, probs


def reference_unigram_columns(text, unigrams):
    counts = [unigrams[token] for token in tokenize(text)]
    total = unigrams.total()
    score = sum(
        math.log10((count + 0.1) / (total + 0.1 * (len(unigrams) + 1)))
        for count in counts
    )
    return len(counts), sum(map(bool, counts)), total, score


def make_markov_text(seed):
    """Generate text from a second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(100)):
        use_context = rng.random() < 0.7
        word_ids.append(
            (word_ids[-1] + 3 * word_ids[-2]) % 30 if use_context else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_weights_and_scores_match_reference(spark):
    rows = [
        *((n, make_markov_text(n)) for n in range(300)),
        *make_edge_case_rows(300),
        (401, make_random_text(1, 30_000)),
    ]
    docs_df = documents(spark, rows)
    scores_df, weights = score_corpus(docs_df, col("doc_id") % 5 != 0, block_bytes=3000)

    is_training = {doc_id: doc_id is not None and doc_id % 5 != 0 for doc_id, _ in rows}
    training_texts = [text for doc_id, text in rows if is_training[doc_id]]
    unigrams = Counter(token for text in training_texts for token in tokenize(text))
    counts = count_ngrams(training_texts)
    vocabulary_size = len(unigrams) + 1
    held_out_probs = defaultdict(list)
    for text in training_texts:
        for bucket, probs in reference_component_probabilities(
            text, counts, vocabulary_size, deleted=True
        ):
            held_out_probs[bucket].append(probs)
    assert len(held_out_probs) > 10 and np.allclose(weights.sum(axis=2), 1)
    for bucket, token_probs in held_out_probs.items():
        expected_weights = fit_mixture(np.array(token_probs), np.ones(len(token_probs)))
        assert weights[bucket][: len(expected_weights)] == pytest.approx(
            expected_weights, abs=0.02
        )

    def reference_score(text):
        token_probs = reference_component_probabilities(text, counts, vocabulary_size)
        return sum(
            math.log10(weights[bucket][: len(probs)] @ probs)
            for bucket, probs in token_probs
        )

    expected = [
        (
            doc_id,
            is_training[doc_id],
            *reference_unigram_columns(text, unigrams),
            reference_score(text),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scores_df) == [
        pytest.approx(row, abs=1e-6) for row in sort_rows(expected)
    ]


def test_sample_baseline_matches_reference_and_interpolation_improves_held_out_score(
    spark, sample_dir
):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    unigrams = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokenize(text)
    )
    actual = collect_sorted_rows(lm_scores(spark, sample_dir))
    expected = [
        (doc_id, is_held_out[doc_id], *reference_unigram_columns(text, unigrams))
        for doc_id, text in rows
    ]
    assert [row[:-1] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    baseline_score, interpolated_score = np.sum(
        [row[-2:] for row in actual if row[1]], axis=0
    )
    assert baseline_score < interpolated_score < 0


def test_expectation_maximisation_recovers_known_mixture():
    components = np.random.default_rng(1).dirichlet(np.ones(50), 3).T
    weights = np.array([0.1, 0.3, 0.6])
    assert fit_mixture(components, 1e7 * components @ weights) == pytest.approx(
        weights, abs=1e-3
    )


def test_distinguishes_keys_differing_only_in_low_bits():
    keys = np.array([3, 1, 2**63, 2, 1, 3, 1], np.uint64)
    runs = KeyRuns(keys)
    assert runs.distinct().tolist() == [1, 2, 3, 2**63]
    assert runs.spread(runs.sums(np.ones(7, int))).tolist() == [2, 3, 1, 1, 3, 2, 3]


def test_scores_are_zero_without_training_rows(spark):
    result = score_corpus(
        documents(spark, [(1, "two words"), (2, None)]), lit(False), order=2
    )
    assert collect_sorted_rows(result.scores) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            score_corpus(documents(spark, []), lit(True), order=1).scores
        )
        == []
    )
