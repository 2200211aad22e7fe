"""Test weighted MinHash against all-pairs weighted and unweighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from eventweir.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_classes,
)
from eventweir.llm.weighted_sampling import WeightedSampler
from tests.llm.corpus import (
    components,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_random_words,
    read_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def count_shingles(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_duplicate_clusters(rows):
    shingled_docs = [
        (id_, count_shingles(text)) for id_, text in rows if id_ is not None
    ]
    inverted_index = defaultdict(list)
    for doc_index, (_, shingles) in enumerate(shingled_docs):
        for shingle, count in shingles.items():
            inverted_index[shingle].append((doc_index, 1 + math.log(count)))
    total_weights = Counter()
    overlaps = Counter()
    shared_counts = Counter()
    for postings, num_shingles in Counter(map(tuple, inverted_index.values())).items():
        idf_weight = num_shingles * math.sqrt(
            1 + math.log(len(shingled_docs) / len(postings))
        )
        for doc_index, weight in postings:
            total_weights[doc_index] += weight * idf_weight
        for (left, left_weight), (right, right_weight) in combinations(postings, 2):
            overlaps[left, right] += min(left_weight, right_weight) * idf_weight
            shared_counts[left, right] += num_shingles
    sizes = [len(shingles) for _, shingles in shingled_docs]
    edges = [
        (shingled_docs[left][0], shingled_docs[right][0])
        for (left, right), overlap in overlaps.items()
        if overlap >= 0.8 * (total_weights[left] + total_weights[right] - overlap)
        or 5 * shared_counts[left, right]
        >= 4 * (sizes[left] + sizes[right] - shared_counts[left, right])
    ]
    clusters = components((id_ for id_, _ in shingled_docs), edges)
    return sort_rows(
        (id_, clusters.get(id_), clusters.get(id_) == id_) for id_, _ in rows
    )


def replace_random_words(words, num_edits, rng, num_choices):
    """Return the text with random words replaced. A small ``num_choices`` makes copies share edits."""
    edited_words = list(words)
    for _ in range(num_edits):
        edit = rng.randrange(num_choices)
        edited_words[edit * 7 % len(edited_words)] = f"edit{edit}"
    return " ".join(edited_words)


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_duplicate_clusters(rows)
    assert collect_sorted_rows(near_duplicate_classes(spark, sample_dir)) == expected
    assert (
        sum(is_canonical for *_, is_canonical in expected)
        < len({text for _, text in rows})
        < len(rows)
    )


def test_small_tiles_match_reference_on_large_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    long_doc_words = make_random_words(4, 40_000)
    texts = [
        *[make_random_text(1, 50)] * 200,
        *(
            replace_random_words(
                make_random_words(2, 150), rng.randrange(5), rng, 10**6
            )
            for _ in range(80)
        ),
        *(
            replace_random_words(make_random_words(3, 100), 4, rng, 14)
            for _ in range(80)
        ),
        *(
            " ".join(make_random_words(5, 400)[start : start + 100])
            for start in range(0, 300, 6)
        ),
        *(
            f"{make_random_text(6, 60)} {make_random_text(seed, 30)}"
            for seed in range(100, 160)
        ),
        *(
            replace_random_words(long_doc_words, num_edits, rng, 10**6)
            for num_edits in (0, 100, 5000)
        ),
        *("Two Words", "two  words", "two words more", "", None),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(tile_shingles=2000)
    )
    assert collect_sorted_rows(clusters_df) == reference_duplicate_clusters(rows)


def test_boilerplate_weighs_less_than_rare_text(spark):
    boilerplate = make_random_text(1, 99)
    rare_text = make_random_text(2, 99)
    rows = [
        (n, f"{boilerplate if n > 1 else rare_text} {make_random_text(10 + n, 9)}")
        for n in range(200)
    ]
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, rows)))
    expected_duplicates = [(1, 0, False), *((n, 2, False) for n in range(3, 200))]
    assert [row for row in actual if not row[2]] == expected_duplicates


def test_shared_rare_text_matches_documents_with_different_boilerplate(spark):
    rows = [
        (n, f"{make_random_text(max(n, 1), 104)} {make_random_text(1000 + n % 2, 18)}")
        for n in range(200)
    ]
    left_shingles, right_shingles = (set(count_shingles(text)) for _, text in rows[:2])
    assert len(left_shingles & right_shingles) < 0.8 * len(
        left_shingles | right_shingles
    )
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, rows)))
    assert [row for row in actual if not row[2]] == [(1, 0, False)]


@pytest.mark.parametrize("copies", [2, 2000])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    text = make_random_text(0, 104)
    near_duplicates = [
        (n, f"{text} {make_random_text(n, 24)}") for n in range(1, copies + 1)
    ]
    below_threshold = [
        (n, f"{text} {make_random_text(n, 26)}") for n in range(5000, 5020)
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(
            documents(spark, [(0, text), *near_duplicates, *below_threshold])
        )
    )
    assert [row for row in actual if not row[2]] == [
        (n, 0, False) for n, _ in near_duplicates
    ]


def test_drop_keeps_one_document_per_cluster_and_removes_duplicate_rows(spark):
    text = make_random_text(1, 100)
    retained_rows = [
        (1, text),
        (2, "one text"),
        (2, "another"),
        (3, None),
        (None, text),
        (None, None),
    ]
    duplicate_rows = [(4, text), (4, text), (5, f"{text} more")]
    docs = documents(
        spark, [*retained_rows, *duplicate_rows, *retained_rows, (6, "said once")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*retained_rows, (6, "said once")]
    )


@pytest.mark.parametrize("size", [3, 700])
@pytest.mark.parametrize("noise", [0.2, 1.5])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size, noise):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size + 1, np.uint64)
    left_weights = rng.lognormal(0, 1, size + 1)
    right_weights = left_weights * rng.lognormal(0, noise, size + 1)
    left_weights[0] = right_weights[-1] = 0
    sampler = WeightedSampler(2001, 3)
    collisions = sampler.samples(elements[1:], left_weights[1:]) == sampler.samples(
        elements[:-1], right_weights[:-1]
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)
