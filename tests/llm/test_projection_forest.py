"""Test projection forest matches against brute-force all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm.projection_forest import (
    ForestConfig,
    embedding_near_duplicates,
    link_embeddings,
)
from tests.llm.corpus import (
    components,
    make_arrow_table,
    with_conflicting_columns,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """Return random vectors with the given cosine similarities to the unit ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_clusters(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = components(range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist())
    return [
        (id_, adjacency[id_].sum(), root, root == id_) for id_, root in roots.items()
    ]


def make_embedding_table(vectors, labels):
    return make_arrow_table(zip(range(len(vectors)), vectors, labels), SCHEMA)


def test_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((2500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3
            * make_vectors_at_cosines(
                base_vectors, rng.uniform(0.975, 0.985, 2500), rng
            ),
        ]
    )
    labels = np.zeros(5000, int)
    data_dir = write_table(
        tmp_path, "embeddings", make_embedding_table(vectors, labels)
    )
    actual = collect_sorted_rows(embedding_near_duplicates(spark, data_dir))
    expected = brute_force_clusters(vectors, labels)
    assert all(
        row in (expected[id_], (id_, 0, id_, True)) for id_, row in enumerate(actual)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 2000
    )


@pytest.mark.parametrize(
    ("spill", "recall"), [(0.25, 0.9999), (100, 1)], ids=["split", "unsplit"]
)
def test_edges_are_not_double_counted_across_trees_passes_and_tiles(
    spark, spill, recall
):
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.standard_normal((1, 32))).repeat(700, axis=0)
    cluster = make_vectors_at_cosines(centre, rng.uniform(0.985, 0.999, 700), rng)
    angles = np.arange(30) * 0.1
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    background = rng.standard_normal((1500, 32)) + 0.5
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 300], chain, background])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    config = ForestConfig(
        trees=10, leaf_size=64, spill=spill, sample_size=128, tile_size=300
    )
    clusters_df = link_embeddings(
        with_conflicting_columns(spark, make_embedding_table(vectors, labels)), config
    )
    actual = np.array(collect_sorted_rows(clusters_df))
    expected = np.array(brute_force_clusters(vectors, labels))
    assert (actual[:, 2:] == expected[:, 2:]).all() and (
        actual[:, 1] <= expected[:, 1]
    ).all()
    assert actual[:, 1].sum() >= recall * expected[:, 1].sum()


def test_edge_case_vectors_are_unmatched_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched_rows = [
        *((id_, vector, 1) for id_, vector in enumerate(invalid_vectors * 2)),
        *((20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)),
        *((23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)),
    ]
    scales = (30, 1e300), (31, 1e-300), (32, 1), (32, 1)
    matched_rows = [(id_, [scale, 2 * scale], 1) for id_, scale in scales]
    clusters_df = link_embeddings(
        with_conflicting_columns(
            spark, make_arrow_table(unmatched_rows + matched_rows, SCHEMA)
        )
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    assert collect_sorted_rows(clusters_df) == sort_rows(
        expected + [(row[0], 2, 30, row[0] == 30) for row in matched_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            link_embeddings(
                with_conflicting_columns(spark, make_arrow_table([], SCHEMA))
            )
        )
        == []
    )
