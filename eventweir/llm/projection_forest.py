"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively splits a cell of vectors along a random direction until the cells are small
(Dasgupta and Freund, 2008). Vectors close to a split go to both sides (Liu et al., 2004). Vectors
that share a leaf in any tree are compared exactly, and the links form connected components.

Trees are built in passes. Each pass fits a subtree on a bounded sample of every oversized cell and
routes all of the cell's vectors through it. No tree is ever collected or broadcast. Exact
duplicates are collapsed into one node. A near-duplicate cluster too dense to split stays one leaf
and is compared in tiles; counting its links takes quadratic time but does not emit a row per pair.

Each vector belongs to a cell in every tree, so shuffling all cells at once would need disk space
for many copies of the table. Cells are instead processed in waves that each shuffle about one copy.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from eventweir.llm.arrays import lengths_to_parent_indices
from eventweir.llm.tables import load_embeddings
from eventweir.llm.tiles import (
    assign_tiles,
    relabel,
    get_probe_and_target_indices,
    union_labels,
)
from eventweir.operators.components import connected_components
from eventweir.plans.lookups import attach
from eventweir.plans.staging import Scratch, materialize

_NUM_DIRECTIONS = 4
_THRESHOLDS_PER_DIRECTION = 63
_MIN_SAMPLE_SIZE = 32
# Maximum fraction of a cell's pairs that may remain to be compared after a split.
_MAX_REMAINING_PAIR_RATIO = 0.8
# The number of links lost to a split grows with the fraction of vectors in its overlap region.
_MAX_SPILL_RATIO = 0.15
_PROBES_PER_BATCH = 256


@dataclass(frozen=True)
class ForestConfig:
    """The similarity threshold and search parameters of the forest.

    Cells with more than ``leaf_size`` vectors are split. ``spill`` is the overlap on each side of a
    split, as a fraction of the maximum distance between linked unit vectors. A subtree is fitted
    on about ``sample_size`` vectors, and each side of a tile holds about ``tile_size``.
    """

    threshold: float = 0.98
    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.25
    sample_size: int = 2048
    tile_size: int = 4096

    def __post_init__(self) -> None:
        if self.sample_size < 4 * _MIN_SAMPLE_SIZE:
            raise ValueError(f"sample_size must be at least {4 * _MIN_SAMPLE_SIZE}")


def link_embeddings(
    vectors: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if they have the same ``label``, share a leaf, and the double-precision
    cosine similarity of their ``embedding`` is at least the threshold. A component's id is its
    smallest ``vec_id``, and that vector is marked as ``kept``.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions are never linked. Rows that share
    an id are treated as one, using the smallest valid row ordered by label and vector. Other
    columns are ignored, and empty input produces no rows.
    """
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    with Scratch() as scratch:
        with Scratch() as build_scratch:
            valid = build_scratch.store(_select_valid_vectors(rows), "vectors")
            ids = scratch.store(valid.select("vec_id", "fingerprint"), "ids")
            points = build_scratch.store(_deduplicate_vectors(valid), "points")
            build_scratch.release(valid)
            indexed_points = scratch.store(
                points.join(_build_forest(points, config, build_scratch), "node"),
                "placed",
            )
        leaf_links = _compare_within_leaves(indexed_points, config, scratch)

        duplicate_links = indexed_points.select(
            "node", (col("copies") - 1).alias("n_links"), "fingerprint"
        )
        nodes = (
            duplicate_links.unionByName(leaf_links, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.sum("n_links").alias("n_links"),
                F.max("fingerprint").alias("fingerprint"),
            )
        )
        relabeled = relabel(
            nodes, "node", connected_components(leaf_links.select("node", "joined"))
        )
        members = ids.join(relabeled, "fingerprint")
        linked = materialize(
            members.filter("n_links > 0").drop("fingerprint"), "linked"
        )
    component = coalesce("node", "vec_id")
    return rows.join(linked, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine similarity of 0.98 or more."""
    return link_embeddings(load_embeddings(spark, data_dir))


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one valid row per id, with a 128-bit fingerprint of its label and vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = rows.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero
    )
    deduplicated = valid.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("row")
    )
    fingerprint = struct(xxhash64("row"), xxhash64(lit(1), "row"))
    return deduplicated.select("vec_id", "row.*", fingerprint.alias("fingerprint"))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("fingerprint", "label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )


def _process_in_waves(
    members: DataFrame,
    n_waves: int,
    transform: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Apply ``transform`` to all cells, materializing each wave to keep one shuffle at a time."""
    wave_dfs = (
        members.filter(pmod("cell", lit(n_waves)) == wave) for wave in range(n_waves)
    )
    return reduce(
        DataFrame.union, (scratch.store(transform(df), "wave") for df in wave_dfs)
    )


def _build_forest(
    points: DataFrame, config: ForestConfig, scratch: Scratch
) -> DataFrame:
    """Materialize each ``node`` with its leaves as ``places``, structs of ``cell`` and ``size``."""

    def split_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(_route_to_subtrees(tile, config))

    def split_cells(oversized: DataFrame) -> DataFrame:
        is_sampled = pmod(xxhash64("node", "cell"), col("size")) < config.sample_size
        with_embeddings = oversized.join(points.select("node", "embedding"), "node")
        with_roles = with_embeddings.withColumns(
            {"probe": is_sampled, "target": lit(True)}
        )
        tiles = assign_tiles(with_roles, lit(1), _chunks(config)).groupBy(
            "cell", "tile"
        )
        return tiles.applyInArrow(split_tile, "node LONG, cell LONG, subtrees LONG")

    # `subtrees` is the number of subtrees to build from a cell; all trees of a label share a root.
    root = xxhash64("label", F.size("embedding"))
    cells = points.select(
        "node", root.alias("cell"), lit(config.trees).alias("subtrees")
    )
    needs_split = (col("subtrees") > 0) & (col("size") > config.leaf_size)
    n_points, leaves = points.count(), []
    with Scratch() as pass_scratch:
        while True:
            sizes = cells.groupBy("cell").agg(F.count("*").alias("size"))
            with_sizes = pass_scratch.store(attach(cells, sizes, ["cell"]), "cells")
            leaves.append(with_sizes.filter(~needs_split))
            oversized = with_sizes.filter(needs_split)
            if not (n_pending := oversized.count()):
                break
            cells = _process_in_waves(
                oversized, math.ceil(n_pending / n_points), split_cells, pass_scratch
            )
        by_node = reduce(DataFrame.unionByName, leaves).groupBy("node")
        leaf_list = collect_list(struct("cell", "size")).alias("places")
        return scratch.store(by_node.agg(leaf_list), "places")


def _route_to_subtrees(tile: pa.Table, config: ForestConfig) -> Iterator[pa.Table]:
    """Fit subtrees on the tile's probes and route its targets to the subtrees' cells.

    All tiles of a cell use the same sample and random seeds, so they build identical subtrees.
    Each new cell may get one more subtree, unless no acceptable split was found for it.
    """
    vectors = _normalize_vectors(tile)
    nodes = tile["node"].to_numpy()
    margin = config.spill * math.sqrt(2 * (1 - config.threshold))
    root, size, n_subtrees = (
        tile[name][0].as_py() for name in ("cell", "size", "subtrees")
    )
    probes, targets = get_probe_and_target_indices(tile)
    stack = [
        (cell, probes, targets)
        for cell in _generate_cell_ids(_create_cell_rng(root), n_subtrees)
    ]
    sample_weight = size / len(probes)
    # Target half the leaf size to allow for sampling error.
    max_leaf_samples = max(
        config.leaf_size / 2 / sample_weight,
        _MIN_SAMPLE_SIZE if sample_weight > 1 else 1,
    )
    while stack:
        cell, sample, routed = stack.pop()
        rng = _create_cell_rng(cell)
        is_small = len(sample) <= max_leaf_samples
        if is_small or not (
            hyperplane := _find_best_split(vectors[sample], margin, rng)
        ):
            columns = (
                nodes[routed],
                np.full_like(routed, cell),
                np.full_like(routed, is_small),
            )
            yield pa.table(list(columns), ["node", "cell", "subtrees"])
            continue
        direction, threshold = hyperplane
        projections = [
            vectors[rows] @ direction - threshold for rows in (sample, routed)
        ]
        for child, sign in zip(_generate_cell_ids(rng, 2), (-1, 1)):
            sample_mask, routed_mask = (
                sign * projection >= -margin for projection in projections
            )
            stack.append((child, sample[sample_mask], routed[routed_mask]))


def _create_cell_rng(cell: int) -> np.random.Generator:
    return np.random.default_rng(cell % 2**64)


def _generate_cell_ids(rng: np.random.Generator, count: int) -> list[int]:
    return rng.integers(-(2**63), 2**63, count).tolist()


def _find_best_split(
    vectors: np.ndarray, margin: float, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return the direction and threshold that leave the fewest pairs, or None if none prunes enough.

    Only a few random directions are tried. The best threshold is near the median, unless a dense
    cluster lies there, in which case the split avoids the cluster.
    """
    best_split = None
    min_pairs = _MAX_REMAINING_PAIR_RATIO * len(vectors) ** 2
    for direction in rng.standard_normal((_NUM_DIRECTIONS, vectors.shape[1])):
        projections = np.sort(vectors @ direction)
        thresholds = np.linspace(
            projections[0], projections[-1], _THRESHOLDS_PER_DIRECTION
        )
        n_below = projections.searchsorted(thresholds + margin, "right")
        n_above = len(projections) - projections.searchsorted(thresholds - margin)
        within_spill_limit = n_below + n_above <= (1 + _MAX_SPILL_RATIO) * len(
            projections
        )
        n_pairs = np.where(within_spill_limit, n_below**2 + n_above**2, np.inf)
        if n_pairs.min() < min_pairs:
            best_split = (direction, thresholds[n_pairs.argmin()])
            min_pairs = n_pairs.min()
    return best_split


def _compare_within_leaves(
    indexed_points: DataFrame, config: ForestConfig, scratch: Scratch
) -> DataFrame:
    """Return, per tile and ``node``, its ``n_links`` there and a connected node as ``joined``."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, config.threshold)

    def find_links(with_roles: DataFrame) -> DataFrame:
        tiles = assign_tiles(with_roles, _chunks(config), _chunks(config)).groupBy(
            "cell", "tile"
        )
        return tiles.applyInArrow(compare, "node LONG, n_links LONG, joined LONG")

    members = indexed_points.select(
        "node",
        "copies",
        "embedding",
        col("places.cell").alias("leaves"),
        inline("places"),
    )
    with_roles = members.withColumns({"probe": lit(True), "target": lit(True)}).filter(
        "size > 1"
    )
    return _process_in_waves(with_roles, config.trees, find_links, scratch)


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = _normalize_vectors(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    leaves = tile["leaves"].combine_chunks()
    leaf = tile["cell"][0].as_py()
    n_links = np.zeros(len(tile), np.int64)
    labels = nodes.copy()
    probes, targets = get_probe_and_target_indices(tile)
    target_matrix = vectors[targets].T
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        rows = probes[start : start + _PROBES_PER_BATCH]
        is_link = (vectors[rows] @ target_matrix >= threshold) & (
            rows[:, None] != targets
        )
        has_link = is_link.any(axis=1)
        if has_link.any():
            rows = rows[has_link]
            is_new = is_link[has_link] & ~_shares_earlier_leaf(
                leaves.take(rows), leaves.take(targets), leaf
            )
            for row, mask in zip(rows, is_new):
                n_links[row] = copies[targets[mask]].sum()
                union_labels(labels, row, targets[mask])
    result = pa.table({"node": nodes, "n_links": n_links, "joined": labels})
    return result.filter((n_links > 0) | (labels != nodes))


def _shares_earlier_leaf(
    probes: pa.ListArray, targets: pa.ListArray, leaf: int
) -> np.ndarray:
    """Flag pairs that also share a leaf with a smaller id, so each link is counted only once."""
    probe_leaves, inverse = np.unique(probes.flatten().to_numpy(), return_inverse=True)
    target_leaves = targets.flatten().to_numpy()
    target_idx = lengths_to_parent_indices(targets.value_lengths().to_numpy())
    is_earlier = (target_leaves < leaf) & np.isin(target_leaves, probe_leaves)
    membership = np.zeros((len(probe_leaves), len(targets)), bool)
    membership[
        probe_leaves.searchsorted(target_leaves[is_earlier]), target_idx[is_earlier]
    ] = True
    packed = np.packbits(membership, axis=1)
    shared_bits = np.bitwise_or.reduceat(
        packed[inverse], probes.offsets.to_numpy()[:-1]
    )
    return np.unpackbits(shared_bits, axis=1, count=len(targets)).view(bool)


def _normalize_vectors(tile: pa.Table) -> np.ndarray:
    values = tile["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.reshape(len(tile), -1).astype(np.float64)
    # Rescale first so that squaring very large or small elements does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _chunks(config: ForestConfig) -> Column:
    return ceil(col("size") / config.tile_size)
