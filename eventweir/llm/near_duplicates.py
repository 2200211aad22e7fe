"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Compute the document frequency of every shingle across the corpus.
2. Prune texts whose unique shingles rule out any match, both by count and by weight. Sketch the
   rest, and collapse exact duplicates into one node.
3. Treat nodes that share an LSH band as candidates. Each band selects a pivot, and bands with the
   same pivot form a cell, so a pair that shares many bands is compared only a few times.
4. Verify every member of a cell against its pivot, which takes linear time and resolves most of
   them. Members still outside the pivot's connected component are verified against the whole cell,
   in tiles. Every candidate pair is therefore either verified or already connected, with no cap.
"""

import hashlib
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    unpack,
)
from eventweir.llm.tables import doc_id, load_documents
from eventweir.llm.tiles import (
    assign_tiles,
    relabel,
    get_probe_and_target_indices,
    union_labels,
)
from eventweir.llm.weighted_sampling import WeightedSampler
from eventweir.llm.word_blocks import (
    BlockedCorpus,
    KeyRuns,
    WordBlock,
    iter_ngram_hashes,
)
from eventweir.operators.components import connected_components
from eventweir.plans.lookups import attach
from eventweir.plans.staging import Scratch, materialize
from eventweir.session import scoped_settings

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Allow for floating-point error when comparing a similarity with the threshold.
_SIMILARITY_TOLERANCE = 1e-9

# A cell that fits in one tile can still cause a straggler task, so each side is split into up to
# this many small chunks before the chunk size starts to grow.
_SMALL_CHUNKS, _SMALL_CHUNK = 16, 64

# One row per group of identical texts in a block. Only shingles shared with other documents are
# stored.
_SKETCH_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "node": pa.int64(),
        "size": pa.int64(),
        "n_shingles": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive whitespace-delimited words with A-Z lowercased; a
    shorter text is a single shingle. Its weight is
    ``(1 + ln tf) * (1 + ln(documents / df)) ** idf_power``.

    The more duplicates a text has, the lower its shingles are weighted relative to their edits, so
    weighted similarity alone would fragment large clusters. Candidates therefore match if either
    their weighted or their unweighted Jaccard similarity reaches ``threshold``.

    With the defaults, a pair shares a band with probability at least 0.9999 at a weighted
    similarity of 0.8, and at least 0.98 at 0.7. Each side of a tile holds at most about
    ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 24
    rows_per_band: int = 5
    tile_shingles: int = 1 << 19


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``kept`` for every row.

    Documents are connected if they are similar according to ``config``. ``class_id`` is the
    smallest id in the connected component, and that document is the one kept.

    Null texts and texts without words match nothing. Rows with a null id are excluded from
    matching, get a null ``class_id`` and are kept. Rows with the same id are treated as one
    document that can match on any of its texts. Other columns are ignored, and empty input returns
    no rows.
    """
    with Scratch() as scratch:
        sketches = _build_sketches(
            docs.where(col("doc_id").isNotNull()), config, scratch
        )
        nodes = scratch.store(_deduplicate_sketches(sketches), "nodes")
        cells = scratch.store(_build_candidate_cells(nodes), "cells").withColumn(
            "group", col("node")
        )
        members = cells.withColumn("target", col("node") != col("pivot"))

        pivot_edges = _verify_candidates(
            members.withColumn("probe", ~col("target")), sketches, config
        )
        edges = scratch.store(
            pivot_edges.union(_build_exact_duplicate_edges(sketches, nodes)), "links"
        )
        components = connected_components(edges)

        marked_members = scratch.store(
            _mark_unresolved_as_probes(members, components), "members"
        )
        merged_components = connected_components(
            scratch.store(_verify_candidates(marked_members, sketches, config), "links")
        )
    singletons = docs.select(doc_id(), doc_id().alias("class_id"))
    clusters = relabel(
        relabel(singletons, "class_id", components), "class_id", merged_components
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Drop near-duplicates and repeated ``(doc_id, text)`` rows, preserving all columns.

    Texts are sorted and compared only for ids that occur more than once, including null.
    """
    id_counts = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    # Materialize the ids so Spark knows their size and can avoid shuffling the texts if they are few.
    duplicate_ids = materialize(
        id_counts.where("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    repeated_id_docs = docs.join(
        duplicate_ids.where("kept"), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(load_documents(spark, data_dir))


def _build_sketches(
    docs: DataFrame, config: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Build and materialize sketches for the documents that could have a near-duplicate."""
    # Computing weights allocates many per-shingle arrays, so keep blocks and their batches small.
    with scoped_settings(
        docs.sparkSession, {_ARROW_BATCH_BYTES_KEY: str(BATCH_BYTES * 15 // 4)}
    ):
        corpus = BlockedCorpus.store(docs, lit(True), scratch, BATCH_BYTES)
    n_docs = corpus.n_docs

    def count_doc_freqs(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, _ = _compute_term_frequencies(block, config.shingle_words)
        run_offsets = find_run_offsets(shingles)
        return shingles[run_offsets[:-1]], np.diff(run_offsets)

    def build_block_sketches(block: WordBlock, totals: list[np.ndarray]) -> pa.Table:
        return _sketch_block(block, totals[0], n_docs, config)

    doc_freqs = scratch.store(corpus.totals(count_doc_freqs), "frequencies")
    schema = from_arrow_schema(_SKETCH_SCHEMA).toDDL()
    sketches = scratch.store(
        corpus.apply([doc_freqs], build_block_sketches, schema), "sketches"
    )
    scratch.release(corpus.blocks, doc_freqs)
    return sketches


def _compute_term_frequencies(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle, document index and term frequency of each (shingle, document) pair."""
    hashes = next(
        islice(iter_ngram_hashes(block.words, block.lengths), shingle_words - 1, None)
    )
    counts = np.maximum(block.lengths - shingle_words + 1, block.lengths > 0)
    shingles = hashes[concat_ranges(block.lengths.cumsum() - counts, counts)]
    doc_indices = lengths_to_parent_indices(counts)
    runs = KeyRuns(shingles)
    pair_offsets = runs.split_by(doc_indices)
    first_indices = runs.order[pair_offsets[:-1]]
    return shingles[first_indices], doc_indices[first_indices], np.diff(pair_offsets)


def _sketch_block(
    block: WordBlock, doc_freqs: np.ndarray, n_docs: int, config: NearDuplicateConfig
) -> pa.Table:
    shingles, doc_indices, term_freqs = _compute_term_frequencies(
        block, config.shingle_words
    )
    doc_freqs = doc_freqs.repeat(np.diff(find_run_offsets(shingles))).astype(np.float64)
    idf = (1 + np.log(n_docs / doc_freqs)) ** config.idf_power
    weights = ((1 + np.log(term_freqs)) * idf).astype(np.float32)
    is_shared = doc_freqs > 1
    total_weight = np.bincount(doc_indices, weights)
    shared_weight = np.bincount(doc_indices, weights * is_shared)
    eligible_by_count = _meets_threshold(
        np.bincount(doc_indices, is_shared), np.bincount(doc_indices), config.threshold
    )
    eligible_rows = np.flatnonzero(
        (
            eligible_by_count
            | _meets_threshold(shared_weight, total_weight, config.threshold)
        )[doc_indices]
    )
    eligible_rows = eligible_rows[doc_indices[eligible_rows].argsort(kind="stable")]

    sampler = WeightedSampler(config.bands, config.rows_per_band)
    sketches = {}
    for start, stop in pairwise(find_run_offsets(doc_indices[eligible_rows])):
        doc_rows = eligible_rows[start:stop]
        doc_index = doc_indices[doc_rows[0]]
        shared_rows = doc_rows[is_shared[doc_rows]]
        content = shingles[doc_rows].tobytes() + term_freqs[doc_rows].tobytes()
        fingerprint = hashlib.blake2b(content, digest_size=16).digest()
        if fingerprint not in sketches:
            sampling_weights = _compute_sampling_weights(
                weights[doc_rows], is_shared[doc_rows]
            )
            sketches[fingerprint] = {
                "fingerprint": fingerprint,
                "doc_ids": [],
                "size": len(shared_rows) + config.bands,
                "n_shingles": len(doc_rows),
                "total": total_weight[doc_index],
                "shared": shared_weight[doc_index],
                "bands": sampler.band_keys(shingles[doc_rows], sampling_weights),
                "shingles": shingles[shared_rows].tobytes(),
                "weights": weights[shared_rows].tobytes(),
            }
        sketches[fingerprint]["doc_ids"].append(block.doc_ids[doc_index].as_py())
    rows = [sketch | {"node": min(sketch["doc_ids"])} for sketch in sketches.values()]
    return pa.Table.from_pylist(rows, _SKETCH_SCHEMA)


def _compute_sampling_weights(weights: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
    """Cap the weights of a text's unique shingles at the mean weight of its shared shingles.

    Unique shingles can never match, so capping them only adds candidates. It prevents the edits to
    a heavily duplicated text from dominating its sketch.
    """
    if not is_shared.any():
        return weights
    return np.where(is_shared, weights, np.minimum(weights, weights[is_shared].mean()))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        F.min("size").alias("size"),
        F.min(1 - col("shared") / col("total")).alias("originality"),
        F.min("bands").alias("bands"),
    )


def _build_exact_duplicate_edges(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    doc_id_lists = sketches.select("fingerprint", "doc_ids")
    joined = doc_id_lists.join(nodes.select("fingerprint", "node"), "fingerprint")
    return joined.select(explode("doc_ids").alias("copy"), "node").where("copy <> node")


def _build_candidate_cells(nodes: DataFrame) -> DataFrame:
    """Return the members of each pivot's cell.

    A band's pivot is its node with the lowest ``originality``, as that is closest to the others.
    """
    node_bands = nodes.select(
        "node", "size", "originality", explode("bands").alias("band")
    )
    pivots = node_bands.groupBy("band").agg(
        F.min(struct("originality", "node"))["node"].alias("pivot"),
        count("*").alias("n"),
    )
    candidates = attach(node_bands, pivots.where("n > 1"), ["band"])
    return candidates.select("pivot", "node", "size").distinct()


def _mark_unresolved_as_probes(members: DataFrame, components: DataFrame) -> DataFrame:
    with_group = relabel(members, "group", components).withColumn(
        "pivot_group", col("pivot")
    )
    with_pivot_group = relabel(with_group, "pivot_group", components)
    return with_pivot_group.withColumn(
        "probe", col("group") != col("pivot_group")
    ).drop("pivot_group")


def _verify_candidates(
    members: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges connecting the groups of all similar probe-target pairs in each cell."""

    def count_chunks(side: str) -> Column:
        chunks_for_memory = ceil(
            F.sum(when(col(side), col("size"))) / config.tile_shingles
        )
        chunks_for_parallelism = least(
            ceil(count_if(side) / _SMALL_CHUNK), lit(_SMALL_CHUNKS)
        )
        return greatest(chunks_for_memory, chunks_for_parallelism).alias(
            f"{side}_chunks"
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config.threshold)

    cells = members.groupBy("pivot").agg(count_chunks("probe"), count_chunks("target"))
    cells_with_pairs = cells.where("probe_chunks > 0 AND target_chunks > 0")
    vectors = sketches.drop("fingerprint", "doc_ids", "size")
    member_vectors = vectors.join(
        attach(members, cells_with_pairs, ["pivot"]).hint("shuffle_hash"), "node"
    )
    tiles = assign_tiles(member_vectors, col("probe_chunks"), col("target_chunks"))
    return tiles.groupBy("pivot", "tile").applyInArrow(
        find_edges, "one LONG, other LONG"
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    shingles, offsets = unpack(tile["shingles"], np.uint64)
    weights = unpack(tile["weights"], np.float32)[0]
    lengths = np.diff(offsets)
    total_weight, shared_weight, groups = (
        tile[name].to_numpy() for name in ("total", "shared", "group")
    )
    n_shingles = tile["n_shingles"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    probe_weights = np.zeros(len(shingles), np.float32)
    labels = groups.copy()

    def is_similar(
        probe: int, candidates: np.ndarray, overlap: np.ndarray, n_common: np.ndarray
    ) -> np.ndarray:
        similar_by_weight = _meets_threshold(
            overlap, total_weight[candidates] + total_weight[probe] - overlap, threshold
        )
        return similar_by_weight | _meets_threshold(
            n_common, n_shingles[candidates] + n_shingles[probe] - n_common, threshold
        )

    probes, targets = get_probe_and_target_indices(tile)
    for probe in probes:
        candidates = targets[labels[targets] != labels[probe]]
        upper_bounds = (
            np.minimum(values[candidates], values[probe])
            for values in (shared_weight, lengths)
        )
        candidates = candidates[is_similar(probe, candidates, *upper_bounds)]
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]

        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_positions = concat_ranges(offsets[candidates], lengths[candidates])
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[shingle_ids[candidate_positions]],
            weights[candidate_positions],
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        starts = lengths_to_offsets(lengths[candidates])[:-1]
        overlap = np.add.reduceat(min_weights, starts, dtype=np.float64)
        n_common = np.add.reduceat(min_weights > 0, starts, dtype=np.int32)
        union_labels(
            labels, probe, candidates[is_similar(probe, candidates, overlap, n_common)]
        )

    relabelled_groups, first_indices = np.unique(
        groups[labels != groups], return_index=True
    )
    return pa.table(
        {"one": relabelled_groups, "other": labels[labels != groups][first_indices]}
    )


def _meets_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: float
) -> np.ndarray:
    return overlap >= (threshold - _SIMILARITY_TOLERANCE) * union
