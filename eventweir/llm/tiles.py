"""Tiled all-pairs comparison within groups of any size, using tasks of bounded size.

Each group member is a probe, a target or both. Probes and targets are each hash-partitioned into
chunks, and a tile pairs one probe chunk with one target chunk, so every probe-target pair occurs
in exactly one tile. Each tile's task emits counts and a spanning forest, never the pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)


def assign_tiles(
    members: DataFrame, probe_chunks: Column, target_chunks: Column
) -> DataFrame:
    """Explode ``members`` into one row per ``tile`` that each member belongs to in its group.

    Requires a ``node`` column and the flags ``probe`` and ``target``. In the output, the flags give
    the member's role in that tile. Chunk counts must be positive and constant within a group.
    """
    n_rows = probe_chunks.cast("long")
    n_cols = target_chunks.cast("long")
    tile_row = pmod(xxhash64("node"), n_rows)
    tile_col = pmod(xxhash64("node"), n_cols)
    first_tile = tile_row * n_cols
    last_tile = (tile_row + 1) * n_cols - 1
    probe_tiles = when(col("probe"), sequence(first_tile, last_tile))
    target_tiles = when(col("target"), sequence(tile_col, n_rows * n_cols - 1, n_cols))
    tiles = array_union(coalesce(probe_tiles, array()), coalesce(target_tiles, array()))
    return members.withColumn("tile", explode(tiles)).withColumns(
        {
            "probe": col("probe") & col("tile").between(first_tile, last_tile),
            "target": col("target") & (col("tile") % n_cols == tile_col),
        }
    )


def get_probe_and_target_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's probes and of its targets."""
    return np.flatnonzero(tile["probe"].to_numpy()), np.flatnonzero(
        tile["target"].to_numpy()
    )


def union_labels(labels: np.ndarray, row: int, neighbors: np.ndarray) -> None:
    """Merge the components of ``row`` and its ``neighbors`` in place, keeping the smallest label."""
    other_labels = labels[neighbors]
    other_labels = other_labels[other_labels != labels[row]]
    if len(other_labels):
        labels_to_merge = np.append(other_labels, labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels from ``connected_components``."""
    joined_df = df.join(components.toDF(column, "_component"), column, "left")
    return joined_df.withColumn(column, coalesce("_component", column)).select(
        *df.columns
    )
