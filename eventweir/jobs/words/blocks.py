"""Compute running word counts without shuffling one row per occurrence.

Documents are range-partitioned by id into blocks. Only per-block word counts are shuffled to
compute the running totals; each block's task then numbers its occurrences locally. This avoids
skew, because even the most frequent word contributes only one row per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    split,
    when,
)

from eventweir.functions.text import words
from eventweir.plans.slicing import find_split_points
from eventweir.plans.staging import materialize

BLOCK_COLUMN = "block"
BLOCK_BYTES = 8 << 20

_SAMPLED_BYTES = 256
_NUMBERED_WORDS_SCHEMA = "doc_id BIGINT, word_no INT, word STRING, running_cnt BIGINT"


@dataclass(frozen=True)
class BlockedDocuments:
    """``texts`` partitioned by ``block``, and the block ``count``, excluding the null-id block."""

    texts: DataFrame
    count: int

    def apart(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per block, avoiding hash collisions."""
        return rows.repartitionById(self.count, BLOCK_COLUMN)


def pack_words(documents: DataFrame) -> DataFrame:
    """Materialize each document's words as a space-delimited ``text``, with its size in ``bytes``.

    An array of the same words would roughly double the shuffle size.
    """
    texts = documents.select("doc_id", array_join(words("text"), " ").alias("text"))
    return materialize(texts.withColumn("bytes", octet_length("text")), "words")


def unpack_words() -> Column:
    """Split the ``text`` column produced by ``pack_words`` into an array of words."""
    return when(col("text") != "", split("text", " "))


def partition_into_blocks(
    documents: DataFrame, size: Column | None = None
) -> BlockedDocuments:
    """Partition documents by a ``block`` number that increases with the id; null ids come first.

    Each block holds about ``BLOCK_BYTES`` of text, up to a limit of ``slicing.MAX_SLICES`` blocks.
    If ``size`` gives each text's size in bytes, boundaries are chosen without reading the texts.
    """
    size = octet_length("text") if size is None else size
    texts = documents.select("doc_id", "text").filter(isnotnull("text"))
    # Repeat each id in proportion to its text size, so that split points balance bytes, not rows.
    repeats = ceil(size / _SAMPLED_BYTES).cast("int")
    weighted_ids = documents.select(
        explode(array_repeat("doc_id", repeats)).alias("doc_id")
    )
    total_weight = weighted_ids.count()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total_weight * _SAMPLED_BYTES / BLOCK_BYTES), parallelism
    )
    split_points = find_split_points(
        weighted_ids, [], ["doc_id"], slices=num_blocks, total=total_weight
    )
    block_id = when(isnull("doc_id"), -1).otherwise(col(BLOCK_COLUMN))
    blocked_texts = split_points.with_slice_number(texts, BLOCK_COLUMN).withColumn(
        BLOCK_COLUMN, block_id
    )
    return BlockedDocuments(
        blocked_texts.repartition(num_blocks, BLOCK_COLUMN), len(split_points) + 1
    )


def number_occurrences(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Number the last ``cnt`` occurrences of each word in a block, ending at ``running_cnt``.

    ``totals`` provides both columns per ``block`` and ``word``. Other occurrences are dropped.
    """
    texts = blocks.select(BLOCK_COLUMN, "doc_id", words("text").alias("words"))
    block_totals = totals.select(
        col(BLOCK_COLUMN).alias("of_block"), "word", "cnt", "running_cnt"
    )
    cogrouped = texts.groupBy(BLOCK_COLUMN).cogroup(block_totals.groupBy("of_block"))
    return cogrouped.applyInArrow(_number_block, _NUMBERED_WORDS_SCHEMA)


def number_packed_words(
    texts: DataFrame, totals: DataFrame, blocks: BlockedDocuments
) -> DataFrame:
    """Number all occurrences in the JVM, given packed ``texts`` partitioned by ``blocks.apart``."""
    prior_count = (col("running_cnt") - col("cnt")).alias("before")
    prior_counts = blocks.apart(
        totals.select(BLOCK_COLUMN, "word", prior_count).filter("before > 0")
    )
    occurrences = texts.select(
        BLOCK_COLUMN, "doc_id", posexplode(unpack_words()).alias("at", "word")
    )
    # Both sides are already partitioned by block, so neither the window nor the join shuffles.
    block_rank = row_number().over(
        Window.partitionBy("word", BLOCK_COLUMN).orderBy("doc_id", "at")
    )
    ranked = occurrences.withColumn("in_block", block_rank).join(
        prior_counts, ["word", BLOCK_COLUMN], "left"
    )
    running_cnt = (coalesce("before", lit(0)) + col("in_block")).alias("running_cnt")
    return ranked.select(
        "doc_id", (col("at") + 1).alias("word_no"), "word", running_cnt
    )


def _number_block(texts: pa.Table, totals: pa.Table) -> pa.Table:
    texts = texts.sort_by("doc_id")
    lengths = pc.list_value_length(texts["words"]).to_numpy()
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    word_no = np.arange(1, len(doc_indices) + 1, dtype=np.int32)
    word_no -= (lengths.cumsum(dtype=np.int32) - lengths)[doc_indices]
    word_ids = (
        pc.index_in(pc.list_flatten(texts["words"]), totals["word"])
        .fill_null(-1)
        .to_numpy()
    )

    # Documents with a duplicate id are interleaved by word position.
    doc_ranks = pc.rank(texts["doc_id"].combine_chunks(), tiebreaker="dense").to_numpy()
    order = np.lexsort(
        ((doc_ranks.astype(np.int64) << 32)[doc_indices] + word_no, word_ids)
    )
    word_ids = word_ids[order]
    num_following = np.bincount(word_ids + 1).cumsum()[word_ids + 1] - np.arange(
        1, len(order) + 1
    )
    keep_mask = num_following < np.append(totals["cnt"].to_numpy(), 0)[word_ids]
    order = order[keep_mask]
    word_ids = word_ids[keep_mask]
    return pa.table(
        {
            "doc_id": texts["doc_id"].take(doc_indices[order]),
            "word_no": word_no[order],
            "word": totals["word"].take(word_ids),
            "running_cnt": totals["running_cnt"].to_numpy()[word_ids]
            - num_following[keep_mask],
        }
    )
