"""Count word n-grams across a corpus and join the counts back to the documents.

One row per n-gram occurrence would shuffle many times the size of the corpus. Instead, the corpus
is stored once as blocks of hashed words. Each block pre-aggregates its n-grams and shuffles their
sorted hashes, as one packed value per hash range, to the reducer for that range. The reducer
returns the corpus totals in the same order, so positions and document ids are never shuffled.
Each n-gram is sent at most once per block, regardless of its frequency.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit

from eventweir.llm.arrays import (
    lengths_to_offsets,
    pack_binary_array,
    find_run_offsets,
    iter_slices_by_bytes,
    unpack,
)
from eventweir.llm.tables import doc_id, text_to_bytes
from eventweir.llm.vbyte import decode_rows, encode_lists
from eventweir.llm.words import WHITESPACE_TRANSLATION, split_words
from eventweir.plans.staging import Scratch, spread
from eventweir.session import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
KEYS_PER_RANGE = 1 << 20

_BLOCK_SCHEMA = (
    "block LONG, doc_ids ARRAY<LONG>, counted ARRAY<BOOLEAN>, lengths ARRAY<LONG>, "
    "vocabulary BINARY, n LONG, control BINARY, data BINARY"
)
_START_OF_TEXT_HASH = np.uint64(0x243F6A8885A308D3)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_numbered_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks of about ``block_bytes`` of ``text``, each with a unique id."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_bytes(batch["text"], block_bytes)
    )
    return zip(count(TaskContext.get().partitionId() << 32), blocks)


def iter_ngram_hashes(
    word_hashes: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield the hash of the n-gram ending at each word, left-padding each text."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    hashes = word_hashes
    while True:
        yield hashes
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = _START_OF_TEXT_HASH
        hashes ^= hashes >> np.uint64(29)
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes


class KeyRuns:
    """Groups unsigned 64-bit keys into runs of equal values using a stable sort."""

    def __init__(self, keys: np.ndarray):
        # Sorting values is many times faster than argsort, so pack each index into its key's low
        # bits. A second sort fixes the order of the rare keys that differ only in those bits.
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = keys & ~index_mask
        packed |= np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        self.order = packed.view(np.int64)
        self._sorted = keys.take(self.order)
        if (self._sorted[1:] < self._sorted[:-1]).any():
            permutation = self._sorted.argsort(kind="stable")
            self.order, self._sorted = self.order.take(permutation), self._sorted.take(
                permutation
            )
        self._offsets = find_run_offsets(self._sorted)

    def distinct(self) -> np.ndarray:
        """Return the distinct keys in ascending order."""
        return self._sorted.take(self._offsets[:-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per run. They must be aligned with the original key order."""
        return np.add.reduceat(values.take(self.order), self._offsets[:-1])

    def split_by(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the offsets of sub-runs with equal key and equal non-decreasing ``group_ids``."""
        return find_run_offsets(self._sorted, group_ids.take(self.order))

    def spread(
        self, values: np.ndarray, offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Scatter one value per run, or per sub-run in ``offsets``, back to the original key order."""
        lengths = np.diff(self._offsets if offsets is None else offsets)
        scattered = np.empty(len(self.order), values.dtype)
        scattered[self.order] = values.repeat(lengths)
        return scattered


@dataclass(frozen=True)
class WordBlock:
    """A block of consecutive documents and their word hashes."""

    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "WordBlock":
        lengths = row["lengths"][0].values.to_numpy()
        word_hashes = unpack(row["vocabulary"], np.uint64)[0].take(decode_rows(row))
        counted = row["counted"][0].values.to_numpy(zero_copy_only=False)
        return cls(row["doc_ids"][0].values, counted, lengths, word_hashes)


@dataclass(frozen=True)
class BlockedCorpus:
    """A materialized table of word blocks, with its document and word counts."""

    blocks: DataFrame
    n_docs: int
    n_words: int
    counted_docs: int
    counted_words: int

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        counted: Column,
        scratch: Scratch,
        block_bytes: int = BLOCK_BYTES,
    ) -> "BlockedCorpus":
        """Lowercase A-Z, split full texts on whitespace and store them with a ``counted`` flag."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, batch in iter_numbered_blocks(batches, block_bytes):
                yield _build_block_row(block_id, batch)

        texts_df = docs.select(
            doc_id(), counted.eqNullSafe(True).alias("counted"), text_to_bytes()
        )
        blocks_df = scratch.store(
            spread(texts_df).mapInArrow(build_blocks, _BLOCK_SCHEMA), "words"
        )
        stats_df = blocks_df.select(
            inline(arrays_zip("counted", "lengths"))
        ).selectExpr(
            "count(*)",
            "sum(lengths)",
            "count_if(counted)",
            "sum(lengths) FILTER (WHERE counted)",
        )
        return cls(blocks_df, *(value or 0 for value in stats_df.first()))

    def totals(
        self, count_fn: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Aggregate per-block counts into corpus totals, for ``apply`` or ``count_nonzero_keys``.

        ``count_fn`` must return a block's distinct keys in ascending order, and their counts.
        """
        max_keys = self.n_words + self.n_docs
        total_dtype = self._total_type()
        n_ranges = max(
            get_shuffle_partitions(self.blocks.sparkSession), max_keys // KEYS_PER_RANGE
        )

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                keys, counts = count_fn(WordBlock.of(row))
                range_ids = (keys >> np.uint64(32)).view(np.int64) * n_ranges >> 32
                offsets = find_run_offsets(range_ids)
                yield pa.record_batch(
                    {
                        "range": range_ids[offsets[:-1]],
                        "block": pa.repeat(row["block"][0], len(offsets) - 1),
                        "keys": pack_binary_array(keys, offsets),
                        "amounts": pack_binary_array(counts.astype(np.uint32), offsets),
                    }
                )

        def aggregate_range(partials: pa.Table) -> pa.Table:
            keys, offsets = unpack(partials["keys"], np.uint64)
            runs = KeyRuns(keys)
            sums = runs.sums(unpack(partials["amounts"], np.uint32)[0]).astype(
                total_dtype
            )
            offsets = offsets * (total_dtype.itemsize // 4)
            control, data = encode_lists(runs.spread(sums).view(np.uint32), offsets)
            n_keys = pa.repeat(np.count_nonzero(sums), len(partials))
            encoded = {
                "n": np.diff(offsets),
                "control": control,
                "data": data,
                "n_keys": n_keys,
            }
            return pa.table(
                {"range": partials["range"], "block": partials["block"], **encoded}
            )

        partials_df = self.blocks.mapInArrow(
            emit_partial_counts, "range LONG, block LONG, keys BINARY, amounts BINARY"
        )
        schema = (
            "range LONG, block LONG, n LONG, control BINARY, data BINARY, n_keys LONG"
        )
        return partials_df.groupBy("range").applyInArrow(aggregate_range, schema)

    def apply(
        self,
        totals: Sequence[DataFrame],
        block_fn: Callable[[WordBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``block_fn`` with each block and the totals for its keys from each ``totals`` table."""
        n_tables = len(totals)
        total_dtype = self._total_type()

        def process_block(row: pa.Table, block_totals: pa.Table) -> pa.Table:
            tables = (
                block_totals.filter(pc.field("table") == table_index)
                for table_index in range(n_tables)
            )
            sums = [
                decode_rows(table.sort_by("range")).view(total_dtype)
                for table in tables
            ]
            return block_fn(WordBlock.of(row), sums)

        tagged_dfs = (
            df.drop("n_keys").withColumn("table", lit(table_index))
            for table_index, df in enumerate(totals)
        )
        totals_by_block = reduce(DataFrame.union, tagged_dfs).groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(totals_by_block)
            .applyInArrow(process_block, schema)
        )

    def _total_type(self) -> np.dtype:
        """Return the dtype for totals: uint32, or uint64 (encoded as two uint32s) if needed."""
        return np.promote_types(
            np.min_scalar_type(self.n_words + self.n_docs), np.uint32
        )


def count_nonzero_keys(totals: DataFrame) -> int:
    """Count the distinct keys with a nonzero total."""
    return (
        totals.select("range", "n_keys").distinct().agg(F.sum("n_keys")).first()[0] or 0
    )


def _build_block_row(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    words = split_words(batch["text"], WHITESPACE_TRANSLATION)
    hashes = hash_array(
        words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    control, data = encode_lists(words.indexes, np.array([0, len(words.indexes)]))
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_list_array(batch["doc_id"]),
            "counted": to_list_array(batch["counted"]),
            "lengths": to_list_array(words.lengths),
            "vocabulary": pack_binary_array(hashes),
            "n": [len(words.indexes)],
            "control": control,
            "data": data,
        }
    )
