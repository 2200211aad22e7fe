"""A positional inverted index of a corpus, with phrase and proximity search.

The index is split into segments, each covering a few megabytes of consecutive documents, which
bounds posting list length even for frequent terms. A row holds the positions of one ``term`` in one
``segment`` as ``n`` deltas, Stream VByte encoded in ``control`` and ``data``. Positions are word
offsets within the segment. The row with the empty term lists the segment's ``documents`` instead.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from eventweir.llm.arrays import (
    iter_balanced_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from eventweir.llm.tables import doc_id, text_to_bytes
from eventweir.llm.vbyte import decode_rows, encode_lists
from eventweir.llm.word_blocks import BLOCK_BYTES, iter_numbered_blocks
from eventweir.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, split_words
from eventweir.plans.staging import materialize, spread

WINDOW_WORDS = 10
QUERY_BYTES = 4 << 20

_DIRECTORY_TERM = b""
_POSITION_BITS = 32
_SENTINEL_POSITION = 1 << 31
_CANDIDATES_AT_ONCE = 1 << 18
_SPAN_DTYPE = np.dtype([("item", "i8"), ("exact", "?"), ("start", "i8"), ("end", "i8")])


def build_index(docs: DataFrame, segment_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Index every word of every row without a shuffle. Materialize the result before searching.

    A null or empty text is indexed as a document with no words. Rows with a null or duplicate id
    are separate documents. Other columns are ignored, and empty input produces an empty index.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, rows in iter_numbered_blocks(batches, segment_bytes):
            yield _build_segment_rows(segment_id, rows)

    schema = (
        "segment LONG, term BINARY, n INT, control BINARY, data BINARY, "
        "documents ARRAY<STRUCT<doc_id: LONG, n_words: LONG>>"
    )
    index = spread(docs.select(doc_id(), text_to_bytes())).mapInArrow(
        build_segments, schema
    )
    return index.withColumn("term", col("term").cast("string"))


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``segment``, ``row``, ``doc_id`` and ``n_words`` of each indexed document."""
    directories = index.filter(col("term") == _DIRECTORY_TERM.decode())
    exploded = directories.select(
        "segment", posexplode("documents").alias("row", "document")
    )
    return exploded.select("segment", "row", "document.*")


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Find matches for the word windows of ``items`` (``item_id``, ``text``) in the index.

    A window is ``window_words`` consecutive words, or all words of a shorter item. A match runs
    from the window's first word to the earliest position by which all its words have appeared in
    order, with at most ``slop`` intervening words. It is ``exact`` if there are none.

    Returns ``segment``, ``row``, ``doc_id``, ``item_id``, ``exact``, ``start`` and the exclusive
    ``end`` as word offsets in the document. Overlapping matches are merged if their other columns
    are equal. Items with no words match nothing, and duplicate items are dropped.

    Items are broadcast in blocks of about ``query_bytes``, with one index scan per block, so the
    number of items is not limited by the broadcast size.
    """
    texts = items.select("item_id", text_to_bytes()).distinct()
    n_blocks = (texts.agg(F.sum(length("text") + 1)).first()[0] or 0) // query_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_results = (
        _search_segments(index, texts.filter(block_id == i), window_words, slop)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, block_results)


def _build_segment_rows(segment_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], PUNCTUATION_TRANSLATION)
    postings = words.indexes.astype(np.int64) << _POSITION_BITS | np.arange(
        len(words.indexes)
    )
    postings.sort()
    positions = postings.astype(np.uint32)
    lengths = np.concatenate([[0], np.bincount(words.indexes)]).astype(np.int32)
    offsets = lengths_to_offsets(lengths)
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[offsets[1:-1]] = positions[offsets[1:-1]]
    control, data = encode_lists(deltas, offsets)
    documents = pa.StructArray.from_arrays(
        [rows["doc_id"], words.lengths], ["doc_id", "n_words"]
    )
    directory_offsets = np.minimum(np.arange(len(lengths) + 1), 1) * len(documents)
    return pa.record_batch(
        {
            "segment": np.full(len(lengths), segment_id),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), words.vocabulary]),
            "n": lengths,
            "control": control,
            "data": data,
            "documents": pa.ListArray.from_arrays(directory_offsets, documents),
        }
    )


def _search_segments(
    index: DataFrame, items: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Group the posting lists for the terms of ``items`` by segment and intersect them."""
    spark, texts = index.sparkSession, items.toArrow()
    words = split_words(texts["text"], PUNCTUATION_TRANSLATION)
    query = (
        texts["item_id"].combine_chunks(),
        words.vocabulary,
        *_build_query_windows(words, window_words),
    )
    broadcast_query = spark.sparkContext.broadcast(query)

    def search_segment(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, windows, window_items = broadcast_query.value
        segment = _SegmentPostings(pa.Table.from_batches(rows), terms)
        for spans in _merge_spans_by_item(
            segment.occurrences(windows, window_items, slop)
        ):
            yield segment.described(spans, item_ids)

    terms = pa.table(
        {"term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), words.vocabulary])}
    )
    postings = index.withColumn("term", col("term").cast("binary"))
    query_postings = postings.join(
        broadcast(spark.createDataFrame(terms)), "term", "left_semi"
    )
    schema = (
        f"segment LONG, row INT, doc_id LONG, item_id {dict(items.dtypes)['item_id']}, "
        "exact BOOLEAN, start LONG, end LONG"
    )
    passages = materialize(
        query_postings.groupBy("segment").applyInArrow(search_segment, schema),
        "passages",
    )
    broadcast_query.destroy()
    return passages


def _build_query_windows(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's distinct windows as rows of term ids padded with -1, and item indices."""
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    items = lengths_to_parent_indices(counts)
    offsets = lengths_to_offsets(words.lengths)
    positions = concat_ranges(offsets[:-1], counts)[:, None] + np.arange(size)
    positions[positions >= offsets[items + 1, None]] = -1
    terms = np.append(words.indexes, np.int32(-1))[positions]
    distinct = np.unique(np.column_stack([items, terms]), axis=0)
    return distinct[:, 1:], distinct[:, 0]


class _SegmentPostings:
    """One segment's posting lists for the terms of a query, decoded into one sorted array."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        self._number = rows["segment"][0]
        self._doc_ids, n_words = (
            pc.list_flatten(rows["documents"]).combine_chunks().flatten()
        )
        self._doc_offsets = lengths_to_offsets(n_words.to_numpy())
        with_term_ids = rows.select(["n", "control", "data"]).append_column(
            "term", pc.index_in(rows["term"], terms)
        )
        posting_lists = with_term_ids.drop_null().sort_by("term")
        term_ids = posting_lists["term"].to_numpy().astype(np.int64)
        lengths = posting_lists["n"].to_numpy()
        prefix_sums = lengths_to_offsets(decode_rows(posting_lists))
        bases = (term_ids << _POSITION_BITS) - prefix_sums[
            lengths_to_offsets(lengths)[:-1]
        ]
        self._postings = np.append(
            prefix_sums[1:] + bases.repeat(lengths), len(terms) << _POSITION_BITS
        )
        # The last entry is a sentinel so the -1 padding of short windows is never the rarest term.
        self._frequencies = np.zeros(len(terms) + 1, np.uint32)
        self._frequencies[term_ids], self._frequencies[-1] = lengths, _SENTINEL_POSITION
        self._list_offsets = lengths_to_offsets(self._frequencies)

    def occurrences(
        self, windows: np.ndarray, items: np.ndarray, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield all matches of ``windows``, processing candidates in bounded batches."""
        min_frequencies = reduce(
            np.minimum, (self._frequencies[terms] for terms in windows.T)
        )
        matchable = np.flatnonzero(min_frequencies)
        for batch in iter_balanced_slices(
            min_frequencies[matchable], _CANDIDATES_AT_ONCE // (slop + 1)
        ):
            terms = windows[matchable[batch]]
            window_idx, start = self._intersect(terms, slop)
            yield self._confirm(
                terms[window_idx], items[matchable[batch]][window_idx], start, slop
            )

    def described(self, spans: np.ndarray, item_ids: pa.Array) -> pa.RecordBatch:
        """Convert ``spans`` to output rows with document ids and document-relative positions."""
        rows = self._doc_offsets.searchsorted(spans["start"], "right") - 1
        return pa.record_batch(
            {
                "segment": pa.repeat(self._number, len(spans)),
                "row": rows.astype(np.int32),
                "doc_id": self._doc_ids.take(rows),
                "item_id": item_ids.take(spans["item"].copy()),
                "exact": spans["exact"].copy(),
                "start": spans["start"] - self._doc_offsets[rows],
                "end": spans["end"] - self._doc_offsets[rows],
            }
        )

    def _intersect(
        self, windows: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting each window's posting lists, rarest term first."""
        rarest_first = self._frequencies[windows].argsort(axis=1)
        rarest = windows[np.arange(len(windows)), rarest_first[:, 0]]
        lengths = self._frequencies[rarest].astype(np.int64)
        window_idx = lengths_to_parent_indices(lengths)
        positions = self._postings[
            concat_ranges(self._list_offsets[rarest], lengths)
        ].astype(np.uint32)
        start = (
            (positions - rarest_first[window_idx, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        window_idx = window_idx.repeat(slop + 1)[start >= 0]
        start = start[start >= 0]
        for offsets in rarest_first.T[1:]:
            terms = windows[window_idx, offsets[window_idx]]
            earliest = start + offsets[window_idx]
            within_slop = (terms < 0) | (self._next(terms, earliest) <= earliest + slop)
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        return window_idx, start

    def _confirm(
        self, windows: np.ndarray, items: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the candidates whose words appear in order, within ``slop``, in one document."""
        end = start
        for terms in windows.T:
            end = np.where(terms < 0, end, self._next(terms, end) + 1)
        skipped = end - start - (windows >= 0).sum(axis=1)
        doc_end = self._doc_offsets[self._doc_offsets.searchsorted(start, "right")]
        is_match = (
            (self._next(windows[:, 0], start) == start)
            & (skipped <= slop)
            & (end <= doc_end)
        )
        return np.asarray(
            np.rec.fromarrays([items, skipped == 0, start, end], _SPAN_DTYPE),
            _SPAN_DTYPE,
        )[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or ``_SENTINEL_POSITION``."""
        bases = terms.astype(np.int64) << _POSITION_BITS
        next_postings = self._postings[self._postings.searchsorted(bases + positions)]
        return np.minimum(next_postings - bases, _SENTINEL_POSITION)


def _merge_spans_by_item(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge spans across batches ordered by item, buffering only the latest item's spans."""
    buffered = np.empty(0, _SPAN_DTYPE)
    for spans in batches:
        merged = _merge_overlapping_spans(np.concatenate([buffered, spans]))
        is_latest = merged["item"] == merged["item"].max(initial=0)
        buffered = merged[is_latest]
        yield merged[~is_latest]
    yield buffered


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that have the same ``item`` and ``exact`` values."""
    group_keys = (2 * spans["item"] + spans["exact"]) << _POSITION_BITS
    order = np.argsort(group_keys + spans["start"])
    spans = spans[order]
    group_keys = group_keys[order]
    running_max_end = np.maximum.accumulate(group_keys + spans["end"])
    run_starts = np.flatnonzero(
        group_keys + spans["start"] >= np.append(0, running_max_end)[:-1]
    )
    merged = spans[run_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], run_starts)
    return merged
