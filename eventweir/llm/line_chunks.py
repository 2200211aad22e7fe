"""Deduplication of multi-line passages using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum
(Bjørner, Blass and Gurevich, 2010). Boundaries depend only on nearby lines, so a passage is chunked
the same way wherever it appears, except for partial chunks at either end. Those ends, and passages
too short to contain a chunk, are detected by also comparing a sliding window of lines. The
implementation uses only built-in Spark functions.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventweir.llm.tables import load_documents

WINDOW_LINES = 2
MIN_LINES = 2

# A line span is packed into a long that sorts by position: size in the low bits, start in the high.
_SIZE_BITS = 32


def split_line_chunks(
    text: Column | str, window: int = WINDOW_LINES, min_lines: int = MIN_LINES
) -> Column:
    """Split a text on line feeds and group the lines into an array of content-defined chunks.

    The rolling hash covers ``window`` lines. A chunk has at least ``min_lines`` lines unless the
    text has fewer, and ``2 * min_lines - 1`` on average. A null text is treated as one empty line.
    """
    if not (1 <= window <= 64 and min_lines >= 2):
        raise ValueError("window must be from 1 to 64 lines, and min_lines at least 2")

    def split_at(lines: Column, boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return transform(
            ends, lambda end, i: F.slice(lines, boundaries[i] + 1, end - boundaries[i])
        )

    def chunk_lines(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = _bind_once(
            line_hashes, lambda bound: _compute_rolling_hashes(bound, window)
        )
        boundaries = _bind_once(
            rolling_hashes, lambda bound: _find_chunk_boundaries(bound, min_lines)
        )
        return _bind_once(boundaries, lambda bound: split_at(lines, bound))

    return _bind_once(split(coalesce(text, lit("")), "\n"), chunk_lines)


def remove_repeated_chunks(
    docs: DataFrame, window: int = WINDOW_LINES, min_lines: int = MIN_LINES
) -> DataFrame:
    """Deduplicate multi-line passages, keeping the first occurrence by id and then by position.

    A line is removed if it belongs to a chunk or window that occurred earlier. A window is
    ``min_lines`` consecutive non-blank lines plus any blank lines between them. A chunk is only
    considered if it has at least two non-blank lines, and a window is only a duplicate if it does
    not overlap its first occurrence. Hashes are used only to rule out unique spans; the rest are
    compared byte for byte. Each aggregation returns only the first occurrence, so no step collects
    all duplicates of a span.

    Returns ``doc_id``, the remaining ``text``, ``n_chunks``, ``n_removed_chunks`` (chunks with no
    remaining lines) and ``n_removed_lines`` for every row.

    Null and empty texts are unchanged. Null ids sort first. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns are ignored, and empty input returns no rows.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("hash"))
    texts = docs.select(doc_key.alias("document"), "text")
    layout = _bind_once(
        split_line_chunks("text", window, min_lines),
        lambda bound: _build_chunk_layout(bound, min_lines),
    )
    first_occurrence = F.min(struct("document", "span")).alias("first")

    all_spans = _explode_removable_spans(texts, layout, array())
    by_hash = all_spans.groupBy(_chunk_hash("bytes")).agg(
        first_occurrence, count("*").alias("n")
    )
    unique_spans = by_hash.filter("n = 1").select("first.*")
    candidate_spans = _explode_removable_spans(
        _join_spans(texts, unique_spans), layout, col("spans")
    )
    first_spans = (
        candidate_spans.groupBy("bytes").agg(first_occurrence).select("first.*")
    )

    rebuilt = _bind_once(layout, lambda bound: _rebuild_text(bound, col("spans")))
    texts_with_spans = _join_spans(texts, unique_spans.union(first_spans))
    return texts_with_spans.select("document.doc_id", inline(array(rebuilt)))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line passages that occur earlier in the corpus."""
    return remove_repeated_chunks(load_documents(spark, data_dir))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _compute_rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the window ending at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        lagged_hash = coalesce(get(line_hashes, index - lag), lit(0))
        return shiftleft(lagged_hash, lag).bitwiseOR(
            shiftrightunsigned(lagged_hash, 64 - lag)
        )

    def hash_window(current_hash: Column, index: Column) -> Column:
        previous_hashes = (rotate_lagged_hash(index, lag) for lag in range(1, window))
        return reduce(lambda acc, x: acc.bitwiseXOR(x), previous_hashes, current_hash)

    return transform(line_hashes, hash_window)


def _find_chunk_boundaries(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the line offsets where chunks start and end. Tied minima resolve to the first."""
    n_lines = F.size(rolling_hashes)

    def is_boundary(offset: Column) -> Column:
        end_hash = get(rolling_hashes, offset - 1)
        local_min_conditions = (
            (end_hash < get(rolling_hashes, offset - 1 - step))
            & (end_hash <= get(rolling_hashes, offset - 1 + step))
            for step in range(1, min_lines)
        )
        in_range = offset.between(min_lines, n_lines - min_lines)
        return offset.isin(0, n_lines) | reduce(
            operator.and_, local_min_conditions, in_range
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def _pack_span(start: Column, size: Column) -> Column:
    return shiftleft(start.cast("long"), _SIZE_BITS) + size


def _start(span: Column) -> Column:
    return shiftright(span, _SIZE_BITS).cast("int")


def _size(span: Column) -> Column:
    return (span % (1 << _SIZE_BITS)).cast("int")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, _start(span) + 1, _size(span))


def _build_chunk_layout(chunks: Column, min_lines: int) -> Column:
    """Build a struct of ``lines``, their chunk ids (``owns``), and ``chunks``/``windows`` spans."""

    def build_window_spans(non_blank_indices: Column) -> Column:
        ends = F.slice(non_blank_indices, min_lines, F.size(non_blank_indices))
        return transform(
            ends,
            lambda end, i: _pack_span(
                non_blank_indices[i], end - non_blank_indices[i] + 1
            ),
        )

    def build_layout(lines: Column, chunk_ids: Column) -> Column:
        def starts_multi_line_chunk(index: Column) -> Column:
            is_chunk_start = ~chunk_ids[index].eqNullSafe(get(chunk_ids, index - 1))
            return is_chunk_start & (
                F.size(F.filter(chunks[chunk_ids[index]], _is_non_blank)) > 1
            )

        starts = F.filter(_array_indices(lines), starts_multi_line_chunk)
        non_blank_indices = F.filter(
            _array_indices(lines), lambda i: _is_non_blank(lines[i])
        )
        return struct(
            lines.alias("lines"),
            chunk_ids.alias("owns"),
            transform(
                starts, lambda i: _pack_span(i, F.size(chunks[chunk_ids[i]]))
            ).alias("chunks"),
            _bind_once(non_blank_indices, build_window_spans).alias("windows"),
        )

    line_chunk_ids = flatten(
        transform(chunks, lambda chunk, i: array_repeat(i, F.size(chunk)))
    )
    return _bind_once(
        flatten(chunks),
        lambda lines: _bind_once(line_chunk_ids, lambda ids: build_layout(lines, ids)),
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _spans_except(layout: Column, excluded: Column) -> Column:
    return array_except(concat(layout["chunks"], layout["windows"]), excluded)


def _explode_removable_spans(
    texts: DataFrame, layout: Column, excluded: Column
) -> DataFrame:
    """Return ``document``, ``span`` and ``bytes`` for each chunk and window not in ``excluded``."""

    def build_span_structs(bound_layout: Column) -> Column:
        def to_struct(span: Column) -> Column:
            content = array_join(_slice_lines(bound_layout["lines"], span), "\n").cast(
                "binary"
            )
            return struct(span.alias("span"), content.alias("bytes"))

        return transform(_spans_except(bound_layout, excluded), to_struct)

    return texts.select("document", inline(_bind_once(layout, build_span_structs)))


def _chunk_hash(content_col: str) -> Column:
    return xxhash64(content_col)


def _join_spans(texts: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add each text's ``spans`` from ``spans_df``, using a hash join to avoid sorting the texts."""
    spans_by_doc = spans_df.groupBy("document").agg(collect_list("span").alias("spans"))
    joined = texts.join(spans_by_doc.hint("shuffle_hash"), "document", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _find_overlapping_duplicates(lines: Column, windows: Column) -> Column:
    """Find duplicates of each window that start inside it, as in a run of identical lines."""

    def find_duplicates(span: Column) -> Column:
        inner_indices = sequence(_start(span) + 1, _start(span) + _size(span) - 1)
        starts = F.filter(inner_indices, lambda i: lines[i] == lines[_start(span)])
        candidates = transform(starts, lambda i: _pack_span(i, _size(span)))
        return F.filter(
            candidates,
            lambda other: _slice_lines(lines, other) == _slice_lines(lines, span),
        )

    return flatten(transform(windows, find_duplicates))


def _rebuild_text(layout: Column, first_spans: Column) -> Column:
    lines, chunk_ids = layout["lines"], layout["owns"]
    overlapping_spans = _find_overlapping_duplicates(
        lines, array_intersect(layout["windows"], first_spans)
    )
    duplicate_spans = _spans_except(layout, concat(first_spans, overlapping_spans))

    def to_line_indices(span: Column) -> Column:
        return sequence(_start(span), _start(span) + _size(span) - 1)

    def build_result(retained_indices: Column) -> Column:
        text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        n_chunks = element_at(chunk_ids, -1) + 1
        n_retained_chunks = F.size(
            array_distinct(transform(retained_indices, lambda i: chunk_ids[i]))
        )
        return struct(
            when(isnotnull("text"), text).alias("text"),
            n_chunks.cast("long").alias("n_chunks"),
            (n_chunks - n_retained_chunks).cast("long").alias("n_removed_chunks"),
            (F.size(lines) - F.size(retained_indices))
            .cast("long")
            .alias("n_removed_lines"),
        )

    return _bind_once(
        array_except(
            _array_indices(lines), flatten(transform(duplicate_spans, to_line_indices))
        ),
        build_result,
    )


def _array_indices(items: Column) -> Column:
    return sequence(lit(0), F.size(items) - 1)
