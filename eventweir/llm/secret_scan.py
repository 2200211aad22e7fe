"""Detect credentials in text using known patterns and statistical randomness tests."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from eventweir.llm.arrays import decode_utf8
from eventweir.llm.randomness import infer_encoding
from eventweir.llm.tables import doc_id, load_documents, text_to_bytes
from eventweir.plans.staging import materialize, spread

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.05

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")

_LONG_STRING_PATTERN = re.compile("[A-Za-z0-9+/_-]{16,}")
_LONG_PART_PATTERN = re.compile("[A-Za-z0-9]{16,}")
_WORD_OR_NUMBER_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# Candidates are bucketed by length: 16-31, 32-63, and 64 or more characters.
_LENGTH_CLASSES = (64, 32, 16)
# Evidence is -log2(p-value) quantized in steps of 1/16, with p-values clamped at 2 ** -64.
_STEPS_PER_OCTAVE = 16
_MIN_P_VALUE = 2.0**-64


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    encoding: str | None = None
    p_value: float | None = None
    family: str | None = None
    evidence: int | None = None


_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encoding": pa.string(),
            "p_value": pa.float64(),
            "family": pa.string(),
            "evidence": pa.int32(),
        }
    )
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets in the full text for every row of ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    start, then by kind in this order:

    - ``assign``: a name such as ``password`` through its assigned value of six or more characters;
    - ``access``: a cloud access key id;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: 16 or more characters that the ``randomness`` tests classify as a generated key,
      whether or not a pattern also matches. Only these have an ``encoding`` and a ``p_value``.

    Candidates across the corpus are grouped into one family per encoding and length class, and the
    Benjamini-Hochberg procedure controls each family at ``false_discovery_rate``. A large number
    of short identifiers therefore tightens only their own threshold and does not mask long keys.

    A null or empty text has no spans. Rows with a null or duplicate id are scanned normally, other
    columns are ignored, and empty input produces no rows. Secret values are never stored.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(map(_scan_text, decode_utf8(texts)), _SPANS_TYPE)

    texts = spread(docs.select(doc_id(), text_to_bytes()))
    scanned = materialize(texts.select("doc_id", scan("text").alias("spans")), "spans")
    thresholds = _compute_family_thresholds(scanned, false_discovery_rate)
    reported = F.filter(
        "spans",
        lambda span: (span.kind != RANDOM) | (span.evidence >= thresholds[span.family]),
    )
    spans = transform(reported, lambda span: span.dropFields("family", "evidence"))
    return scanned.select("doc_id", spans.alias("spans"))


def compute_evidence_threshold(
    candidate_counts: Mapping[int, int], fdr: float
) -> int | None:
    """Return the Benjamini-Hochberg threshold, given the candidate count per evidence level.

    Rounding p-values up to a level only makes the procedure more conservative. Returns None if no
    candidate is significant.
    """
    total = sum(candidate_counts.values())
    discoveries = 0
    threshold = None
    for evidence in sorted(candidate_counts, reverse=True):
        discoveries += candidate_counts[evidence]
        if 2 ** (-evidence / _STEPS_PER_OCTAVE) <= fdr * discoveries / total:
            threshold = evidence
    return threshold


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of the pattern matches, and all spans."""

    def count_spans(kind: str) -> Column:
        spans_of_kind = F.filter("spans", lambda span: span.kind == kind)
        return size(spans_of_kind).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_matches = F.filter("spans", lambda span: span.kind != RANDOM)
    return find_secrets(load_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM),
    )


def _compute_family_thresholds(scanned: DataFrame, fdr: float) -> Column:
    """Map each family to its threshold, collecting at most one row per family and evidence level."""
    candidates = scanned.select(inline("spans")).where(col("kind") == RANDOM)
    counts_by_family = defaultdict(dict)
    for family, evidence, count in (
        candidates.groupBy("family", "evidence").count().collect()
    ):
        counts_by_family[family][evidence] = count
    thresholds = [
        compute_evidence_threshold(counts, fdr) for counts in counts_by_family.values()
    ]
    return map_from_arrays(
        lit(list(counts_by_family)).cast("array<string>"),
        lit(thresholds).cast("array<int>"),
    )


def _scan_text(text: str) -> list[_Span]:
    """Return the pattern matches and scored candidates in one text."""
    spans = []
    if ":" in text or "=" in text:
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[1]) >= _MIN_VALUE_LENGTH
        )
        spans += [_Span("assign", *match.span()) for match in assignments]
    for long_match in _LONG_STRING_PATTERN.finditer(text):
        bounds = long_match.span()
        spans += [
            _Span("access", *match.span())
            for match in _ACCESS_KEY_PATTERN.finditer(text, *bounds)
        ]
        spans += [
            _Span("hex", *match.span())
            for match in _HEX_PATTERN.finditer(text, *bounds)
        ]
        spans += _iter_candidates(long_match)
    return sorted(
        spans, key=lambda span: (span.start, (*PATTERN_KINDS, RANDOM).index(span.kind))
    )


def _iter_candidates(match: re.Match) -> Iterator[_Span]:
    """Yield the full match if it may be a key, otherwise its parts, as a path may end in a key."""
    full_span = _score_candidate(match)
    if full_span and full_span.p_value < 1:
        yield full_span
    else:
        yield from filter(
            None,
            map(
                _score_candidate,
                _LONG_PART_PATTERN.finditer(match.string, *match.span()),
            ),
        )


def _score_candidate(match: re.Match) -> _Span | None:
    string = match[0]
    if _WORD_OR_NUMBER_PATTERN.fullmatch(string) or not (
        encoding := infer_encoding(string)
    ):
        return None
    p_value = encoding.p_value(string)
    length_class = next(length for length in _LENGTH_CLASSES if len(string) >= length)
    evidence = int(-_STEPS_PER_OCTAVE * math.log2(max(p_value, _MIN_P_VALUE)))
    family = f"{encoding.name} {length_class}"
    return _Span(RANDOM, *match.span(), encoding.name, p_value, family, evidence)
