"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams by descending frequency, with ties broken
by code point order. N-grams are one to three characters long and are extracted from lowercased
words (letters and combining marks) padded with a space on each side. A text is assigned the
language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from eventweir.llm.arrays import decode_utf8, concat_ranges
from eventweir.llm.tables import assign_fold, load_documents, text_to_bytes
from eventweir.plans.staging import spread

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MAX_PROFILE_ROWS = 2_000_000
MIN_SCORE = 0.25

# An n-gram is packed into a long as three 21-bit code points, with unused trailing ones set to 0.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_PER_BATCH = 1 << 17


def learn_profiles(
    labelled_df: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Build each language's profile as rows of ``lang``, ``ngram`` and zero-based ``rank``.

    Uses the full ``text`` of every row with a non-null ``lang``, including duplicate rows.
    Counts are pre-aggregated within each task, so a dominant language does not cause skew.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = counter.count(" ".join(decode_utf8(texts)))
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": counts}
                )

    texts = labelled_df.select(
        col("lang").cast("string").alias("lang"), text_to_bytes()
    )
    partial_counts = spread(texts.dropna()).mapInArrow(
        count_ngrams, "lang STRING, ngram LONG, n LONG"
    )
    total_counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("n"), "ngram")
    )
    top_ngrams = total_counts.withColumn("place", row_number).filter(
        col("place") <= profile_size
    )
    return top_ngrams.select("lang", "ngram", (col("place") - 1).alias("rank"))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier backed by in-memory profile rows sorted by n-gram."""

    names: list[str]
    ngrams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray
    text_profile_size: int
    penalty: int

    @classmethod
    def of(
        cls, profiles: DataFrame, text_profile_size: int = TEXT_PROFILE_SIZE
    ) -> "LanguageIdentifier":
        """Collect the output of ``learn_profiles``, raising if it exceeds ``MAX_PROFILE_ROWS``."""
        rows = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow().sort_by("ngram")
        if len(rows) > MAX_PROFILE_ROWS:
            raise ValueError(
                "too many languages, or too long profiles, to send to every executor"
            )
        names, languages = np.unique(rows["lang"].to_numpy(), return_inverse=True)
        ngrams = rows["ngram"].to_numpy()
        ranks = rows["rank"].to_numpy()
        penalty = max(int(ranks.max(initial=0)) + 1, text_profile_size)
        return cls(names.tolist(), ngrams, languages, ranks, text_profile_size, penalty)

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a struct of ``lang_pred`` and ``score``.

        The distance is the sum of each n-gram's rank difference between the text profile and the
        language profile. A missing n-gram is penalized by the length of the longest profile. The
        score is 1 at distance 0, and 0 if all n-grams are missing. Ties are broken by language
        name. Returns ``und`` with score 0 if the text is null or has no letters, or if there are
        no profiles.
        """
        broadcast_state = spark.sparkContext.broadcast(vars(self))

        @arrow_udf("lang_pred STRING, score DOUBLE")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            identifier = LanguageIdentifier(**broadcast_state.value)
            counter = _NgramCounter()
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            for texts in batches:
                yield pa.array(
                    [identifier._nearest(doc, counter) for doc in decode_utf8(texts)],
                    result_type,
                )

        return identify_language(text_to_bytes(text))

    def _nearest(self, text: str, counter: "_NgramCounter") -> tuple[str, float]:
        if not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = counter.count(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.text_profile_size]]
        match_starts = self.ngrams.searchsorted(profile)
        match_counts = self.ngrams.searchsorted(profile, "right") - match_starts
        matches = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[matches] - np.arange(len(profile)).repeat(match_counts)
        )
        scores = np.bincount(
            self.languages[matches], self.penalty - rank_diffs, len(self.names)
        )
        return self.names[scores.argmax()], float(scores.max()) / (
            self.penalty * len(profile)
        )


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its text.

    See ``LanguageIdentifier.predict`` for edge cases. Null and duplicate ids get no special
    handling, other columns are ignored, and empty input returns no rows.
    """
    prediction = LanguageIdentifier.of(profiles).predict(docs.sparkSession)
    predictions_df = spread(docs.select("doc_id", "text")).select(
        "doc_id", prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def filter_known_languages(
    docs: DataFrame, profiles: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores above ``min_score`` in any language.

    Null texts and texts without letters are dropped. If there are no profiles, all other rows
    are kept.
    """
    identifier = LanguageIdentifier.of(profiles)
    if not identifier.names:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return spread(docs).filter(
        identifier.predict(docs.sparkSession)["score"] > min_score
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = load_documents(spark, data_dir)
    is_held_out = assign_fold(3).eqNullSafe(1)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


class _NgramCounter:
    """Counts n-grams in batches of characters, caching the case folding of each code point."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
        padded = f" {text} "
        ngrams, counts = self._count_stretch(padded[: _CHARS_PER_BATCH + 2])
        for start in range(_CHARS_PER_BATCH, len(text), _CHARS_PER_BATCH):
            batch_ngrams, batch_counts = self._count_stretch(
                padded[start : start + _CHARS_PER_BATCH + 2]
            )
            ngrams, inverse = np.unique(
                np.concatenate([ngrams, batch_ngrams]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch_counts])
            ).astype(np.int64)
        return ngrams, counts

    def _count_stretch(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams around each letter. The first and last characters are context only."""
        chars = self._fold(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        positions = np.flatnonzero(chars[1:-1] != _SPACE)
        prev_char = chars[positions]
        char = chars[1:][positions]
        next_char = chars[2:][positions]
        unigram = char << 2 * _CODE_POINT_BITS
        prefix = prev_char << 2 * _CODE_POINT_BITS | char << _CODE_POINT_BITS
        ngrams = [
            unigram,
            unigram | next_char << _CODE_POINT_BITS,
            prefix[prev_char == _SPACE],
            prefix | next_char,
        ]
        return np.unique(np.concatenate(ngrams), return_counts=True)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._folded.take(code_points)
        if folded.all():
            return folded
        for code_point in np.unique(code_points[folded == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        return self._folded.take(code_points)
