"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates given 0, 1, 2, ... tokens of context. The weights depend on a bucket, defined by the
longest context seen in training and the binary order of magnitude of its count.

The weights are learned by leave-one-out estimation: each training document's n-grams are subtracted
from the corpus counts, and its token probabilities are estimated from the rest.
Expectation-maximisation then finds the mixture that maximises the held-out likelihood.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.llm.arrays import (
    sum_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from eventweir.llm.tables import assign_fold, load_documents
from eventweir.llm.word_blocks import (
    BLOCK_BYTES,
    BlockedCorpus,
    KeyRuns,
    WordBlock,
    count_nonzero_keys,
    iter_ngram_hashes,
)
from eventweir.plans.staging import Scratch, materialize

ORDER = 3
MAX_ORDER = 4
BASE_PSEUDO_COUNT = 0.1

_END_OF_TEXT_HASH = np.uint64(0x13198A2E03707344)
_NUM_MAGNITUDE_BINS = 64
# Estimates are quantized into bins of width 0.5 in log2 space. Held-out tokens whose estimates all
# fall into the same bins share a histogram cell.
_BINS_PER_OCTAVE = 2
_BIN_BITS = 7
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


class ScoredCorpus(NamedTuple):
    """Document scores and the mixture weights used to compute them.

    ``weights[n, m]`` holds the weights of the uniform distribution and of each order, for tokens
    whose longest seen context has ``n - 1`` tokens and a count of bit length ``m`` (0 if ``n < 2``).
    """

    scores: DataFrame
    weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the rows for which ``training`` is true, and score every row.

    Tokens are whitespace-delimited words, with A-Z lower-cased, plus one end token. Unseen words
    share a single out-of-vocabulary entry. The scores have these columns:

    - ``doc_id`` and ``training``;
    - ``n_tokens``, and ``n_known``, the number of those that occur in the training data;
    - ``train_tokens``, the number of tokens in the training data;
    - ``base_score``, the log10 probability under a unigram baseline with add-0.1 smoothing;
    - ``score``, the log10 probability under the mixture.

    A null or empty text consists of only the end token. Rows with a null or duplicate id are
    counted and scored like any other. With no training rows both scores are 0. Other columns are
    ignored, and an empty input returns no rows. N-grams are not pruned, and only the weights are
    collected to the driver.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    with Scratch() as scratch:
        corpus = BlockedCorpus.store(docs, training, scratch, block_bytes)
        counts = [
            scratch.store(_count_ngrams(corpus, n), "counts")
            for n in range(1, order + 1)
        ]
        n_tokens = corpus.counted_words + corpus.counted_docs
        model = _NgramModel(
            order, corpus.counted_docs, n_tokens, count_nonzero_keys(counts[0]) + 1
        )
        weights = _build_weight_table(
            scratch.store(_fit_bucket_weights(corpus, counts, model), "fits"), order
        )
        scores = corpus.apply(
            counts,
            lambda block, totals: model.score(block, totals, weights),
            "doc_id LONG, training BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG, "
            "base_score DOUBLE, score DOUBLE",
        )
        return ScoredCorpus(materialize(scores, "scores"), weights)


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Every component gets a pseudo-count of one so that no weight reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out a tenth of them from training."""
    scored = score_corpus(
        load_documents(spark, data_dir), ~assign_fold(10).eqNullSafe(0)
    )
    flagged_scores = scored.scores.withColumn("training", ~col("training"))
    return flagged_scores.withColumnRenamed("training", "held_out")


@dataclass(frozen=True)
class _NgramModel:
    """Training set statistics, with methods to evaluate a block from its n-gram counts."""

    order: int
    n_docs: int
    n_tokens: int
    vocabulary_size: int

    def held_out_cells(self, block: WordBlock, totals: list[np.ndarray]) -> pa.Table:
        """Count the block's training tokens and sum their held-out estimates per histogram cell."""
        lengths = block.lengths + 1
        doc_indices = lengths_to_parent_indices(lengths)

        def iter_leave_one_out_counts() -> Iterator[np.ndarray]:
            for ngram_totals, runs in zip(totals, _group_ngram_hashes(block)):
                doc_offsets = runs.split_by(doc_indices)
                yield runs.spread(ngram_totals.astype(np.int64)) - runs.spread(
                    np.diff(doc_offsets), doc_offsets
                )

        n_other_tokens = self.n_tokens - lengths.repeat(lengths)
        buckets, estimates = _estimate_probabilities(
            iter_leave_one_out_counts(), lengths, n_other_tokens, self.n_docs - 1
        )
        in_training = block.counted.repeat(lengths)
        return _bin_estimates(
            buckets[in_training], [estimate[in_training] for estimate in estimates]
        )

    def score(
        self, block: WordBlock, totals: list[np.ndarray], weights: np.ndarray
    ) -> pa.Table:
        lengths = block.lengths + 1
        offsets = lengths_to_offsets(lengths)
        counts = [
            runs.spread(ngram_totals)
            for ngram_totals, runs in zip(totals, _group_ngram_hashes(block))
        ]
        n_train_tokens = np.full(offsets[-1], self.n_tokens)
        buckets, estimates = _estimate_probabilities(
            iter(counts), lengths, n_train_tokens, self.n_docs
        )
        bucket_weights = weights.reshape(-1, self.order + 1)
        components = zip(bucket_weights.T, [1 / self.vocabulary_size, *estimates])
        mixture_probs = sum(
            weight.take(buckets) * estimate for weight, estimate in components
        )
        smoothed_total = self.n_tokens + BASE_PSEUDO_COUNT * self.vocabulary_size
        base_probs = (counts[0] + BASE_PSEUDO_COUNT) / smoothed_total
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "training": block.counted,
                "n_tokens": lengths,
                "n_known": sum_lists(counts[0] > 0, offsets),
                "train_tokens": np.full(len(lengths), self.n_tokens),
                "base_score": np.add.reduceat(np.log10(base_probs), offsets[:-1]),
                "score": np.add.reduceat(np.log10(mixture_probs), offsets[:-1]),
            }
        )


def _hash_token_ngrams(block: WordBlock) -> Iterator[np.ndarray]:
    tokens = np.insert(block.words, block.lengths.cumsum(), _END_OF_TEXT_HASH)
    return iter_ngram_hashes(tokens, block.lengths + 1)


def _group_ngram_hashes(block: WordBlock) -> Iterator[KeyRuns]:
    return map(KeyRuns, _hash_token_ngrams(block))


def _count_ngrams(corpus: BlockedCorpus, n: int) -> DataFrame:
    """Return the training count of every n-gram that occurs in any document."""

    def count_block_ngrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        runs = KeyRuns(next(islice(_hash_token_ngrams(block), n - 1, None)))
        return runs.distinct(), runs.sums(block.counted.repeat(block.lengths + 1))

    return corpus.totals(count_block_ngrams)


def _estimate_probabilities(
    counts: Iterator[np.ndarray], lengths: np.ndarray, n_tokens: np.ndarray, n_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order probability estimates from its n-gram counts.

    The context of an n-gram is the (n-1)-gram ending at the previous token, or the start of a text.
    """
    buckets = np.zeros(len(n_tokens), np.int32)
    estimates = []
    context_counts = n_tokens
    for n, ngram_counts in enumerate(counts, 1):
        magnitudes = np.frexp(context_counts, signature="d->di")[1] if n > 1 else 0
        np.copyto(
            buckets, n * _NUM_MAGNITUDE_BINS + magnitudes, where=context_counts > 0
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        context_counts = np.roll(ngram_counts, 1)
        context_counts[lengths_to_offsets(lengths)[:-1]] = n_docs
    return buckets, estimates


def _bin_estimates(buckets: np.ndarray, estimates: list[np.ndarray]) -> pa.Table:
    cells = buckets.astype(np.int64)
    min_estimate = 2 ** -((2**_BIN_BITS - 1) // _BINS_PER_OCTAVE)
    for estimate in estimates:
        cells <<= _BIN_BITS
        cells |= (
            -_BINS_PER_OCTAVE * np.log2(np.maximum(estimate, min_estimate))
        ).astype(np.int64)
    estimate_cols = [f"estimate_{n}" for n in range(1, len(estimates) + 1)]
    tokens = pa.table([buckets, cells, *estimates], ["bucket", "cell", *estimate_cols])
    aggregations = [([], "count_all"), *((name, "sum") for name in estimate_cols)]
    histogram = tokens.group_by(["bucket", "cell"], use_threads=False).aggregate(
        aggregations
    )
    return histogram.rename_columns(["bucket", "cell", "n", *estimate_cols])


def _fit_bucket_weights(
    corpus: BlockedCorpus, counts: list[DataFrame], model: _NgramModel
) -> DataFrame:
    """Fit each bucket's weights on its histogram, whose size does not grow with the token count."""
    estimate_cols = [f"estimate_{n}" for n in range(1, model.order + 1)]

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        cell_counts = cells["n"].to_numpy()
        means = [
            cells[name].to_numpy() / cell_counts
            for name in estimate_cols[: bucket // _NUM_MAGNITUDE_BINS]
        ]
        estimates = np.column_stack(
            [np.full(len(cell_counts), 1 / model.vocabulary_size), *means]
        )
        return pa.table(
            {"bucket": [bucket], "weights": [fit_mixture(estimates, cell_counts)]}
        )

    schema = ", ".join(
        ["bucket INT, cell LONG, n LONG", *(f"{name} DOUBLE" for name in estimate_cols)]
    )
    block_histograms = corpus.apply(counts, model.held_out_cells, schema)
    aggregations = (F.sum(name).alias(name) for name in ["n", *estimate_cols])
    histogram = block_histograms.groupBy("bucket", "cell").agg(*aggregations)
    return histogram.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket LONG, weights ARRAY<DOUBLE>"
    )


def _build_weight_table(fitted: DataFrame, order: int) -> np.ndarray:
    """Collect the fitted weights into a lookup table.

    A bucket with no held-out tokens falls back to equal weights over its available orders.
    """
    default_weights = np.tri(order + 1) / np.arange(1, order + 2)[:, None]
    weights = default_weights[:, None].repeat(_NUM_MAGNITUDE_BINS, axis=1)
    for bucket, bucket_weights in fitted.collect():
        weights[divmod(bucket, _NUM_MAGNITUDE_BINS)][
            : len(bucket_weights)
        ] = bucket_weights
    return weights
