"""Parquet-to-Parquet jobs for the corpus operators. Existing output is never overwritten."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from eventweir.llm import decontamination, language_id, mixing, phrase_index
from eventweir.llm.interpolated_lm import ORDER, score_corpus
from eventweir.llm.line_chunks import MIN_LINES, remove_repeated_chunks
from eventweir.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from eventweir.llm.projection_forest import ForestConfig, link_embeddings
from eventweir.llm.secret_scan import FALSE_DISCOVERY_RATE, find_secrets
from eventweir.llm.token_counts import compute_text_sizes
from eventweir.llm.token_files import EOS_TOKEN_ID, write_token_files
from eventweir.sinks.folders import create_outputs


def scan_secrets(
    spark: SparkSession,
    source: str,
    output: str,
    false_discoveries: float = FALSE_DISCOVERY_RATE,
) -> None:
    """Write the spans of the credentials detected in each document."""
    create_outputs(
        output, secrets=find_secrets(spark.read.parquet(source), false_discoveries)
    )


def identify_languages(
    spark: SparkSession, source: str, output: str, labelled: str
) -> None:
    """Learn language profiles from labelled documents, and write each document's language."""
    create_outputs(
        output, profiles=language_id.learn_profiles(spark.read.parquet(labelled))
    )
    docs = spark.read.parquet(source)
    profiles = spark.read.parquet(f"{output}/profiles")
    create_outputs(output, languages=language_id.identify_languages(docs, profiles))


def score_texts(
    spark: SparkSession,
    source: str,
    output: str,
    training: str = "true",
    order: int = ORDER,
) -> None:
    """Score each document with an n-gram model trained on those matching a SQL predicate."""
    scored = score_corpus(spark.read.parquet(source), expr(training), order)
    create_outputs(output, scores=scored.scores)


def dedup_lines(
    spark: SparkSession, source: str, output: str, min_lines: int = MIN_LINES
) -> None:
    """Write each document without the chunks of lines that occur earlier in the corpus."""
    docs = spark.read.parquet(source)
    create_outputs(output, documents=remove_repeated_chunks(docs, min_lines=min_lines))


def dedup_texts(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = NearDuplicateConfig.threshold,
) -> None:
    """Write each document's near-duplicate cluster."""
    config = NearDuplicateConfig(threshold)
    create_outputs(
        output, classes=find_near_duplicates(spark.read.parquet(source), config)
    )


def dedup_embeddings(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = ForestConfig.threshold,
    trees: int = ForestConfig.trees,
) -> None:
    """Write each embedding's near-duplicate count and connected component."""
    config = ForestConfig(threshold, trees)
    create_outputs(
        output, components=link_embeddings(spark.read.parquet(source), config)
    )


def index_corpus(spark: SparkSession, source: str, output: str) -> None:
    """Write a positional index that can be reused to check any number of benchmarks."""
    create_outputs(output, index=phrase_index.build_index(spark.read.parquet(source)))


def check_benchmark(
    spark: SparkSession,
    index: str,
    benchmark: str,
    output: str,
    window_words: int = phrase_index.WINDOW_WORDS,
    slop: int = decontamination.SLOP,
) -> None:
    """Write the benchmark passages found in an indexed corpus, and a contamination report."""
    postings = spark.read.parquet(index)
    benchmark_items = spark.read.parquet(benchmark)
    passages = phrase_index.find_passages(postings, benchmark_items, window_words, slop)
    report = decontamination.report_contamination(postings, passages)
    create_outputs(output, passages=passages, report=report)


def mix_sources(
    spark: SparkSession,
    source: str,
    output: str,
    weights: Mapping[str, str] | None = None,
    slots: int | None = None,
) -> None:
    """Write a mixing schedule and its documents in order, using temperature weights by default."""
    docs = spark.read.parquet(source)
    sizes = mixing.compute_document_sizes(docs)
    explicit_weights = {
        name: Fraction(weight) for name, weight in (weights or {}).items()
    }
    schedule = mixing.schedule_mix(
        sizes, explicit_weights or mixing.compute_temperature_weights(sizes), slots
    )
    create_outputs(output, schedule=schedule)
    saved_schedule = spark.read.parquet(f"{output}/schedule")
    create_outputs(output, documents=mixing.mix_documents(docs, saved_schedule))


def count_tokens(
    spark: SparkSession, source: str, output: str, tokenizer: str | None = None
) -> None:
    """Write each document's size in bytes and in tokens."""
    create_outputs(
        output, sizes=compute_text_sizes(spark.read.parquet(source), tokenizer)
    )


def write_tokens(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> None:
    """Write the documents as binary token files, in id order, to a new or empty directory."""
    write_token_files(spark.read.parquet(source), output, tokenizer, end_id)


COMMANDS = (
    scan_secrets,
    identify_languages,
    score_texts,
    dedup_lines,
    dedup_texts,
    dedup_embeddings,
    index_corpus,
    check_benchmark,
    mix_sources,
    count_tokens,
    write_tokens,
)
