"""How often each word occurs: in total, kept current, or as a running total per occurrence."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, posexplode

from eventweir.functions.text import words
from eventweir.jobs.words.blocks import (
    BLOCK_COLUMN,
    partition_into_blocks,
    number_occurrences,
    number_packed_words,
    pack_words,
    unpack_words,
)
from eventweir.operators.ordered import RunningAggregator, running, total
from eventweir.plans.staging import spread
from eventweir.sinks.folders import read_output, overwrite_outputs, update_stream
from eventweir.sinks.keyed_tables import FolderTable
from eventweir.sources.feeds import DOCUMENTS
from eventweir.streaming.incremental import MicroBatch, build_incremental_writer
from eventweir.streaming.ordered import LAST_SEQ_COLUMN, continue_running
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

# One row per word makes the output larger than the input text, so use a stronger codec.
_OUTPUT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def compute_word_counts(texts: DataFrame) -> DataFrame:
    """Count each word in the ``text`` column of a batch or streaming DataFrame."""
    occurrences = texts.select(explode(words("text")).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("cnt"))


def explode_words(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per word occurrence, with its 1-based ``word_no`` and ``extra_columns``."""
    indexed_words = posexplode(words("text")).alias("index", "word")
    occurrences = documents.select("doc_id", indexed_words, *extra_columns)
    return occurrences.select(
        "doc_id", (col("index") + 1).alias("word_no"), "word", *extra_columns
    )


def count_words_per_block(blocks: DataFrame, word_lists: Column) -> DataFrame:
    """Return ``cnt`` and the max ``doc_id`` per word and block of ``partition_into_blocks``."""
    occurrences = blocks.select(
        BLOCK_COLUMN, "doc_id", explode(word_lists).alias("word")
    )
    by_word = occurrences.groupBy(BLOCK_COLUMN, "word")
    return by_word.agg(F.max("doc_id").alias("doc_id"), count("*").alias("cnt"))


def add_running_totals(
    counts: DataFrame, accumulate: RunningAggregator = running
) -> DataFrame:
    """Add each word's running total to the output of ``count_words_per_block``."""
    return accumulate(counts, ["word"], ["doc_id"], running_cnt=total(col("cnt")))


def count_words(
    spark: SparkSession, source: str, output: str, documents: bool = False
) -> None:
    """Write the word counts for a directory of UTF-8 text files or a documents table."""
    texts = (
        DOCUMENTS.read(spark, source)
        if documents
        else spark.read.text(source).toDF("text")
    )
    overwrite_outputs(output, counts=compute_word_counts(spread(texts)))


def open_totals_table(output: str) -> FolderTable:
    """Return the table that ``stream_word_counts`` upserts into."""
    return FolderTable(f"{output}/counts", ["word"])


def stream_word_counts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    documents: bool = False,
) -> None:
    """Upsert the updated total of every word in newly arrived text files or documents."""
    if documents:
        texts = run.read(spark, DOCUMENTS, source, in_any_order=True)
    else:
        texts = run.read_lines(spark, source).toDF("text")
    run.execute(
        spark,
        counts=update_stream(
            compute_word_counts(texts), open_totals_table(output).upsert
        ),
    )


def stream_running_totals(
    spark: SparkSession, run: StreamRun, source: str, output: str
) -> None:
    """Append every word occurrence in newly arrived documents with that word's running total."""

    def process_batch(batch: MicroBatch) -> None:
        blocks = batch.reuse(partition_into_blocks(batch.rows).texts)
        counts = count_words_per_block(blocks, words("text"))
        num_partitions = blocks.rdd.getNumPartitions()
        # Co-locate each word's counts so that each state operation shuffles the word only once.
        counts = batch.reuse(
            counts.repartition(num_partitions, "word").sortWithinPartitions("word")
        )
        accumulate = partial(
            continue_running, batch, split=partial(_split_out_of_order_counts, blocks)
        )
        batch.append(
            totals=number_occurrences(blocks, add_running_totals(counts, accumulate))
        )

    documents = run.read(spark, DOCUMENTS, source)
    run.execute(
        spark,
        _OUTPUT_COMPRESSION_CONF,
        totals=build_incremental_writer(run, documents, process_batch, output),
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the stored documents."""
    return compute_word_counts(spread(DOCUMENTS.load(spark, data_dir)))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence in the stored documents with that word's running total."""
    blocks = partition_into_blocks(
        pack_words(DOCUMENTS.load(spark, data_dir)), col("bytes")
    )
    # The counting and numbering steps both reuse this shuffle.
    texts = blocks.apart(blocks.texts)
    counts = count_words_per_block(texts, unpack_words())
    # No hot keys: even the most frequent word has only one row per block.
    totals = add_running_totals(counts, partial(running, may_be_hot=False))
    return number_packed_words(texts, totals, blocks)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored documents through ``stream_word_counts`` and return the final totals."""
    job = partial(stream_word_counts, documents=True)
    output = replay(spark, job, data_dir, [DOCUMENTS], ["doc_id"])
    return open_totals_table(output).read(spark)


def running_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running totals that ``stream_running_totals`` publishes for the stored documents."""
    output = replay(spark, stream_running_totals, data_dir, [DOCUMENTS], ["doc_id"])
    return read_output(spark, f"{output}/totals")


def _split_out_of_order_counts(
    blocks: DataFrame, counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``counts`` minus the out-of-order occurrences, and those occurrences.

    An occurrence is out of order if an earlier batch had the word at the same or a higher id.
    """
    max_last_seq = counts.agg(F.max(LAST_SEQ_COLUMN)).first()[0]
    candidate_docs = blocks.filter(col("doc_id") <= lit(max_last_seq))
    if candidate_docs.isEmpty():
        return counts, explode_words(candidate_docs).limit(0)
    last_seqs = counts.select(BLOCK_COLUMN, "word", LAST_SEQ_COLUMN)
    candidate_words = explode_words(candidate_docs, BLOCK_COLUMN).join(
        last_seqs, [BLOCK_COLUMN, "word"]
    )
    out_of_order = candidate_words.filter(col("doc_id") <= col(LAST_SEQ_COLUMN))
    out_of_order_counts = out_of_order.groupBy(BLOCK_COLUMN, "word").agg(
        count("*").alias("lost")
    )
    in_order_counts = counts.join(
        out_of_order_counts, [BLOCK_COLUMN, "word"], "left"
    ).withColumn("cnt", col("cnt") - coalesce("lost", lit(0)))
    return in_order_counts.filter("cnt > 0").drop("lost"), out_of_order.select(
        "doc_id", "word_no", "word"
    )
