"""Five-stage pipeline that converts raw documents into token files for training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. All stages except the last return rows from their input and preserve its schema.
Empty input produces an empty result.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm.decontamination import drop_contaminated
from eventweir.llm.language_id import filter_known_languages, learn_profiles
from eventweir.llm.mixing import (
    compute_document_sizes,
    mix_documents,
    schedule_mix,
    compute_temperature_weights,
)
from eventweir.llm.near_duplicates import drop_near_duplicates
from eventweir.llm.tables import load_benchmark, load_documents
from eventweir.llm.token_files import (
    checksum_token_ids,
    read_token_files,
    file_row_order,
    write_token_files,
)
from eventweir.plans.staging import Scratch
from eventweir.session import build_session
from eventweir.storage import create_scratch_dir


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn language profiles from labelled documents and drop documents that match none.

    Null texts and texts with no letters are also dropped. A missing label alone does not cause a
    document to be dropped.
    """
    return filter_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Rows with a null id or no words are not assigned to a cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every id (including null) whose text shares a word 10-gram with the benchmark."""
    return drop_contaminated(docs, load_benchmark(spark, data_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, into an input-sized mix.

    Large sources are downsampled and small ones are upsampled, so ids can repeat. A null source
    is treated as a separate source. Rows are returned in mix order.
    """
    sizes = compute_document_sizes(docs)
    return mix_documents(docs, schedule_mix(sizes, compute_temperature_weights(sizes)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token files in their stored order, which is the mix order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back from the files. Null
    text is written as an empty document. If ``output`` is omitted, the files are temporary and
    last until the application exits.
    """
    output_dir = output or create_scratch_dir(spark, "tokens")
    write_token_files(docs, output_dir, order=file_row_order())
    return checksum_token_ids(read_token_files(spark, output_dir))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each intermediate result."""
    docs = source_docs = load_documents(spark, data_dir)
    *preprocessing_stages, (_, last_stage) = STAGES
    with Scratch() as scratch:
        for name, stage in preprocessing_stages:
            previous_docs, docs = docs, scratch.store(
                stage(spark, docs, data_dir), name
            )
            if previous_docs is not source_docs:
                scratch.release(previous_docs)
        return last_stage(spark, docs, data_dir, output)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
