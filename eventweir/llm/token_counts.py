"""Per-document token counts for a given tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length

from eventweir.llm.arrays import BATCH_BYTES
from eventweir.llm.tables import doc_id, load_documents, text_to_bytes
from eventweir.llm.tokenizing import ShippedTokenizer, TextEncoder, broadcast_tokenizer
from eventweir.plans.staging import spread

CONTEXT_TOKENS = 1024


def token_count(
    text: Column | str, tokenizer: ShippedTokenizer, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count the tokens in the full text, without adding special tokens; 0 for null or empty text.

    Spark sizes batches by row count, so each is split again into equal chunks of at most about
    ``batch_bytes``, with long texts split at safe boundaries. Only counts are returned to the JVM.
    """

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer, batch_bytes)
        for texts in batches:
            yield pa.array(encoder.count(texts))

    return count_tokens(text_to_bytes(text))


def compute_text_sizes(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    Null text is treated as empty. Rows with a null or duplicate id are measured like any other,
    extra columns are ignored, and empty input produces no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return spread(docs.select(doc_id(), "text")).select(
        "doc_id",
        length(text_to_bytes()).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and whether it exceeds a 1,024-token context window."""
    sizes_df = compute_text_sizes(load_documents(spark, data_dir))
    return sizes_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
