"""Detect and remove training documents that are contaminated with benchmark text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from eventweir.llm.phrase_index import (
    WINDOW_WORDS,
    build_index,
    find_passages,
    get_indexed_documents,
)
from eventweir.llm.tables import load_benchmark, load_documents
from eventweir.plans.staging import Scratch, materialize

SLOP = 2


def report_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Aggregate the matched ``passages`` into one row for every indexed document.

    ``n_hit`` is how many of the document's ``n_words`` are covered by an exact match. ``items``
    lists the ids of the benchmark items matched exactly, and ``near_items`` those matched only with
    intervening words. Both are sorted as strings. An item with a null id counts towards ``n_hit``
    but is not listed.
    """
    doc_keys = ["segment", "row"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end", "exact")
    exact_end = when(col("exact"), col("end"))
    prev_max_end = F.max(exact_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(exact_end - greatest("start", prev_max_end), lit(0))
    item_id = col("item_id").cast("string")
    exact_items = collect_set(when(col("exact"), item_id))
    hits = (
        passages.withColumn("fresh", newly_covered)
        .groupBy(*doc_keys)
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(exact_items).alias("items"),
            sort_array(array_except(collect_set(item_id), exact_items)).alias(
                "near_items"
            ),
        )
    )
    return (
        get_indexed_documents(index)
        .join(hits, doc_keys, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("items", "near_items")),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Build a temporary index of ``docs`` and return ``report_contamination`` for every row.

    A null or empty text has no words and is clean. Rows with a null or duplicate id are reported
    separately. Other columns are ignored. With an empty benchmark every document is clean, and an
    empty corpus returns no rows.
    """
    with Scratch() as scratch:
        index = scratch.store(build_index(docs), "index")
        passages = find_passages(index, benchmark, window_words, slop)
        return materialize(report_contamination(index, passages), "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no exact match with a benchmark window.

    Rows that share an id, including a null id, are all dropped if any of them matches.
    """
    report = find_contamination(docs, benchmark, window_words, slop=0)
    # Materializing the ids gives Spark their size, so it can broadcast a small set and avoid
    # shuffling the texts.
    contaminated_ids = materialize(
        report.filter("n_hit > 0").select("doc_id").distinct(), "contaminated"
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with ten-word benchmark passages and the items matched."""
    report = find_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )
