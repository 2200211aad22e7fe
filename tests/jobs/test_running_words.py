"""Tests for running word counts: parity with a sequential reference, and shuffle volume."""

import random
import re
from collections import Counter

from eventweir.jobs.words import blocks, totals
from eventweir.operators.ordered import KeyedOrder
from eventweir.session import scoped_settings
from eventweir.sources.feeds import DOCUMENTS
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, write_feed


def reference_running_counts(*batches):
    counts = Counter()
    last_doc_ids = {}
    running_counts = []
    late_rows = []
    for rows in batches:
        previous_doc_ids = dict(last_doc_ids)
        for doc_id, word_no, word in sort_rows(
            (doc_id, word_no, word)
            for doc_id, text in rows
            for word_no, word in enumerate(re.findall("[^ \n\r]+", text or ""), 1)
        ):
            if word in previous_doc_ids and doc_id <= previous_doc_ids[word]:
                late_rows.append((doc_id, word_no, word))
            else:
                counts[word], last_doc_ids[word] = counts[word] + 1, doc_id
                running_counts.append((doc_id, word_no, word, counts[word]))
    return sort_rows(running_counts), sort_rows(late_rows)


def make_random_documents(doc_ids):
    rng = random.Random(len(doc_ids))
    vocabulary = ["é", "a\tb", *(f"w{n}" for n in range(60))]
    return [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(30))))
        for doc_id in doc_ids
    ]


def test_totals_accumulate_across_blocks_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4096)
    edge_cases = [
        (None, "w1 w1"),
        (7, "w1 w2\r\nw1"),
        (7, "w1 w2\r\nw1"),
        (-1, None),
        (900, " "),
    ]
    rows = [*edge_cases, *make_random_documents(range(300, 0, -1))]
    write_feed(DOCUMENTS, tmp_path / "documents.parquet", rows)
    assert (
        collect_sorted_rows(totals.running_word_count(spark, str(tmp_path)))
        == reference_running_counts(rows)[0]
    )


def test_texts_without_words_return_no_rows(spark, tmp_path):
    write_feed(
        DOCUMENTS, tmp_path / "documents.parquet", [(1, ""), (2, None), (None, " ")]
    )
    assert collect_sorted_rows(totals.running_word_count(spark, str(tmp_path))) == []


def test_counting_and_numbering_share_one_scan_and_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4096)
    edge_cases = [
        (None, "w1 w2"),
        (None, " w2  w1\n"),
        (5, "w3 w1"),
        (6, ""),
        (8, None),
        (9, "\t \xa0"),
    ]
    rows = [*edge_cases, *edge_cases, *make_random_documents(range(300))]
    write_feed(DOCUMENTS, tmp_path / "documents.parquet", rows)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        running_counts_df = totals.running_word_count(spark, str(tmp_path))
        assert (
            collect_sorted_rows(running_counts_df) == reference_running_counts(rows)[0]
        )
    plan = get_physical_plan(running_counts_df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    # Three shuffles: texts by block, their counts by word, and the preceding totals by block.
    assert plan.count("- Exchange") == 3


def test_only_out_of_order_occurrences_in_block_are_late(live):
    batches = [
        make_random_documents(doc_ids)
        for doc_ids in (range(0, 101, 2), range(1, 200, 2), [198, 300])
    ]
    job = live(totals.stream_running_totals, DOCUMENTS)
    for rows in batches:
        job.deliver(rows)
    assert (job.rows("totals"), job.rows("late")) == reference_running_counts(*batches)


def test_frequent_word_is_shuffled_once_per_block(live, monkeypatch):
    row_counts, order_by_key = [], KeyedOrder.of

    def order_by_key_spy(df, *args):
        row_counts.append(df.count())
        return order_by_key(df, *args)

    monkeypatch.setattr(KeyedOrder, "of", order_by_key_spy)
    rows = [(doc_id, "to be or not to be " * 100) for doc_id in range(20)]
    job = live(totals.stream_running_totals, DOCUMENTS)
    job.deliver(rows)
    assert job.rows("totals") == reference_running_counts(rows)[0]
    assert 0 < sum(row_counts) <= 4 * len(rows)
