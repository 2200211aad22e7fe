"""Test token counts and token files against the tokenizer libraries run on unsplit texts."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventweir.llm import tokenizing
from eventweir.llm.arrays import iter_balanced_slices, lengths_to_offsets, unpack
from eventweir.llm.token_counts import compute_text_sizes, token_counts
from eventweir.llm.token_files import (
    read_token_files,
    file_row_order,
    token_files,
    write_token_files,
)
from eventweir.llm.vbyte import decode_lists, encode_lists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
)
from tests.support import sort_rows, collect_sorted_rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
FRAGMENTS = (
    *"aZ9é日.,;:!?'|<>😀\u00a0\u2003\u3000\u0085\u180e\u2581\x1f\t\r\n\n    ",
    *("'s", "'ll", "the", " the", "<|endoftext|>", "<s>", "\u0301"),
)


def get_tokenizer_path(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def reference_token_ids(texts, file=TOKENIZER_FILES[0]):
    texts = [text or "" for text in texts]
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(file)).encode(texts)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def expected_documents(rows):
    """Return the expected (id, start, length, token bytes) for rows written in the given order."""
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, token_arrays)
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_splitting_batching_and_cache_eviction_preserve_token_ids(
    spark, monkeypatch, file
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    rng = random.Random(1)
    encoder = tokenizing.TextEncoder(
        tokenizing.broadcast_tokenizer(spark, get_tokenizer_path(file)), 61
    )
    for _ in range(5):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, file)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_and_long_texts_are_counted_without_truncation(spark, file):
    rows = [
        *make_edge_case_rows(0),
        (100, make_random_text(1, 100_000)),
        (101, "x" * 20_000),
    ]
    counts = map(len, reference_token_ids((text for _, text in rows), file))
    expected = [
        (id_, len((text or "").encode()), n) for (id_, text), n in zip(rows, counts)
    ]
    assert collect_sorted_rows(
        compute_text_sizes(documents(spark, rows), get_tokenizer_path(file))
    ) == sort_rows(expected)


def test_malformed_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(X'6120FF') AS text")
    )
    assert collect_sorted_rows(compute_text_sizes(docs)) == [
        (0, 3, len(reference_token_ids(["a \ufffd"])[0]))
    ]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="json"):
        compute_text_sizes(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )


def test_queries_match_reference_tokenizer_on_sample(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = expected_documents(rows)
    expected_checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert collect_sorted_rows(token_files(spark, sample_dir)) == expected_checksums
    actual_counts = collect_sorted_rows(
        token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual_counts == [(id_, n - 1, n - 1 > 1024) for id_, _, n, _ in expected]


def test_slices_are_balanced_by_size_and_cover_all_rows():
    sizes = np.array([1] * 90 + [500] + [10] * 41)
    slices = list(iter_balanced_slices(sizes, 300))
    assert [
        row for row_slice in slices for row in range(len(sizes))[row_slice]
    ] == list(range(len(sizes)))
    assert all(sizes[row_slice][:-1].sum() <= 250 for row_slice in slices)
    assert not list(iter_balanced_slices(sizes[:0], 300))


def test_vbyte_stores_sizes_in_control_bytes_and_values_in_data_bytes():
    values = np.array([1, 256, 1 << 16, 2**32 - 1, 255, 7])
    lengths = np.array([5, 0, 1])
    control, data = encode_lists(values, lengths_to_offsets(lengths))
    assert control.to_pylist() == [bytes([0b11100100, 0]), b"", b"\0"]
    assert data.to_pylist() == [bytes.fromhex("01 0001 000001 ffffffff ff"), b"", b"\7"]
    assert (
        decode_lists(unpack(control)[0], unpack(data)[0], lengths).tolist()
        == values.tolist()
    )


def test_edge_case_rows_round_trip_across_shards_in_id_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(0),
        (2**62, make_random_text(1, 150_000)),
        *((n, make_random_text(n, 30)) for n in range(50, 90)),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows[::-1]).repartition(5), output_dir, shard_tokens=200
    )
    assert len(list(Path(output_dir, "shards").iterdir())) > 5
    expected = expected_documents(sort_rows((id_, text or "") for id_, text in rows))
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == sort_rows(
        expected
    )

    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    tokens_by_rank = np.fromfile(Path(output_dir, "ranks.u32"), "<u4").tolist()
    assert tokens_by_rank == sorted(
        range(50257), key=lambda token: (-counts[token], token)
    )


def test_file_row_order_preserves_stored_order(spark, tmp_path):
    rows = [(n * 37 % 101, make_random_text(n, 5), None, None, n) for n in range(101)]
    partitioned_df = documents(spark, rows).repartitionByRange(7, "n_chars")
    partitioned_df.sortWithinPartitions("n_chars").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    write_token_files(docs, str(tmp_path / "out"), order=file_row_order())
    expected = expected_documents([row[:2] for row in rows])
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "out"))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    assert collect_sorted_rows(compute_text_sizes(documents(spark, []))) == []


def test_rejects_existing_output_and_detects_corrupt_shard(spark, tmp_path):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    write_token_files(docs, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))
    shard = next((tmp_path / "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
