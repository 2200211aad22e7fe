"""Read and write a corpus as compact binary files of token ids.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte
each. The ranks are stored with Stream VByte encoding. An output directory contains:

``ranks.u32``
    The token id for each rank, as little-endian unsigned 32-bit integers.
``shards/*.svb``
    Consecutive documents; file names sort in document order. A shard consists of the magic bytes
    ``SVB1``, its document count (unsigned 32-bit), one ``ENTRY_DTYPE`` record per document, all
    control bytes and all data bytes. The records allow random access to any document.
``manifest``
    A Parquet table with the ``file``, ``n_docs``, ``n_tokens``, ``crc32`` and ``start`` of each
    shard. It is written last, so its presence marks the directory as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    substring,
    xxhash64,
)

from eventweir.llm.arrays import (
    iter_balanced_slices,
    lengths_to_offsets,
    pack_binary_array,
    find_run_offsets,
    iter_slices_by_bytes,
    unpack,
)
from eventweir.llm.offsets import with_start_offset
from eventweir.llm.tables import doc_id, load_documents, text_to_bytes
from eventweir.llm.tokenizing import ShippedTokenizer, TextEncoder, broadcast_tokenizer
from eventweir.llm.vbyte import compute_control_offsets, decode_lists, encode_lists
from eventweir.plans.staging import Scratch
from eventweir.storage import SharedPath, create_scratch_dir

EOS_TOKEN_ID = 2
SHARD_TOKENS = 1 << 25
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

_HEADER_FORMAT = "<4sI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"SVB1"
_RANKS_FILE = "ranks.u32"
_RANGE_KEY_BYTES = 8
# Spark part file names contain the partition id and a file counter within that partition.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"
# Batch sizes: bytes of text to tokenize, and token ids to compress or decompress.
_TOKENIZE_BATCH_BYTES = 16 << 20
_CODEC_BATCH_TOKENS = 1 << 18
# A position stores its partition id from bit 33 up, so each bucket covers 256 partitions.
_BUCKET_SHIFT = 41


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
    order: Column | str = "doc_id",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the token ids of each full text, followed by ``eos_id``, in ascending ``order``.

    A null or empty text produces only the EOS token. Rows with a null or duplicate id are written
    like any other: nulls sort first, and ties are broken by id and then by text. Extra columns are
    ignored, and empty input produces a directory with no shards.

    ``output_dir`` must be new or empty, on a file system that PyArrow can access from the
    executors. Shards are written atomically, and a retried task writes the same files.
    """
    spark = docs.sparkSession
    if SharedPath(spark, output_dir).child_names():
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.vocabulary_size, eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    SharedPath(spark, f"{output_dir}/shards").make_folder()
    files = _Files.at(spark, output_dir)
    with Scratch() as scratch:
        tokenized_df = scratch.store(
            _tokenize_in_order(docs, order, tokenizer, eos_id, id_dtype), "ids"
        )
        files.write(
            _RANKS_FILE, [_rank_ids_by_frequency(tokenized_df, vocab_size, id_dtype)]
        )
        shards_df = scratch.store(
            _write_shards(tokenized_df, files, id_dtype, shard_tokens), "shards"
        )
        bucket = shiftright("position", _BUCKET_SHIFT)
        manifest_df = with_start_offset(
            shards_df, "n_tokens", bucket, ["position"]
        ).drop("position")
        manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the document's token offset in the corpus. ``ids`` is binary: little-endian
    unsigned 32-bit integers, including the EOS token. A corrupt shard fails the read.
    """
    files = _Files.at(spark, input_dir)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids_by_rank = np.frombuffer(files.read(_RANKS_FILE), "<u4")
            for shard in batch.to_pylist():
                content = files.read(shard["file"])
                if zlib.crc32(content) != shard["crc32"]:
                    raise OSError(
                        f"{shard['file']} does not have the checksum in its manifest"
                    )
                yield from decode_shard(content, ids_by_rank, shard["start"])

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return shards_df.mapInArrow(
        decode_partition, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def decode_shard(
    content: bytes, ids_by_rank: np.ndarray, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's documents in batches. Data loaders can call this without Spark."""
    magic, n_docs = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("not a shard of token ids")
    entries = np.frombuffer(content, ENTRY_DTYPE, n_docs, _HEADER_BYTES)
    lengths = entries["n_tokens"].astype(np.int64)
    body = np.frombuffer(content, np.uint8, offset=_HEADER_BYTES + entries.nbytes)
    control_offsets = compute_control_offsets(lengths)
    data_offsets = control_offsets[-1] + lengths_to_offsets(entries["data_bytes"])
    token_offsets = start + lengths_to_offsets(lengths)
    for rows in iter_balanced_slices(lengths, _CODEC_BATCH_TOKENS):
        control = body[control_offsets[rows.start] : control_offsets[rows.stop]]
        data = body[data_offsets[rows.start] : data_offsets[rows.stop]]
        ids = ids_by_rank.take(decode_lists(control, data, lengths[rows]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][rows].copy(), mask=~entries["has_id"][rows]
                ),
                "start": token_offsets[rows],
                "n_tokens": lengths[rows],
                "ids": pack_binary_array(ids, lengths_to_offsets(lengths[rows])),
            }
        )


def checksum_token_ids(documents: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of decoded documents with its checksum, ``ids_crc32``."""
    return documents.withColumn("ids_crc32", crc32("ids")).drop("ids")


def file_row_order() -> Column:
    """Return a sort key that restores the write order of a table just read from its files."""
    file_name = input_file_name()
    block_start = input_file_block_start()
    part_numbers = (
        regexp_extract(file_name, _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return F.struct(
        *part_numbers, xxhash64(file_name), block_start, monotonically_increasing_id()
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in id order, then read back and summarize each document."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(load_documents(spark, data_dir), output_dir)
    return checksum_token_ids(read_token_files(spark, output_dir))


@dataclass(frozen=True)
class _Files:
    """File access to a shared directory from Python workers."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> "_Files":
        return cls(
            quote(SharedPath(spark, directory).uri, safe="/:@").replace(
                "s3a://", "s3://"
            )
        )

    def read(self, name: str) -> bytes:
        fs, root = FileSystem.from_uri(self.uri)
        with fs.open_input_file(f"{root}/{name}") as file:
            return file.read()

    def write(self, name: str, sections: Sequence[bytes | np.ndarray]) -> int:
        """Write a file atomically and return its CRC-32 checksum."""
        fs, root = FileSystem.from_uri(self.uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
        checksum = 0
        with fs.open_output_stream(temp_path) as file:
            for section in sections:
                file.write(section)
                checksum = zlib.crc32(section, checksum)
        fs.move(temp_path, f"{root}/{name}")
        return checksum


class _CompressedBatch(NamedTuple):
    """Compressed documents at consecutive positions, ready to be written to a shard."""

    position: int
    entries: np.ndarray
    control: np.ndarray
    data: np.ndarray


def _tokenize_in_order(
    docs: DataFrame,
    order: Column | str,
    tokenizer: ShippedTokenizer,
    eos_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and an increasing ``position``, consecutive within a partition."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            for rows in iter_slices_by_bytes(batch["text"], _TOKENIZE_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
                packed_ids = pack_binary_array(
                    ids_with_eos, offsets + np.arange(len(offsets))
                )
                yield batch[rows].drop_columns("text").append_column("ids", packed_ids)

    texts_df = docs.select(order, doc_id(), text_to_bytes()).toDF(
        "order", "doc_id", "text"
    )
    # Spark collects a sample of the keys to choose range bounds, so use only a prefix of the text.
    partitioned_df = texts_df.repartitionByRange(
        "order", "doc_id", substring("text", 1, _RANGE_KEY_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("order", "doc_id", "text").select(
        monotonically_increasing_id().alias("position"), "doc_id", "text"
    )
    return sorted_df.mapInArrow(
        tokenize_partition, "position LONG, doc_id LONG, ids BINARY"
    )


def _rank_ids_by_frequency(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all ids by descending frequency, then by id. Collects one row per id to the driver."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in iter_slices_by_bytes(batch["ids"]):
                counts += np.bincount(
                    unpack(batch["ids"][rows], id_dtype)[0], minlength=vocab_size
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_ids, "id LONG, n LONG"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts_df.groupBy("id").sum("n").collect():
        counts[token_id] = count
    return np.argsort(-counts, kind="stable").astype("<u4")


def _write_shards(
    tokenized_df: DataFrame, files: _Files, id_dtype: np.dtype, shard_tokens: int
) -> DataFrame:
    """Write a shard per run of consecutive positions, splitting long runs; return shard metadata."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks_by_id = np.argsort(np.frombuffer(files.read(_RANKS_FILE), "<u4")).astype(
            "<u4"
        )
        buffered, n_tokens, next_position = [], 0, None
        for batch in _iter_compressed_batches(
            batches, ranks_by_id, id_dtype, min(shard_tokens, _CODEC_BATCH_TOKENS)
        ):
            if buffered and (
                batch.position != next_position or n_tokens >= shard_tokens
            ):
                yield _write_shard(files, buffered, n_tokens)
                buffered, n_tokens = [], 0
            buffered.append(batch)
            n_tokens += int(batch.entries["n_tokens"].sum())
            next_position = batch.position + len(batch.entries)
        if buffered:
            yield _write_shard(files, buffered, n_tokens)

    schema = "file STRING, position LONG, n_docs LONG, n_tokens LONG, crc32 LONG"
    return tokenized_df.mapInArrow(write_partition, schema)


def _iter_compressed_batches(
    batches: Iterator[pa.RecordBatch],
    ranks_by_id: np.ndarray,
    id_dtype: np.dtype,
    batch_tokens: int,
) -> Iterator[_CompressedBatch]:
    for batch in batches:
        run_offsets = find_run_offsets(
            batch["position"].to_numpy() - np.arange(len(batch))
        )
        for start, stop in pairwise(run_offsets):
            run = batch[start:stop]
            for rows in iter_slices_by_bytes(
                run["ids"], batch_tokens * id_dtype.itemsize
            ):
                yield _compress_documents(run[rows], ranks_by_id, id_dtype)


def _compress_documents(
    documents: pa.RecordBatch, ranks_by_id: np.ndarray, id_dtype: np.dtype
) -> _CompressedBatch:
    ids, offsets = unpack(documents["ids"], id_dtype)
    (control, _), (data, data_offsets) = map(
        unpack, encode_lists(ranks_by_id.take(ids), offsets)
    )
    entries = np.empty(len(documents), ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"], entries["data_bytes"] = np.diff(offsets), np.diff(data_offsets)
    return _CompressedBatch(documents["position"][0].as_py(), entries, control, data)


def _write_shard(
    files: _Files, batches: list[_CompressedBatch], n_tokens: int
) -> pa.RecordBatch:
    positions, entries, control, data = zip(*batches)
    file_name = f"shards/{positions[0]:016x}.svb"
    entry_table = np.concatenate(entries)
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(entry_table))
    metadata = {
        "file": file_name,
        "position": positions[0],
        "n_docs": len(entry_table),
        "n_tokens": n_tokens,
        "crc32": files.write(
            file_name, [header, entry_table.tobytes(), *control, *data]
        ),
    }
    return pa.RecordBatch.from_pylist([metadata])
