"""Batch text encoding with a pretrained tokenizer.

Texts are split at boundaries that the tokenizer provably never merges across. The resulting pieces
are about one word long and mostly repeat, so they are cached and only cache misses are sent to the
tokenizer library. The ids are identical to those the library produces for the full text.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from eventweir.llm.arrays import (
    BATCH_BYTES,
    decode_utf8,
    sum_lists,
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    iter_slices_by_bytes,
    unpack,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES = 300_000
LIBRARY_BATCH_BYTES = 16 << 10

_PIECES_PER_STRING = 32
_SPACE, _NEWLINE = b" \n"
_PUNCTUATION = ".,;:!?"
_WORD_START = "\u2581"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# Non-ASCII characters that a tokenizer may treat as whitespace, and their last two UTF-8 bytes.
_MULTIBYTE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\u180e",
    _WORD_START,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big") for space in _MULTIBYTE_SPACES
]


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> "ShippedTokenizer":
    """Load and broadcast a Hugging Face ``.json`` tokenizer or a SentencePiece ``.model`` file.

    The file only needs to exist on the driver.
    """
    file = Path(path or get_default_tokenizer_path())
    if file.suffix == ".model":
        return _SentencePieceBackend(
            spark, SentencePieceProcessor(model_file=str(file))
        )
    if file.suffix != ".json":
        raise ValueError(
            f"expected a tokenizer file ending in .json or .model, got {file}"
        )
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _ByteLevelBackend if _is_plain_byte_level(tokenizer) else _WholeTextBackend
    )(spark, tokenizer)


class ShippedTokenizer(Protocol):
    """A broadcast tokenizer for use on executors. Lists are returned as flat values and offsets."""

    vocabulary_size: int

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split each text into a list of pieces that can be encoded independently."""

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece as a list of token ids, in a single library call."""


class TextEncoder:
    """Encodes binary text columns without adding special tokens, truncating or padding.

    A column is processed in equal batches of at most about ``batch_bytes``, regardless of text
    length. A text that crosses the end of a batch is split at its last safe boundary.
    """

    def __init__(self, tokenizer: ShippedTokenizer, batch_bytes: int = BATCH_BYTES):
        self._tokenizer = tokenizer
        self._batch_bytes = batch_bytes
        self._pieces = pa.array([], pa.binary())
        self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its ids."""
        batches = self._batches(texts)
        return sum(
            sum_lists(self._sizes.take(piece_indices), offsets)
            for piece_indices, offsets in batches
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        ids, counts = [], 0
        for piece_indices, offsets in self._batches(texts):
            sizes = self._sizes.take(piece_indices)
            ids.append(
                self._ids.take(
                    concat_ranges(
                        lengths_to_offsets(self._sizes).take(piece_indices), sizes
                    )
                )
            )
            counts += sum_lists(sizes, offsets)
        return np.concatenate(ids), lengths_to_offsets(counts)

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch as indices into the piece cache, with per-text offsets."""
        data, offsets = unpack(_sanitize_utf8(texts))
        start = 0
        n_batches = len(data) // self._batch_bytes + 1
        for batch_number in range(1, n_batches + 1):
            stop = len(data) * batch_number // n_batches
            batch_offsets = offsets.clip(start, stop) - start
            pieces, piece_offsets = self._tokenizer.cut(data[start:stop], batch_offsets)
            if batch_number < n_batches and len(pieces):
                start = stop - len(pieces[-1].as_buffer())
                pieces = pieces[:-1]
            yield self._number(pieces), piece_offsets.clip(0, len(pieces))

    def _number(self, pieces: pa.Array) -> np.ndarray:
        """Encode any uncached pieces and return the cache index of every piece.

        The cache retains the earliest pieces seen, which in practice include all frequent ones.
        """
        cached_pieces = self._pieces[:REMEMBERED_PIECES]
        dict_array = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        new_pieces = dict_array.dictionary[len(cached_pieces) :]
        sizes = [self._sizes[: len(cached_pieces)]]
        ids = [self._ids[: sizes[0].sum()]]
        for rows in iter_slices_by_bytes(new_pieces, LIBRARY_BATCH_BYTES):
            new_ids, new_offsets = self._tokenizer.encode(new_pieces[rows])
            ids.append(new_ids)
            sizes.append(np.diff(new_offsets).astype(np.int32))
        self._pieces = dict_array.dictionary
        self._sizes, self._ids = np.concatenate(sizes), np.concatenate(ids)
        return dict_array.indices.to_numpy()[len(cached_pieces) :]


class _WholeTextBackend:
    """Fallback for Hugging Face tokenizer configurations with no known safe split boundary."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._shipped = spark.sparkContext.broadcast(tokenizer)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        return _split_at_boundaries(data, offsets, np.zeros(len(data) + 1, bool))

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        texts = list(decode_utf8(pieces))
        encodings = self._shipped.value.encode_batch_fast(
            texts, add_special_tokens=False
        )
        return _flatten_token_ids([encoding.ids for encoding in encodings])


class _ByteLevelBackend(_WholeTextBackend):
    """Backend for byte-level BPE, whose tokens concatenate to the exact input bytes."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        super().__init__(spark, tokenizer)
        self._token_bytes = np.zeros(self.vocabulary_size, np.uint16)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        return _split_at_boundaries(data, offsets, self._is_safe_cut(data))

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, concatenating them where safe because the library is slow on single words."""
        data, offsets = unpack(pieces)
        is_string_boundary = ~self._is_safe_cut(data)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = True
        ids, _ = super().encode(pack_binary_array(data, offsets[is_string_boundary]))
        return ids, lengths_to_offsets(self._token_bytes.take(ids)).searchsorted(
            offsets
        )

    @staticmethod
    def _is_safe_cut(data: np.ndarray) -> np.ndarray:
        """Flag positions where whitespace begins or punctuation follows a letter or digit.

        The byte-level pre-tokenizer regex always ends a match at these positions, and only uses
        lookahead within whitespace.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            _filter_after_non_whitespace(data, (data == _SPACE) | (data == _NEWLINE))
        ] = True
        punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
        is_boundary[punctuation_positions] = _IS_ALPHANUMERIC[
            data[punctuation_positions - 1]
        ]
        return is_boundary


class _SentencePieceBackend:
    def __init__(self, spark: SparkSession, model: SentencePieceProcessor):
        self.vocabulary_size = model.get_piece_size()
        self._shipped = spark.sparkContext.broadcast(model)
        tokens = model.id_to_piece(list(range(self.vocabulary_size)))
        a_ids, b_ids, joined_ids = map(model.encode, ["a", "b", "a b"])
        has_multiword_tokens = any(
            _WORD_START in token.lstrip(_WORD_START) for token in tokens
        )
        self._may_cut = a_ids + b_ids == joined_ids and not has_multiword_tokens

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split on single interior spaces and drop them; the library prepends one to each piece."""
        spaces = _filter_after_non_whitespace(data, (data == _SPACE) & self._may_cut)
        spaces = spaces[~np.isin(spaces, offsets) & ~np.isin(spaces + 1, offsets)]
        spaces = spaces[data[spaces + 1] > _SPACE]
        is_boundary = np.zeros(len(data) - len(spaces) + 1, bool)
        is_boundary[spaces - np.arange(len(spaces))] = True
        return _split_at_boundaries(
            np.delete(data, spaces), offsets - spaces.searchsorted(offsets), is_boundary
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            self._shipped.value.encode(list(decode_utf8(pieces)), num_threads=1)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if not (
        isinstance(model, BPE)
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
    ):
        return False
    alters_text = tokenizer.normalizer is not None or pre_tokenizer.add_prefix_space
    alters_tokens = (
        model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
    )
    has_missing_bytes = None in map(model.token_to_id, ByteLevel.alphabet())
    has_unsafe_added_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or {*token.content} & {*f" \n{_PUNCTUATION}"}
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return not (
        alters_text or alters_tokens or has_missing_bytes or has_unsafe_added_tokens
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes in ``texts`` with the Unicode replacement character."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(decode_utf8(texts), pa.string())


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        lengths
    )


def _filter_after_non_whitespace(
    data: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the candidate positions whose preceding character is guaranteed not to be whitespace."""
    positions = np.flatnonzero(is_candidate[2:] & (data[1:-1] > _SPACE)) + 2
    multibyte_indices = np.flatnonzero(data[positions - 1] > 0x7F)
    suffixes = (
        data[positions[multibyte_indices] - 2].astype(np.int32) << 8
        | data[positions[multibyte_indices] - 1]
    )
    return np.delete(
        positions, multibyte_indices[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]
    )


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_array(data, boundaries), boundaries.searchsorted(offsets)
