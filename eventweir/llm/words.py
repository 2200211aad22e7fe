"""Split batches of texts into dictionary-encoded words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventweir.llm.arrays import sum_lists, pack_binary_array, unpack


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    single_bytes = (bytes([value]) for value in range(256))
    return b"".join(
        b" " if is_separator(byte) else byte.lower() for byte in single_bytes
    )


WHITESPACE_TRANSLATION = _build_translation_table(bytes.isspace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class TokenizedTexts(NamedTuple):
    """Words of consecutive texts as ``indexes`` into a ``vocabulary``, with per-text word counts."""

    vocabulary: pa.Array
    indexes: np.ndarray
    lengths: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Normalize a binary text column with ``translation_table`` and split it into words."""
    data, offsets = unpack(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    tokens = pc.split_pattern(pack_binary_array(normalized, offsets), " ")
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    dict_array = tokens.values.filter(is_word).dictionary_encode()
    lengths = sum_lists(is_word, tokens.offsets.to_numpy())
    return TokenizedTexts(dict_array.dictionary, dict_array.indices.to_numpy(), lengths)
