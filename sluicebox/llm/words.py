"""Tokenize batches of texts into 64-bit word hashes without allocating a string per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import lengths_to_offsets, enumerate_ragged, mix64
from sluicebox.llm.batches import to_byte_buffer

# A byte map translates each byte to its normalized form, or to a space if it is a word delimiter.
# Both maps lowercase A-Z and leave non-ASCII characters unchanged.
_SPACE = ord(" ")
_LOWERCASE_BYTE_MAP = bytes(range(256)).lower()
NON_SPACE_BYTE_MAP = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in _LOWERCASE_BYTE_MAP
)
ALPHANUMERIC_BYTE_MAP = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE
    for byte in _LOWERCASE_BYTE_MAP
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flat arrays of each word's hash, first 8 bytes and length for a batch of texts, with per-text word offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def slots(self, bits: int) -> np.ndarray:
        """Return each word's bucket index in a hash table of `2 ** bits` entries."""
        return (self.hashes >> (64 - bits)).astype(np.int32)

    def stem_slots(self, bits: int, stem_bytes: int) -> np.ndarray:
        """Like `slots`, but hash only the first `stem_bytes` bytes, so words with the same prefix share a bucket."""
        return (mix64(self.heads & _LOW_BYTE_MASKS[stem_bytes]) >> (64 - bits)).astype(
            np.int32
        )


def hash_words(texts: pa.Array, byte_map: bytes) -> TokenizedTexts:
    """Tokenize each text in full and hash its words. A null text yields no words."""
    data, text_offsets = to_byte_buffer(texts)
    normalized = data.tobytes().translate(byte_map) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != _SPACE
    continues_word = np.concatenate(([False], in_word[1:] & in_word[:-1]))
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    parent_idx, chunk_idx = enumerate_ragged(n_extra_chunks)
    word_idx = long_words[parent_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    chunk_hashes = mix64(
        uint64_view[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(chunk_hashes + byte_offsets.view(np.uint64)),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return TokenizedTexts(
        mix64(hashes + lengths.view(np.uint64)),
        prefixes,
        lengths,
        np.searchsorted(starts, text_offsets),
    )
