"""Convert texts to sets of word shingles, with each shingle encoded as a 64-bit token."""

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import lengths_to_offsets, enumerate_ragged, mix64
from sluicebox.llm.words import NON_SPACE_BYTE_MAP, hash_words

_HASH_BITS = 56
_MAX_ENCODED_LENGTH = 127


def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all `width`-word shingles and per-text offsets. Shorter non-blank texts get one shingle.

    A token packs 7 bits of inverted length above a 56-bit hash, so long shingles, which tend to be rare, sort first.
    """
    words = hash_words(texts, NON_SPACE_BYTE_MAP)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_idx, shingle_idx = enumerate_ragged(shingle_counts)
    starts = words.bounds[text_idx] + text_idx * (width - 1) + shingle_idx

    pad_indices = np.repeat(words.bounds[1:], width - 1)
    word_hashes = np.insert(words.hashes, pad_indices, 0)
    word_lengths = np.insert(words.lengths, pad_indices, 0)
    hashes, lengths = word_hashes, word_lengths
    for step in range(1, width):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[step:]
        lengths = lengths[:-1] + word_lengths[step:]
    inverted_lengths = (
        _MAX_ENCODED_LENGTH - np.minimum(lengths[starts], _MAX_ENCODED_LENGTH)
    ).view(np.uint64)
    return inverted_lengths << _HASH_BITS | mix64(hashes[starts]) >> (
        64 - _HASH_BITS
    ), lengths_to_offsets(shingle_counts)


def to_sorted_sets(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's deduplicated tokens in ascending order, and the updated offsets."""
    tokens = tokens.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return tokens[distinct_indices], np.searchsorted(distinct_indices, offsets)
