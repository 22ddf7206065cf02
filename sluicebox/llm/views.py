"""Two feature views of a document for co-training: text content and page metadata."""

import zlib

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import offsets_to_parent_indices
from sluicebox.llm.batches import to_byte_buffer
from sluicebox.llm.words import TokenizedTexts

_WORD_HASH_BITS = 6
_CATEGORY_HASH_BUCKETS = 32
# Each ASCII character has a column, and all other bytes share one.
_BYTE_COLUMNS = 129
_LAYOUT_COLUMNS = 6

CONTENT_WIDTH = (1 << _WORD_HASH_BITS) + _BYTE_COLUMNS + 2
METADATA_WIDTH = _LAYOUT_COLUMNS + _CATEGORY_HASH_BUCKETS


def extract_content_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return square-root frequencies of hashed words and bytes, lexical diversity and the adjacent word repeat rate."""
    data, offsets = to_byte_buffer(texts)
    byte_ids = np.minimum(data, _BYTE_COLUMNS - 1)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=_BYTE_COLUMNS)
            for text in np.split(byte_ids, offsets[1:-1])
        ]
    )
    text_indices = offsets_to_parent_indices(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_counts = np.bincount(
        text_indices << _WORD_HASH_BITS | words.slots(_WORD_HASH_BITS),
        minlength=len(texts) << _WORD_HASH_BITS,
    )
    word_features = np.sqrt(word_counts.reshape(len(texts), -1) / n_words[:, None])
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.column_stack(
        [
            word_features,
            np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            word_features.sum(axis=1)
            / np.sqrt(np.minimum(n_words, 1 << _WORD_HASH_BITS)),
            np.bincount(text_indices[1:][is_repeat], minlength=len(texts)) / n_words,
        ]
    )


def extract_metadata_features(
    texts: pa.Array, words: TokenizedTexts, category_hashes: np.ndarray
) -> np.ndarray:
    """Return page size, layout and compression features, plus hashed categoricals such as source and language."""
    pages = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    page_stats = [
        (len(page), page.count(b"\n"), len(zlib.compress(page, 1))) for page in pages
    ]
    size, lines, compressed_size = np.log1p(page_stats).T
    bytes_per_word = size - np.log1p(np.diff(words.bounds))
    categories = np.zeros((len(texts), _CATEGORY_HASH_BUCKETS))
    np.put_along_axis(categories, category_hashes % _CATEGORY_HASH_BUCKETS, 0.1, axis=1)
    layout = [
        size / 4,
        (size / 8) ** 2,
        lines / 4,
        2 * (compressed_size - size),
        2 * bytes_per_word,
        bytes_per_word**2,
    ]
    return np.column_stack([*layout, categories])
