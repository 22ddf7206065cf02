"""Pack tokenized documents by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks whose lengths follow the binary decomposition of its token count. Each chunk is
a training sequence, and sequences of equal length form a bucket from which batches are sampled. This avoids
padding and truncation, and no sequence crosses a document boundary.
"""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)
from tokenizers import Tokenizer

from sluicebox.llm.arrays import lengths_to_offsets, enumerate_ragged
from sluicebox.llm.batches import (
    Batches,
    to_binary_array,
    broadcast_compressed,
    to_byte_buffer,
    iter_text_slices,
)
from sluicebox.llm.columns import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 64
_WORDS_PER_CALL = 250
_MAX_BUCKETS = 32


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split the token ids into chunks, longest first.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`, which
    can be read with `numpy.frombuffer(ids, TOKEN_ID_DTYPE)`. `word_by_word` encodes each distinct word only once.
    This is many times faster, and produces the same ids if the tokenizer drops whitespace and no token spans it.

    Null or empty text produces one chunk containing only `eos_token_id`. Rows are processed independently, so null
    and duplicate document ids pass through. Other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # Each Python worker uses its own copy of the dictionary to cache encoded words.
    load_broadcast = broadcast_compressed(docs.sparkSession, (driver_tokenizer, {}))

    def chunk_batches(batches: Batches) -> Batches:
        tokenizer, word_cache = load_broadcast()
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            texts = batch["text"]
            ids, offsets = (
                _encode_texts_by_word(texts, tokenizer, word_cache)
                if word_by_word
                else _encode_texts(texts, tokenizer)
            )
            doc_tokens = np.diff(offsets) + 1
            doc_idx, start, length = _power_of_two_chunks(doc_tokens, max_length)
            chunks = to_binary_array(
                np.insert(ids, offsets[1:], eos_token_id), lengths_to_offsets(length)
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                chunks,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def bucket_sequences(chunks: DataFrame, shards: int = 1 << 20) -> DataFrame:
    """Assign each chunk its own sequence, adding `bucket` (log2 of its length), `sequence_id` and `offset` (0).

    Each bucket is hash-partitioned into `shards`, which mixes the documents and prevents the largest bucket from
    being processed by a single task. Sequence ids are unique and deterministic, but not consecutive.
    """
    bucket = bit_count(col("length") - 1)
    shard = pmod(xxhash64("doc_id", "start"), lit(shards))
    row_idx = (
        row_number().over(
            Window.partitionBy(bucket, shard).orderBy("doc_id", "start", "doc_tokens")
        )
        - 1
    )
    sequence_id = (row_idx.cast("long") * shards + shard) * _MAX_BUCKETS + bucket
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": lit(0).cast("long"), "bucket": bucket}
    )


def _power_of_two_chunks(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each chunk, in text order."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // sizes
    counts[:, 1:] %= 2
    flat_idx, _ = enumerate_ragged(counts.ravel())
    doc_idx = flat_idx // len(sizes)
    length = sizes[flat_idx % len(sizes)]
    return (
        doc_idx,
        lengths_to_offsets(length)[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
        length,
    )


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), lengths_to_offsets(
        np.array([len(token_ids) for token_ids in ids])
    )


def _encode_texts_by_word(
    texts: pa.Array, tokenizer: Tokenizer, word_cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = list(map(word_cache.get, distinct_words))
    uncached_indices = [idx for idx, ids in enumerate(encoded) if ids is None]
    for batch_start in range(0, len(uncached_indices), _WORDS_PER_CALL):
        indices = uncached_indices[batch_start : batch_start + _WORDS_PER_CALL]
        new_words = [distinct_words[idx] for idx in indices]
        for idx, word, ids in zip(
            indices, new_words, _encode_word_batch(new_words, tokenizer)
        ):
            encoded[idx] = ids
            if (
                len(word_cache) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_CHARS
            ):
                word_cache[word] = ids

    data, word_offsets = to_byte_buffer(
        pa.array(encoded, pa.large_binary()).take(words.indices)
    )
    return (
        data.view(TOKEN_ID_DTYPE),
        word_offsets[word_lists.offsets.to_numpy()] // TOKEN_ID_DTYPE.itemsize,
    )


def _encode_word_batch(words: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Return each word's token ids as bytes. Encoding one joined string is faster than encoding a list of words."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    word_starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    byte_offsets = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
    return [ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())]
