"""Tests that packing preserves the tokenizer's token IDs exactly."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluicebox.llm.packing import TOKEN_ID_DTYPE, bucket_sequences, tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents_df


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_split_document(doc_id, token_ids, chunk_length):
    start = 0
    while start < len(token_ids):
        while chunk_length > len(token_ids) - start:
            chunk_length //= 2
        yield doc_id, start, chunk_length, len(token_ids), np.array(
            token_ids[start : start + chunk_length], TOKEN_ID_DTYPE
        ).tobytes()
        start += chunk_length


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_splits_token_ids_into_power_of_two_chunks(spark, name, word_by_word):
    rng = random.Random(0)
    symbols = [*"ab1.'s  \n\t\x1c\x85\xa0 ́Σİ中😀", "'ll", "<|endoftext|>"]
    rows = [(i, "".join(rng.choices(symbols, k=i))) for i in range(200)]
    rows += [(300, "a " * 2047), (301, "a " * 2048), *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter(
        chunk
        for doc_id, text in rows
        for chunk in reference_split_document(
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            2048,
        )
    )
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows),
        tokenizer_file(name),
        1,
        word_by_word=word_by_word,
    )
    assert (
        Counter((*row[:-1], bytes(row.ids)) for row in chunks_df.collect()) == expected
    )


def test_each_chunk_gets_unique_sequence_id_independent_of_partitioning(spark):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer_file("word_bpe_49k.json"),
        1,
        64,
        word_by_word=True,
    )
    columns = ("doc_id", "start", "length", "bucket", "offset", "sequence_id")
    sequences = collect_multiset(bucket_sequences(chunks_df, shards=4), *columns)
    assert len({row[-1] for row in sequences}) == chunks_df.count()
    assert all(
        length == 2**bucket <= 64 and offset == 0
        for _, _, length, bucket, offset, _ in sequences
    )
    assert (
        collect_multiset(bucket_sequences(chunks_df.repartition(5), shards=4), *columns)
        == sequences
    )


def test_empty_table_and_invalid_max_length(spark):
    docs_df = make_documents_df(spark, [])
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    assert bucket_sequences(tokenize_and_chunk(docs_df, tokenizer_path, 1)).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(docs_df, tokenizer_path, 1, max_length=1000)
