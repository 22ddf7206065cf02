"""Tests for the utilities shared by the LLM operators."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm.batches import sum_over_tasks
from sluicebox.llm.scratch import keep, scratch_tables
from sluicebox.llm.words import ALPHANUMERIC_BYTE_MAP, NON_SPACE_BYTE_MAP, hash_words

TEXTS = st.lists(
    st.none() | st.text("aaaaaaAbé\x00.\n ", max_size=60), min_size=1, max_size=8
)


@given(
    TEXTS,
    st.sampled_from(
        [(NON_SPACE_BYTE_MAP, rb"\S+"), (ALPHANUMERIC_BYTE_MAP, rb"[a-z0-9\x80-\xff]+")]
    ),
)
def test_hashes_are_equal_iff_words_are_equal(texts, tokenization):
    byte_map, pattern = tokenization
    hashed = hash_words(pa.array(["skipped", *texts], pa.string())[1:], byte_map)
    words_per_text = [
        re.findall(pattern, (text or "").encode().lower()) for text in texts
    ]
    words = [word for text_words in words_per_text for word in text_words]
    assert np.diff(hashed.bounds).tolist() == list(map(len, words_per_text))
    assert hashed.lengths.tolist() == list(map(len, words))
    assert (
        len(set(words))
        == len(set(hashed.hashes))
        == len(set(zip(words, hashed.hashes)))
    )


def test_arrays_are_summed_over_tasks_and_chunks(spark):
    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 20_000, minlength=20_000)
                for batch in batches
            ),
            np.zeros(1),
        )

    assert (
        sum_over_tasks(
            spark.range(60_000, numPartitions=4), compute_histogram, (100, 200)
        )
        == 3
    ).all()


def test_scratch_tables_are_deleted_on_exit_and_kept_tables_persist(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        files = scratch_df.inputFiles()
        persisted_df = keep(scratch_df)
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert persisted_df.count() == 5
