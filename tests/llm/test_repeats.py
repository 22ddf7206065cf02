"""Tests for suffix-array deduplication against a brute-force count of every byte window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from sluicebox.llm.repeats import find_repeats, remove_repeats
from sluicebox.llm.suffix_sort import suffix_array
from sluicebox.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_repeats(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    expected = Counter()
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = True
        runs = [
            list(positions)
            for is_repeat, positions in groupby(
                range(len(text)), repeat_mask.__getitem__
            )
            if is_repeat
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        expected[
            doc_id,
            len(text),
            tuple((run[0], run[-1] + 1) for run in runs),
            remaining_bytes,
        ] += 1
    return expected


def collect_repeats(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def test_matches_brute_force_on_duplicates_near_duplicates_and_edge_cases(spark):
    original = generate_text(1, 400)
    passage = generate_text(2, 200).encode("ascii", "ignore").decode()
    rows = [
        *((i, replace_random_words(original, i, i % 12)) for i in range(30)),
        (100, f"<{passage[:200]}>"),
        (101, f"[{passage[:200]}]"),
        (102, f"<{passage[300:499]}>"),
        (103, f"[{passage[300:499]}]"),
        (104, passage[600:750]),
        (105, passage[750:900]),
        (106, passage[600:900]),
        (107, f"{generate_text(3, 50)} and again {generate_text(3, 50)}"),
        (108, "q" * 200),
        (109, "r" * 201),
        (110, "é" * 150 + "è"),
        (111, "ab" * 40_000 + "c" + "ab" * 150 + "d" + "ab" * 99),
        (
            112,
            "".join(
                f"the same phrase comes again and again and again {i % 95:02}"
                for i in range(99)
            ),
        ),
        *EDGE_CASE_ROWS,
    ]
    assert collect_repeats(
        find_repeats(make_documents_df(spark, rows))
    ) == brute_force_repeats(rows, 200)


@pytest.mark.parametrize("size", [11, 40])
def test_splitting_skewed_buckets_preserves_result(spark, size):
    rng = random.Random(size)
    shared_text = generate_text(4, 12)
    noise = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(300)]
    rows = [(i, noise[i] + shared_text[: 5 + i % 70] + noise[-i]) for i in range(150)]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = collect_repeats(
            find_repeats(make_documents_df(spark, rows), size, bucket_segments=3)
        )
    assert result == brute_force_repeats(rows, size)


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    shared_text = generate_text(5, 60)
    rows = [
        (1, f"first é{shared_text}é end"),
        (2, f"second ɩ{shared_text}è fin"),
        (3, shared_text),
        (4, "alone"),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df, "doc_id", "text", "n_chars") == Counter(
        [
            (1, "first  end", 10),
            (2, "second  fin", 11),
            (4, "alone", 5),
            (5, None, None),
        ]
    )


def test_empty_table(spark):
    assert find_repeats(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("width", [8, 64, 200])
def test_deep_shallow_sort_matches_builtin_sort(width):
    rng = np.random.default_rng(width)
    suffixes = np.where(
        rng.random((500, width)) < 1.5 / width, rng.integers(0, 256, (500, width)), 7
    ).astype("u1")
    bucket_bounds = np.array([0, 1, 3, 300, 500])
    order, lcp_lengths = suffix_array(suffixes, bucket_bounds)
    sorted_suffixes = [bytes(row) for row in suffixes[order]]
    assert sorted_suffixes == [
        row
        for start, end in zip(bucket_bounds, bucket_bounds[1:])
        for row in sorted(map(bytes, suffixes[start:end]))
    ]
    for prev_row, row, length in zip(
        sorted_suffixes, sorted_suffixes[1:], lcp_lengths[1:]
    ):
        assert prev_row[:length] == row[:length] and (
            length == width or prev_row[length] != row[length]
        )
