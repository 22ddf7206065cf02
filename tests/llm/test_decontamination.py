"""Tests that injected benchmark items are detected and that latent search has high recall against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm.decontamination import (
    DecontaminationConfig,
    LcsPattern,
    drop_leaks,
    find_leaks,
)
from sluicebox.llm.latent import TERM_BITS, fit_latent_space, iter_passages
from sluicebox.llm.words import ALPHANUMERIC_BYTE_MAP, hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEMS = [(i, generate_text(f"item{i}", 10 + i % 60)) for i in range(150)]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def make_contaminated_document(doc_id, passage):
    return (
        doc_id,
        f"{generate_text(f'before{doc_id}', doc_id % 97)} {passage} {generate_text(f'after{doc_id}', doc_id % 41)}",
    )


def collect_leak_pairs(result_df):
    return {
        (row.doc_id, leak.item_id) for row in result_df.collect() for leak in row.leaks
    }


def brute_force_leak_pairs(rows, min_fraction):
    """Return the (doc_id, item_id) pairs where a document window has at least `min_fraction` of the item's words in order."""
    patterns = [
        (item_id, LcsPattern(re.findall(r"\w+", text)))
        for item_id, text in BENCHMARK_ITEMS
    ]
    return {
        (doc_id, item_id)
        for doc_id, words in (
            (doc_id, re.findall(r"\w+", text)) for doc_id, text in rows
        )
        for item_id, pattern in patterns
        for min_length in [max(8, min_fraction * pattern.size)]
        if pattern.common_length(words) >= min_length
        and any(
            pattern.common_length(words[start : start + pattern.size * 3 // 2])
            >= min_length
            for start in range(len(words))
        )
    }


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    prev_row = [0] * (len(second) + 1)
    for char in first:
        row = [0]
        for j, other_char in enumerate(second):
            row.append(
                prev_row[j] + 1 if char == other_char else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    assert LcsPattern(first).common_length(second) == prev_row[-1]


def test_finds_verbatim_items_across_blocks_without_flagging_edge_cases(spark):
    rows = [
        make_contaminated_document(
            i, text.title().replace(".", "\n").replace("Ss", "ß")
        )
        for i, text in BENCHMARK_ITEMS
    ]
    rows += [
        (500, f"{generate_text('far', 20_000)} {BENCHMARK_ITEMS[3][1]}"),
        (501, "say Two Words now"),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            *BENCHMARK_ITEMS[:5],
            (900, None),
            (901, " ... "),
            (902, "two words"),
        ],
    )
    result_df = find_leaks(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        benchmark_df,
        DecontaminationConfig(block_bytes=30_000),
    )
    assert collect_leak_pairs(result_df) == {(i, i) for i, _ in BENCHMARK_ITEMS} | {
        (500, 3),
        (501, 902),
    }
    assert collect_multiset(result_df.filter("NOT contaminated"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_recall_of_reworded_items_against_brute_force(spark):
    rng = random.Random(0)
    reworded = [
        replace_random_words(text, i, int(len(text.split()) * rng.uniform(0.1, 0.4)))
        for i, text in BENCHMARK_ITEMS
    ]
    rows = [
        make_contaminated_document(i, text)
        for i, text in enumerate(reworded + [""] * 100)
    ]
    actual = collect_leak_pairs(
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    expected = brute_force_leak_pairs(rows, 0.6)
    assert len(expected) > 130
    assert len(actual & expected) >= 0.95 * len(expected)
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_partial_question_is_a_leak_only_with_its_answer(spark):
    question = " ".join(f"term{i}" for i in range(30))
    half_question = " ".join(question.split()[:15])
    benchmark_df = spark.createDataFrame(
        [(1, question, "Forty-two owls")], "item_id long, text string, answer string"
    )
    passages = {
        40: f"Forty-two owls: {half_question}",
        50: f"{half_question}? forty two OWLS",
        60: half_question,
        70: "forty two owls",
    }
    docs_df = make_documents_df(
        spark, [make_contaminated_document(*item) for item in passages.items()]
    )
    cleaned_df = drop_leaks(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_multiset(cleaned_df, "doc_id") == {(60,): 1, (70,): 1}


def test_finds_short_item_present_in_half_of_documents(spark):
    rows = [
        make_contaminated_document(i, BENCHMARK_ITEMS[4][1] * (i % 2))
        for i in range(600)
    ]
    actual = collect_leak_pairs(
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    assert actual == {(i, 4) for i in range(1, 600, 2)}


def test_finds_partial_items_present_in_a_third_of_documents(spark):
    words_by_size = {
        size: [f"term{size}x{pos}" for pos in range(size)] for size in (12, 30, 60)
    }
    prefixes = [
        " ".join(words[: size * 2 // 3]) for size, words in words_by_size.items()
    ]
    rows = [
        make_contaminated_document(
            i, f" {generate_text(i, 40)} ".join(prefixes) * (i % 3 == 0)
        )
        for i in range(900)
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            *((1000 + size, " ".join(words)) for size, words in words_by_size.items()),
        ],
    )
    actual = collect_leak_pairs(
        find_leaks(make_documents_df(spark, rows), benchmark_df)
    )
    assert actual == {
        (i, 1000 + size) for i in range(0, 900, 3) for size in words_by_size
    }


def test_subsequence_of_common_words_is_not_a_leak(spark):
    def make_sentence(prefix):
        return " ".join(f"of{pos} the{pos} {prefix}x{pos}" for pos in range(10))

    rows = [(i, make_sentence(f"doc{i}")) for i in range(300)] + [
        (300, make_sentence("item"))
    ]
    benchmark_df = make_benchmark_df(spark, [(1, make_sentence("item"))])
    exhaustive_config = DecontaminationConfig(min_cosine=0.01)
    assert collect_leak_pairs(
        find_leaks(make_documents_df(spark, rows), benchmark_df, exhaustive_config)
    ) == {(300, 1)}


def test_cosines_are_independent_of_doc_ids_in_large_corpus(spark):
    reworded = [
        make_contaminated_document(i, replace_random_words(text, i, 6))[1]
        for i, text in BENCHMARK_ITEMS[30:60]
    ]
    texts = reworded + [generate_text(i, 20_000) for i in range(50)]

    def compute_cosines(first_id):
        result_df = find_leaks(
            make_documents_df(spark, list(enumerate(texts, first_id))),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
        return {
            (row.doc_id - first_id, leak.item_id): leak.cosine
            for row in result_df.collect()
            for leak in row.leaks
        }

    baseline = compute_cosines(0)
    assert set(baseline) == {(i, 30 + i) for i in range(30)}
    assert compute_cosines(1000) == baseline


def test_latent_space_matches_exact_svd_of_passages(spark):
    rows = [(generate_text(i, 5 + 7 * i), 1 / (1 + i % 3)) for i in range(60)] + [
        (None, 1.0)
    ]
    words = hash_words(pa.array([text for text, _ in rows]), ALPHANUMERIC_BYTE_MAP)
    terms = np.unique(words.slots(TERM_BITS)[:400])
    idf = np.append(np.random.default_rng(0).uniform(1, 3, 1 << TERM_BITS), 0).astype(
        np.float32
    )
    matrix = [
        (passage[:, None] == terms).sum(axis=0)
        * idf[terms]
        * np.sqrt(rows[text_index][1] / (idf[passage] ** 2).sum())
        for batch in iter_passages(words)
        for text_index, passage in zip(
            batch.text,
            np.hstack([batch.cells[batch.first_cell], batch.cells[batch.second_cell]]),
        )
    ]
    expected = np.linalg.svd(matrix, full_matrices=False).Vh[:4]
    texts_df = spark.createDataFrame(rows, "text string, weight double").coalesce(2)
    fitted = (
        fit_latent_space(texts_df, terms, idf, rank=4, power_steps=6).coordinates[1:]
        / idf[terms, None]
    )
    assert np.abs(expected @ fitted[:, ::-1]) == pytest.approx(np.eye(4), abs=1e-4)


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS[:3])
        ).count()
        == 0
    )
    assert collect_multiset(
        find_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS[:3]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == {(False,): 3}
