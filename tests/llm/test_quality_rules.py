"""Tests for line-level cleaning: metrics against a pure-Python reference, and filtering of hand-written documents."""

import random
import re
from collections import Counter

from sluicebox.llm.quality_rules import clean_documents, quality_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    get_physical_plan,
    generate_text,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "b\t", "\n", "#| ", "\xa0😀 ", "\r\n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(120)]
    rows += [
        (200, "x " * 8),
        (201, "x " * 9),
        (202, "tick tock " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    assert collect_multiset(
        quality_report(make_documents_df(spark, rows)), *METRIC_COLUMNS
    ) == Counter(compute_expected_metrics(*row) for row in rows)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    first_paragraph = generate_text(1, 60)
    second_paragraph = (
        f"{generate_text(2, 60)} Our privacy policy came up, and the line breaks off"
    )
    lines = [
        "Home | News | Sport | Weather",
        "Read more »",
        first_paragraph,
        "",
        "a heading without an end",
        "BUY!! NOW!! $$$",
        second_paragraph,
        "“Really?”",
        "これは文です。",
        "© 2020 Somebody. All Rights Reserved.",
    ]
    report = quality_report(make_documents_df(spark, [(1, "\n".join(lines))])).first()
    assert (
        report.n_navigation_lines,
        report.n_punctuation_lines,
        report.n_boilerplate_lines,
    ) == (2, 2, 1)
    assert report.clean_text == "\n".join(
        [first_paragraph, "", second_paragraph, "“Really?”", "これは文です。"]
    )
    assert report.kept


def test_drops_documents_when_cleaning_removes_over_40_percent(spark):
    sentence = " ".join(f"w{i:03}" for i in range(24)) + "."
    rows = [
        (1, f"{sentence}\n{'x' * 80}"),
        (2, f"{sentence}\n{'x' * 81}"),
        (3, sentence),
        (4, "Too short."),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [(1, sentence, 120), (3, sentence, 120)]
    )


def test_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "docs"))
    cleaned_df = clean_documents(spark.read.parquet(str(tmp_path / "docs")))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(cleaned_df))
    assert cleaned_df.count() == 0
