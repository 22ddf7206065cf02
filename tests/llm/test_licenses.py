"""Tests for license scanning against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from sluicebox.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_matches(doc_id, text, threshold):
    words = split_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    bigrams = list(pairwise(words))
    stride = max(len(split_words(template_text)) - 1 for _, template_text in TEMPLATES)
    templates = [
        (label, set(pairwise(split_words(template_text))))
        for label, template_text in TEMPLATES
    ]
    template_matches = sorted(
        (start, label, overlap / len(template))
        for start in range(0, len(bigrams), stride)
        for label, template in templates
        if (overlap := len(template.intersection(bigrams[start : start + 2 * stride])))
        >= threshold * len(template)
    )
    phrase_starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {label for _, label, _ in template_matches},
        )
    ]
    score = max((containment for *_, containment in template_matches), default=0.0)
    start_range = min(phrase_starts, default=None), max(phrase_starts, default=None)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *start_range,
        *labels,
        score,
        tuple(template_matches),
    )


@pytest.mark.parametrize("containment", ["0.8", "0.5", "1"])
def test_finds_every_block_containing_a_template(spark, containment):
    rng = random.Random(containment)
    notices = [
        replace_random_words(template_text, i, i % 3)
        for i, (_, template_text) in enumerate(TEMPLATES * 3)
    ]
    notices = [
        notice.replace(" ", rng.choice([" ", "\n * ", "--"])) for notice in notices
    ]
    rows = [
        (i, f"{generate_text(i, i)} {notice} {generate_text(0, 9)}")
        for i, notice in enumerate(notices)
    ]
    rows += [
        (500, "MIT-License, mit_license; General Public\nLICENSE"),
        (501, "submit license MİT license"),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(
        make_documents_df(spark, rows), containment=float(containment)
    ).collect()
    actual = Counter((*row[:-1], tuple(map(tuple, row.matches))) for row in result)
    assert actual == Counter(
        brute_force_license_matches(*row, Fraction(containment)) for row in rows
    )


def test_detects_notice_without_license_name(spark):
    text = "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this program."
    result = scan_licenses(make_documents_df(spark, [(1, text)])).first()
    assert (result.base_labels, result.labels, result.first_word) == ("", "mit", None)


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [("short", "Unlicense")])
