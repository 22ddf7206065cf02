"""Find license notices with an exact set-similarity join between blocks of text and templates.

A token is a word bigram. A block *contains* a template if it has a large enough fraction of the template's
distinct tokens. Both sides are sorted by ascending token frequency in the corpus, so that the prefix, length and
positional filters of PPJoin (Xiao et al., 2008) leave few candidate pairs to verify. No Python runs on the executors.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from sluicebox.llm.columns import (
    concat_with_lookahead,
    let,
    literal_table,
    once,
    text_or_empty,
)
from sluicebox.llm.scratch import keep

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_TOKENS = 100_000

# Exact phrases that identify a license anywhere in a text, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs for common license notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per input row, with the licenses that its text mentions or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based.
    Blocks are twice as long as the longest template and overlap by half, so any notice fits in a single block
    regardless of line wrapping.

    - `n_words`: the word count.
    - `n_base`, `first_word`, `last_word`: the number of `phrases` matches, and the first and last start positions.
    - `base_labels`: the matched phrases' labels; `labels` adds the templates'. Distinct, sorted, comma-separated.
    - `matches`: the block-template pairs that meet the `containment` threshold; `score`: the highest containment, or 0.

    Null or empty text has no words and no labels. Rows are scanned independently, so null and duplicate ids pass
    through. Other columns are ignored, and empty input gives an empty result.
    """
    template_tokens = [
        [" ".join(pair) for pair in pairwise(_tokenize(text))] for _, text in templates
    ]
    if not (
        phrases and template_tokens and all(template_tokens) and 0 < containment <= 1
    ):
        raise ValueError(
            "needs phrases, templates of at least two words, and a containment above 0 and up to 1"
        )
    if sum(map(len, template_tokens)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_TOKENS} tokens; scan for some at a time"
        )
    vocabulary = sorted(set().union(*template_tokens))

    scanned = keep(_scan_documents(docs, vocabulary, phrases))
    hits = scanned.select("row_id", inline("hits"))
    frequency = dict(hits.groupBy("token").count().collect())
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda token: frequency.get(token, 0))
        )
    }
    ranked_templates = [
        (label, sorted({ranks[token] for token in tokens}))
        for (label, _), tokens in zip(templates, template_tokens)
    ]
    matches = _containment_join(
        _build_token_blocks(hits, ranks, max(map(len, template_tokens))),
        ranked_templates,
        Fraction(str(containment)),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    matches_or_empty = coalesce("matches", array())
    return scanned.join(matches, "row_id", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", matches_or_empty["label"])).alias(
            "labels"
        ),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        matches_or_empty.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract word counts, phrase matches and template tokens in a single pass over the texts.

    Tokens that appear in no template cannot contribute to containment and are dropped.
    """

    def find_phrase_matches(phrase: str, words: Column) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            is_match = reduce(
                and_,
                (
                    get(words, start + offset) == word
                    for offset, word in enumerate(_tokenize(phrase))
                ),
            )
            return when(
                is_match,
                struct(start.alias("start"), lit(phrases[phrase]).alias("label")),
            )

        matches = array_compact(transform(words, match_at))
        return when(array_contains(words, _tokenize(phrase)[0]), matches).otherwise(
            array()
        )

    def match_token(token: Column, start: Column) -> Column:
        return when(
            token.isin(vocabulary), struct(start.alias("start"), token.alias("token"))
        )

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            concat(*(find_phrase_matches(phrase, words) for phrase in phrases)).alias(
                "places"
            ),
            array_compact(
                transform(concat_with_lookahead(words, 1), match_token)
            ).alias("hits"),
        )

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    scanned = docs.select(
        "doc_id",
        once(
            let(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), scan_words)
        ).alias("found"),
    )
    return scanned.select(
        monotonically_increasing_id().alias("row_id"), "doc_id", "found.*"
    )


def _build_token_blocks(
    hits: DataFrame, ranks: Mapping[str, int], stride: int
) -> DataFrame:
    """Group token hits into overlapping blocks and return each block's sorted, distinct token ranks."""
    rows = [{"token": token, "rank": rank} for token, rank in ranks.items()]
    rank_lookup = literal_table(hits.sparkSession, rows, "token string, rank int")
    block_start = col("start") - col("start") % stride
    return (
        hits.join(broadcast(rank_lookup), "token")
        .select(
            "row_id",
            "rank",
            explode(array(block_start - stride, block_start)).alias("block_start"),
        )
        .filter(col("block_start") >= 0)
        .groupBy("row_id", "block_start")
        .agg(sort_array(collect_set("rank")).alias("block"))
    )


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, list[int]]], threshold: Fraction
) -> DataFrame:
    # Prefix filter: a matching block must have at least one of the template's `size - min_overlap + 1` rarest tokens.
    rows = [
        {
            "label": label,
            "template": ranks,
            "needed": min_overlap,
            "template_place": position,
            "rank": rank,
        }
        for label, ranks in templates
        for min_overlap in [math.ceil(threshold * len(ranks))]
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
    ]
    schema = (
        "label string, template array<int>, needed int, template_place int, rank int"
    )
    prefixes = literal_table(blocks.sparkSession, rows, schema)

    length_filter = size("block") >= col("needed")
    positional_filter = size("block") - col("block_place") >= col("needed")
    is_first_match = ~arrays_overlap(
        F.slice("template", 1, col("template_place")), "block"
    )
    overlap = size(array_intersect("block", "template"))
    match = struct(
        "block_start", "label", (overlap / size("template")).alias("containment")
    )
    return (
        blocks.select("*", posexplode("block").alias("block_place", "rank"))
        .join(broadcast(prefixes), "rank")
        .filter(
            length_filter
            & positional_filter
            & is_first_match
            & (overlap >= col("needed"))
        )
        .groupBy("row_id")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
