"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

All rules form a single expression over each document's text, so no shuffle or Python UDF is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sluicebox.llm.columns import (
    concat_with_lookahead,
    let,
    once,
    text_or_empty,
    unpack_with_text,
    pack_row,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISY_PUNCTUATION_PATTERN = r"[#*$%&<>!?]"
_SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"\|| [»›>•·/] "
# Repetition is measured on word 8-grams, built by doubling: 1 + 1, 2 + 2, 4 + 4.
_NGRAM_DOUBLING_OFFSETS = (1, 2, 4)
_NGRAM_SIZE = 8

# Navigation link labels that appear on a line of their own.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for removing lines and rejecting documents."""

    menu_labels: tuple[str, ...] = MENU_LABELS
    # A line with at least one separator per this many characters is treated as a menu.
    menu_item_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Longer lines are assumed to be prose that only mentions a boilerplate phrase.
    boilerplate_line_chars: int = 200
    # A line fails if its count of symbols, exclamation marks and question marks exceeds both of these limits.
    free_marks: int = 3
    max_mark_percent: int = 10
    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost_percent: int = 40


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, raw text metrics, the cleaned text and the filter result for each input row.

    - `n_words`, `word_chars`: number of words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by 8-grams that occur more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: the base checks passed and cleaning removed at most `max_lost_percent` of the characters.
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: removed lines, by first violated rule.
    - `lost_share`, `clean_text`: the fraction of characters in the removed lines, and the text without them.

    Null text is treated as empty, and empty text is rejected. Blank lines are preserved. Rows are evaluated
    independently, so null and duplicate ids pass through. Other columns are ignored; empty input returns no rows.
    """
    return docs.select("doc_id", once(_assess_quality(rules)).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that `quality_report` marks as `kept`, with all their columns and the cleaned text."""
    assessed = docs.select(pack_row(), once(_assess_quality(rules)).alias("verdict"))
    return unpack_with_text(assessed.filter("verdict.kept"), col("verdict.clean_text"))


def first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line violates, or null if it passes all rules."""

    def evaluate_rules(length: Column) -> Column:
        short_line = when(length <= rules.boilerplate_line_chars, lower(line))
        is_label = btrim(short_line, lit(" \t\r.…:»›>")).isin(*rules.menu_labels)
        is_menu = (
            regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)).cast("long")
            * rules.menu_item_chars
            >= length
        )
        has_boilerplate = short_line.rlike(
            "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate_phrases) or "(?!)"
        )
        allowed_marks = greatest(
            lit(rules.free_marks), length * rules.max_mark_percent / 100
        )
        has_excess_punctuation = (
            regexp_count(line, lit(_NOISY_PUNCTUATION_PATTERN)) > allowed_marks
        )
        return (
            when(~line.rlike(_WORD_PATTERN), None)
            .when(is_label | is_menu, "navigation")
            .when(has_boilerplate, "boilerplate")
            .when(
                has_excess_punctuation | ~line.rlike(_SENTENCE_END_PATTERN),
                "punctuation",
            )
        )

    return let(F.length(line).cast("long"), evaluate_rules)


def _assess_quality(rules: QualityRules) -> Column:
    text = text_or_empty()
    lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_violated_rule(line, rules).alias("broken")
        ),
    )
    word_stats = let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), _word_statistics)
    return let(
        word_stats,
        lambda word_stats: let(
            lines, lambda lines: _build_quality_result(text, word_stats, lines, rules)
        ),
    )


def _build_quality_result(
    text: Column, word_stats: Column, lines: Column, rules: QualityRules
) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return F.length(array_join(selected_lines["text"], "")).cast("long")

    def count_violations(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["broken"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    n_words = word_stats["n_words"]
    n_repeat_words = word_stats["n_repeat_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(_WORD_PATTERN))
    removed_chars = count_chars(
        F.filter(lines, lambda line: line["broken"].isNotNull())
    )
    total_chars = count_chars(lines)
    return struct(
        n_words.alias("n_words"),
        word_stats["word_chars"].alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_lost_percent * total_chars)
        ).alias("kept"),
        *map(count_violations, ("navigation", "boilerplate", "punctuation")),
        (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
        array_join(
            F.filter(lines, lambda line: line["broken"].isNull())["text"], "\n"
        ).alias("clean_text"),
    )


def _word_statistics(words: Column) -> Column:
    windows = words
    for offset in _NGRAM_DOUBLING_OFFSETS:
        windows = let(
            windows, lambda ngrams, offset=offset: concat_with_lookahead(ngrams, offset)
        )
    windows = F.slice(windows, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        let(windows, _count_repeated_ngram_words).cast("long").alias("n_repeat_words"),
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, for O(n log n) in text length."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, idx - 1)["text"], get(sorted_ngrams, idx + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, idx: least(lit(_NGRAM_SIZE), get(starts, idx + 1) - start),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words)
    )
