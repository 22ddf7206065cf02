"""Detect benchmark items in documents, including paraphrases, using latent semantic retrieval.

The benchmark is processed in size-bounded blocks. For each block, a latent space is fitted to its passages and all
corpus passages. Every document passage is then projected and compared with the item passages by cosine similarity.
Each hit is verified using the word-level longest common subsequence (LCS) and a check for the item's answer nearby.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    sort_array,
    struct,
)

from sluicebox.llm.batches import Batches, iter_text_slices
from sluicebox.llm.columns import ROW_KEY, literal_table, row_key, pack_row
from sluicebox.llm.latent import (
    PASSAGE_WORDS,
    TERM_BITS,
    LatentSpace,
    compute_corpus_statistics,
    fit_latent_space,
    iter_passages,
)
from sluicebox.llm.scratch import keep, scratch_tables
from sluicebox.llm.words import ALPHANUMERIC_BYTE_MAP, TokenizedTexts, hash_words

_LEAK_FIELDS = ["item_id", "first_word", "cosine", "lcs_share", "answer_found"]
_LEAKS_SCHEMA = "id long, version long, item_id long, first_word long, cosine double, lcs_share double, answer_found boolean"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Candidate retrieval settings and the thresholds for reporting a leak."""

    rank: int = 128
    block_bytes: int = 250_000
    # The minimum LCS fraction for a leak, times the guaranteed 75% overlap between two passages.
    min_cosine: float = 0.3
    # The fraction of an item's words that must appear in order, within a window 1.5 times its length.
    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.4
    min_answer_share: float = 0.8
    # Reject matches that are too short, or whose words are much more common than the item's average.
    min_lcs_words: int = 8
    min_relative_idf: float = 0.6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, `contaminated` and `leaks` (the best match per leaked item).

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the last quarter of the text.
    Each leak has `item_id`, `first_word`, `cosine`, `lcs_share` and `answer_found`. Case and punctuation are ignored.

    Documents with null, empty or wordless text are clean, and such items match nothing. Rows are searched
    independently, so null and duplicate ids pass through. Other columns are ignored. With an empty benchmark all
    documents are clean, and empty input produces an empty result.
    """
    joined = docs.select("doc_id", *row_key()).join(
        _compute_leaks(docs, benchmark, settings), ROW_KEY, "left"
    )
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    packed = docs.select(pack_row(), *row_key())
    return packed.join(
        _compute_leaks(docs, benchmark, settings), ROW_KEY, "left_anti"
    ).select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    texts = docs.select(*row_key(), lower("text").alias("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        block_results = [literal_table(docs.sparkSession, [], _LEAKS_SCHEMA)]
        for block in _iter_benchmark_blocks(benchmark, settings.block_bytes):
            words = hash_words(
                pa.array([item.text for item in block], pa.string()),
                ALPHANUMERIC_BYTE_MAP,
            )
            statistics = compute_corpus_statistics(texts, words)
            training_texts = _build_training_texts(
                texts, statistics.n_words, block, len(words.hashes)
            )
            space = fit_latent_space(
                training_texts,
                np.unique(words.slots(TERM_BITS)),
                statistics.idf,
                settings.rank,
            )
            block_results.append(
                materialize(
                    texts.mapInArrow(
                        _BenchmarkMatcher(block, words, space, settings).run,
                        _LEAKS_SCHEMA,
                    )
                )
            )
        leaks = sort_array(collect_set(struct(*_LEAK_FIELDS)))
        return keep(
            reduce(DataFrame.union, block_results)
            .groupBy(ROW_KEY)
            .agg(leaks.alias("leaks"))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield size-bounded blocks of deduplicated items, skipping items with no words."""
    answer = (
        lower("answer") if "answer" in benchmark.columns else lit(None).cast("string")
    )
    items = benchmark.select(
        col("item_id").cast("long"), lower("text").alias("text"), answer.alias("answer")
    )
    valid_items = items.filter(col("text").rlike(r"[a-z0-9]|[^\x00-\x7F]")).distinct()
    block, size = [], 0
    for item in valid_items.orderBy(valid_items.columns).toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _build_training_texts(
    texts: DataFrame, n_corpus_words: int, block: list[Row], n_block_words: int
) -> DataFrame:
    """Union all documents with the block's items, weighted so that neither side dominates the fit."""
    weighted = texts.select(
        "text", lit(n_block_words / max(1, n_corpus_words)).alias("weight")
    )
    items = [{"text": item.text, "weight": 1.0} for item in block]
    return weighted.union(
        literal_table(texts.sparkSession, items, "text string, weight double")
    )


class LcsPattern:
    """A sequence preprocessed for the bit-parallel longest common subsequence algorithm (Crochemore et al., 2001)."""

    def __init__(self, words: Sequence):
        self.size = len(words)
        self._places: dict = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def common_length(self, words: Sequence) -> int:
        unmatched = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self.size - unmatched.bit_count()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    text: LcsPattern
    answer: LcsPattern
    weight_shares: dict[int, float]


class _BenchmarkMatcher:
    """Matches one benchmark block against any partition of the corpus."""

    def __init__(
        self,
        block: list[Row],
        words: TokenizedTexts,
        space: LatentSpace,
        settings: DecontaminationConfig,
    ):
        self._space = space
        self._settings = settings
        self._items = []
        answers = hash_words(
            pa.array([item.answer for item in block], pa.string()),
            ALPHANUMERIC_BYTE_MAP,
        )
        idf = np.sqrt(space.squared_idf[words.slots(TERM_BITS)])
        for item_idx, item in enumerate(block):
            item_slice = slice(*words.bounds[item_idx : item_idx + 2])
            text = words.hashes[item_slice].tolist()
            answer = answers.hashes[slice(*answers.bounds[item_idx : item_idx + 2])]
            idf_by_word = dict(zip(text, idf[item_slice].tolist()))
            total_idf = sum(idf_by_word.values())
            weight_shares = {
                word: value / total_idf for word, value in idf_by_word.items()
            }
            fallback_answer = text[len(text) * 3 // 4 :]
            self._items.append(
                _BenchmarkItem(
                    item.item_id,
                    LcsPattern(text),
                    LcsPattern(answer.tolist() or fallback_answer),
                    weight_shares,
                )
            )

        passage_batches = list(iter_passages(words))
        self._item_of = np.concatenate([passages.text for passages in passage_batches])
        projected = np.vstack([space.project(passages) for passages in passage_batches])
        # Projection preserves only part of a passage's norm. Rescale so that an identical passage has a cosine of 1.
        queries = projected / np.maximum(
            (projected**2).sum(axis=1, keepdims=True), 1e-6
        )
        # An item shorter than a passage is diluted by the surrounding words, so it cannot reach as high a cosine.
        fill_ratio = np.minimum(np.diff(words.bounds)[self._item_of] / PASSAGE_WORDS, 1)
        self._least_cosines = (settings.min_cosine * np.sqrt(fill_ratio)).astype(
            np.float32
        )
        self._queries = np.ascontiguousarray(queries.T / self._least_cosines)

    def run(self, batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            words = hash_words(batch["text"], ALPHANUMERIC_BYTE_MAP)
            best_matches = {}
            for row_idx, item_idx, first_start, last_start, cosine in self._candidates(
                words
            ):
                item = self._items[item_idx]
                text = words.hashes[words.bounds[row_idx] : words.bounds[row_idx + 1]]
                if match := self._check(
                    item,
                    text,
                    first_start - words.bounds[row_idx],
                    last_start - words.bounds[row_idx],
                ):
                    start, lcs_share, answer_found = match
                    leak = (
                        row_idx,
                        item.item_id,
                        start,
                        cosine,
                        lcs_share,
                        answer_found,
                    )
                    best_matches[row_idx, item_idx] = max(
                        best_matches.get((row_idx, item_idx), leak),
                        leak,
                        key=lambda leak: leak[-2:],
                    )
            if best_matches:
                row_indices, item_ids, *other_columns = zip(*best_matches.values())
                keys = [batch[name].take(list(row_indices)) for name in ROW_KEY]
                columns = [
                    *keys,
                    pa.array(item_ids, pa.int64()),
                    *map(pa.array, other_columns),
                ]
                yield pa.record_batch(columns, [*ROW_KEY, *_LEAK_FIELDS])

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple]:
        """Yield runs of passages similar to an item: row and item index, first and last passage offset, max cosine."""
        hits = []
        for passages in iter_passages(words):
            scores = self._space.project(passages) @ self._queries
            matched_passages = np.flatnonzero(scores.max(axis=1) >= 1)
            hit_idx, query_idx = np.nonzero(scores[matched_passages] >= 1)
            cosines = (
                scores[matched_passages[hit_idx], query_idx]
                * self._least_cosines[query_idx]
            )
            hits.append(
                (
                    passages.text[matched_passages[hit_idx]],
                    self._item_of[query_idx],
                    passages.first_word[matched_passages[hit_idx]],
                    cosines,
                )
            )
        if any(len(hit[0]) for hit in hits):
            row_idx, item_idx, start, cosine = map(np.concatenate, zip(*hits))
            order = np.lexsort((start, item_idx))
            row_idx, item_idx, start, cosine = (
                row_idx[order],
                item_idx[order],
                start[order],
                cosine[order],
            )
            is_boundary = (
                (np.diff(row_idx) != 0)
                | (np.diff(item_idx) != 0)
                | (np.diff(start) > PASSAGE_WORDS)
            )
            run_starts = np.flatnonzero(np.append(True, is_boundary))
            run_ends = np.flatnonzero(np.append(is_boundary, True))
            max_cosines = (
                np.minimum(np.maximum.reduceat(cosine, run_starts), 1)
                .astype(np.float64)
                .round(3)
            )
            yield from zip(
                *(
                    column.tolist()
                    for column in (
                        row_idx[run_starts],
                        item_idx[run_starts],
                        start[run_starts],
                        start[run_ends],
                        max_cosines,
                    )
                )
            )

    def _check(
        self, item: _BenchmarkItem, text: np.ndarray, first_start: int, last_start: int
    ) -> tuple[int, float, bool] | None:
        """Verify a candidate. Return (word offset, LCS fraction, answer found), or None if it is not a leak."""
        settings = self._settings
        item_length = item.text.size
        context_start = max(0, int(first_start) - item_length)
        context = text[
            context_start : last_start + PASSAGE_WORDS + item_length
        ].tolist()
        min_lcs_length = max(
            min(settings.min_lcs_words, item_length),
            settings.min_lcs_share_with_answer * item_length,
        )
        if item.text.common_length(context) < min_lcs_length:
            return None

        window_size = item_length + item_length // 2
        starts = [
            position
            for position, word in enumerate(context)
            if word in item.weight_shares
        ][:: 1 + item_length // 64]
        lcs_length, start = max(
            (item.text.common_length(context[start : start + window_size]), start)
            for start in starts
        )
        weight_share = sum(
            item.weight_shares.get(word, 0)
            for word in set(context[start : start + window_size])
        )
        margin = PASSAGE_WORDS + 2 * item.answer.size
        answer_context = text[
            max(0, context_start + start - margin) : context_start
            + start
            + window_size
            + margin
        ].tolist()
        answer_found = (
            item.answer.common_length(answer_context)
            >= settings.min_answer_share * item.answer.size
        )
        if (
            lcs_length < min_lcs_length
            or weight_share < settings.min_relative_idf * lcs_length / item_length
        ):
            return None
        return (
            (context_start + start, lcs_length / item_length, answer_found)
            if answer_found or lcs_length >= settings.min_lcs_share * item_length
            else None
        )
