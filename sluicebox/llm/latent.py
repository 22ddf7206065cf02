"""Latent semantic analysis of short passages: TF-IDF weights, a distributed randomised SVD and cosine search."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.llm.arrays import (
    enumerate_ragged,
    offsets_to_parent_indices,
    find_run_offsets,
    mix64,
)
from sluicebox.llm.batches import Batches, sum_over_tasks, iter_text_slices
from sluicebox.llm.scratch import eager_shuffle_cleanup
from sluicebox.llm.words import ALPHANUMERIC_BYTE_MAP, TokenizedTexts, hash_words

# Texts are split into fixed-size chunks of words called cells. A passage is a sliding window of two adjacent cells.
CELL_WORDS = 16
PASSAGE_WORDS = 2 * CELL_WORDS
TERM_BITS = 20

_PADDING_TERM = 1 << TERM_BITS
_CELLS_PER_BATCH = 512
_OVERSAMPLING = 16
# Terms with more occurrences than this in a batch of cells are cheaper to sum with a dense matrix product.
_SPARSE_PLACES = 12
# IDF smoothing: added to the document count, since a small corpus is not enough evidence that a word is common.
_PRIOR_DOCUMENTS = 100
# N-gram size for detecting quotations. N-grams this short also cover most of a paraphrased copy.
_QUOTE_WORDS = 3


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    n_words: int


class Passages(NamedTuple):
    """A batch of passages, each stored as two row indices into `cells`, a term matrix whose last row is padding."""

    text: np.ndarray
    first_word: np.ndarray
    cells: np.ndarray
    first_cell: np.ndarray
    second_cell: np.ndarray

    def sums(
        self, table: np.ndarray, term_to_row: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the `table` entries for each passage's terms. `term_to_row` optionally maps terms to rows of `table`."""
        indices = (self.cells if term_to_row is None else term_to_row[self.cells]).T
        cell_sums = table.take(indices[0], axis=0)
        for column in indices[1:]:
            cell_sums += table.take(column, axis=0)
        return cell_sums[self.first_cell] + cell_sums[self.second_cell]


class LatentSpace(NamedTuple):
    """Squared IDF weights and IDF-weighted term vectors. A term's vector is `coordinates[column[term]]`."""

    squared_idf: np.ndarray
    column: np.ndarray
    coordinates: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' unit TF-IDF vectors into this space. Out-of-vocabulary terms only affect the norm."""
        return passages.sums(self.coordinates, self.column) / _passage_norms(
            passages, self.squared_idf
        )


def iter_passages(words: TokenizedTexts) -> Iterator[Passages]:
    """Yield bounded batches of overlapping passages covering every word. Consecutive duplicate words count once."""
    terms = np.append(words.slots(TERM_BITS), _PADDING_TERM)
    repeat_indices = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    terms[repeat_indices[~np.isin(repeat_indices, words.bounds)]] = _PADDING_TERM
    cells_per_text = -(-np.diff(words.bounds) // CELL_WORDS)
    text_indices, cell_positions = enumerate_ragged(cells_per_text)
    for start in range(0, len(text_indices), _CELLS_PER_BATCH):
        text_idx, cell_pos = (
            values[start : start + _CELLS_PER_BATCH + 1]
            for values in (text_indices, cell_positions)
        )
        first_word = words.bounds[text_idx] + CELL_WORDS * cell_pos
        word_idx = first_word[:, None] + np.arange(CELL_WORDS)
        word_idx = np.vstack(
            [
                np.where(word_idx < words.bounds[text_idx + 1, None], word_idx, -1),
                np.full(CELL_WORDS, -1),
            ]
        )
        has_next = cell_pos + 1 < cells_per_text[text_idx]
        first = np.flatnonzero((has_next | (cell_pos == 0))[:_CELLS_PER_BATCH])
        yield Passages(
            text_idx[first],
            first_word[first],
            terms[word_idx],
            first,
            np.where(has_next[first], first + 1, -1),
        )


def compute_corpus_statistics(
    texts: DataFrame, queries: TokenizedTexts
) -> CorpusStatistics:
    """Compute each hashed term's inverse document frequency and the total word count over the `text` column.

    Words that quote one of the `queries` are excluded from the document frequencies, so copies of a passage
    cannot lower the IDF of its own terms.
    """
    query_ngrams = np.unique(_hash_ngrams(queries)[1])

    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(_PADDING_TERM + 2, np.int64)
        index = pd.Index(query_ngrams)
        for batch in iter_text_slices(batches):
            words = hash_words(batch["text"], ALPHANUMERIC_BYTE_MAP)
            pairs = np.sort(
                (
                    offsets_to_parent_indices(words.bounds) << TERM_BITS
                    | words.slots(TERM_BITS)
                )[~_quoted_word_mask(words, index)]
            )
            np.add.at(
                counts, pairs[find_run_offsets(pairs)[:-1]] & (_PADDING_TERM - 1), 1
            )
            counts[-2:] += len(batch), len(words.hashes)
        return counts

    counts = sum_over_tasks(
        texts.select("text"), count_document_frequencies, (_PADDING_TERM + 2,)
    )
    idf = np.append(1 + np.log((counts[-2] + _PRIOR_DOCUMENTS) / (counts[:-2] + 1)), 0)
    return CorpusStatistics(idf.astype(np.float32), int(counts[-1]))


def fit_latent_space(
    texts: DataFrame,
    terms: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_steps: int = 1,
) -> LatentSpace:
    """Compute the top right singular vectors of the passage-term matrix of `texts` (text, weight) over `terms`.

    Uses the randomised SVD of Halko, Martinsson and Tropp (2011). The passage matrix is never collected: each task
    multiplies its rows into a tall-and-skinny matrix, and only that is factorised.
    """
    term_to_column = np.zeros(_PADDING_TERM + 1, np.int32)
    term_to_column[terms] = np.arange(1, len(terms) + 1)
    column_idf = np.append(0, idf[terms]).astype(np.float32)[:, None]
    squared_idf = idf**2
    weighted_texts = texts.select("text", col("weight").cast("float"))

    def build_space(matrix: np.ndarray) -> LatentSpace:
        return LatentSpace(
            squared_idf, term_to_column, (column_idf * matrix).astype(np.float32)
        )

    def sum_over_passages(
        func: Callable[[LatentSpace, Batches], np.ndarray],
        matrix: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        with eager_shuffle_cleanup(texts.sparkSession):
            return sum_over_tasks(
                weighted_texts,
                partial(func, build_space(matrix)),
                (n_rows, matrix.shape[1]),
            )

    basis = np.random.default_rng(0).normal(
        size=(len(column_idf), rank + _OVERSAMPLING)
    )
    for _ in range(power_steps):
        basis = np.linalg.qr(
            column_idf * sum_over_passages(_scatter_projections, basis, len(basis))
        ).Q
    rotation = np.linalg.eigh(
        sum_over_passages(_gram_of_projections, basis, basis.shape[1])
    ).eigenvectors[:, -rank:]
    return build_space(basis @ rotation)


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every n-gram of `_QUOTE_WORDS` words within a single text."""
    text_indices = offsets_to_parent_indices(words.bounds)
    end_text_indices = text_indices[_QUOTE_WORDS - 1 :]
    hashes = np.zeros(len(end_text_indices), np.uint64)
    for offset in range(_QUOTE_WORDS):
        hashes = mix64(hashes) + words.hashes[offset : offset + len(hashes)]
    starts = np.flatnonzero(text_indices[: len(hashes)] == end_text_indices)
    return starts, hashes[starts]


def _quoted_word_mask(words: TokenizedTexts, query_ngrams: pd.Index) -> np.ndarray:
    """Return a boolean mask of the words covered by any of `query_ngrams`."""
    starts, hashes = _hash_ngrams(words)
    is_quoted = np.zeros(len(words.hashes), bool)
    is_quoted[
        starts[query_ngrams.get_indexer(hashes) >= 0, None] + np.arange(_QUOTE_WORDS)
    ] = True
    return is_quoted


def _scatter_projections(space: LatentSpace, batches: Batches) -> np.ndarray:
    """For each term, compute the weighted sum of the projections of the passages that contain it."""
    total = np.zeros(space.coordinates.shape)
    for batch in iter_text_slices(batches):
        weights = batch["weight"].to_numpy()
        batch_total = np.zeros_like(space.coordinates)
        for passages in iter_passages(hash_words(batch["text"], ALPHANUMERIC_BYTE_MAP)):
            scaled = passages.sums(space.coordinates, space.column)
            scaled *= (
                weights[passages.text, None]
                / _passage_norms(passages, space.squared_idf) ** 2
            )
            cell_vectors = np.zeros((len(passages.cells), scaled.shape[1]), np.float32)
            cell_vectors[passages.first_cell] = scaled
            cell_vectors[passages.second_cell] += scaled
            _add_to_terms(batch_total, space.column[passages.cells], cell_vectors)
        total += batch_total
    return total


def _add_to_terms(
    total: np.ndarray, columns: np.ndarray, cell_vectors: np.ndarray
) -> None:
    """Scatter-add each cell's vector into the rows of `total` given by its `columns`. Column 0 (no term) is skipped."""
    positions = np.flatnonzero(columns)
    entries = np.sort(
        columns.ravel()[positions].astype(np.int64) << 32 | positions // CELL_WORDS
    )
    column, cell = entries >> 32, entries & 0xFFFFFFFF
    bounds = find_run_offsets(column)
    order = np.argsort(-np.diff(bounds))
    starts = bounds[order]
    sizes = np.diff(bounds)[order]
    sums = cell_vectors.take(cell[starts], axis=0)
    n_dense = np.count_nonzero(sizes > _SPARSE_PLACES)
    for offset in range(1, _SPARSE_PLACES):
        active_terms = slice(n_dense, np.count_nonzero(sizes > offset))
        sums[active_terms] += cell_vectors.take(
            cell[starts[active_terms] + offset], axis=0
        )
    term, offset = enumerate_ragged(sizes[:n_dense])
    counts = np.bincount(
        term * len(cell_vectors) + cell[starts[term] + offset],
        minlength=n_dense * len(cell_vectors),
    )
    sums[:n_dense] = (
        counts.reshape(n_dense, len(cell_vectors)).astype(np.float32) @ cell_vectors
    )
    total[column[starts]] += sums


def _gram_of_projections(space: LatentSpace, batches: Batches) -> np.ndarray:
    """Compute the weighted Gram matrix (sum of outer products) of the passage projections."""
    gram = np.zeros((space.coordinates.shape[1],) * 2)
    for batch in iter_text_slices(batches):
        sqrt_weights = np.sqrt(batch["weight"].to_numpy())
        for passages in iter_passages(hash_words(batch["text"], ALPHANUMERIC_BYTE_MAP)):
            scaled = space.project(passages) * sqrt_weights[passages.text, None]
            gram += scaled.T @ scaled
    return gram


def _passage_norms(passages: Passages, squared_idf: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(passages.sums(squared_idf), 1))[:, None]
