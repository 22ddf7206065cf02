"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A *target* model is trained on in-domain text and a *background* model on the corpus. Both are bigram models with a
shared vocabulary and the same smoothing: absolute discounting by one, interpolated with the unigrams. Singleton
bigrams therefore need not be stored, and a document does not get a lower loss merely for being in the corpus.

The word and bigram tables grow with the corpus and stay distributed. Only their frequent rows are broadcast, which
removes the hot keys from the joins that look up the rest. A frequent word's id is its index in the broadcast
vocabulary; any other word's id is its hash with the sign bit set.

A bigram with a hashed word is co-located with that word, so one shuffle looks up both. If both words are hashed, the
bigram is sharded by its context, and only these bigrams are first routed through another shard, their token's.

Bigrams are stored as `pairs`: a matrix whose rows are the context ids, the token ids and any payload fields.
They are shuffled as sorted, compressed blocks (`parcels`), one per text slice and shard.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, zeroifnull

from sluicebox.llm.arrays import lengths_to_offsets, find_run_offsets, mix64
from sluicebox.llm.batches import Batches, broadcast_compressed, iter_text_slices
from sluicebox.llm.scratch import keep, eager_shuffle_cleanup, scratch_tables
from sluicebox.llm.words import NON_SPACE_BYTE_MAP, hash_words

_MODEL_NAMES = ("target", "background")
_UNKNOWN, _BOUNDARY, _FIRST_WORD = range(3)
# Sentinel context that marks unigram rows stored alongside the bigrams.
_NO_CONTEXT = 2**63 - 1
_SLICE_BYTES = 4 << 20
_MIN_SHARDS = 256
_SHARD_TOKENS = 2_000_000
_MAX_BUFFERED_CORRECTIONS = 1 << 20
# Corrections are shuffled as integer multiples of this step (in bits), since integers compress better than floats.
_QUANTIZATION_STEP = 2.0**-32
_SHUFFLE_BLOCKS_SCHEMA = "shard long, size long, height long, cells binary"
_BIGRAMS_SCHEMA = "shard long, context long, token long, target long, background long"
_LOSSES_SCHEMA = "doc_id long, n_tokens long, target double, background double"

# Row layouts of the `pairs` matrix for counting and for scoring, respectively.
_BIGRAM_COUNT_COLUMNS = ("context", "token", *_MODEL_NAMES)
_CONTEXT, _TOKEN, _DOC_ID, _LACKS_ID, _FIRST_FACT = range(5)
# In scoring, a pair of two hashed words is enriched with each model's token count and (unknown, token) bigram count.
_SCORED_ROWS = _FIRST_FACT + 2 * len(_MODEL_NAMES)


class Vocabulary(NamedTuple):
    """Hashes of the frequent words and per-model counts for each id. The first two ids are reserved.

    `n_tokens` is each model's total token count, including the `n_rare_words` known words that are not broadcast.
    """

    words: pd.Index
    counts: np.ndarray
    n_tokens: np.ndarray
    n_rare_words: int

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (context, token) pairs and their per-text offsets. Every text ends with a boundary token."""
        hashes, offsets = _word_hashes(texts)
        indices = self.words.get_indexer(hashes)
        ids = np.where(
            indices < 0,
            hashes if self.n_rare_words else _UNKNOWN,
            indices + _FIRST_WORD,
        )
        ids = np.insert(ids, offsets, _BOUNDARY)
        return np.stack([ids[:-1], ids[1:]]), offsets + np.arange(len(offsets))


class ModelPair(NamedTuple):
    """The target and background models. `bigrams` has `shard`, `context`, `token` and a discounted count per model.

    `rare_words` holds the known words that are not in `vocabulary`: `shard`, `word` and a count per model.
    """

    vocabulary: Vocabulary
    rare_words: DataFrame
    bigrams: DataFrame
    shards: int


def fit_models(
    target: DataFrame,
    background: DataFrame,
    min_count: int = 2,
    broadcast_words: int = 1 << 20,
) -> ModelPair:
    """Fit both models by counting the words and bigrams in the `text` column of each DataFrame.

    Words are split on ASCII whitespace, with A-Z lowercased. The vocabulary includes every word that occurs at least
    `min_count` times across both inputs. All other words map to a single unknown word. At most `broadcast_words`
    words are broadcast; this limit does not affect the scores.
    """
    with scratch_tables(target.sparkSession) as materialize:
        corpora = {
            "target": materialize(target.select("text")),
            "background": background.select("text"),
        }

        def count_corpora(
            count_fn: Callable[[str, Batches], Batches], schema: str
        ) -> DataFrame:
            return DataFrame.union(
                *(
                    texts.mapInArrow(partial(count_fn, name), schema)
                    for name, texts in corpora.items()
                )
            )

        with scratch_tables(target.sparkSession) as materialize_temp:
            words = (
                count_corpora(_count_words, "word long, target long, background long")
                .groupBy("word")
                .agg(*_sums())
            )
            vocabulary, rare_words = _split_vocabulary(
                materialize_temp(words), min_count, broadcast_words
            )
            shards = max(_MIN_SHARDS, int(vocabulary.n_tokens.sum()) // _SHARD_TOKENS)
            rare_words = rare_words.withColumn("shard", pmod("word", lit(shards)))
            rare_words = keep(rare_words.sortWithinPartitions("shard"))

        count_bigrams = partial(
            _count_bigrams,
            broadcast_compressed(target.sparkSession, vocabulary),
            shards,
        )
        counts = count_corpora(
            partial(count_bigrams, direct=True), _SHUFFLE_BLOCKS_SCHEMA
        )
        if vocabulary.n_rare_words:
            indirect = count_corpora(
                partial(count_bigrams, direct=False), _SHUFFLE_BLOCKS_SCHEMA
            )
            counts = counts.union(
                _cogroup_by_shard(
                    indirect,
                    rare_words,
                    partial(_resolve_count_tokens, shards),
                    _SHUFFLE_BLOCKS_SCHEMA,
                )
            )
        merged = keep(
            _cogroup_by_shard(
                counts, rare_words, partial(_merge_shard, shards), _BIGRAMS_SCHEMA
            )
        )
        return ModelPair(
            vocabulary, rare_words, _discount_bigram_counts(merged, shards), shards
        )


def cross_entropy_difference(
    docs: DataFrame, models: ModelPair, broadcast_bigrams: int = 1 << 22
) -> DataFrame:
    """For each `doc_id`, return `n_tokens`, each model's cross-entropy in bits per token, and `score` (target minus
    background). Lower scores mean the text is closer to the target domain.

    Null or empty text has one token, the end-of-text boundary. Rows with the same id, including null, are scored as one
    document. Other columns are ignored, and empty input gives an empty result. At most `broadcast_bigrams` bigrams are
    broadcast, plus those pairing a broadcast word with the unknown word; this limit does not affect the scores.
    """
    is_hot = (
        col("target") + col("background")
        > models.vocabulary.n_tokens.sum() / broadcast_bigrams
    )
    is_frequent = (least("context", "token") >= 0) & (is_hot | _has_unknown_word())
    shards = models.shards
    with eager_shuffle_cleanup(docs.sparkSession):
        frequent = models.bigrams.where(is_frequent).drop("shard").toArrow()
        totals = _discounted_totals(models)
    scorer = broadcast_compressed(
        docs.sparkSession, _Scorer(models.vocabulary, totals, frequent)
    )
    words = models.rare_words.withColumnRenamed("word", "token").withColumn(
        "context", lit(_NO_CONTEXT)
    )
    rare_counts = models.bigrams.where(~is_frequent).unionByName(words)

    texts = docs.select(col("doc_id").cast("long"), "text")
    requests = texts.mapInArrow(
        lambda batches: scorer().ask_for_bigrams(batches, shards),
        _SHUFFLE_BLOCKS_SCHEMA,
    )
    if models.vocabulary.n_rare_words:
        indirect = texts.mapInArrow(
            lambda batches: scorer().ask_for_tokens(batches, shards),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
        token_counts = rare_counts.where(col("context").isin(_NO_CONTEXT, _UNKNOWN))
        requests = requests.union(
            _cogroup_by_shard(
                indirect,
                token_counts,
                partial(_resolve_lookup_tokens, shards),
                _SHUFFLE_BLOCKS_SCHEMA,
            )
        )
    count_blocks = rare_counts.mapInArrow(
        partial(_pack_counts, shards), _SHUFFLE_BLOCKS_SCHEMA
    )
    blocks = requests.withColumn("asks", lit(True)).union(
        count_blocks.withColumn("asks", lit(False))
    )
    corrections = (
        blocks.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            lambda batches: scorer().correct_for_rare(batches, shards),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(_unpack_corrections, _LOSSES_SCHEMA)
    )
    entropies = [
        (F.sum(name) / F.sum("n_tokens")).alias(f"{name}_entropy")
        for name in _MODEL_NAMES
    ]
    return (
        texts.mapInArrow(
            lambda batches: scorer().score_without_rare(batches), _LOSSES_SCHEMA
        )
        .union(corrections)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *entropies)
        .withColumn("score", col("target_entropy") - col("background_entropy"))
    )


class _CountLookup:
    """Lookup table of per-model counts, summed by key. Missing keys have a count of zero."""

    def __init__(self, keys: np.ndarray, rows: pa.Table):
        codes, unique_keys = pd.factorize(keys)
        self._keys = pd.Index(unique_keys)
        self._sums = np.stack(
            [
                np.bincount(codes, rows[name].to_numpy(), len(unique_keys) + 1)
                for name in _MODEL_NAMES
            ]
        )

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys) < 0

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._sums.take(self._keys.get_indexer(keys), axis=1)


class _Scorer:
    """The size-bounded, broadcast part of both models. Computes a baseline that treats rare words as unknown and rare
    bigrams as unseen, then corrects it for those found in the distributed tables."""

    def __init__(
        self, vocabulary: Vocabulary, discounted_totals: np.ndarray, frequent: pa.Table
    ):
        self._vocabulary = vocabulary
        self._discounted_totals = discounted_totals
        self._frequent = _build_bigram_lookup(
            frequent.sort_by([("background", "descending")])
        )
        self._smoothed_sizes = (
            vocabulary.n_tokens + vocabulary.counts.shape[1] + vocabulary.n_rare_words
        )

    def score_without_rare(self, batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            pairs, offsets = self._vocabulary.bigrams(batch["text"])
            losses = np.add.reduceat(
                self._bits(*self._assumed(pairs)), offsets[:-1], axis=1
            )
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), *losses],
                ["doc_id", "n_tokens", *_MODEL_NAMES],
            )

    def ask_for_bigrams(self, batches: Batches, shards: int) -> Batches:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            pairs, offsets = self._vocabulary.bigrams(batch["text"])
            pairs = _build_lookup_requests(
                pairs,
                _is_direct(pairs) & self._frequent.lacks(_keys(pairs)),
                offsets,
                batch["doc_id"],
            )
            yield _pack_shuffle_blocks(
                pairs, _bigram_shard_keys(pairs), shards, _DOC_ID
            )

    def ask_for_tokens(self, batches: Batches, shards: int) -> Batches:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            pairs, offsets = self._vocabulary.bigrams(batch["text"])
            pairs = _build_lookup_requests(
                pairs, ~_is_direct(pairs), offsets, batch["doc_id"]
            )
            yield _pack_shuffle_blocks(pairs, pairs[_TOKEN], shards, _DOC_ID)

    def correct_for_rare(self, batches: Batches, shards: int) -> Batches:
        """Yield shuffle blocks of loss corrections, pre-aggregated by document across several shards at a time."""
        buffered = []
        for blocks in _iter_shard_tables(batches):
            buffered.append(
                self._corrections(
                    blocks.filter(blocks["asks"]),
                    blocks.filter(pc.invert(blocks["asks"])),
                )
            )
            if sum(chunk.shape[1] for chunk in buffered) >= _MAX_BUFFERED_CORRECTIONS:
                yield _pack_corrections(buffered, shards)
                buffered = []
        if buffered:
            yield _pack_corrections(buffered, shards)

    def _corrections(self, requests: pa.Table, count_blocks: pa.Table) -> np.ndarray:
        """Return one shard's quantized loss reductions by document: a row per model, then `_DOC_ID` and `_LACKS_ID`."""
        pairs = _unpack_shuffle_blocks(requests, _SCORED_ROWS, _DOC_ID)
        counts = pa.table(
            list(
                _unpack_shuffle_blocks(
                    count_blocks, len(_BIGRAM_COUNT_COLUMNS), _CONTEXT
                )
            ),
            list(_BIGRAM_COUNT_COLUMNS),
        )
        word_counts, discounted = _build_word_lookup(counts).of(
            _leading_words(pairs)
        ), _build_bigram_lookup(counts).of(_keys(pairs))
        has_match = (
            word_counts.any(axis=0)
            | discounted.any(axis=0)
            | pairs[_FIRST_FACT:].any(axis=0)
        )
        pairs, word_counts, discounted = (
            array.compress(has_match, axis=1)
            for array in (pairs, word_counts, discounted)
        )

        resolved_token_counts, unknown_bigram_counts = np.split(pairs[_FIRST_FACT:], 2)
        token_counts = np.where(pairs[_CONTEXT] < 0, resolved_token_counts, word_counts)
        has_rare_context = (pairs[_CONTEXT] < 0) & word_counts.any(axis=0)
        # All bigrams that start with a rare word are in that word's shard, so the local totals are complete.
        totals = _CountLookup(counts["context"].to_numpy(), counts).of(pairs[_CONTEXT])
        baseline = (
            baseline_context_counts,
            baseline_totals,
            baseline_token_counts,
            _,
        ) = self._assumed(pairs)
        losses = self._bits(
            np.where(has_rare_context, word_counts, baseline_context_counts),
            np.where(has_rare_context, totals, baseline_totals),
            np.where(token_counts.any(axis=0), token_counts, baseline_token_counts),
            discounted + np.where(has_rare_context, 0, unknown_bigram_counts),
        )
        loss_reductions = np.rint((self._bits(*baseline) - losses) / _QUANTIZATION_STEP)
        doc_keys, sums = _sum_by_document(pairs, loss_reductions)
        return np.vstack([sums.astype(np.int64), doc_keys])

    def _assumed(self, pairs: np.ndarray) -> Sequence[np.ndarray]:
        """Return the baseline arguments for `_bits` from broadcast counts only, treating rare words as unknown."""
        (context, token), counts = (
            np.maximum(pairs[:2], _UNKNOWN),
            self._vocabulary.counts,
        )
        totals = self._discounted_totals.take(context, axis=1)
        discounted = self._frequent.of(_keys([context, token]))
        return (
            counts.take(context, axis=1),
            totals,
            counts.take(token, axis=1),
            discounted,
        )

    def _bits(
        self,
        context_counts: np.ndarray,
        totals: np.ndarray,
        token_counts: np.ndarray,
        discounted: np.ndarray,
    ) -> np.ndarray:
        """Compute each pair's negative log-likelihood in bits under each model.

        `discounted` holds the discounted bigram counts, and `totals` their sums by context.
        """
        denominator = np.maximum(context_counts, 1)
        unigram_probs = (token_counts + 1) / self._smoothed_sizes[:, None]
        return np.log2(
            denominator / (discounted + (denominator - totals) * unigram_probs)
        )


def _sums(suffix: str = "") -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name + suffix) for name in _MODEL_NAMES]


def _split_vocabulary(
    words: DataFrame, min_count: int, broadcast_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Split the known words into a `Vocabulary` of the most frequent and a DataFrame of the rest."""
    totals = np.array(words.agg(*_sums()).first())
    count = col("target") + col("background")
    known = words.where(col("word").isNotNull() & (count >= min_count))
    # Safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
    histogram = sorted(known.groupBy(count).count().collect(), reverse=True)
    cumulative_sizes = accumulate(row[1] for row in histogram)
    is_rare = count <= next(
        (
            row[0]
            for row, size in zip(histogram, cumulative_sizes)
            if size > broadcast_words
        ),
        0,
    )
    frequent = (
        known.where(~is_rare)
        .toArrow()
        .sort_by([("background", "descending"), ("word", "ascending")])
    )
    n_rare_words, *rare_totals = (
        known.where(is_rare).agg(F.count("*"), *_sums()).first()
    )
    counts = np.zeros((len(_MODEL_NAMES), _FIRST_WORD + len(frequent)), np.int64)
    counts[:, _FIRST_WORD:] = [frequent[name].to_numpy() for name in _MODEL_NAMES]
    counts[:, _BOUNDARY] = words.where("word IS NULL").agg(*_sums()).first()
    counts[:, _UNKNOWN] = totals - rare_totals - counts.sum(axis=1)
    return Vocabulary(
        pd.Index(frequent["word"].to_numpy()), counts, totals, n_rare_words
    ), known.where(is_rare)


def _discounted_totals(models: ModelPair) -> np.ndarray:
    """Sum each model's discounted bigram counts by context, for contexts in the broadcast vocabulary."""
    sums = (
        models.bigrams.where("context >= 0").groupBy("context").agg(*_sums()).toArrow()
    )
    totals = np.zeros_like(models.vocabulary.counts)
    totals[:, sums["context"].to_numpy()] = [
        sums[name].to_numpy() for name in _MODEL_NAMES
    ]
    return totals


def _has_unknown_word() -> Column:
    return (col("context") == _UNKNOWN) | (col("token") == _UNKNOWN)


def _discount_bigram_counts(merged: DataFrame, shards: int) -> DataFrame:
    """Discount the bigram counts by one.

    Bigrams with the unknown word are re-aggregated first, since any shard may have produced partial counts for them.
    """
    unknown_bigrams = (
        merged.where(_has_unknown_word())
        .groupBy("shard", "context", "token")
        .agg(*_sums())
    )
    bigrams = merged.where(~_has_unknown_word()).union(
        keep(unknown_bigrams.where(greatest(*_MODEL_NAMES) > 1))
    )
    return bigrams.withColumns(
        {name: greatest(col(name) - 1, lit(0)) for name in _MODEL_NAMES}
    )


def _cogroup_by_shard(
    parcels: DataFrame, rows: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup the shuffle blocks and `rows` by shard and apply `func` to each group."""
    cogrouped = parcels.groupBy("shard").cogroup(rows.groupBy("shard"))
    return cogrouped.applyInArrow(lambda blocks, known: func(blocks, known), schema)


def _resolve_count_tokens(shards: int, parcels: pa.Table, words: pa.Table) -> pa.Table:
    """Map this shard's out-of-vocabulary tokens to the unknown word, then reshard the counts by context."""
    pairs = _unpack_shuffle_blocks(parcels, len(_BIGRAM_COUNT_COLUMNS), _CONTEXT)
    pairs[_TOKEN, ~np.isin(pairs[_TOKEN], words["word"].to_numpy())] = _UNKNOWN
    pairs = _merge_pair_counts(pairs)
    return pa.table(_pack_shuffle_blocks(pairs, pairs[_CONTEXT], shards, _CONTEXT))


def _resolve_lookup_tokens(shards: int, parcels: pa.Table, known: pa.Table) -> pa.Table:
    """Enrich the lookup requests with this shard's token counts, then reshard them by context."""
    pairs = _unpack_shuffle_blocks(parcels, _SCORED_ROWS, _DOC_ID)
    word_lookup = _build_word_lookup(known)
    tokens = pairs[_TOKEN]
    unknown_bigram_counts = _build_bigram_lookup(known).of(
        _keys([np.full_like(tokens, _UNKNOWN), tokens])
    )
    pairs[_FIRST_FACT:] = np.vstack([word_lookup.of(tokens), unknown_bigram_counts])
    pairs[_TOKEN, word_lookup.lacks(tokens)] = _UNKNOWN
    return pa.table(_pack_shuffle_blocks(pairs, pairs[_CONTEXT], shards, _DOC_ID))


def _iter_shard_tables(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table per shard. `batches` must be sorted by shard."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy()))
    )
    for _, shard_batches in groupby(runs, lambda run: run["shard"][0].as_py()):
        yield pa.Table.from_batches(shard_batches)


def _pack_counts(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        pairs = np.stack([batch[name].to_numpy() for name in _BIGRAM_COUNT_COLUMNS])
        yield _pack_shuffle_blocks(pairs, batch["shard"].to_numpy(), shards, _CONTEXT)


def _sum_by_document(
    pairs: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each row of `values` by document, returning the distinct (`_DOC_ID`, `_LACKS_ID`) keys and the sums."""
    doc_ids = pd.arrays.IntegerArray(pairs[_DOC_ID], pairs[_LACKS_ID] > 0)
    codes, unique_ids = doc_ids.factorize(use_na_sentinel=False)
    doc_keys = np.stack([unique_ids.to_numpy(np.int64, na_value=0), unique_ids.isna()])
    return doc_keys, np.stack([np.bincount(codes, row) for row in values])


def _pack_corrections(buffered: list[np.ndarray], shards: int) -> pa.RecordBatch:
    corrections = np.hstack(buffered)
    doc_keys, sums = _sum_by_document(corrections, corrections[:_DOC_ID])
    hashes = mix64(doc_keys[0].view(np.uint64)).view(np.int64)
    return _pack_shuffle_blocks(
        np.vstack([sums.astype(np.int64), doc_keys]), hashes, shards, _DOC_ID
    )


def _unpack_corrections(parcels: pa.Table) -> pa.Table:
    corrections = _unpack_shuffle_blocks(parcels, _FIRST_FACT, _DOC_ID)
    (doc_ids, null_flags), sums = _sum_by_document(corrections, corrections[:_DOC_ID])
    losses = [
        pa.array(doc_ids, mask=null_flags > 0),
        np.zeros_like(doc_ids),
        *(sums * -_QUANTIZATION_STEP),
    ]
    return pa.table(losses, ["doc_id", "n_tokens", *_MODEL_NAMES])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, made negative by setting the sign bit, and the per-text offsets."""
    words = hash_words(texts, NON_SPACE_BYTE_MAP)
    return words.hashes.view(np.int64) | (-1 << 63), words.bounds


def _is_direct(pairs: np.ndarray) -> np.ndarray:
    return (pairs[_CONTEXT] >= 0) | (pairs[_TOKEN] >= 0)


def _leading_words(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's context if it is hashed, otherwise its token."""
    return np.where(pairs[_CONTEXT] < 0, pairs[_CONTEXT], pairs[_TOKEN])


def _bigram_shard_keys(pairs: np.ndarray) -> np.ndarray:
    """Return each bigram's shard key. A frequent word is never used as the key, since that would cause skew."""
    words = _leading_words(pairs)
    return np.where(words < 0, words, _keys(pairs))


def _keys(pairs: Sequence[np.ndarray]) -> np.ndarray:
    return mix64(
        mix64(pairs[_CONTEXT].view(np.uint64)) + pairs[_TOKEN].view(np.uint64)
    ).view(np.int64)


def _build_bigram_lookup(bigrams: pa.Table) -> _CountLookup:
    return _CountLookup(
        _keys([bigrams[name].to_numpy() for name in ("context", "token")]), bigrams
    )


def _build_word_lookup(known: pa.Table) -> _CountLookup:
    words = known.filter(pc.equal(known["context"], _NO_CONTEXT))
    return _CountLookup(words["token"].to_numpy(), words)


def _build_lookup_requests(
    pairs: np.ndarray, mask: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array
) -> np.ndarray:
    """Return the pairs selected by `mask`, each with its document id and a null-id flag."""
    doc_keys = np.stack(
        [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
    )
    return np.vstack(
        [
            pairs.compress(mask, axis=1),
            doc_keys.repeat(np.add.reduceat(mask, offsets[:-1]), axis=1),
        ]
    )


def _count_words(model: str, batches: Batches) -> Batches:
    """Yield partial word counts for each text slice. A null word represents the end-of-text boundary."""
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        words, counts = np.unique(_word_hashes(batch["text"])[0], return_counts=True)
        words, counts = pa.concat_arrays(
            [pa.array(words), pa.nulls(1, pa.int64())]
        ), np.append(counts, len(batch))
        yield pa.record_batch(
            {"word": words} | {name: counts * (name == model) for name in _MODEL_NAMES}
        )


def _count_bigrams(
    vocabulary: Callable[[], Vocabulary],
    shards: int,
    model: str,
    batches: Batches,
    direct: bool,
) -> Batches:
    """Yield partial counts per text slice, for bigrams with at most one hashed word if `direct`, otherwise the rest."""
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        pairs = vocabulary().bigrams(batch["text"])[0]
        pairs = pairs.compress(_is_direct(pairs) == direct, axis=1)
        counts = _merge_pair_counts(
            [*pairs, *(np.full(pairs.shape[1], name == model) for name in _MODEL_NAMES)]
        )
        yield _pack_shuffle_blocks(
            counts,
            _bigram_shard_keys(counts) if direct else counts[_TOKEN],
            shards,
            _CONTEXT,
        )


def _merge_pair_counts(pairs: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the counts for each distinct (context, token) pair."""
    codes, keys = pd.factorize(_keys(pairs))
    merged = np.empty((len(pairs), len(keys)), np.int64)
    merged[_CONTEXT, codes], merged[_TOKEN, codes] = pairs[:2]
    for total, counts in zip(merged[2:], pairs[2:]):
        total[:] = np.bincount(codes, counts)
    return merged


def _pack_shuffle_blocks(
    pairs: np.ndarray, shard_keys: np.ndarray, shards: int, delta_row: int
) -> pa.RecordBatch:
    """Pack pairs into one compressed block per shard, sorted by `delta_row`, which is delta-encoded.

    Hashes are grouped separately from small ids, and values are byte-shuffled, so that small numbers compress well.
    """
    hash_flags = (pairs[_CONTEXT] < 0) * 2 + (pairs[_TOKEN] < 0)
    bucket = (shard_keys % shards * 4 + hash_flags).astype(
        np.min_scalar_type(4 * shards)
    )
    order = np.argsort(pairs[delta_row])
    order = order[np.argsort(bucket[order], kind="stable")]
    shard = bucket[order] // 4
    codec = pa.Codec("zstd")
    payloads = []
    offsets = find_run_offsets(shard)
    for start, stop in pairwise(offsets):
        block = pairs.take(order[start:stop], axis=1)
        block[delta_row, 1:] = np.diff(block[delta_row])
        payloads.append(
            codec.compress(
                block.view(np.uint8).reshape(*block.shape, 8).mT.ravel(), asbytes=True
            )
        )
    columns = [
        shard[offsets[:-1]].astype(np.int64),
        np.diff(offsets),
        pa.repeat(len(pairs), len(payloads)),
    ]
    return pa.record_batch(
        [*columns, pa.array(payloads, pa.binary())],
        ["shard", "size", "height", "cells"],
    )


def _unpack_shuffle_blocks(
    parcels: pa.Table, n_rows: int, delta_row: int
) -> np.ndarray:
    """Decode the shuffle blocks into a single `pairs` matrix, zero-padded to `n_rows` rows."""
    offsets = lengths_to_offsets(parcels["size"].to_numpy()).tolist()
    codec = pa.Codec("zstd")
    pairs = np.zeros((n_rows, offsets[-1]), np.int64)
    pair_bytes = pairs.view(np.uint8).reshape(*pairs.shape, 8)
    for (start, stop), rows, payload in zip(
        pairwise(offsets), parcels["height"].to_pylist(), parcels["cells"]
    ):
        block = np.frombuffer(
            codec.decompress(payload.as_buffer(), rows * 8 * (stop - start)), np.uint8
        )
        pair_bytes[:rows, start:stop] = block.reshape(rows, 8, -1).mT
        pairs[delta_row, start:stop] = pairs[delta_row, start:stop].cumsum()
    return pairs


def _merge_shard(shards: int, parcels: pa.Table, words: pa.Table) -> pa.Table:
    """Merge a shard's counts, keeping bigrams that occur at least twice in either model or contain the unknown word."""
    pairs = _unpack_shuffle_blocks(parcels, len(_BIGRAM_COUNT_COLUMNS), _CONTEXT)
    leading_words = _leading_words(pairs)
    hashed_indices = np.flatnonzero(leading_words < 0)
    unknown_indices = hashed_indices[
        ~np.isin(leading_words[hashed_indices], words["word"].to_numpy())
    ]
    pairs[
        np.where(pairs[_CONTEXT, unknown_indices] < 0, _CONTEXT, _TOKEN),
        unknown_indices,
    ] = _UNKNOWN
    pairs = _merge_pair_counts(pairs)
    pairs = pairs.compress(
        (pairs[2:] > 1).any(axis=0) | (pairs[:2] == _UNKNOWN).any(axis=0), axis=1
    )
    return pa.table(
        {"shard": _bigram_shard_keys(pairs) % shards}
        | dict(zip(_BIGRAM_COUNT_COLUMNS, pairs))
    ).sort_by("context")
