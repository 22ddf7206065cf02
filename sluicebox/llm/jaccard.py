"""An exact self-join of documents on the Jaccard similarity of their word shingles, using count-vector R-trees.

A tree over the whole corpus would not fit in one task, so Spark first partitions the sets without losing any match:

1. Documents with identical shingle sets are deduplicated by aggregation.
2. Each set gets a few rare shingles as probe tokens, chosen so that any two similar sets share one. The connected
   components of the graph of sets and probes are *neighbourhoods*; most documents form a singleton neighbourhood.
3. A large neighbourhood is split into *tiles*, and a task joins one tile pair at a time. A set is replicated only to
   tiles that contain one of its probes, so the cost of a long chain of loosely related texts scales with its links.

Within a tile pair, the sets are indexed as count vectors, the trees are joined, and candidate pairs are verified
against the actual sets. A task returns a spanning forest and a link count per set, never the pairs themselves.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.llm.arrays import lengths_to_offsets, enumerate_ragged, mix64
from sluicebox.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    map_whole_groups,
    sum_over_tasks,
    iter_text_slices,
)
from sluicebox.llm.columns import ROW_KEY, row_key, pack_row
from sluicebox.llm.components import connected_components
from sluicebox.llm.count_tree import (
    build_tree,
    count_vectors,
    meets_jaccard_threshold,
    find_candidate_pairs,
)
from sluicebox.llm.scratch import Materializer, keep, scratch_tables
from sluicebox.llm.shingles import to_sorted_sets, shingle_tokens
from sluicebox.operators.joins import prefilter_by_source_keys

_PROFILES_SCHEMA = "doc_id long, id long, version long, n_shingles long, fingerprint binary, prefix array<long>, spare long"
_LINKS_SCHEMA = "set_id long, root long, links long"
_NUM_HASH_COUNTERS = 1 << 20
# Sets with the same minimum token (a family) fill at most this fraction of a tile, so it can hold several families.
_FAMILY_SHARE = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    The tile size bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 512
    tile_shingles: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "needs shingles of at least one word, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Text is split on ASCII whitespace with A-Z lowercased; a text shorter than the shingle width is one shingle.
    `component_id` is the minimum id in the connected component, and `n_links` counts the other rows linked directly
    to this one. Shingles are compared by 63-bit tokens, and whole sets by 128-bit fingerprints.

    Null, empty or blank text has an empty set and matches nothing. Every row is a separate document regardless of
    its id, so duplicate rows are linked to each other. Null ids sort last. Other columns are ignored, and empty
    input produces an empty result.
    """
    return _assign_clusters(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each `cluster_near_duplicates` cluster, preserving all columns.

    Texts without words belong to no cluster and are kept. Rows with the same id and text are deduplicated.
    """
    representatives = _assign_clusters(docs, similarity).where("leads")
    packed = docs.select(pack_row(), *row_key())
    return (
        packed.join(representatives, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), *row_key(), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        common_mask = _find_common_shingles(
            texts.select("text"), similarity.shingle_words
        )
        raw_profiles = texts.mapInArrow(
            partial(_profile_shingle_sets, similarity, common_mask), _PROFILES_SCHEMA
        )
        profiles = materialize(
            raw_profiles.withColumn("row_id", monotonically_increasing_id())
        )
        first_row = F.min(
            struct(*ROW_KEY, col("row_id").alias("set_id"), "doc_id")
        ).alias("first")
        by_fingerprint = profiles.where("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        min_token = F.min(get("prefix", 0)).alias("family")
        distinct_sets = materialize(
            by_fingerprint.agg(count("*").alias("copies"), first_row, min_token).select(
                "*", "first.set_id"
            )
        )

        probes = materialize(_select_probe_tokens(profiles, distinct_sets, materialize))
        members = materialize(
            distinct_sets.join(
                connected_components(probes, materialize).toDF(
                    "set_id", "neighbourhood"
                ),
                "set_id",
            )
        )
        tile_pairs = _build_tile_pairs(
            _assign_tiles(members, similarity, materialize), probes, texts, materialize
        )
        group_keys = ["neighbourhood", "left_tile", "right_tile"]
        links = materialize(
            map_whole_groups(
                tile_pairs,
                group_keys,
                partial(_join_tile_groups, similarity),
                _LINKS_SCHEMA,
            )
        )

        components = connected_components(
            links.select("set_id", "root"), materialize
        ).toDF("set_id", "component")
        clustered_sets = materialize(
            distinct_sets.join(components, "set_id", "left")
            .join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            .withColumn("component", nvl("component", "set_id"))
        )
        representatives = materialize(
            clustered_sets.groupBy("component").agg(F.min("first").alias("leader"))
        )
        return keep(
            profiles.join(
                clustered_sets.join(representatives, "component"),
                ["fingerprint", "n_shingles"],
                "left",
            ).select(
                *ROW_KEY,
                "doc_id",
                "n_shingles",
                nvl("leader.doc_id", "doc_id").alias("component_id"),
                zeroifnull(col("copies") - 1 + zeroifnull("links")).alias("n_links"),
                (nvl("leader.set_id", "row_id") == col("row_id")).alias("leads"),
            )
        )


def _find_common_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return a fixed-size mask of hash buckets with unusually high shingle counts, such as those of boilerplate."""

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(_NUM_HASH_COUNTERS, np.int64)
        for batch in iter_text_slices(batches):
            np.add.at(
                counts,
                shingle_tokens(batch["text"], shingle_words)[0].view(np.int64)
                & (_NUM_HASH_COUNTERS - 1),
                1,
            )
        return counts

    counts = sum_over_tasks(texts, count_shingles, (_NUM_HASH_COUNTERS,))
    return counts > 2 * counts.mean() + 16


def _profile_shingle_sets(
    similarity: SimilarityConfig, common: np.ndarray, batches: Batches
) -> Batches:
    """Compute each set's size, fingerprint and prefix, sorting long shingles first and common ones last.

    The prefix is about twice as long as prefix filtering requires. It therefore shares more than `spare` tokens with
    the prefix of any similar set, so the `spare` most frequent can be dropped once the frequencies are known.
    """
    threshold = similarity.ratio

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * threshold.numerator // threshold.denominator)

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes - min_overlap(sizes) + 2, min_overlap(sizes))

    for batch in iter_text_slices(batches):
        tokens, offsets = shingle_tokens(batch["text"], similarity.shingle_words)
        is_common = common[tokens.view(np.int64) & (_NUM_HASH_COUNTERS - 1)]
        tokens, offsets = to_sorted_sets(
            tokens | is_common.astype(np.uint64) << 63, offsets
        )
        sizes = np.diff(offsets)

        cumulative_hashes = np.zeros((2, len(tokens) + 1), np.uint64)
        np.cumsum([mix64(tokens), mix64(~tokens)], axis=1, out=cumulative_hashes[:, 1:])
        fingerprints = to_binary_array(
            np.diff(cumulative_hashes[:, offsets]).T.ravel(),
            np.arange(0, 2 * len(offsets), 2),
        )

        prefix_sizes = sizes - min_overlap(sizes) + min_prefix_overlap(sizes)
        set_indices, positions = enumerate_ragged(prefix_sizes)
        prefixes = to_list_array(
            tokens[offsets[set_indices] + positions].view(np.int64),
            lengths_to_offsets(prefix_sizes),
        )
        n_droppable = min_prefix_overlap(min_overlap(sizes)) - 1
        columns = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
        yield pa.record_batch(
            columns
            | {
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "prefix": prefixes,
                "spare": n_droppable,
            }
        )


def _select_probe_tokens(
    profiles: DataFrame, distinct_sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Select the rarest prefix tokens of each distinct set, excluding tokens that occur in only one prefix."""
    tokens = profiles.select(
        col("row_id").alias("set_id"), "spare", explode("prefix").alias("token")
    )
    shared_tokens = materialize(tokens.groupBy("token").count().where("count > 1"))
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    return (
        tokens.join(shared_tokens, "token")
        .groupBy("set_id")
        .agg(
            tokens_by_frequency.alias("tokens"),
            (count("*") - F.max("spare")).cast("int").alias("probes"),
        )
        .where("probes > 0")
        .join(distinct_sets, "set_id", "left_semi")
        .select("set_id", explode(F.slice("tokens", 1, col("probes"))).alias("token"))
    )


def _assign_tiles(
    members: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Assign a `tile` to each set that has neighbours.

    Near-duplicates usually share their minimum token, so they are co-located in a few tiles.
    """
    tiles_needed = greatest(
        count("*") / similarity.tile_sets,
        F.sum("n_shingles") / similarity.tile_shingles,
    )
    neighbourhood_sizes = members.groupBy("neighbourhood").agg(
        count("*").alias("sets"), ceil(tiles_needed).alias("tiles")
    )
    tiles_per_family = members.groupBy("family").agg(
        ceil(tiles_needed / _FAMILY_SHARE).alias("spread")
    )
    salt = pmod(xxhash64("fingerprint"), least(coalesce("spread", lit(1)), "tiles"))
    tile = (pmod(xxhash64("family"), col("tiles")) + salt) % col("tiles")
    # Spark splits a skewed join only if neither side is aggregated in the same stage, so materialize the counts first.
    return materialize(
        members.join(
            materialize(neighbourhood_sizes.where("sets > 1")), "neighbourhood"
        )
        .join(materialize(tiles_per_family.where("spread > 1")), "family", "left")
        .select(
            "first.id",
            "first.version",
            "set_id",
            "copies",
            "neighbourhood",
            "tiles",
            tile.alias("tile"),
        )
    )


def _build_tile_pairs(
    tiled_sets: DataFrame,
    probes: DataFrame,
    texts: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Replicate each set's text to every tile pair in which it may have a match."""
    other_tile = explode(coalesce("reach", sequence(lit(0), col("tiles") - 1)))
    return (
        tiled_sets.join(
            _find_candidate_tiles(tiled_sets, probes, materialize), "set_id", "left"
        )
        .join(
            prefilter_by_source_keys(texts, tiled_sets, ROW_KEY, tiled_sets.count()),
            ROW_KEY,
        )
        .dropDuplicates(ROW_KEY)
        .select(
            "set_id",
            "copies",
            "text",
            "neighbourhood",
            "tile",
            other_tile.alias("other_tile"),
        )
        .withColumns(
            {
                "left_tile": least("tile", "other_tile"),
                "right_tile": greatest("tile", "other_tile"),
            }
        )
    )


def _find_candidate_tiles(
    tiled_sets: DataFrame, probes: DataFrame, materialize: Materializer
) -> DataFrame:
    """List the tiles containing any of a set's probes, or null (meaning all tiles) if a probe is in most tiles."""
    tiled_probes = materialize(
        probes.join(
            tiled_sets.where("tiles > 1").select("set_id", "tiles", "tile"), "set_id"
        )
    )
    token_tiles = collect_set("tile")
    tiles_by_token = tiled_probes.groupBy("token").agg(
        when(2 * size(token_tiles) <= F.max("tiles"), token_tiles).alias("reach")
    )
    candidate_tiles = when(
        every(col("reach").isNotNull()), array_distinct(flatten(collect_set("reach")))
    )
    return (
        tiled_probes.join(materialize(tiles_by_token), "token")
        .groupBy("set_id")
        .agg(candidate_tiles.alias("reach"))
    )


def _join_tile_groups(
    similarity: SimilarityConfig, batch: pa.RecordBatch, groups: np.ndarray
) -> Batches:
    results = [
        _join_tile_pair(batch[start:stop].sort_by("tile"), similarity)
        for start, stop in zip(groups, groups[1:])
    ]
    yield pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        ["set_id", "root", "links"],
    )


def _join_tile_pair(
    tile_pair: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join two tiles, or self-join one. Return the matched set ids, their roots and their linked document counts."""
    chunks = [
        to_sorted_sets(*shingle_tokens(batch["text"], similarity.shingle_words))
        for batch in iter_text_slices([tile_pair])
    ]
    tokens = np.concatenate([tokens for tokens, _ in chunks])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    set_id, copies, tile = (
        tile_pair[name].to_numpy() for name in ("set_id", "copies", "tile")
    )
    sides = [
        np.flatnonzero(tile == tile_pair[side][0].as_py())
        for side in ("left_tile", "right_tile")
    ]
    root = np.arange(len(sizes))
    link_counts = np.zeros(len(sizes), np.int64)
    threshold = similarity.ratio

    if all(map(len, sides)):
        vectors = count_vectors(tokens, lengths_to_offsets(sizes))
        token_ids, vocabulary = pd.factorize(tokens)
        sets = np.split(token_ids, np.cumsum(sizes)[:-1])
        token_mask = np.zeros(len(vocabulary), np.int32)
        for point, candidates in find_candidate_pairs(
            vectors, *(build_tree(vectors, side) for side in sides), threshold
        ):
            token_mask[sets[point]] = 1
            hits = token_mask.take(
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            )
            token_mask[sets[point]] = 0
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int32
            ).astype(np.int64)
            candidates = candidates[
                meets_jaccard_threshold(
                    overlaps, sizes[candidates] + sizes[point], threshold
                )
            ]
            link_counts[point] += copies[candidates].sum()
            link_counts[candidates] += copies[point]
            merge_mask = np.zeros(len(root), bool)
            merge_mask[root[candidates]] = True
            root[merge_mask[root]] = root[point]
    return (
        set_id[link_counts > 0],
        set_id[root[link_counts > 0]],
        link_counts[link_counts > 0],
    )
