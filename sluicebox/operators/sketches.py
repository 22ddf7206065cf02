"""Probabilistic data structures with bounded memory use: frequent-items sketches and a Bloom filter."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from sluicebox.functions.bits import bit_mask
from sluicebox.functions.predicates import all_of
from sluicebox.operators.joins import salted_join
from sluicebox.model import build_schema

# A frequent-items sketch overcounts by at most this factor * row count / number of counters.
_SKETCH_ERROR_FACTOR = 3.5

# Sketches are first merged in groups of this many tasks, so no single task has to merge them all.
MERGE_FAN_IN = 512

# Twenty keys in a block of four 64-bit words, at two bits per word, give about 0.5% false positives.
_KEYS_PER_BLOCK = 20
_WORDS = ("word_0", "word_1", "word_2", "word_3")

KEY_FILTER_SCHEMA = build_schema(
    block_count=LongType(), block=LongType(), **dict.fromkeys(_WORDS, LongType())
)


def estimate_frequent_values(
    rows: DataFrame, fields: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return the values estimated to account for at least `share` of each field's non-null values.

    Estimates never undercount, and overcount by at most `error` times the field's non-null count.
    """
    entries = [
        struct(lit(name).alias("field_name"), col(name).cast("string").alias("text"))
        for name in fields
    ]
    values_df = rows.select(inline(array(*entries))).filter(col("text").isNotNull())

    top_k = math.ceil(1 / share)
    num_counters = lit(max(math.ceil(_SKETCH_ERROR_FACTOR / error), top_k))
    partial_sketches_df = (
        values_df.withColumn("task_group", floor(spark_partition_id() / MERGE_FAN_IN))
        .groupBy("field_name", "task_group")
        .agg(
            call_function("approx_top_k_accumulate", col("text"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("field_name").agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    )
    return (
        merged_sketches_df.select(
            "field_name", "total", estimates.alias("field_value", "approx_count")
        )
        .filter(col("approx_count") >= col("total") * share)
        .drop("total")
    )


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of the keys as a table, using about two bytes per key.

    Each key sets bits in one block only. The filter is therefore built by an aggregation and probed by a
    join, and never has to fit on one machine.
    """
    block_count = rows.count() // _KEYS_PER_BLOCK + 1
    word_aggregates = [
        bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()
    ]
    blocks_df = rows.groupBy(_block_index(keys, block_count).alias("block")).agg(
        *word_aggregates
    )
    return blocks_df.select(
        lit(block_count).cast("bigint").alias("block_count"), "block", *_WORDS
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `maybe_stored`, the Bloom filter membership result, with rare false positives and no false negatives."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return rows.withColumn("maybe_stored", lit(False))
    joined_df = salted_join(
        rows.withColumn("block", _block_index(keys, first_block.block_count)),
        bloom_filter,
        ["block"],
        "left",
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(keys).items()
    )
    return joined_df.select(*rows.columns, all_bits_set.alias("maybe_stored"))


def _block_index(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(block_count))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    # A second, independent hash supplies six bits for each bit position.
    position_hash = xxhash64(lit("bit positions"), *keys)

    def get_mask(index: int) -> Column:
        return bit_mask(shiftrightunsigned(position_hash, 6 * index))

    return {
        word: get_mask(2 * i).bitwiseOR(get_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
