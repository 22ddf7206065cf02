"""Join helpers for large or skewed datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from sluicebox.functions.predicates import all_of

# A million narrow rows produce a hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized lookup table if it has at most `max_rows` rows."""
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def find_unmatched_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    condition: Column | str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Return source rows with no matching target row (a left anti join).

    Rows match if their `keys` are equal and `condition` holds. The condition refers to the two sides as `source`
    and `target`. Without join keys it must contain an equality, or Spark falls back to a nested loop join.
    """
    if not keys and condition is None:
        raise ValueError("rows can only be matched by keys or by a condition")
    key_pairs = [(col(f"source.{key}"), col(f"target.{key}")) for key in keys]
    predicates = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    if condition is not None:
        predicates.append(expr(condition) if isinstance(condition, str) else condition)
    return source_df.alias("source").join(
        target_df.alias("target"), all_of(predicates), "left_anti"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_salts: int = 256,
) -> DataFrame:
    """Perform a salted left, semi or anti join to handle skew from hot or null keys.

    Each distinct key/salt pair is looked up once, and the matches are joined back on key and salt.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(num_salts)))
    matches_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    joined_df = salted_df.join(matches_df, [*keys, "_salt"], how)
    return joined_df.select(
        *df.columns,
        *[name for name in joined_df.columns if name not in salted_df.columns],
    )


def prefilter_by_source_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], source_count: int
) -> DataFrame:
    """Filter out most target rows that cannot match a small source, to avoid shuffling them.

    Only 64-bit hashes of the source keys are broadcast, so `source_count` bounds the broadcast size. If the
    source is too large, the target is returned unchanged.
    """
    if not keys or source_count > MAX_BROADCAST_ROWS:
        return target_df
    key_hashes_df = source_df.select(xxhash64(*keys).alias("_key_hash"))
    return target_df.join(
        broadcast(key_hashes_df), xxhash64(*keys) == col("_key_hash"), "left_semi"
    )


def with_change_type(
    after_df: DataFrame, before_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `change`, classifying each row as inserted, updated or unchanged relative to an earlier snapshot."""
    value_struct = struct(*[name for name in after_df.columns if name not in keys])
    joined_df = after_df.join(
        before_df.select(*keys, value_struct.alias("_before")), list(keys), "left"
    )
    change_type = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == value_struct, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*after_df.columns, change_type.alias("change"))
