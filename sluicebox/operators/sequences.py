"""Operators on each key's ordered rows that stay balanced when one key holds much of the data.

A window partitioned by the key alone would sort a hot key in a single task. Here a bounded sample of the
rows serves as *fences*. A key with many rows draws many fences and is cut into as many chunks, wherever in
the order its rows crowd; other keys stay whole. Windows then run per chunk, and the little that has to cross
a fence is handed over separately. Any choice of fences gives the same, exact result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lead,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.functions.predicates import all_of
from sluicebox.session import materialize

CHUNK_ROWS = 250_000
CHUNKS_PER_CORE = 16

# Together these bound the size of the broadcast fences.
MAX_FENCES = 65_535
MAX_FENCE_BYTES = 64 << 20


class RangeBoundaries:
    """Points that cut the large keys of some rows into chunks along their column `_rank`."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        total = rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        wanted = min(
            max(total // CHUNK_ROWS, CHUNKS_PER_CORE * cores), (MAX_FENCES + 1) // 2
        )
        is_drawn = pmod(xxhash64(*keys, "_rank"), lit(max(total // wanted, 1))) == 0

        self._keys = list(keys)
        self._most = 2 * wanted - 1
        drawn = materialize(
            rows.filter(is_drawn).select(*keys, "_rank").distinct().limit(self._most)
        )
        self._per_key = materialize(
            _downsample_for_broadcast(drawn)
            .groupBy(*[col(key).alias(f"_fenced_{key}") for key in keys])
            .agg(sort_array(collect_list("_rank")).alias("_fences"))
            .filter(F.size("_fences") > 1)
        )

    def cut(self, rows: DataFrame, large_keys_only: bool = False) -> DataFrame:
        """Add `_chunk`, the number of the key's fences up to the row, and `_next_fence`, the one after it."""
        same_key = all_of(
            col(key).eqNullSafe(col(f"_fenced_{key}")) for key in self._keys
        )
        chunked = rows.join(
            broadcast(self._per_key), same_key, "inner" if large_keys_only else "left"
        )
        # A binary search, unrolled so that it stays inside generated code.
        chunked = chunked.withColumn("_chunk", lit(0))
        for power in reversed(range(self._most.bit_length())):
            step = 1 << power
            advance = (
                f"_chunk + IF(get(_fences, _chunk + {step - 1}) <= _rank, {step}, 0)"
            )
            chunked = chunked.withColumn("_chunk", expr(advance))
        return chunked.select(
            *rows.columns, "_chunk", get("_fences", "_chunk").alias("_next_fence")
        )


def _downsample_for_broadcast(fences: DataFrame) -> DataFrame:
    """Halve the fences at random until they can be broadcast. Long rows thus give fewer, larger chunks."""
    size = zeroifnull(F.sum(octet_length(struct(*fences.columns).cast("string"))))
    halvings = 0
    while fences.agg(size).first()[0] > MAX_FENCE_BYTES:
        halvings += 1
        fences = fences.filter(xxhash64(lit(halvings), *fences.columns) < 0)
    return fences


def with_next_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add the struct `next`: the `carry` columns of the same key's following row by `order`, if any."""
    ranking = [*order, *[name for name in carry if name not in order]]
    ranked = rows.withColumn("_rank", struct(*ranking))
    in_chunk = lead(struct(*carry)).over(
        Window.partitionBy(*keys, "_chunk").orderBy(*ranking)
    )
    # A fence is itself the first row of the following chunk.
    fence = col("_next_fence")
    beyond = when(
        fence.isNotNull(), struct(*[fence[name].alias(name) for name in carry])
    )
    chunked = RangeBoundaries(ranked, keys).cut(ranked).withColumn("_beyond", beyond)
    return chunked.select(*rows.columns, coalesce(in_chunk, "_beyond").alias("next"))


def match_as_of(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    is_probe: Column,
    carry: Sequence[str],
    within: int | None = None,
) -> DataFrame:
    """The probes among `rows`, each with `match`: the `carry` columns of the nearest other row not after it.

    A match has the probe's keys, and lies at most `within` before it on the integer scale `position`. Ties
    go to the greatest `carry`. Null keys and positions never match. This is an as-of join of the probes
    with the other rows, done by sorting them together, so no pairs are formed.
    """
    # The hash lets fences fall between rows that share a position.
    rank = struct(
        position.alias("at"),
        is_probe.alias("is_probe"),
        F.hash(*rows.columns).alias("tie"),
    )
    ranked = rows.withColumn("_rank", rank)
    fences = RangeBoundaries(ranked, keys)

    can_match = all_of(
        [~is_probe, position.isNotNull(), *[col(key).isNotNull() for key in keys]]
    )
    offer = when(can_match, struct(position.alias("at"), struct(*carry).alias("match")))
    earlier_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    handed_over = (
        fences.cut(ranked, large_keys_only=True)
        .groupBy(*keys, "_chunk")
        .agg(F.max(offer).alias("_best"))
        .select(*keys, "_chunk", F.max("_best").over(earlier_chunks).alias("_offer"))
    )

    # A handed-over row has no position and so sorts first in its chunk.
    so_far = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_at", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answered = (
        fences.cut(ranked)
        .withColumns({"_at": position, "_is_probe": is_probe, "_offer": offer})
        .unionByName(handed_over, allowMissingColumns=True)
        .withColumn("_best", F.max("_offer").over(so_far))
        .filter("_is_probe")
    )
    in_reach = lit(True) if within is None else col("_at") - col("_best.at") <= within
    return answered.select(
        *rows.columns, when(in_reach, col("_best.match")).alias("match")
    )
