"""Tests that compare sequence operators with brute-force results on data skewed by key and timestamp."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit, md5, repeat, struct
from pyspark.sql.types import BooleanType, IntegerType, LongType

from sluicebox.model import MESSAGE_SCHEMA, build_schema
from sluicebox.monitoring.ingest import find_offset_gaps
from sluicebox.operators import sequences
from sluicebox.operators.sequences import RangeBoundaries, match_as_of, with_next_row
from tests.support import make_df, make_message, collect_multiset

SCHEMA = build_schema(key=IntegerType(), time=LongType(), serial=IntegerType())


def generate_skewed_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.choice([500, rng.randrange(1000)]),
            serial,
        )
        for serial in range(count)
    ]


def test_with_next_row_attaches_next_row_per_key(spark):
    rows = generate_skewed_rows(1, 3000)
    rows += rows[:200]
    expected = Counter(
        (*row, next_row and next_row[2])
        for _, group in groupby(sorted(rows), key=lambda row: row[0])
        for row, next_row in pairwise([*group, None])
    )
    result_df = with_next_row(
        make_df(spark, rows, SCHEMA), ["key"], ["time", "serial"], ["serial"]
    )
    assert (
        collect_multiset(
            result_df, *SCHEMA.names, col("next.serial").alias("following")
        )
        == expected
    )


@pytest.mark.parametrize(("candidate_count", "within"), [(1500, 20), (8, None)])
def test_match_as_of_finds_latest_candidate_at_or_before_probe(
    spark, candidate_count, within
):
    rows_with_nulls = [(None, 500, -1), (0, None, -2)]
    probes = generate_skewed_rows(2, 1000)
    candidates = generate_skewed_rows(3, candidate_count)

    def find_expected_match(key: int, time: int) -> int | None:
        eligible_rows = [
            row
            for row in candidates
            if row[0] == key and 0 <= time - row[1] <= (within or 1000)
        ]
        return max(eligible_rows)[2] if eligible_rows else None

    tagged_rows = [(*row, True) for row in probes + rows_with_nulls] + [
        (*row, False) for row in candidates + rows_with_nulls
    ]
    df = make_df(spark, tagged_rows, build_schema(SCHEMA, is_probe=BooleanType()))
    matched_df = match_as_of(
        df, ["key"], col("time"), col("is_probe"), ["serial"], within
    )
    expected = [(*row, find_expected_match(*row[:2])) for row in probes] + [
        (*row, None) for row in rows_with_nulls
    ]
    assert collect_multiset(
        matched_df, *SCHEMA.names, col("match.serial").alias("nearest")
    ) == Counter(expected)


def test_hot_key_is_split_into_small_chunks_despite_timestamp_ties(spark):
    df = make_df(spark, generate_skewed_rows(4, 30_000), SCHEMA).withColumn(
        "_rank", struct("time", "serial")
    )
    chunk_sizes = collect_multiset(
        RangeBoundaries(df, ["key"]).cut(df), "key", "_chunk"
    )
    assert max(chunk_sizes.values()) < 30_000 / 5


@pytest.mark.parametrize("budget", [sequences.MAX_FENCE_BYTES, 40_000])
def test_hot_key_with_wide_rows_is_split_within_byte_budget(spark, monkeypatch, budget):
    monkeypatch.setattr(sequences, "MAX_FENCE_BYTES", budget)
    long_id = repeat(md5(col("id").cast("string")), 35)
    df = spark.range(5000).select(lit(0).alias("key"), struct(long_id).alias("_rank"))
    assert (
        8
        <= len(collect_multiset(RangeBoundaries(df, ["key"]).cut(df), "_chunk"))
        <= budget / 1120 + 1
    )


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    bronze_offsets = sorted({*range(3, 400), 2**40, 2**62} - {5, 6, 63, 64, 127, 256})
    topic_offsets = {0, 5, *range(60, 130), *range(390, 1000), 2**62 + 1}
    bronze_df, topic_df = (
        make_df(
            spark, [make_message(offset, None) for offset in offsets], MESSAGE_SCHEMA
        )
        for offsets in (bronze_offsets * 2, topic_offsets)
    )
    assert collect_multiset(
        find_offset_gaps(bronze_df, topic_df).drop("topic", "partition")
    ) == Counter(
        (
            low + 1,
            high - 1,
            high - low - 1,
            sum(low < offset < high for offset in topic_offsets),
        )
        for low, high in pairwise(bronze_offsets)
        if high > low + 1
    )
