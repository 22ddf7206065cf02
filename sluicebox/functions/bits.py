"""Integer bitsets packed into 64-bit words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitwise_not,
    call_function,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    zip_with,
)

WORD_BITS = 64


def word_base(value: Column) -> Column:
    """Return the smallest integer covered by the word containing `value`."""
    return value - pmod(value, lit(WORD_BITS))


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for `value` set. Combine masks with `bit_or`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(value, lit(WORD_BITS)).cast("int")
    )


def set_bit_ranges(base: Column, word: Column) -> Column:
    """Return the ranges of consecutive integers set in `word` as an array of (`first`, `last`) structs."""

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = word.bitwiseAND(bitwise_not(neighbour_bits))
        positions = F.filter(
            sequence(lit(0), lit(WORD_BITS - 1)),
            lambda pos: bit_get(boundary_bits, pos) == 1,
        )
        return transform(positions, lambda pos: base + pos)

    def make_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"))

    # Fast path: nearly all words are all zeros or all ones, which need no per-bit scan.
    return (
        when(word == 0, array())
        .when(word == -1, array(make_range(base, base + (WORD_BITS - 1))))
        .otherwise(
            zip_with(
                find_boundaries(shiftleft(word, 1)),
                find_boundaries(shiftrightunsigned(word, 1)),
                make_range,
            )
        )
    )
