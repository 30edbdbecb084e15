"""Column expression helpers for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SUM_BLOCK_SIZE = 256
_MAX_LINEAR_SCAN_LENGTH = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def sorted_contains(values: Column, value: Column) -> Column:
    """Return whether an ascending array contains ``value``, or false if it is null. Long arrays use binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return when(get(values, next_index) <= value, next_index).otherwise(index)

    bits = sequence(log2(size(values)).cast("int"), lit(0))
    binary_search_hit = get(values, aggregate(bits, lit(0), search_step)) == value
    found = when(size(values) > _MAX_LINEAR_SCAN_LENGTH, binary_search_hit).otherwise(
        array_contains(values, value)
    )
    return coalesce(found, lit(False))


def cumulative_sums(counts: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    The sums are computed in small blocks because each ``array_append`` copies the array.
    """

    def prefix_sums(values: Column) -> Column:
        return aggregate(
            values, array(lit(0)), lambda acc, x: array_append(acc, last(acc) + x)
        )

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def add_offset(block: Column, offset: Column) -> Column:
        return transform(F.slice(block, 2, _SUM_BLOCK_SIZE), lambda x: x + offset)

    def merge_blocks(blocks: Column) -> Column:
        offsets = F.slice(prefix_sums(transform(blocks, last)), 1, size(blocks))
        return flatten(zip_with(blocks, offsets, add_offset))

    def block_prefix_sums(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: prefix_sums(F.slice(values, start, _SUM_BLOCK_SIZE))
        )

    return let(let(counts, block_prefix_sums), merge_blocks)
