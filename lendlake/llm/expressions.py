"""Array expressions for the scanners that use only built-in Spark functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    concat,
    element_at,
    flatten,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every use in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal as a single expression, which Spark constant-folds during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so a single fold would be quadratic. This folds sqrt(n) blocks of sqrt(n) values.
    """

    def scan(values: Column, initial: Column) -> Column:
        initial_acc = array(initial).cast("array<int>")
        return aggregate(
            values,
            initial_acc,
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = (sqrt(size(values)) + 16).cast("int")
        starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, offsets[index]), 2, size(block)
                ),
            )

        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        return flatten(let(scan(block_totals, lit(0)), scan_from_offsets))

    return let(let(numbers, split_into_blocks), scan_blocks)


def preceding_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum ``end`` of each span's predecessors, then the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], lambda a, b: greatest(a, b)), 0)


def matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping regex matches as (``start``, ``end``, ``text``) structs.

    The pattern must never match the empty string.

    :param length_fn: returns the length of a string in the unit used for the offsets. Defaults to code points.
    """

    def add_offsets(matched_texts: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            return struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            )

        gaps = F.slice(split(text, pattern), 1, size(matched_texts))
        ends = prefix_scan(
            zip_with(
                gaps,
                matched_texts,
                lambda gap, match: length_fn(gap) + length_fn(match),
            ),
            lambda a, b: a + b,
        )
        return when(
            size(matched_texts) > 0, zip_with(matched_texts, ends, build_span)
        ).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), add_offsets)
