"""Column expressions shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    floor,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Spark otherwise re-evaluates it per use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in O(n log n) with a Hillis-Steele scan."""

    def add_shifted(sums: Column, power: Column) -> Column:
        shift = F.pow(2.0, power).cast("int")
        return transform(
            sums, lambda x, index: x + coalesce(get(sums, index - shift), lit(0))
        )

    def scan(values: Column) -> Column:
        max_power = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), max_power), values, add_shifted)

    return let(numbers.cast("array<long>"), scan)


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate alternating elements of `gaps` and `values`, starting with the first gap."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def compute_spans(gaps: Column, values: Column) -> Column:
    """Return a (value, start, end) span for each of `values` in the output of `interleave`.

    Offsets are zero-based code point positions, with an exclusive end. `gaps` is not evaluated if `values` is empty.
    """

    def build_spans(items: Column) -> Column:
        lengths = zip_with(
            F.slice(gaps, 1, size(items)),
            items,
            lambda gap, value: length(gap) + length(value),
        )
        return zip_with(
            items,
            running_sums(lengths),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(
        values,
        lambda items: when(size(items) > 0, build_spans(items)).otherwise(array()),
    )


def bisect_right(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of ascending `sorted_values` that are at most `value`, using binary search."""
    numbers = collection_literal(list(sorted_values), "array<long>")
    strides = collection_literal(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return when(
                try_element_at(numbers, count + stride) <= target, count + stride
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    return let(value, search)
