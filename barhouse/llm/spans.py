"""Column expressions that find and replace text spans in time near linear in the text length.

A span is a struct with `start` (its first field) and an exclusive `end`, both code point offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if nested lambdas reference it."""
    return get(transform(F.array(value), lambda x: func(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bound(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each non-overlapping match, from left to right.

    The pattern must never produce an empty match.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            when(size(matches) > 0, prefix_scan(lengths, lambda a, b: a + b)).otherwise(
                F.array()
            ),
            matches,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bound(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span, length)`. Spans must be sorted.

    `length` excludes any overlap with earlier spans, and fully covered spans are skipped.
    """

    def rewrite(inputs: Column) -> Column:
        # Slicing UTF-32 costs only the slice length; UTF-8 would require scanning from the start.
        def slice_text(start: Column, end: Column) -> Column:
            utf32 = substring(
                inputs["wide"], 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), utf32), "UTF-32")

        def max_end_before(i: Column) -> Column:
            return coalesce(get(inputs["reach"], i - 1), lit(0))

        def render_segment(span: Column, i: Column) -> Column:
            length = span["end"] - greatest(span["start"], max_end_before(i))
            replaced = when(length > 0, replacement(span, length)).otherwise("")
            return concat(slice_text(max_end_before(i), span["start"]), replaced)

        suffix = slice_text(max_end_before(size(inputs["reach"])), F.length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], lambda a, b: greatest(a, b))
    return bound(
        struct(encode(text, "UTF-32").alias("wide"), max_ends.alias("reach")), rewrite
    )
