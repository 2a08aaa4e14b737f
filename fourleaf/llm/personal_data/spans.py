"""Column expressions for text spans, given as zero-based code point offsets: `start` and exclusive `end`.

All expressions run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fourleaf.functions.vectors import constant
from fourleaf.llm.frames import bind_once

SubstringFunction = Callable[[Column, Column], Column]

_WIDE, _WIDTH = "UTF-32", 4


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    strides = constant([1 << bit for bit in range(31)], "array<int>")
    return bind_once(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of `start`, `end`, `kind` and `value`."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(matched: Column) -> Column:
        gaps = F.when(
            F.size(matched) > 0, F.slice(F.split(text, pattern), 1, F.size(matched))
        ).otherwise(matched)
        ends = running(
            F.zip_with(
                gaps, matched, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(matched, ends, build_span)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_fast_substring(
    text: Column, build_expr: Callable[[SubstringFunction], Column]
) -> Column:
    """Return `build_expr(substring)`, where `substring(start, end)` slices a fixed-width copy of the text.

    Slicing UTF-8 directly would scan the text on every call.
    """

    def make_substring(encoded: Column) -> SubstringFunction:
        def substring(start: Column, end: Column) -> Column:
            # Prepend a space so that a leading U+FEFF is not interpreted as a byte order mark.
            raw = F.concat(
                F.encode(F.lit(" "), _WIDE),
                F.substring(encoded, start * _WIDTH + 1, (end - start) * _WIDTH),
            )
            return F.substr(F.decode(raw, _WIDE), F.lit(2))

        return substring

    return bind_once(
        F.encode(text, _WIDE), lambda encoded: build_expr(make_substring(encoded))
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum `end` preceding each span, followed by the overall maximum. Spans must be sorted by start."""
    return running(F.array_prepend(spans["end"], 0), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`.

    Spans must be sorted by start. Overlapping spans are merged and use the replacement of the first one.
    """

    def rebuild_text(substring: SubstringFunction, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(substring(max_ends[i], span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            substring(max_ends[F.size(spans)], F.length(text)),
        )

    return with_fast_substring(
        text,
        lambda substring: bind_once(
            running_max_end(spans), lambda max_ends: rebuild_text(substring, max_ends)
        ),
    )
