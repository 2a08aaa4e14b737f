"""Extract mentions from text: personal data with a recognizable format, and other identifiers that may be personal.

The regexes use possessive quantifiers and start only where a match can begin, so long runs of digits do not overflow
the stack in Java's regex engine and long words do not cause quadratic matching time.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fourleaf.llm.frames import bind_once
from fourleaf.llm.personal_data.spans import (
    SubstringFunction,
    running_max_end,
    matches,
    with_fast_substring,
)

IDENTIFIER = "identifier"

_CONTEXT_CHARS = 48
# Matches a token containing a digit or "@". Digit groups may also be separated by a space or parentheses.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}_.@/+-])[+(]?(?=[\p{L}_./+-]*+[0-9@])[\p{L}\p{N}]++"
    r"(?:[_.@/+-]++[\p{L}\p{N}]++|(?<=[0-9])(?:\) ?| \(?)[0-9][\p{L}\p{N}]*+)*+"
)


class PiiFormat(NamedTuple):
    """A regex and a validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        operator.add,
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": PiiFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}
PII_KINDS = (*PII_FORMATS, IDENTIFIER)


def may_contain_mentions(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text containing a mention."""
    return text.rlike("[0-9@]")


def _drop_covered_identifiers(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            ends_before_next = F.coalesce(
                F.get(spans, index + 1)["start"] >= span["end"], F.lit(True)
            )
            return (span["kind"] != IDENTIFIER) | (
                (max_ends[index] <= span["start"]) & ends_before_next
            )

        return F.filter(spans, should_keep)

    return bind_once(running_max_end(spans), filter_spans)


def _valid_matches(text: Column, kind: str, pii_format: PiiFormat) -> Column:
    return F.filter(
        matches(text, pii_format.pattern, kind),
        lambda match: pii_format.is_valid(match["value"]),
    )


def form_spans(text: Column) -> Column:
    """Return the `start`, `end` and `kind` of every valid match of each PII format."""
    all_matches = F.concat(
        *(
            _valid_matches(text, kind, pii_format)
            for kind, pii_format in PII_FORMATS.items()
        )
    )
    spans = F.transform(all_matches, lambda match: match.dropFields("value"))
    return F.when(may_contain_mentions(text), spans).otherwise(F.array())


def mentions(text: Column, min_identifier_length: int) -> Column:
    """Return valid PII format matches and non-overlapping identifiers, with their `before` and `after` context."""
    formats = PII_FORMATS | {
        IDENTIFIER: PiiFormat(
            _IDENTIFIER_PATTERN, lambda value: F.length(value) >= min_identifier_length
        )
    }
    all_matches = F.concat(
        *(
            _valid_matches(text, kind, pii_format)
            for kind, pii_format in formats.items()
        )
    )
    spans = bind_once(F.sort_array(all_matches), _drop_covered_identifiers)

    def add_context(span: Column, substring: SubstringFunction) -> Column:
        before = substring(
            F.greatest(span["start"] - _CONTEXT_CHARS, F.lit(0)), span["start"]
        )
        return span.withField("before", before).withField(
            "after", substring(span["end"], span["end"] + _CONTEXT_CHARS)
        )

    return with_fast_substring(
        text,
        lambda substring: F.transform(spans, lambda span: add_context(span, substring)),
    )
