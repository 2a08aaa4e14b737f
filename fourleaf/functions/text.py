"""Expressions for cleaning and parsing text."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_category(text: Column) -> Column:
    """Lowercase a category string, collapse whitespace and normalize label separators to commas."""
    normalized = F.trim(F.regexp_replace(F.lower(text), f"{_WHITESPACE_PATTERN}+", " "))
    for separator in (" and ", " ,", ", "):
        normalized = F.replace(normalized, F.lit(separator), F.lit(","))
    return F.btrim(normalized, F.lit(","))


def label_tokens(text: Column) -> Column:
    """Split comma-separated text into sorted, distinct, non-empty labels. Return [] for null."""
    tokens = F.split(F.coalesce(text, F.lit("")), ",")
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))


def parse_decimal(text: Column) -> Column:
    """Parse text as a finite double, or return null if it is invalid (e.g. 'XS', '38,5', 'NaN', '38d')."""
    number = F.regexp_extract(
        text,
        rf"\A{_WHITESPACE_PATTERN}*+({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}*+\z",
        1,
    ).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings. Return false for null."""
    if not substrings:
        return F.lit(False)
    return text.rlike("|".join(map(re.escape, substrings))).eqNullSafe(True)


def slugify(text: Column) -> Column:
    """Lowercase the text and replace spaces and slashes with underscores, for use in file names."""
    return F.translate(F.lower(text), " /", "__")
