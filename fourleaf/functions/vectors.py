"""Expressions for vectors stored in array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a literal of a nested type from lists and dicts. Spark constant-folds it during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def constant_vector(values: Iterable[float]) -> Column:
    """An array<double> literal."""
    return constant([float(value) for value in values], "array<double>")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly `dimensions` elements, has no nulls and is not all zeros."""
    is_complete = (F.size(vector) == dimensions) & ~F.exists(
        vector, lambda value: value.isNull()
    )
    return F.coalesce(
        is_complete & ((F.array_max(vector) != 0) | (F.array_min(vector) != 0)),
        F.lit(False),
    )
