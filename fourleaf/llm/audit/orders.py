"""Filter overlap audit: the rows each filter removes, and the good rows lost, at every position in every order.

Spark aggregates the table to counts per part (the grouping key) and bitmask of failed filters. Map-side aggregation
reduces a part of any size to at most one row per mask. Each part's counts are built into a decision diagram, which
is reordered through all permutations. The table is scanned once, regardless of the number of orders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fourleaf.llm.audit.diagram import MaskCounts, FilterDecisionDiagram

# Eight filters have 40,320 orders, and the output has one row per part, order and step.
MAX_FILTERS = 8


def _iter_report_rows(
    counts: Mapping[int, MaskCounts], filter_names: Sequence[str], separator: str
) -> Iterator[tuple]:
    orders = list(
        FilterDecisionDiagram(counts, len(filter_names)).steps_of_all_orders()
    )
    shapley = Counter()
    for steps in orders:
        shapley.update({step.filter: step.removed[0] for step in steps})
    for steps in orders:
        order_label = separator.join(filter_names[step.filter] for step in steps)
        for position, (
            filter_index,
            kept,
            (removed, *loss_counts),
            redundant,
            unique_fails,
        ) in enumerate(steps, 1):
            yield order_label, position, kept, removed, redundant, unique_fails, *loss_counts, shapley[
                filter_index
            ]


def audit_filter_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | str,
    loss_conditions: Mapping[str, Column] | None = None,
    separator: str = " > ",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, given each named filter's failure condition.

    All other columns are row counts within the part, including zeros: `kept` (remaining after the step), `removed`
    (dropped by it), `redundant` (failing its filter but removed earlier), `unique_fails` (failing only its filter),
    one column per entry of `loss_conditions` (removed rows matching that condition), and `shapley` (the filter's
    removals summed over all orders). Dividing `shapley` by the number of orders gives the filter's Shapley value.

    Null conditions count as false, and a null part becomes the empty string. Duplicate rows are each counted, empty
    input gives empty output, and the input columns may have any names.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    filter_names = list(fail_conditions)
    loss_conditions = loss_conditions or {}
    metric_names = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    )
    key_fields = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
    schema = pa.schema(key_fields | dict.fromkeys(metric_names, pa.int64()))

    def build_report(group: pa.Table) -> pa.Table:
        counts = dict(
            zip(group["mask"].to_pylist(), map(tuple, group["counts"].to_pylist()))
        )
        report_rows = [
            (group["part"][0].as_py(), *row)
            for row in _iter_report_rows(counts, filter_names, separator)
        ]
        return pa.table(list(map(list, zip(*report_rows))), schema)

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    part = F.coalesce(
        (F.col(part) if isinstance(part, str) else part).cast("string"), F.lit("")
    )
    counts = F.array(F.count("*"), *map(F.count_if, loss_conditions.values()))
    mask_counts_df = df.groupBy(part.alias("part"), mask.alias("mask")).agg(
        counts.alias("counts")
    )
    return mask_counts_df.groupBy("part").applyInArrow(
        build_report, from_arrow_schema(schema)
    )
