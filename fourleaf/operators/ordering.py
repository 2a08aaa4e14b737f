"""Row numbers, running sums and top-k within groups of any size.

A window partitioned by a group key sends the whole group to one task. These operators instead
range-partition the rows into balanced, consecutive slices. Each slice is processed independently,
and its offset from earlier slices comes from a summary with one row per slice and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourleaf.operators.sizing import broadcast_if_small, get_shuffle_partitions
from fourleaf.workspace import checkpoint, checkpoint_with_metrics, materialize

SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"

SortOrder = Sequence[Column | str]


def with_range_slice(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by `order` and add each row's slice ID. Checkpoint the result before reading it twice."""
    return df.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for a per-slice window. Hash partitioning would put several slices in one task."""
    return sliced_df.repartitionById(get_shuffle_partitions(sliced_df), SLICE_COLUMN)


def with_slice_summary(
    sliced_df: DataFrame, summary_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join a per-slice summary to the rows on the slice ID and any `extra_keys`."""
    return sliced_df.join(
        broadcast_if_small(materialize(summary_df)), [SLICE_COLUMN, *extra_keys]
    )


def _with_group_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # A struct join key still matches when the group keys are null or there are no keys at all.
    return df.withColumn(_GROUP_COLUMN, F.struct(F.lit(True).alias("_all"), *by))


def _with_slice_offsets(slice_totals: DataFrame, amount: str) -> DataFrame:
    """Add the group's sum of `amount` over earlier slices (`_before`) and over all slices (`_total`)."""
    group_window = Window.partitionBy(_GROUP_COLUMN).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.withColumns(
        {
            "_before": F.coalesce(F.sum(amount).over(preceding_window), F.lit(0)),
            "_total": F.sum(amount).over(full_window),
        }
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    position: str = "position",
    size: str = "group_size",
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's size. `order` must have no ties."""
    sort_keys = [*by, *order]
    numbered_df = (
        with_range_slice(df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sliced_df = _with_group_key(checkpoint(numbered_df), by)
    slice_stats = sliced_df.groupBy(SLICE_COLUMN, _GROUP_COLUMN).agg(
        F.expr("min(_row) AS _first"), F.expr("count(*) AS _rows")
    )
    offsets = _with_slice_offsets(slice_stats, "_rows").selectExpr(
        SLICE_COLUMN, _GROUP_COLUMN, "_before - _first + 1 AS _shift", "_total"
    )
    return (
        with_slice_summary(sliced_df, offsets, _GROUP_COLUMN)
        .withColumns({position: F.expr("_row + _shift"), size: F.col("_total")})
        .drop(SLICE_COLUMN, _GROUP_COLUMN, "_row", "_shift", "_total")
    )


def with_running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    amount: str,
    running: str = "running",
    total: str = "total",
) -> DataFrame:
    """Add the inclusive running sum of `amount` within each group, and the group total.

    Aggregate rows that tie in `order` first, because range partitioning cannot split them.
    """
    sliced_df, metrics = checkpoint_with_metrics(
        with_range_slice(df, [*by, *order]), last_slice=F.max(SLICE_COLUMN)
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *by)
    if metrics["last_slice"]:
        sliced_df = _with_group_key(sliced_df, by)
        offsets = _with_slice_offsets(
            sliced_df.groupBy(SLICE_COLUMN, _GROUP_COLUMN).agg(
                F.sum(amount).alias("_amount")
            ),
            "_amount",
        )
        sliced_df = repartition_by_slice(
            with_slice_summary(sliced_df, offsets, _GROUP_COLUMN)
        )
        slice_offset = F.col("_before")
        group_total = F.col("_total")
    else:
        slice_offset = F.lit(0)
        group_total = F.sum(amount).over(slice_window)
    slice_running_sum = F.sum(amount).over(
        slice_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.select(
        *df.columns,
        (slice_offset + slice_running_sum).alias(running),
        group_total.alias(total),
    )


def count_consecutive_repeats(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Count each group's rows whose `column` equals that of the previous row, as `repeats`."""
    sort_keys = list(dict.fromkeys([*by, *order, column]))
    sliced_counts = with_range_slice(df.groupBy(*sort_keys).count(), sort_keys)
    sort_struct = F.struct(*sort_keys)
    previous_value = F.lag(column).over(
        Window.partitionBy(SLICE_COLUMN, *by).orderBy(*sort_keys)
    )
    slice_stats = (
        sliced_counts.withColumn("_continues", F.col(column) == previous_value)
        .groupBy(SLICE_COLUMN, *by)
        .agg(
            F.expr("sum(count - 1) + count_if(_continues) AS _inside"),
            F.min_by(column, sort_struct).alias("_opens"),
            F.max_by(column, sort_struct).alias("_closes"),
        )
    )
    is_boundary_repeat = F.col("_opens") == F.lag("_closes").over(
        Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    )
    return (
        slice_stats.withColumn("_seam", is_boundary_repeat)
        .groupBy(*by)
        .agg(F.expr("sum(_inside) + count_if(_seam) AS repeats"))
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark applies the limit in every map task before the shuffle, so a skewed group shuffles only `k`
    rows per task. This holds for k up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    if not by:
        return (
            df.orderBy(*order)
            .limit(k)
            .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
        )
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= k)
