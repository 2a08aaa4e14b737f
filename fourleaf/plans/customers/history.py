"""Aggregate raw purchase lines into one row of cleaned purchase history per customer.

Most customers have only a few lines, so a single shuffle of a few columns by customer covers both
deduplication and aggregation. However, a guest account may hold a third of the table. These skewed
keys are split off before the shuffle and processed with partial aggregation and range partitioning,
so no single task has to hold all of their rows.
"""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.numeric import array_median
from fourleaf.functions.text import parse_decimal
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import count_consecutive_repeats
from fourleaf.operators.quantiles import quartiles
from fourleaf.operators.sizing import ensure_parallelism
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.customers.cleaning import (
    NOT_RETURNED,
    RarityThresholds,
    build_cleaning_dictionary,
    side,
    standardize_lines,
)
from fourleaf.workspace import materialize, materialize_with_metrics, run_concurrently

MAX_LINES_PER_TASK = 50_000

_CUSTOMER_COLUMNS = ("cust_id", "side", LABEL_COLUMN)
_TIME_ORDER = ("order_date", "order_id", "prod_id")
_LINE_FACT_EXPRS = (
    "cust_id",
    *_TIME_ORDER,
    "sale_revenue AS revenue",
    "sale_discount_applied AS discount",
    "datediff(pack_date, order_date) AS days_to_pack",
    f"returned_to_shop_id <> '{NOT_RETURNED}' AS returned",
    "prod_size",
    "prod_outlet",
    "prod_brand",
    "prod_type_1",
    "prod_color",
)


def _first_or_last_sql(agg_func: str, column: str) -> str:
    """Return SQL for the chronologically first ('min') or last ('max') non-null value of `column`."""
    return f"{agg_func}(IF({column} IS NULL, NULL, struct({', '.join(_TIME_ORDER)}, {column}))).{column}"


def _count_order_days_sql(condition: str) -> str:
    """Return SQL that counts the distinct order dates whose age satisfies `condition`.

    All such counts share one `collect_set`, whose size is bounded by the number of calendar days.
    """
    return f"bigint(size(filter(collect_set(age), days -> {condition})))"


# Aggregates with small partial aggregation buffers. `age` is the days from the order date to the reference date.
_MERGEABLE_AGGREGATES = {
    "n_lines": "count(*)",
    "n_orders": _count_order_days_sql("true"),
    "orders_last_90d": _count_order_days_sql("days <= 90"),
    "orders_last_half_year": _count_order_days_sql("days <= 180"),
    "orders_half_year_before": _count_order_days_sql("days BETWEEN 181 AND 360"),
    "n_returns": "count_if(returned)",
    "outlet_lines": "count_if(prod_outlet)",
    "full_price_lines": "count_if(discount = 0)",
    "avg_days_to_pack": "avg(days_to_pack)",
    "total_spent": "coalesce(sum(revenue), 0)",
    "avg_order_value": "avg(revenue)",
    "max_order_value": "max(revenue)",
    "revenue_std": "stddev_samp(revenue)",
    "revenue_last_90d": "coalesce(sum(IF(age <= 90, revenue, NULL)), 0)",
    "first_order_value": _first_or_last_sql("min", "revenue"),
    "last_order_value": _first_or_last_sql("max", "revenue"),
    "total_discount": "coalesce(sum(discount), 0)",
    "avg_discount": "avg(discount)",
    "max_discount": "min(discount)",
    "discount_std": "stddev_samp(discount)",
    "first_order_date": "min(order_date)",
    "last_order_date": "max(order_date)",
    "customer_lifetime_days": "bigint(max(age) - min(age))",
    "recency_days": "bigint(min(age))",
    "month_std": "stddev_samp(month(order_date))",
    "unique_months": "bigint(bit_count(bit_or(shiftleft(1, month(order_date)))))",
    "size_growth": "max(prod_size) - min(prod_size)",
    "size_change": f"{_first_or_last_sql('max', 'prod_size')} - {_first_or_last_sql('min', 'prod_size')}",
}

# Maps each output column to the input column whose distinct non-null values it counts.
_DISTINCT_COUNT_COLUMNS = {
    "n_products": "prod_id",
    "n_brands": "prod_brand",
    "n_categories": "prod_type_1",
    "n_colors": "prod_color",
    "unique_sizes": "prod_size",
}


def _build_aggregates(exprs: dict[str, str], template: str = "{}") -> list[Column]:
    return [
        F.expr(f"{template.format(expr)} AS {name}") for name, expr in exprs.items()
    ]


def _select_line_facts(lines: DataFrame, cleaning_dictionary: DataFrame) -> DataFrame:
    """Select the cleaned columns needed for aggregation, plus a `fingerprint` hash of the full cleaned row.

    The other columns are only needed for deduplication, so the hash is shuffled in their place. It is
    only compared among lines with the same order and product, so the 64-bit collision risk is negligible.
    """
    standardized = standardize_lines(lines, cleaning_dictionary)
    # xxhash64 skips nulls, so add null flags to distinguish (x, NULL) from (NULL, x).
    hash_inputs = [
        *standardized.columns,
        *(f"isnull({field.name})" for field in standardized.schema if field.nullable),
    ]
    return standardized.selectExpr(
        *_LINE_FACT_EXPRS, f"xxhash64({', '.join(hash_inputs)}) AS fingerprint"
    )


def _aggregate_regular_customers(facts: DataFrame) -> DataFrame:
    """Deduplicate and aggregate customers within `max_lines_per_task`, which bounds window and collected list sizes."""
    # Duplicates are adjacent after sorting, so one window finds both duplicates and the previous brand.
    window_sql = f"OVER (PARTITION BY cust_id ORDER BY {', '.join(_TIME_ORDER)}, prod_brand, fingerprint)"
    deduplicated = facts.selectExpr(
        "*",
        f"lag(prod_brand) {window_sql} AS previous_brand",
        f"fingerprint <=> lag(fingerprint) {window_sql} AS copy",
    ).filter("NOT copy")
    histories = deduplicated.groupBy(*_CUSTOMER_COLUMNS).agg(
        *_build_aggregates(_MERGEABLE_AGGREGATES),
        *_build_aggregates(_DISTINCT_COUNT_COLUMNS, "bigint(size(collect_set({})))"),
        F.expr("count_if(prod_brand = previous_brand) AS brand_repeats"),
        F.expr("collect_list(prod_brand) AS brands"),
        array_median(F.collect_list("revenue")).alias("revenue_median"),
    )
    # The most frequent brand is the one whose removal leaves the shortest array.
    candidates_sql = "transform(array_distinct(brands), b -> struct(size(array_remove(brands, b)) AS rest, b AS brand))"
    return (
        histories.withColumn("favorite", F.expr(f"array_min({candidates_sql})"))
        .selectExpr(
            "*",
            "favorite.brand AS favorite_brand",
            "n_lines - favorite.rest AS favorite_brand_orders",
        )
        .drop("brands", "favorite")
    )


def _aggregate_skewed_customers(facts: DataFrame) -> DataFrame:
    """Deduplicate and aggregate customers with any number of lines, using skew-safe operations."""
    deduplicated = materialize(facts.distinct())
    favorite_brands = (
        deduplicated.groupBy("cust_id", "prod_brand")
        .count()
        .groupBy("cust_id")
        .agg(
            F.expr("min_by(prod_brand, struct(-count, prod_brand)) AS favorite_brand"),
            F.expr("max(count) AS favorite_brand_orders"),
        )
    )
    brand_repeats = count_consecutive_repeats(
        deduplicated, ["cust_id"], _TIME_ORDER, "prod_brand"
    ).withColumnRenamed("repeats", "brand_repeats")
    medians = quartiles(deduplicated, ["cust_id"], "revenue").selectExpr(
        "cust_id", "median AS revenue_median"
    )
    distinct_counts = deduplicated.groupBy("cust_id").agg(
        *_build_aggregates(_DISTINCT_COUNT_COLUMNS, "count(DISTINCT {})")
    )
    histories = deduplicated.groupBy(*_CUSTOMER_COLUMNS).agg(
        *_build_aggregates(_MERGEABLE_AGGREGATES)
    )
    for agg_df in (distinct_counts, favorite_brands, brand_repeats, medians):
        histories = histories.join(agg_df, "cust_id", "left")
    return histories


def _get_customers_with_stats(
    lines: DataFrame, targets: DataFrame, max_lines: int
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the customers with their split and label, along with summary metrics.

    The metrics are the number of skewed customers (`huge`) and the latest order date in each split.
    """
    customers = (
        lines.filter(parse_decimal(F.col("prod_size")).isNotNull())
        .groupBy("cust_id")
        .agg(
            F.expr(f"count(*) > {max_lines} AS huge"),
            F.expr("max(order_date) AS latest"),
        )
    )
    return materialize_with_metrics(
        customers.join(targets, "cust_id", "left").withColumn("side", side()),
        huge=F.count_if("huge"),
        train=F.expr("max(IF(side = 'train', latest, NULL))"),
        score=F.expr("max(IF(side = 'score', latest, NULL))"),
    )


def purchase_histories(
    lines: DataFrame,
    targets: DataFrame,
    rarity_thresholds: RarityThresholds = RarityThresholds(),
    as_of: datetime.date | None = None,
    max_lines_per_task: int = MAX_LINES_PER_TASK,
) -> DataFrame:
    """Return one row per customer with `side`, the label and the aggregates that features are derived from.

    Order ages are relative to the latest order date in the customer's split. If `as_of` is given,
    they are relative to that date instead, and later orders and pack dates are ignored.
    """
    if as_of is not None:
        pack_date_as_of = F.when(F.col("pack_date") <= as_of, F.col("pack_date"))
        lines = lines.filter(F.col("order_date") <= as_of).withColumn(
            "pack_date", pack_date_as_of
        )
    cleaning_dictionary, (customers, metrics) = run_concurrently(
        lines.sparkSession,
        lambda: build_cleaning_dictionary(lines, rarity_thresholds),
        lambda: _get_customers_with_stats(lines, targets, max_lines_per_task),
    )
    reference_date = F.when(
        F.col("side") == "train", as_of or metrics["train"]
    ).otherwise(as_of or metrics["score"])
    age_days = F.datediff(reference_date.cast("date"), "order_date")

    skewed_customers = (
        materialize(customers.filter("huge")) if metrics["huge"] else None
    )
    regular_lines = (
        lines
        if skewed_customers is None
        else lookup_join(lines, skewed_customers, "cust_id", "anti")
    )
    regular_facts = _select_line_facts(
        ensure_parallelism(regular_lines, "cust_id"), cleaning_dictionary
    ).join(customers, "cust_id")
    histories = _aggregate_regular_customers(regular_facts.withColumn("age", age_days))
    if skewed_customers is None:
        return histories
    skewed_lines = _select_line_facts(
        ensure_parallelism(lookup_join(lines, skewed_customers, "cust_id", "semi")),
        cleaning_dictionary,
    )
    skewed_facts = lookup_join(
        skewed_lines, skewed_customers, "cust_id", keys_like=lines
    )
    return histories.unionByName(
        _aggregate_skewed_customers(skewed_facts.withColumn("age", age_days))
    )
