"""Profile the raw purchase lines by column, category value and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.ordering import top_k
from fourleaf.operators.profiling import profile_columns, estimate_distinct_counts
from fourleaf.plans.customers.cleaning import count_cell_values
from fourleaf.sources.tables import load_table
from fourleaf.workspace import materialize

COMPACT_PROFILE_AGGREGATES = {
    "total_rev": "coalesce(sum(sale_revenue), 0)",
    "avg_rev": "avg(sale_revenue)",
    "rev_volatility": "stddev_samp(sale_revenue)",
    "avg_discount": "avg(sale_discount_applied)",
    "return_rate": "count(returned_to_shop_id) / count(order_date)",
    "brand_loyalty": "count(DISTINCT prod_brand)",
    "total_items": "count(order_date)",
    "customer_tenure": "bigint(datediff(max(order_date), min(order_date)))",
    "order_count": "count(DISTINCT order_date)",
}


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, exact distinct counts and the first values of each raw purchase column."""
    return profile_columns(load_table(spark, data_dir, "purchase_lines"))


def purchase_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and approximate distinct counts for each raw purchase column."""
    return estimate_distinct_counts(load_table(spark, data_dir, "purchase_lines"))


def top_category_values(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` most frequent normalised values per categorical column, or tokens per multi-label column."""
    cell_counts = count_cell_values(load_table(spark, data_dir, "purchase_lines"))
    value_counts = materialize(
        cell_counts.groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"))
    )
    distinct_counts = value_counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct")
    )
    top_values = top_k(value_counts, ["column_name"], [F.desc("n_rows"), "value"], k)
    return top_values.join(distinct_counts, "column_name").select(
        "column_name", "rank", "value", "n_rows", "n_distinct"
    )


def customer_compact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine summary metrics per customer from the raw, uncleaned purchase lines."""
    agg_exprs = (
        F.expr(expr).alias(name) for name, expr in COMPACT_PROFILE_AGGREGATES.items()
    )
    return (
        load_table(spark, data_dir, "purchase_lines").groupBy("cust_id").agg(*agg_exprs)
    )
