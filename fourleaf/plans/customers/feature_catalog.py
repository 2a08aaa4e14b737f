"""Definitions of the 55 customer features and how each is derived from purchase history.

An "order" is a day on which the customer made a purchase, and an "order value" is the revenue of one line.
Discounts are negative amounts.
"""

from __future__ import annotations

from typing import NamedTuple


class Feature(NamedTuple):
    """A feature definition. `rule` is a SQL expression; if it is None, the history column of the same name is used."""

    name: str
    description: str
    rule: str | None = None


ACTIVITY_FEATURES = (
    Feature("n_orders", "Days on which the customer bought"),
    Feature("n_products", "Different products bought"),
    Feature("n_brands", "Different brands bought, rare brands counting as one"),
    Feature("n_categories", "Different main categories bought from"),
    Feature("n_colors", "Different colours bought"),
    Feature("n_returns", "Lines returned"),
    Feature("returned_flag", "1 if any line was returned", "int(n_returns > 0)"),
    Feature(
        "has_returns", "1 if the number of returns is positive", "int(n_returns > 0)"
    ),
    Feature("return_rate", "Share of lines returned", "n_returns / n_lines"),
    Feature("outlet_rate", "Share of lines from the outlet", "outlet_lines / n_lines"),
    Feature("avg_days_to_pack", "Mean days from ordering to packing"),
    Feature(
        "product_diversity_ratio",
        "Different products per order",
        "n_products / n_orders",
    ),
    Feature(
        "brand_diversity_ratio", "Different brands per order", "n_brands / n_orders"
    ),
    Feature("returns_per_order", "Returned lines per order", "n_returns / n_orders"),
)

SPEND_FEATURES = (
    Feature("total_spent", "Revenue of all lines"),
    Feature("avg_order_value", "Mean revenue of a line"),
    Feature("max_order_value", "Greatest revenue of a line"),
    Feature("revenue_std", "Standard deviation of the lines' revenue"),
    Feature("revenue_median", "Median revenue of a line"),
    Feature("total_discount", "Discount on all lines"),
    Feature("avg_discount", "Mean discount on a line"),
    Feature("max_discount", "Deepest discount on a line"),
    Feature("discount_std", "Standard deviation of the lines' discount"),
    Feature(
        "discount_ratio",
        "Discount per unit of revenue",
        "try_divide(total_discount, total_spent + 1e-9)",
    ),
    Feature(
        "avg_unit_price",
        "Revenue per different product",
        "total_spent / (n_products + 1e-9)",
    ),
    Feature(
        "full_price_affinity",
        "Share of lines bought at full price",
        "full_price_lines / n_lines",
    ),
    Feature("first_order_value", "Revenue of the earliest line"),
    Feature("last_order_value", "Revenue of the latest line"),
    Feature(
        "spending_trend",
        "Latest minus earliest line revenue",
        "last_order_value - first_order_value",
    ),
    Feature(
        "log_total_spent",
        "Total revenue on a log scale",
        "log1p(greatest(total_spent, 0))",
    ),
    Feature(
        "log_avg_order_value",
        "Mean line revenue on a log scale",
        "log1p(greatest(avg_order_value, 0))",
    ),
)

RECENCY_FEATURES = (
    Feature("customer_lifetime_days", "Days from the first order to the last"),
    Feature("recency_days", "Days since the last order"),
    Feature(
        "orders_per_day_raw",
        "Orders per day of lifetime",
        "n_orders / (customer_lifetime_days + 1)",
    ),
    Feature(
        "orders_per_day",
        "Orders per day, damped for short lifetimes",
        "n_orders / (customer_lifetime_days + 30)",
    ),
    Feature(
        "recency_tenure_ratio",
        "Silence relative to lifetime",
        "recency_days / (customer_lifetime_days + 1)",
    ),
    Feature(
        "avg_days_between_orders",
        "Mean days between consecutive lines",
        "try_divide(customer_lifetime_days, n_lines - 1)",
    ),
    Feature(
        "recent_active_flag",
        "1 if the last order is at most 90 days old",
        "int(recency_days <= 90)",
    ),
)

MOMENTUM_FEATURES = (
    Feature("orders_last_90d", "Orders in the last 90 days"),
    Feature("revenue_last_90d", "Revenue in the last 90 days"),
    Feature(
        "log_revenue_last_90d",
        "Recent revenue on a log scale",
        "log1p(greatest(revenue_last_90d, 0))",
    ),
    Feature(
        "recent_revenue_ratio",
        "Recent revenue relative to all",
        "try_divide(revenue_last_90d, total_spent + 1)",
    ),
    Feature(
        "has_recent_orders",
        "1 if there is an order in the last 90 days",
        "int(orders_last_90d > 0)",
    ),
    Feature(
        "frequency_deceleration",
        "Orders of the last half year relative to the one before, 0 unless both have some",
        "IF(orders_half_year_before > 0, orders_last_half_year / (orders_half_year_before + 1), 0)",
    ),
    Feature("month_std", "Standard deviation of the lines' month numbers"),
    Feature("unique_months", "Different months of the year with a purchase"),
)

BRAND_FEATURES = (
    Feature("favorite_brand_orders", "Lines of the most bought brand"),
    Feature(
        "favorite_brand_share",
        "Lines of that brand per different product",
        "favorite_brand_orders / n_products",
    ),
    Feature(
        "brand_stickiness",
        "Share of lines that repeat the brand before",
        "try_divide(brand_repeats, n_lines - 1)",
    ),
)

SIZE_FEATURES = (
    Feature("unique_sizes", "Different shoe sizes bought"),
    Feature("size_growth", "Largest minus smallest size"),
    Feature(
        "size_velocity",
        "Change from first to last size per day",
        "size_change / (customer_lifetime_days + 1)",
    ),
    Feature(
        "size_stability_ratio",
        "Different sizes per different product",
        "unique_sizes / (n_products + 1)",
    ),
)

# These encodings are fitted on the training set rather than derived from a single customer's history.
BRAND_ENCODING_FEATURES = (
    Feature(
        "favorite_brand_encoded",
        "Alphabetical code of the favourite brand, -1 if unseen in training",
    ),
    Feature(
        "favorite_brand_freq", "Share of train customers with the same favourite brand"
    ),
)

BEHAVIOUR_FEATURES = (
    *ACTIVITY_FEATURES,
    *SPEND_FEATURES,
    *RECENCY_FEATURES,
    *MOMENTUM_FEATURES,
    *BRAND_FEATURES,
    *SIZE_FEATURES,
)
FEATURES = (*BEHAVIOUR_FEATURES, *BRAND_ENCODING_FEATURES)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
