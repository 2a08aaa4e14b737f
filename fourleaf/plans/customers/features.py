"""Build customer features, either as a single table or per feature group."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_row_number
from fourleaf.plans.customers import LABEL_COLUMN, feature_catalog
from fourleaf.plans.customers.cleaning import RarityThresholds, split_train_score
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES, FEATURES, Feature
from fourleaf.plans.customers.history import purchase_histories
from fourleaf.sources.csv_files import write_report
from fourleaf.sources.tables import load_tables, require_path, create_small_table
from fourleaf.workspace import materialize, materialize_with_metrics

# Features used by the prediction rules.
CHURN_SIGNALS = ("recency_days", "return_rate")


def fill_non_finite_with_zero(
    df: DataFrame, columns: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Replace null, NaN and infinite values in the given double columns with 0."""
    double_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "double"
    ]
    # Transforming a single array keeps the generated code small enough for the JVM to compile.
    finite_sql = f"transform(array({', '.join(double_cols)}), x -> IF(abs(x) < double('infinity'), x, 0))"
    select_exprs = (
        f"_finite[{double_cols.index(name)}] AS {name}" if name in double_cols else name
        for name in df.columns
    )
    return df.withColumn("_finite", F.expr(finite_sql)).selectExpr(*select_exprs)


def derive_features(
    histories: DataFrame, features: Sequence[Feature], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `cust_id`, the `keep` columns and the given features. Spark prunes unused aggregates."""
    feature_exprs = (f"{expr or name} AS {name}" for name, _, expr in features)
    return fill_non_finite_with_zero(
        histories.selectExpr("cust_id", *keep, *feature_exprs)
    )


def _with_alphabetical_codes(brands: DataFrame, max_driver_rows: int) -> DataFrame:
    """Add a zero-based alphabetical `code` to (favorite_brand, count) rows.

    Small inputs are numbered on the driver; larger ones use range partitioning.
    """
    collected_rows = brands.orderBy("favorite_brand").take(max_driver_rows + 1)
    if len(collected_rows) <= max_driver_rows:
        rows = ((*row, code) for code, row in enumerate(collected_rows))
        return create_small_table(
            brands.sparkSession, rows, "favorite_brand string, count bigint, code int"
        )
    numbered = with_row_number(brands, [], ["favorite_brand"])
    return materialize(
        numbered.selectExpr(*brands.columns, "int(position - 1) AS code")
    )


def with_brand_encoding(
    customers: DataFrame, max_listed_brands: int = 5_000
) -> DataFrame:
    """Add ordinal and frequency encodings of `favorite_brand`, fitted on the train split and applied to both splits."""
    customers, metrics = materialize_with_metrics(
        customers, train=F.expr("count_if(side = 'train')")
    )
    brand_counts = customers.filter("side = 'train'").groupBy("favorite_brand").count()
    encoded = lookup_join(
        customers,
        _with_alphabetical_codes(brand_counts, max_listed_brands),
        "favorite_brand",
        "left",
    )
    return encoded.selectExpr(
        *customers.columns,
        "coalesce(code, -1) AS favorite_brand_encoded",
        f"coalesce(try_divide(count, {metrics['train']}), 0) AS favorite_brand_freq",
    )


def build_features(
    lines: DataFrame,
    targets: DataFrame,
    rarity_thresholds: RarityThresholds = RarityThresholds(),
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Build the feature table (`cust_id`, `side`, label and all features) from raw purchase lines and targets."""
    histories = purchase_histories(lines, targets, rarity_thresholds, as_of)
    customers = derive_features(
        histories,
        feature_catalog.BEHAVIOUR_FEATURES,
        keep=["side", LABEL_COLUMN, "favorite_brand"],
    )
    return with_brand_encoding(customers).drop("favorite_brand")


def feature_descriptions(spark: SparkSession) -> DataFrame:
    """Return the name and one-line description of each feature."""
    return create_small_table(
        spark,
        [feature[:2] for feature in FEATURES],
        "feature string, description string",
    )


def load_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Read the feature table written by `save_features` if `features_dir` is given, otherwise build it from `data_dir`."""
    if features_dir:
        require_path(spark, f"{features_dir}/features/_SUCCESS", "stored feature table")
        return spark.read.parquet(f"{features_dir}/features").select(
            "cust_id", "side", LABEL_COLUMN, *FEATURE_NAMES
        )
    return build_features(
        *load_tables(spark, data_dir, "purchase_lines", "customer_targets")
    )


def load_train_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Load the labelled rows of the feature table."""
    return split_train_score(load_features(spark, data_dir, features_dir))[0]


def save_features(features: DataFrame, out_dir: str) -> None:
    """Write `features` as Parquet partitioned by `side` (train and score share a schema), plus a `descriptions` report."""
    features.write.partitionBy("side").parquet(f"{out_dir}/features")
    write_report(feature_descriptions(features.sparkSession), f"{out_dir}/descriptions")


def customer_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one model-ready row of 55 finite features per customer, with descriptions as column comments.

    Use `split_train_score` to get the train and score tables. If `out_dir` is given, the features
    are also written there with `save_features`.
    """
    features = load_features(spark, data_dir)
    if out_dir:
        save_features(features, out_dir)
    column_metadata = {
        feature.name: {"comment": feature.description} for feature in FEATURES
    }
    fields = [
        StructField(
            field.name, field.dataType, metadata=column_metadata.get(field.name)
        )
        for field in features.schema
    ]
    return features.to(StructType(fields))


def customer_features_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime.date | str = "2017-06-30"
) -> DataFrame:
    """Build a point-in-time feature table for backtesting. Events after `as_of` do not leak into the features."""
    as_of_date = datetime.date.fromisoformat(str(as_of))
    features = build_features(
        *load_tables(spark, data_dir, "purchase_lines", "customer_targets"),
        RarityThresholds(),
        as_of_date,
    )
    return features.select(
        "cust_id", F.lit(as_of_date).alias("as_of"), *features.columns[1:]
    )


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_histories(
        *load_tables(spark, data_dir, "purchase_lines", "customer_targets")
    )


def customer_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency, product variety, return and packing time features per customer."""
    return derive_features(
        _load_histories(spark, data_dir), feature_catalog.ACTIVITY_FEATURES
    )


def customer_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend level, variability, trend and discount usage features per customer."""
    return derive_features(
        _load_histories(spark, data_dir), feature_catalog.SPEND_FEATURES
    )


def customer_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure, recency, order frequency and order interval features per customer."""
    date_cols = ["first_order_date", "last_order_date"]
    return derive_features(
        _load_histories(spark, data_dir),
        feature_catalog.RECENCY_FEATURES,
        keep=date_cols,
    )


def customer_momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 90-day activity, half-year order trend and seasonality features per customer."""
    return derive_features(
        _load_histories(spark, data_dir), feature_catalog.MOMENTUM_FEATURES
    )


def customer_brand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's favourite brand, its share of purchases, and brand loyalty features."""
    return derive_features(
        _load_histories(spark, data_dir),
        feature_catalog.BRAND_FEATURES,
        keep=["favorite_brand"],
    )


def customer_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shoe size range and growth per customer, a proxy for families with children."""
    return derive_features(
        _load_histories(spark, data_dir), feature_catalog.SIZE_FEATURES
    )


def favorite_brand_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinal and frequency encodings of each customer's favourite brand, fitted on the train split."""
    return with_brand_encoding(
        _load_histories(spark, data_dir).select("cust_id", "side", "favorite_brand")
    )


def load_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the `CHURN_SIGNALS` per customer, which is much cheaper than building all features."""
    churn_features = [feature for feature in FEATURES if feature.name in CHURN_SIGNALS]
    return derive_features(_load_histories(spark, data_dir), churn_features)
