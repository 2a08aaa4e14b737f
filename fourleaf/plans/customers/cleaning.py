"""Clean and deduplicate purchase lines.

Billions of lines share a small set of product descriptions, so text normalisation runs once per
distinct cell value and the results are joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.text import label_tokens, normalize_category, parse_decimal
from fourleaf.operators.joins import hot_key_condition, sample_keys, lookup_join
from fourleaf.operators.sizing import fits_broadcast, ensure_parallelism
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.customers.ingest import attach_labels
from fourleaf.sources.csv_files import write_report
from fourleaf.sources.tables import load_table, create_small_table
from fourleaf.workspace import materialize, generate_folder_path

CATEGORY_COLUMNS = (
    "prod_brand",
    "prod_type_1",
    "prod_season",
    "prod_color",
    "prod_heel",
)
MULTI_LABEL_COLUMNS = (
    "prod_type_3",
    "prod_type_4",
    "prod_type_5",
    "prod_material",
    "prod_print",
    "prod_comfort_sole",
    "prod_comfort_wear",
    "prod_clasp",
)
TEXT_COLUMNS = (*CATEGORY_COLUMNS, *MULTI_LABEL_COLUMNS)
FLAG_COLUMNS = ("prod_web_only", "prod_insole", "prod_outlet")

# Placeholders for rare and missing values.
RARE_TOKEN = "other"
RARE_BRAND = "other_brand"
NOT_RETURNED = "none"
FILL_VALUES = {
    "prod_brand": RARE_BRAND,
    "returned_to_shop_id": NOT_RETURNED,
    "prod_heel": "no heel",
}

# Small enough for a task to group and sort full-width rows without spilling.
_LINES_PER_TASK = 100_000


@dataclass(frozen=True)
class RarityThresholds:
    """Minimum row counts below which a token or brand is replaced with a placeholder."""

    min_token_rows: int = 300
    min_brand_rows: int = 1000


def side() -> Column:
    """Return 'train' for labelled customers and 'score' for unlabelled ones."""
    return F.when(F.col(LABEL_COLUMN).isNotNull(), "train").otherwise("score")


def split_train_score(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into train and score DataFrames with identical schemas."""
    return df.filter("side = 'train'"), df.filter("side = 'score'")


def _with_typed_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumn("prod_size", parse_decimal(F.col("prod_size"))).fillna(
        False, FLAG_COLUMNS
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Standardise category text, split multi-label cells, and coerce sizes and flags, in one pass."""
    # Looping over an array keeps the generated code small enough for the JVM to compile.
    normalized = _with_typed_columns(lines).withColumns(
        {
            "_categories": F.transform(F.array(*CATEGORY_COLUMNS), normalize_category),
            "_tokens": F.transform(
                F.array(*MULTI_LABEL_COLUMNS),
                lambda cell: label_tokens(normalize_category(cell)),
            ),
        }
    )
    column_exprs = {
        name: F.expr(f"_categories[{index}]")
        for index, name in enumerate(CATEGORY_COLUMNS)
    }
    column_exprs |= {
        name: F.expr(f"_tokens[{index}]")
        for index, name in enumerate(MULTI_LABEL_COLUMNS)
    }
    return normalized.withColumns(column_exprs).drop("_categories", "_tokens")


def count_cell_values(lines: DataFrame) -> DataFrame:
    """Return one row per column, distinct raw `cell` and normalised `value`, with the cell's count in `n_rows`.

    Multi-label cells with no tokens are omitted.
    """
    cells = (
        lines.select(*TEXT_COLUMNS).unpivot([], None, "column_name", "cell").dropna()
    )
    cell_counts = cells.groupBy("column_name", "cell").agg(F.count("*").alias("n_rows"))
    text = normalize_category(F.col("cell"))
    values = F.when(
        F.col("column_name").isin(*MULTI_LABEL_COLUMNS), label_tokens(text)
    ).otherwise(F.array(text))
    return cell_counts.withColumn("value", F.explode(values))


def build_cleaning_dictionary(
    lines: DataFrame, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Build a lookup table from `entry` ('column=raw cell') to `cleaned` text, with tokens joined by commas."""
    values = materialize(count_cell_values(lines))
    is_brand = F.col("column_name") == "prod_brand"
    is_token = F.col("column_name").isin(*MULTI_LABEL_COLUMNS)
    min_rows = (
        F.when(is_brand, rarity.min_brand_rows)
        .when(is_token, rarity.min_token_rows)
        .otherwise(0)
    )
    value_counts = values.groupBy("column_name", "value").agg(
        F.sum("n_rows").alias("value_rows")
    )
    cleaned_value = (
        F.when(F.col("value_rows") >= min_rows, F.col("value"))
        .when(is_brand, RARE_BRAND)
        .otherwise(RARE_TOKEN)
    )
    return materialize(
        lookup_join(values, value_counts, ["column_name", "value"])
        .groupBy(F.expr("column_name || '=' || cell AS entry"))
        .agg(
            F.array_join(F.sort_array(F.collect_set(cleaned_value)), ",").alias(
                "cleaned"
            )
        )
    )


def standardize_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Apply the dictionary, fill nulls and drop lines without a size. Duplicates remain and tokens stay joined.

    All columns reuse one broadcast of the dictionary. If it is too large to broadcast, it is split by
    column so that only high-cardinality columns need a shuffle, and a single scan of the lines
    detects the hot keys for all columns.
    """
    can_broadcast = fits_broadcast(dictionary)
    key_exprs = (
        f"'{name}=' || {name} AS {name}" if name in TEXT_COLUMNS else name
        for name in lines.columns
    )
    result = _with_typed_columns(lines).selectExpr(*key_exprs)
    key_sample = (
        None
        if can_broadcast
        else materialize(sample_keys(result.select(*TEXT_COLUMNS)))
    )
    for name in TEXT_COLUMNS:
        lookup = (
            dictionary
            if can_broadcast
            else materialize(dictionary.filter(F.col("entry").startswith(f"{name}=")))
        )
        result = lookup_join(
            result,
            lookup.toDF(name, f"{name}_cleaned"),
            name,
            "left",
            keys_like=key_sample,
        )
    column_exprs = {
        name: f"{name}_cleaned" if name in TEXT_COLUMNS else name
        for name in lines.columns
    }
    for name, default in (FILL_VALUES | dict.fromkeys(MULTI_LABEL_COLUMNS, "")).items():
        column_exprs[name] = f"coalesce({column_exprs[name]}, '{default}')"
    return result.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    ).filter("prod_size IS NOT NULL")


def _deduplicate_lines(standardized: DataFrame) -> DataFrame:
    deduplicated = standardized.groupBy(*standardized.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.withColumns(
        {
            name: F.expr(f"array_remove(split({name}, ','), '')")
            for name in MULTI_LABEL_COLUMNS
        }
    )


def clean_lines(
    lines: DataFrame, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Normalise text, group rare values, fill nulls, drop lines without a size and deduplicate.

    `copies` is the number of input lines merged into each cleaned line.
    """
    return _deduplicate_lines(
        standardize_lines(
            ensure_parallelism(lines, "order_id", "prod_id"),
            build_cleaning_dictionary(lines, rarity),
        )
    )


def clean_and_label(
    lines: DataFrame, targets: DataFrame, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Clean the lines as in `clean_lines` and join each customer's label.

    A single shuffle by customer serves both the deduplication and the label join. Only hot keys (customers with
    too many lines for one task) are shuffled twice.
    """
    standardized = standardize_lines(lines, build_cleaning_dictionary(lines, rarity))
    is_hot_key = hot_key_condition(lines, "cust_id")
    n_partitions = max(
        lines.count() // _LINES_PER_TASK + 1,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed = (
        standardized if is_hot_key is None else standardized.filter(~is_hot_key)
    )
    deduplicated = _deduplicate_lines(non_skewed.repartition(n_partitions, "cust_id"))
    labelled = deduplicated.join(
        targets.select("cust_id", LABEL_COLUMN), "cust_id", "left"
    ).select(*deduplicated.columns, LABEL_COLUMN)
    if is_hot_key is None:
        return labelled
    return labelled.union(
        attach_labels(
            _deduplicate_lines(standardized.filter(is_hot_key)),
            targets,
            keys_like=lines,
        )
    )


def normalize_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase lines with normalised categories, sorted token lists, numeric sizes and non-null flags."""
    return normalize_lines(
        ensure_parallelism(load_table(spark, data_dir, "purchase_lines"))
    )


def clean_purchase_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rarity: RarityThresholds = RarityThresholds(),
) -> DataFrame:
    """Clean and label the purchase lines, and write them partitioned by `side`.

    Writes `lines/side=train`, `lines/side=score`, and a `report` of the duplicates removed and
    the remaining nulls per column. These metrics are collected during the write.
    """
    out_dir = out_dir or generate_folder_path(spark, "clean-lines")
    raw = load_table(spark, data_dir, "purchase_lines")
    labelled = clean_and_label(
        raw, load_table(spark, data_dir, "customer_targets"), rarity
    )
    observation = Observation()
    metrics = [F.expr("coalesce(sum(copies - 1), 0) AS `repeated rows removed`")]
    metrics += [
        F.expr(f"count_if({name} IS NULL) AS `nulls left in {name}`")
        for name in raw.columns
    ]
    cleaned = (
        labelled.observe(observation, *metrics)
        .drop("copies")
        .withColumn("side", side())
    )
    cleaned.write.partitionBy("side").parquet(f"{out_dir}/lines")
    write_report(
        create_small_table(spark, observation.get.items(), "measure string, n bigint"),
        f"{out_dir}/report",
    )
    return spark.read.schema(cleaned.schema).parquet(f"{out_dir}/lines")


def cleaning_audit(
    spark: SparkSession, data_dir: str, rarity: RarityThresholds = RarityThresholds()
) -> DataFrame:
    """Reconcile row counts: each input line has an invalid size, is a duplicate, or is kept as a train or score row."""
    raw = load_table(spark, data_dir, "purchase_lines")
    line_counts = (
        clean_lines(raw, rarity)
        .groupBy("cust_id")
        .agg(F.count("*").alias("kept"), F.sum("copies").alias("sized"))
    )
    customers = line_counts.join(
        load_table(spark, data_dir, "customer_targets"), "cust_id", "left"
    ).withColumn("side", side())
    totals = customers.agg(
        F.expr("sum(sized) AS sized"),
        F.expr("sum(sized - kept) AS duplicate_rows"),
        F.expr("sum(IF(side = 'train', kept, 0)) AS train_rows"),
        F.expr("sum(IF(side = 'score', kept, 0)) AS score_rows"),
        F.expr("count_if(side = 'train') AS train_customers"),
        F.expr("count_if(side = 'score') AS score_customers"),
    )
    return (
        totals.fillna(0)
        .withColumn("input_rows", raw.agg(F.count("*")).scalar())
        .selectExpr(
            "input_rows",
            "input_rows - sized AS bad_size_rows",
            "duplicate_rows",
            "coalesce(try_divide(duplicate_rows, sized), 0) AS duplicate_share",
            "train_rows",
            "score_rows",
            "train_customers",
            "score_customers",
        )
    )
