"""Column profiling. Each operator processes all columns together rather than one at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.operators.quantiles import quartiles
from fourleaf.workspace import materialize

NEAR_ZERO = 1e-9

# Sketches are merged in two stages, so that no task receives one from every input partition.
_SKETCH_MERGE_TASKS = 256


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "variable",
) -> DataFrame:
    """Unpivot `columns` to long format, with the column name in `name` and its `value` cast to double."""
    doubles_df = df.selectExpr(
        *keep, *(f"double(`{column}`) AS `{column}`" for column in columns)
    )
    return doubles_df.unpivot(list(keep), None, name, "value")


def profile_columns(df: DataFrame, preview_size: int = 10) -> DataFrame:
    """Return each column's row, null and exact distinct counts, plus the smallest values of string columns."""
    # Adding 0 normalizes -0.0, so that it casts to the same string as 0.0.
    string_casts = (
        f"string(`{name}`{' + 0' if dtype in ('double', 'float') else ''}) AS `{name}`"
        for name, dtype in df.dtypes
    )
    long_df = df.selectExpr(*string_casts).unpivot([], None, "column_name", "value")
    value_counts = materialize(long_df.groupBy("column_name", "value").count())
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    smallest_values = (
        top_k(
            value_counts.filter(is_string).dropna(),
            ["column_name"],
            ["value"],
            preview_size,
        )
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("value")).alias("first_values"))
    )
    return (
        value_counts.unionByName(
            _column_names_df(df).withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
        )
        .join(smallest_values, "column_name", "left")
        .withColumn(
            "first_values", F.when(is_string, F.coalesce("first_values", F.array()))
        )
    )


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's null count and theta-sketch distinct count estimate. Only sketches are shuffled.

    A sketch keeps the 2 ** `precision_bits` smallest hashes. Counts below that are exact, and larger ones
    have an error of about 1%. Duplicates and row order do not affect the estimate.
    """

    def build_partial_agg(name: str) -> Column:
        sketch_sql = f"theta_sketch_agg(xxhash64(`{name}`), {precision_bits}) FILTER (WHERE `{name}` IS NOT NULL)"
        return F.expr(
            f"struct(count_if(`{name}` IS NULL) AS nulls, {sketch_sql} AS sketch) AS `{name}`"
        )

    estimates = (
        df.groupBy((F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("_merger"))
        .agg(*map(build_partial_agg, df.columns))
        .unpivot("_merger", None, "column_name", "part")
        .groupBy("column_name")
        .agg(
            F.expr("sum(part.nulls) AS n_null"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(part.sketch, {precision_bits})) AS distinct_estimate"
            ),
        )
    )
    return _column_names_df(df).join(estimates, "column_name", "left").fillna(0)


def _column_names_df(df: DataFrame) -> DataFrame:
    """Return one row per column name, so that an empty table still gets a profile."""
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return each numeric column's mean, dispersion, exact quartiles, bias-corrected skewness and fraction of zeros."""
    long_df = unpivot_columns(df, numeric_columns(df))
    moments = long_df.groupBy("variable").agg(
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.skewness("value").alias("population_skew"),
        F.avg((F.abs("value") < NEAR_ZERO).cast("int")).alias("zero_share"),
    )
    return moments.join(
        quartiles(long_df, ["variable"], "value"), "variable"
    ).selectExpr(
        "variable",
        "n",
        "mean",
        "variance",
        "sqrt(variance) AS std",
        "minimum",
        "q1 AS q25",
        "median",
        "q3 AS q75",
        "maximum",
        """CASE WHEN n < 3 THEN NULL WHEN minimum = maximum THEN 0
                ELSE population_skew * sqrt(double(n) * (n - 1)) / (n - 2) END AS skew""",
        "zero_share",
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate each column's percentiles by observed values, with a relative rank error of at most 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_columns(df, columns)
        .groupBy("variable")
        .agg(F.percentile_approx("value", probabilities, accuracy).alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("variable", F.inline(F.arrays_zip("percent", "estimate")))
    )


def histogram(
    df: DataFrame, by: Sequence[str], value: str, bins: int = 50
) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum, including empty bins."""
    min_max = (
        df.groupBy(*by)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .filter("low IS NOT NULL")
    )
    padding_sql = "IF(low = high, 0.5D, 0)"
    ranges = materialize(
        min_max.selectExpr(
            *by, f"low - {padding_sql} AS lo", f"high + {padding_sql} AS hi"
        )
    )
    bin_index_sql = f"int(least({bins - 1}, floor({bins} * (`{value}` - lo) / (hi - lo) + {NEAR_ZERO})))"
    joined_df = lookup_join(df.select(*by, value).dropna(subset=value), ranges, by)
    binned_df = joined_df.selectExpr(
        *ranges.columns, f"{bin_index_sql} AS bin", "1L AS n"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS n"
    )
    bin_counts = (
        binned_df.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return bin_counts.selectExpr(
        *by,
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS lower_edge",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge",
        "n",
    )
