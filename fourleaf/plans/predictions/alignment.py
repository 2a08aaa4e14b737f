"""Validation of prediction files and alignment with labels, always joining on customer id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.sources.tables import load_table, load_tables
from fourleaf.workspace import materialize

IS_OOF = "split = 'oof'"


def _aggregate_per_customer(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per file and customer, with its label. Aggregating before the join avoids join key skew."""
    per_customer = predictions.groupBy("model", "split", "cust_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(prediction IS NULL) AS n_null"),
        F.expr("count_if(prediction < 0) AS n_negative"),
        F.expr("max(IF(prediction <= 0, 0, prediction)) AS p"),
    )
    return per_customer.join(
        targets.selectExpr("cust_id", f"{LABEL_COLUMN} AS y", "true AS listed"),
        "cust_id",
        "left",
    )


@dataclass(frozen=True)
class LabelAlignment:
    """Alignment result: `pairs` holds (model, cust_id, y, p); `files` lists each file and its skip `reason`, if any."""

    pairs: DataFrame
    files: DataFrame

    @property
    def models(self) -> DataFrame:
        """The models that were aligned successfully."""
        return self.files.filter("reason IS NULL").select("model")

    @property
    def skipped(self) -> DataFrame:
        """The models that were skipped, with the reason."""
        return self.files.filter("reason IS NOT NULL")


def align_with_labels(predictions: DataFrame, targets: DataFrame) -> LabelAlignment:
    """Align OOF predictions with labels strictly, for model comparison. Files with duplicate customers are skipped."""
    oof = _aggregate_per_customer(predictions.filter(IS_OOF), targets)
    per_customer = materialize(oof.select("model", "cust_id", "n_rows", "y", "p"))
    skip_reason = """CASE WHEN count(cust_id) = 0 THEN 'no customer ids'
                     WHEN count_if(cust_id IS NOT NULL AND n_rows > 1) > 0 THEN 'repeated customer ids'
                     WHEN count(y, p) = 0 THEN 'no prediction for a labelled customer' END"""
    files = materialize(
        per_customer.groupBy("model").agg(F.expr(skip_reason).alias("reason"))
    )
    pairs = lookup_join(
        per_customer.drop("n_rows").dropna(),
        files.filter("reason IS NULL"),
        "model",
        "semi",
    )
    return LabelAlignment(pairs, files)


def usable_scores(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Align predictions leniently, for downstream use. Duplicate customers keep their highest prediction.

    Returns a materialized DataFrame of (model, split, cust_id, y, p), where `y` is set on all OOF rows and no others.
    """
    scores = _aggregate_per_customer(predictions.dropna(), targets).filter(
        f"NOT {IS_OOF} OR y IS NOT NULL"
    )
    return materialize(
        scores.selectExpr(
            "model", "split", "cust_id", f"IF({IS_OOF}, y, NULL) AS y", "p"
        )
    )


def load_alignment(spark: SparkSession, data_dir: str) -> LabelAlignment:
    """Load the predictions and targets from `data_dir` and apply `align_with_labels`."""
    return align_with_labels(
        *load_tables(spark, data_dir, "model_predictions", "customer_targets")
    )


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions and targets from `data_dir` and apply `usable_scores`."""
    return usable_scores(
        *load_tables(spark, data_dir, "model_predictions", "customer_targets")
    )


def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each prediction file for null ids, duplicate customers, invalid values and coverage."""
    targets = load_table(spark, data_dir, "customer_targets")
    n_labelled, n_total = targets.agg(F.count(LABEL_COLUMN), F.count("*")).first()
    file_stats = (
        _aggregate_per_customer(
            load_table(spark, data_dir, "model_predictions"), targets
        )
        .groupBy("model", "split")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(cust_id IS NULL, n_rows, 0)) AS n_null_ids"),
            F.expr("sum(n_null) AS n_null_predictions"),
            F.expr("sum(n_negative) AS n_negative"),
            F.expr("count_if(cust_id IS NOT NULL AND n_rows > 1) AS n_repeated_ids"),
            F.expr(f"count_if(listed AND ({IS_OOF}) = (y IS NOT NULL)) AS n_aligned"),
        )
    )
    return file_stats.selectExpr(
        "*",
        f"IF({IS_OOF}, {n_labelled}, {n_total - n_labelled}) - n_aligned AS n_missing",
        """CASE WHEN n_null_ids = n_rows THEN 'no_ids' WHEN n_repeated_ids > 0 THEN 'repeated_ids'
                WHEN n_aligned = 0 THEN 'no_overlap' ELSE 'ok' END AS status""",
    )
