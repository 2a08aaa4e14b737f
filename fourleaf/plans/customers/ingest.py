"""Ingest the shop's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourleaf.operators.joins import lookup_join
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.sources.csv_files import read_csv, write_csv
from fourleaf.sources.schemas import SCHEMAS
from fourleaf.sources.tables import load_table
from fourleaf.workspace import map_concurrently, generate_folder_path


def attach_labels(
    lines: DataFrame, targets: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join customer labels onto purchase lines. The label is null for unmatched or unlabelled customers."""
    labelled = lookup_join(
        lines, targets.select("cust_id", LABEL_COLUMN), "cust_id", "left", keys_like
    )
    return labelled.select(*lines.columns, LABEL_COLUMN)


def load_purchase_files(
    spark: SparkSession, purchases_path: str, targets_path: str
) -> DataFrame:
    """Read the purchase and target CSV files and join the labels onto the purchase lines."""
    lines = read_csv(spark, purchases_path, SCHEMAS["purchase_lines"], "purchase files")
    targets = read_csv(
        spark,
        targets_path,
        SCHEMAS["customer_targets"],
        "target files",
        multi_line=False,
    )
    return attach_labels(lines, targets)


def ingest_purchase_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export purchases and targets to CSV, then read them back as labelled purchase lines."""
    out_dir = out_dir or generate_folder_path(spark, "purchase-files")

    def export_table(table_name: str) -> str:
        write_csv(load_table(spark, data_dir, table_name), f"{out_dir}/{table_name}")
        return f"{out_dir}/{table_name}"

    return load_purchase_files(
        spark,
        *map_concurrently(spark, export_table, ["purchase_lines", "customer_targets"]),
    )
