"""CSV readers and writers that round-trip values unchanged, and a writer for small CSV reports."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fourleaf.sources.tables import require_path

log = logging.getLogger(__name__)

# RFC 4180: quotes inside a value are escaped by doubling, and backslash is not an escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header. Empty strings and nulls both become empty fields."""
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def write_report(df: DataFrame, path: str, *order_by: Column | str) -> None:
    """Write a small human-readable report (one row per model, feature or class) as a single sorted CSV file."""
    json_cols = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    report_df = df.withColumns(json_cols).repartition(1)
    write_csv(
        report_df.sortWithinPartitions(*order_by) if order_by else report_df, path
    )
    log.info("Wrote %s", path)


def read_csv_header(
    spark: SparkSession, path: str, description: str = "CSV files"
) -> list[str]:
    """Return the column names from the CSV header at `path`."""
    require_path(spark, path, description)
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    description: str = "CSV files",
    multi_line: bool = True,
) -> DataFrame:
    """Read the columns in `schema`, matched by name. A value of the wrong type fails the job.

    Multi-line CSV files are not splittable, so each is read by a single task. Disable
    `multi_line` when the data has no free text that could contain line breaks.
    """
    expected_schema = StructType.fromDDL(schema)
    header = read_csv_header(spark, path, description)
    missing_cols = [name for name in expected_schema.names if name not in header]
    if missing_cols:
        raise ValueError(
            f"The {description} at {path} lack the column(s) {', '.join(missing_cols)}"
        )
    fields = {name: StructField(name, StringType()) for name in header} | {
        field.name: field for field in expected_schema
    }
    file_schema = StructType(list(fields.values()))
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*expected_schema.names)
