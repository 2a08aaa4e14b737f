"""Readers for scraped JSON records and the file listing of the accompanying photo directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.sources.tables import require_path


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: str,
    description: str = "JSON records",
    json_lines: bool = False,
) -> DataFrame:
    """Read files that each contain a JSON array of records, or one record per line if `json_lines` is set."""
    require_path(spark, path, description)
    return spark.read.schema(schema).json(
        path, multiLine=not json_lines, mode="FAILFAST"
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the `file_name` of every non-empty file in a directory without opening any files."""
    require_path(spark, directory, "folder")
    encoded_name = F.substring_index("path", "/", -1)
    return (
        spark.read.format("binaryFile")
        .load(directory)
        .select(encoded_name.alias("file_name"))
    )
