"""Parquet input table readers and path helpers for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourleaf.sources.schemas import SCHEMAS
from fourleaf.workspace import get_file_system


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables."""
    return [load_table(spark, data_dir, name) for name in table_names]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in ascending order."""
    fs, path = get_file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError if `path` does not exist, using `description` to identify the input."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"No {description} found at {path}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters or report rows.

    The data is held in the JVM, so reading it does not start a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
