"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourleaf.learning.models import checkpoint_for_training
from fourleaf.sources.schemas import SCHEMAS
from fourleaf.sources.tables import create_small_table, get_table_path
from fourleaf.statements import build_statement
from fourleaf.workspace import map_concurrently, get_shared_folder


def run_jobs_concurrently(spark, data_dir, jobs):
    """Return each job's result as a pandas DataFrame, keyed by name. Jobs run concurrently to speed up the suite."""
    results = map_concurrently(
        spark, lambda job: job(spark, data_dir).toPandas(), jobs.values(), threads=4
    )
    return dict(zip(jobs, results))


def write_tables(data_dir, **tables):
    """Write lists of dicts as Parquet tables and return the directory path. Omitted columns are null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), get_table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_statement(data_dir, name):
    """Run the library's SQL statement `name` and return its rows as dicts."""
    columns, rows = run_sql(data_dir, build_statement(name))
    return [dict(zip(columns, row)) for row in rows]


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that the rows are equal ignoring order, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_statement(df, data_dir, name):
    """Assert that `df` has the same columns and rows as the result of the SQL statement `name`."""
    columns, rows = run_sql(data_dir, build_statement(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def read_report(path):
    """Read a directory of CSV part files into a pandas DataFrame."""
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(Path(path).glob("*.csv"))
    ).reset_index(drop=True)


def list_stored_files(spark):
    """Return the paths of all files under the session's shared directory."""
    return {
        path
        for path in Path(get_shared_folder(spark).removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def make_training_rows(spark, features, labels):
    """Build a checkpointed training DataFrame with columns (id, features, y)."""
    rows = zip(range(len(labels)), np.asarray(features, float).tolist(), labels)
    return checkpoint_for_training(
        create_small_table(spark, rows, "id int, features array<double>, y double"),
        "id",
        len(labels),
    )


def error(pdf, prediction_col):
    """Return the mean absolute error of `prediction_col` against the label `y`."""
    return (pdf.y - pdf[prediction_col]).abs().mean()


def median_baseline_mae(pdf):
    """Return the mean absolute error of always predicting the median label."""
    return (pdf.y - pdf.y.median()).abs().mean()


def rank_correlation(left, right):
    """Return Spearman's correlation using average ranks for ties, or 0 if it is undefined."""
    left = pd.Series(np.asarray(left)).rank()
    right = pd.Series(np.asarray(right)).rank()
    return 0.0 if min(left.nunique(), right.nunique()) < 2 else left.corr(right)


def compute_blend(predictions_pdf, row):
    """Compute the blend specified by a result row from a pandas DataFrame with one column per model."""
    scores = predictions_pdf[list(row.subset)].to_numpy()
    alpha = {"weighted": 1, "median": 0}.get(row.method, row.alpha)
    return alpha * (0 if row.weights is None else scores @ row.weights) + (
        1 - alpha
    ) * np.median(scores, axis=1)


def principal_axes(centered, k):
    """Return the top `k` principal axes and their explained variance ratios, using a dense SVD.

    Each axis is oriented so that its largest-magnitude entry is positive.
    """
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:k], (
        singular_values**2 / (singular_values**2).sum()
    )[:k]
