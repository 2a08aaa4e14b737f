"""Batch top-k retrieval over many items and queries.

Items have an `item` ID and an `eligible` flag. Queries have a `query` ID and a `restricted` flag,
and a restricted query matches only eligible items. Results are rows of (query, rank, item, score).

The query-item cross join is never materialized: a task emits only each query's top matches, in `MATCH_SCHEMA`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.ordering import top_k

SCORE_DECIMALS = 9
# Scores that differ by at least this much remain strictly ordered after rounding.
SCORE_TOLERANCE = 10.0 ** (1 - SCORE_DECIMALS)
# A task's matches, plus one row per query with a null item and the number of items `scored` for that query.
MATCH_SCHEMA = "query bigint, item bigint, score double, scored bigint"


def score_sort_key(scores: np.ndarray) -> np.ndarray:
    """Return an ascending sort key that orders matches by descending rounded score."""
    return np.rint(scores * -(10.0**SCORE_DECIMALS))


def findings(
    query_ids: np.ndarray,
    item_ids: np.ndarray,
    scores: np.ndarray,
    scored_counts: np.ndarray,
) -> pa.RecordBatch:
    """Build a `MATCH_SCHEMA` batch from one row of items and scores per query. A score of -inf marks an empty slot."""
    rows, cols = np.nonzero(scores > -np.inf)
    is_count_row = np.arange(len(rows) + len(query_ids)) >= len(rows)
    match_columns = (
        pa.array(np.pad(matrix[rows, cols], (0, len(query_ids))), mask=is_count_row)
        for matrix in (item_ids, scores)
    )
    columns = [
        np.concatenate([query_ids[rows], query_ids]).astype(np.int64),
        *match_columns,
        np.pad(scored_counts, (len(rows), 0)),
    ]
    return pa.record_batch(columns, names=["query", "item", "score", "scored"])


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches by rounded score, breaking ties by lowest item ID."""
    # Spark's `round` converts through a decimal string, which is too slow to run on every pair.
    order = [F.rint(F.col("score") * 10**SCORE_DECIMALS).desc(), "item"]
    return top_k(matches.filter("item IS NOT NULL"), ["query"], order, k).select(
        "query", "rank", "item", "score"
    )


def with_score_threshold(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add `floor`, each query's score threshold: its k-th best score so far, or null with fewer than `k` matches."""
    thresholds = (
        top_k_matches(matches, k)
        .filter(F.col("rank") == k)
        .selectExpr("query", "score AS floor")
    )
    return queries.join(thresholds, "query", "left")


def effort(matches: DataFrame) -> DataFrame:
    """Return the number of items fully or partially `scored` for each query."""
    return matches.groupBy("query").agg(F.sum("scored").alias("scored"))
