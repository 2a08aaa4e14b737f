"""Test pruned BM25 search, IVF vector search and word matching against brute force. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fourleaf.operators.retrieval import top_k_matches, cosine, effort
from fourleaf.operators.retrieval.bm25 import Bm25Index
from fourleaf.operators.retrieval.cells import (
    RECALL_SAMPLE_QUERIES,
    TARGET_RECALL,
    IvfIndex,
    find_nearest_items,
)
from fourleaf.operators.retrieval.max_score import posting_searcher
from fourleaf.operators.retrieval.shards import shard_replica_count
from fourleaf.operators.word_vectors import with_relevance
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import map_concurrently, materialize
from tests.support import assert_same_rows

ITEM_SCHEMA = "item bigint, eligible boolean, vector array<float>"
QUERY_SCHEMA = "query bigint, restricted boolean, vector array<float>"


def reference_top_k(query_id, scores, k):
    top_k = sorted(scores.items(), key=lambda match: (-round(match[1], 9), match[0]))[
        :k
    ]
    return [
        (query_id, rank, int(item), float(score))
        for rank, (item, score) in enumerate(top_k, 1)
    ]


@settings(deadline=None, max_examples=400)
@given(
    impacts=st.dictionaries(
        st.sampled_from("abcdef"),
        st.dictionaries(
            st.integers(0, 11), st.sampled_from([-1, 0, 0.1, 0.2, 0.3, 2, 5])
        ),
    ),
    tokens=st.lists(st.sampled_from("abcdefg"), max_size=8),
    k=st.integers(1, 5),
    restricted=st.booleans(),
    floor=st.sampled_from([None, -1, 0, 0.3, 5]),
)
def test_pruning_preserves_shard_top_k(impacts, tokens, k, restricted, floor):
    posting_lists = [
        {
            "term": term,
            "postings": [
                {"item": i, "eligible": i % 3 == 0, "impact": float(by_item[i])}
                for i in sorted(by_item)
            ],
        }
        for term, by_item in (
            {"z": {0: 1}, None: dict.fromkeys(range(12), 0)} | impacts
        ).items()
    ]
    schema = {
        "query": pa.int64(),
        "restricted": pa.bool_(),
        "tokens": pa.list_(pa.string()),
        "floor": pa.float64(),
    }
    query_batch = pa.record_batch(
        [[0, 1], [restricted] * 2, [tokens] * 2, [floor] * 2], pa.schema(schema)
    )
    actual = posting_searcher(pa.Table.from_pylist(posting_lists), k)(
        query_batch
    ).to_pylist()
    items = range(0, 12, 3 if restricted else 1)
    top_k = reference_top_k(
        0,
        {i: sum(impacts.get(token, {}).get(i, 0) for token in tokens) for i in items},
        k,
    )
    expected = [
        (item, pytest.approx(score))
        for _, _, item, score in top_k
        if floor is None or score >= floor
    ]
    for query in (0, 1):
        assert [(row["item"], row["score"]) for row in actual if row["query"] == query][
            : len(expected)
        ] == expected


def test_bm25_search_is_exact_and_scales_sublinearly(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word % 300}" for word in rng.zipf(1.2, rng.integers(5, 25)))
        for _ in range(16_000)
    ]
    query_rows = [
        (id, id % 3 == 0, " ".join(text.split()[:5]))
        for id, text in enumerate(texts[-40:])
    ]
    queries = create_small_table(
        spark, query_rows, "query bigint, restricted boolean, text string"
    )

    def measure_scored_fraction(size):
        rows = ((id, id % 4 == 0, text) for id, text in enumerate(texts[:size]))
        index = Bm25Index.build(
            create_small_table(
                spark, rows, "item bigint, eligible boolean, text string"
            ),
            1000,
        )
        entries, expected = index.entries().toPandas(), []
        entries["impact"] = entries.eval(
            f"idf * tf * 2.5 / (tf + 0.375 + 1.125 * doc_length / {index.mean_length})"
        )
        for id, restricted, text in query_rows:
            scores = np.bincount(
                entries.item,
                entries.impact * entries.term.map(Counter(text.split())),
                size,
            )
            expected += reference_top_k(
                id,
                {item: scores[item] for item in range(0, size, 4 if restricted else 1)},
                5,
            )
        assert_same_rows(index.search(queries, 5).collect(), expected)
        return index.effort(queries, 5).agg(F.avg("scored")).first()[0] / size

    small_index_fraction, large_index_fraction = map_concurrently(
        spark, measure_scored_fraction, [200, 16_000]
    )
    assert large_index_fraction < min(0.7 * small_index_fraction, 0.2)


def test_shards_are_replicated_per_task_not_per_query_block(spark):
    loads = create_small_table(
        spark,
        [(10, 10), (4001, 4001), (10**9, 10**9), (10**9, 10**12)],
        "own bigint, total bigint",
    )
    assert [
        row[0]
        for row in loads.select(
            shard_replica_count(F.col("own"), F.col("total"), 50)
        ).collect()
    ] == [1, 3, 50, 1]


@pytest.mark.parametrize("queries_per_block", [2000, 4], ids=["scan", "cells"])
def test_find_nearest_items_handles_duplicate_vectors(spark, queries_per_block):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4500, 3)).astype(np.float32)
    query_vectors = rng.normal(size=(9, 3)).astype(np.float32)
    vectors[::3], ids = query_vectors[0] * 2, rng.permutation(4500)
    items = create_small_table(spark, zip(ids, ids < 3, vectors), ITEM_SCHEMA).coalesce(
        2
    )
    queries = create_small_table(
        spark,
        [(id, id == 8, vector) for id, vector in enumerate(query_vectors)],
        QUERY_SCHEMA,
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = []
    for id, vector in enumerate(query_vectors.astype(float)):
        scores = zip(ids, unit_vectors @ vector / np.linalg.norm(vector))
        expected += reference_top_k(
            id, {item: score for item, score in scores if id != 8 or item < 3}, 5
        )
    actual = find_nearest_items(
        queries,
        items,
        5,
        lambda df: IvfIndex.build(df, items_per_shard=900),
        queries_per_block,
    )
    assert_same_rows(actual.collect(), expected)


def test_ivf_cell_bounds_prune_most_comparisons_without_losing_matches(spark):
    vectors = np.random.default_rng(2).normal(size=(4500, 3)).astype(np.float32)
    index = IvfIndex.build(
        create_small_table(spark, zip(range(4500), [True] * 4500, vectors), ITEM_SCHEMA)
    )
    results = materialize(
        index.exact_findings(
            index.items.selectExpr("item query", "false restricted", "vector"), 2
        )
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    second_best = np.partition(unit_vectors @ unit_vectors.T, -2)[:, -2]
    assert np.allclose(
        top_k_matches(results, 2).where("rank = 2").orderBy("query").toPandas().score,
        second_best,
        0,
        1e-8,
    )
    assert effort(results).agg(F.avg("scored")).first()[0] < 0.1 * 4500


def test_ivf_search_keeps_recall_and_scales_sublinearly(spark):
    rng = np.random.default_rng(1)
    vectors = enumerate(rng.normal(size=(200, 8)).tolist())
    queries = create_small_table(
        spark, vectors, "query bigint, vector array<double>"
    ).withColumn("restricted", F.lit(False))
    scanned_fractions = []
    for size in (1000, 30_000):
        items = create_small_table(
            spark,
            enumerate(rng.normal(size=(size, 8)).tolist()),
            "item bigint, vector array<double>",
        )
        index = IvfIndex.build(materialize(items.withColumn("eligible", F.lit(True))))
        scanned_fractions.append(
            index.items_to_see(queries, 10, TARGET_RECALL, RECALL_SAMPLE_QUERIES)[0]
            / size
        )
        approximate, exact = (
            {(row.query, row.item) for row in df.collect()}
            for df in (
                index.search(queries, 10),
                find_nearest_items(queries, index.items, 10),
            )
        )
        assert len(approximate & exact) > 0.95 * len(exact)
    assert scanned_fractions[1] < scanned_fractions[0] / 3


@pytest.mark.parametrize("session", ["spark", "cluster"], ids=["matrix", "joins"])
def test_relevance_matches_each_query_token_to_nearest_document_token(request, session):
    spark = request.getfixturevalue(session)
    words = [
        ("up", 1.0, [0.0, 2.0]),
        ("down", 2.0, [0.0, -1.0]),
        ("é3", 4.0, [3.0, 4.0]),
    ]
    cases = {
        ("UP up_down", "É3²"): (2 * 0.8 - 2 * 0.8) / 4,
        ("down é3 unknown", "up, down"): (2 * 1 + 4 * 0.8) / 6,
        ("down", "up " * 5000): -1,
        **dict.fromkeys(
            [
                ("up", "unknown"),
                ("unknown", "up"),
                (None, "up"),
                ("up", None),
                ("", ""),
            ],
            0,
        ),
    }
    model = create_small_table(
        spark, words, "token string, weight double, embedding array<float>"
    )
    scored = with_relevance(
        create_small_table(spark, [*cases, *cases], "asked string, text string"),
        "asked",
        "text",
        model,
    )
    assert_same_rows(
        scored.collect(), [(*pair, float(score)) for pair, score in cases.items()] * 2
    )


def test_accumulator_ranks_only_batches_with_top_k_candidates(monkeypatch):
    rng = np.random.default_rng(1)
    ranked_row_counts = []
    nearest_columns = cosine._nearest_columns
    vectors = rng.normal(size=(4000, 8))
    # These vectors are too close to the first query to distinguish in single precision.
    vectors[::100] = vectors[0] + rng.normal(0, 3e-4, (40, 8))
    items = pa.table(
        {
            "item": np.arange(4000)[::-1],
            "eligible": [True] * 4000,
            "vector": vectors.tolist(),
        }
    )
    queries = pa.table(
        {
            "query": range(20),
            "restricted": [False] * 20,
            "vector": vectors[:20].tolist(),
        }
    )

    def spy_nearest_columns(distances, k):
        ranked_row_counts.append(len(distances))
        return nearest_columns(distances, k)

    monkeypatch.setattr(cosine, "_nearest_columns", spy_nearest_columns)
    similarities = cosine.normalize_vectors(queries) @ cosine.normalize_vectors(items).T
    expected = [
        reference_top_k(query, dict(enumerate(scores[::-1])), 3)
        for query, scores in enumerate(similarities)
    ]
    min_scores = pa.array([matches[-1][-1] for matches in expected])
    for query_block, max_ranked_rows in (
        (queries, 400),
        (queries.append_column("floor", min_scores), 100),
    ):
        accumulator = cosine.TopKAccumulator(query_block, 3)
        ranked_row_counts.clear()
        for batch in items.to_batches(40):
            accumulator.compare(batch)
        assert accumulator.findings()["item"].drop_null().to_pylist() == [
            match[2] for top_k in expected for match in top_k
        ]
        assert sum(ranked_row_counts) <= max_ranked_rows
