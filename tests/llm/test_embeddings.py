"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from fourleaf.llm import jobs
from fourleaf.llm.embeddings import dedup
from fourleaf.llm.embeddings.clusters import shared_cluster_rate
from fourleaf.llm.embeddings.dedup import (
    GraphIndexConfig,
    find_embedding_near_duplicates,
)
from fourleaf.llm.embeddings.flat_graph import (
    MAX_DEGREE,
    build_graph,
    range_search,
    robust_prune,
)
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import reference_component_ids, stored, add_conflicting_columns
from tests.support import assert_same_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_to_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


@pytest.fixture(scope="module")
def vectors():
    """Return singletons, pairs just above and below cosine 0.9, a chain, and large near- and exact-duplicate groups."""
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(1200, 32)))
    chain = [base_vectors[300:301]]
    for _ in range(10):
        chain.append(perturb_to_cosine(chain[-1], 0.93, rng))
    near_duplicates = perturb_to_cosine(
        np.repeat(base_vectors[400:401], 500, axis=0), 0.96, rng
    )
    groups = [
        base_vectors,
        perturb_to_cosine(base_vectors[:150], 0.9001, rng),
        perturb_to_cosine(base_vectors[150:300], 0.8999, rng),
        *chain[1:],
        near_duplicates,
    ]
    return rng.permutation(
        np.vstack([*groups, *[near_duplicates[:1]] * 100]) * 3
    ).astype(np.float32)


def table(spark, rows):
    return add_conflicting_columns(
        create_small_table(
            spark, rows, "vec_id bigint, embedding array<float>"
        ).coalesce(3)
    )


def reference_links(vectors):
    unit_vectors = normalize_vectors(vectors.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_robust_prune_drops_candidates_covered_by_closer_neighbour():
    angles = np.radians([0, 10, 12, -40, 170])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(unit_vectors, np.array([0]), np.array([[2, 4, -1, 3, 1]]))[
        1
    ].tolist() == [1, 3, 4]


def test_range_search_is_not_limited_by_beam_width(vectors):
    unit_vectors = normalize_vectors(np.unique(vectors, axis=0))
    graph = build_graph(unit_vectors, 24)
    matches = range_search(unit_vectors, graph, unit_vectors, 24, 0.85)
    assert graph.shape[1] == 2 * MAX_DEGREE and matches.sum(axis=1).max() > 400
    assert (matches | matches.T)[reference_links(unit_vectors)].mean() > 0.99


def test_links_have_no_false_positives_and_high_recall(cluster, vectors):
    result = find_embedding_near_duplicates(
        table(cluster, enumerate(vectors)), index=GraphIndexConfig(shard_rows=300)
    )
    actual = result.rows.toPandas().set_index("vec_id").sort_index()
    links = reference_links(vectors)
    degrees = links.sum(axis=1)
    expected_components = np.array(
        list(
            reference_component_ids(
                range(len(vectors)), np.argwhere(np.triu(links)).tolist()
            ).values()
        )
    )
    assert (actual.n_links <= degrees).all() and (
        expected_components[actual.component_id] == expected_components
    ).all()
    assert (
        actual.n_links[degrees == 1].mean() > 0.9
        and actual.n_links.sum() > 0.97 * degrees.sum()
    )
    assert 0.95 <= result.recall <= (actual.n_links / degrees).mean() + 0.01
    assert (
        actual.component_id == expected_components
    ).mean() > 0.99 and actual.kept.equals(actual.component_id == actual.index)


@pytest.fixture(scope="module")
def rare_pairs():
    """Return 4,000 random vectors plus near-duplicates of 20 of them, just above the similarity threshold."""
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(4000, 64)))
    return list(
        enumerate(
            np.vstack([base_vectors, perturb_to_cosine(base_vectors[:20], 0.9001, rng)])
        )
    )


@pytest.mark.parametrize("attempts", [1, 4])
def test_low_recall_triggers_wider_or_exact_search_even_without_linked_probes(
    spark, rare_pairs, monkeypatch, attempts
):
    recalls, original_audit = [], dedup.audited_recall
    monkeypatch.setattr(dedup, "_MOST_FITTED_OVERLAP", 1)
    monkeypatch.setattr(
        dedup,
        "audited_recall",
        lambda *args: recalls.append(original_audit(*args)) or recalls[-1],
    )
    config = GraphIndexConfig(
        overlap=1, shard_rows=1000, sample_rows=32, attempts=attempts
    )
    result_df, recall = find_embedding_near_duplicates(
        table(spark, rare_pairs), index=config
    )
    n_duplicates = result_df.where("NOT kept").count()
    assert recalls[0] < 0.8
    assert (
        (recall, n_duplicates) == (1, 20)
        if attempts == 1
        else recall == recalls[-1] >= 0.95 and n_duplicates >= 18
    )


def test_overlap_grows_with_cluster_count(spark):
    rng = np.random.default_rng(2)
    sample, holdout = (
        normalize_vectors(rng.normal(size=(size, 64))) for size in (6000, 2000)
    )
    sample_df = create_small_table(spark, zip(sample), "vector array<double>")
    centroids, overlap = dedup._fit_clusters(
        sample_df, 1_000_000, 0.9, GraphIndexConfig()
    )
    near_duplicates = perturb_to_cosine(holdout, 0.9, rng)
    assert (
        len(centroids[0]) ** 2 > 5000
        and shared_cluster_rate(holdout, near_duplicates, centroids, 5) < 0.9
    )
    assert shared_cluster_rate(holdout, near_duplicates, centroids, overlap) > 0.97


def test_vectors_link_only_within_same_dimension(spark):
    rng = np.random.default_rng(3)
    groups = [
        normalize_vectors(rng.normal(size=(count, dim)))
        for count, dim in ((300, 48), (150, 40), (3, 5000))
    ]
    vectors = [
        row
        for group in (
            *groups,
            *(perturb_to_cosine(group, 0.999, rng) for group in groups),
        )
        for row in group
    ]
    rows = [*enumerate(vectors), (-1, [2.0]), (-2, [3.0]), (-3, [3.0, 0.0])]
    actual = find_embedding_near_duplicates(
        table(spark, rows), index=GraphIndexConfig(shard_rows=400)
    ).rows.collect()
    expected = [(id_, 1, id_ % 453, id_ < 453) for id_ in range(906)]
    assert sorted(actual) == [
        (-3, 0, -3, True),
        (-2, 1, -2, True),
        (-1, 1, -2, False),
        *expected,
    ]


def test_similarity_threshold_is_inclusive(spark):
    df = table(
        spark,
        enumerate([[1.0, 1.0, 1.0, 1.0], [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, -1e-6]]),
    )
    assert sorted(find_embedding_near_duplicates(df, 0.5).rows.collect()) == [
        (0, 1, 0, 1),
        (1, 1, 0, 0),
        (2, 0, 2, 1),
    ]


def test_invalid_vectors_and_null_ids_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unlinked_rows = [*enumerate(invalid_vectors * 2, 10), (None, [1.0, 1.0])]
    rows = [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1e30, 1e30]),
        (4, [-1.0, 1e-30]),
        *unlinked_rows,
    ]
    expected = [(3, 2, 2, False)] * 2 + [
        (2, 2, 2, True),
        (4, 0, 4, True),
        *((id_, 0, id_, True) for id_, _ in unlinked_rows),
    ]
    assert_same_rows(
        find_embedding_near_duplicates(table(spark, rows)).rows.collect(), expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0])], [(1, [2.0]), (2, [-1.0])]]
)
def test_handles_empty_and_tiny_inputs(spark, rows):
    assert sorted(
        find_embedding_near_duplicates(table(spark, rows)).rows.collect()
    ) == [(id_, 0, id_, True) for id_, _ in rows]


def test_job_link_counts_match_brute_force_for_every_vector(spark, data_dir):
    result_pdf = stored(data_dir, "embeddings").merge(
        jobs.similar_embeddings(spark, data_dir).toPandas(), "left"
    )
    assert (
        result_pdf.n_links.tolist()
        == reference_links(np.stack(result_pdf.embedding)).sum(axis=1).tolist()
    )
