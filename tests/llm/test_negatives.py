"""Tests for residue inner products against Python integers, and for mined triplets against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fourleaf.llm.negatives.mining import MiningConfig, mine_hard_negatives
from fourleaf.llm.negatives.residues import (
    PRIMES,
    select_primes,
    exact_inner_products,
    to_residues,
)
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, label string, embedding array<double>"


def products(left, right):
    primes = select_primes(left, right)
    return exact_inner_products(
        to_residues(left, primes), to_residues(right, primes), primes
    ).tolist()


def reference_triplets(
    rows, anchor_stride, n_positives=5, n_negatives=3, percent_range=(50, 95), scale=256
):
    valid_rows = [
        (id_, label, [math.floor(scale * x) for x in vector])
        for id_, label, vector in rows
        if None not in (id_, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (
                sum(map(math.prod, zip(anchor_vector, vector))),
                id_,
                label == anchor_label,
            )
            for id_, label, vector in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive in [
            (score, id_)
            for score, id_, same_label in scored
            if same_label and id_ != anchor
        ][:n_positives]:
            candidates = [
                row
                for row in scored
                if not row[2]
                and percent_range[0] * positive_score
                <= 100 * row[0]
                <= percent_range[1] * positive_score
            ]
            for rank, (score, negative, _) in enumerate(candidates[:n_negatives], 1):
                yield anchor, positive, rank, negative, positive_score, score


def collect_hard_negatives(spark, rows, anchor_stride, *args, **kwargs):
    embeddings_df = add_conflicting_columns(
        create_small_table(spark, rows, SCHEMA).coalesce(3)
    )
    return mine_hard_negatives(
        embeddings_df, F.col("vec_id") % anchor_stride == 0, *args, **kwargs
    ).collect()


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([1, 2, 64, 1024, 1025, 3000]),
    st.integers(0, 25),
    st.integers(0, 1000),
)
def test_residue_products_are_exact(dim, bits, seed):
    left, right = np.random.default_rng(seed).integers(
        -(1 << bits), 1 << bits, (2, 4, dim), endpoint=True
    )
    right[0], right[1] = left[0], -left[1]
    assert (
        products(left.astype(float), right.astype(float))
        == (left.astype(object) @ right.T.astype(object)).tolist()
    )


def test_products_are_exact_for_largest_residues_and_scores():
    for prime in PRIMES:
        max_residues = np.full((1, 5001), float(prime // 2))
        assert products(max_residues, -max_residues) == [[-5001 * (prime // 2) ** 2]]
    large_vector = np.array([[3_000_000_001.0]])
    assert (
        products(large_vector, -large_vector) == [[-(3_000_000_001**2)]]
        and select_primes(large_vector, large_vector) == PRIMES
    )
    assert len(select_primes(np.array([[256.0]]), np.array([[256.0]]))) == 3
    with pytest.raises(ValueError, match="64 bits"):
        select_primes(large_vector, 2 * large_vector)


def test_multiple_blocks_with_ties_and_label_skew_match_brute_force(cluster):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (900, 4)) / 200
    ids = rng.permutation(900) - 100
    vectors[::3] = vectors[0]
    rows = list(
        zip(ids.tolist(), rng.choice([*"aaaabcdef"], 900).tolist(), vectors.tolist())
    )
    assert_same_rows(
        collect_hard_negatives(cluster, rows, 2, block_values=2000),
        reference_triplets(rows, 2),
    )


def test_multiple_tiles_with_custom_config_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = list(
        zip(
            range(9000),
            map(str, rng.integers(0, 400, 9000)),
            rng.normal(size=(9000, 3)).tolist(),
        )
    )
    actual = collect_hard_negatives(
        spark,
        rows,
        150,
        MiningConfig(positives=2, negatives=7, easiest=0.9, hardest=1, scale=3),
    )
    assert_same_rows(actual, reference_triplets(rows, 150, 2, 7, (90, 100), 3))


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((score, "b", [score]) for score in (49, 50, 95, 96)),
    ]
    assert sorted(collect_hard_negatives(spark, rows, 1000, MiningConfig(scale=1))) == [
        (0, 1, 1, 95, 100, 95),
        (0, 1, 2, 50, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    vectors = [
        [],
        [0.0, 0.0],
        [0.7],
        [1.0, 1.0],
        [0.8, 0.7],
        [-1.0, 0.1],
        [0.6] * 3000,
        [1e5, 3.3],
        *invalid_vectors,
    ]
    rows = [
        (id_, "ab"[id_ // len(vectors)], vector)
        for id_, vector in enumerate(vectors * 2)
    ]
    rows += [rows[3], rows[16], (None, "a", [1.0, 1.0]), (99, None, [0.9, 0.9])]
    assert_same_rows(
        collect_hard_negatives(spark, rows, 1), reference_triplets(rows, 1)
    )


@pytest.mark.parametrize("rows", [[], [(0, "a", [1.0]), (1, "b", [0.9])]])
def test_returns_no_triplets_without_positives(spark, rows):
    assert collect_hard_negatives(spark, rows, 2) == []
