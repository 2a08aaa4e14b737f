"""Tests for the signature-tree Jaccard join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fourleaf.llm import jobs
from fourleaf.llm.jaccard import join
from fourleaf.llm.jaccard.join import drop_near_duplicates, jaccard_groups, jaccard_join
from fourleaf.llm.jaccard.neighborhoods import compute_blocking_keys
from fourleaf.llm.jaccard.shingles import shingle_sets
from fourleaf.llm.jaccard.signature_tree import find_similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    reference_component_ids,
    stored,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_statement, assert_same_rows

THRESHOLDS = st.sampled_from(
    [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


def reference_shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def reference_links(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def reference_similarity_join(texts, width, threshold):
    sets = [reference_shingles(text, width) for text in texts]
    links = reference_links(sets, threshold)
    component_ids = reference_component_ids(range(len(texts)), links)
    degrees = np.bincount(np.ravel(links), minlength=len(texts))
    return [
        (id_, len(sets[id_]), component_ids[id_], degrees[id_])
        for id_ in range(len(texts))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    THRESHOLDS,
    st.booleans(),
)
def test_find_similar_pairs_matches_brute_force(sets, threshold, two_sided):
    sides = np.arange(len(sets)) % 3 == (1 if two_sided else -1)
    texts = pa.array([" ".join(map(str, members)) for members in sets])
    actual = [
        tuple(sorted(pair))
        for pairs in find_similar_pairs(*shingle_sets(texts, 1), sides, threshold)
        for pair in pairs.T
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in reference_links(sets, threshold)
        if not two_sided or sides[a] != sides[b]
    ]


@settings(max_examples=500, deadline=None)
@given(st.integers(1, 400), st.floats(0, 1), THRESHOLDS, st.integers(0, 10**6))
def test_sets_at_threshold_share_more_blocking_keys_than_can_be_skipped(
    n_common, left_fraction, threshold, start
):
    n_differing = int(n_common / threshold) - n_common
    words = [str(start + n) for n in range(n_common + n_differing)]
    n_left_only = round(left_fraction * n_differing)
    texts = pa.array(
        [" ".join(words[: n_left_only + n_common]), " ".join(words[n_left_only:])]
    )
    left_keys, right_keys = compute_blocking_keys(
        *shingle_sets(texts, 1), np.ones(2, bool), threshold
    ).to_pylist()
    levels = [key & 63 for key in set(left_keys) & set(right_keys)]
    assert any(levels.count(level) > (1 << level) // 4 for level in set(levels))


def generate_mixed_texts(seed):
    """Generate edge cases, large exact and near-duplicate groups, small groups, a shared passage and a long chain."""
    rng = random.Random(seed)
    passage = generate_text("passage", 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text("hot", 100)] * 40,
        *(
            apply_random_edits(generate_text("hot", 100), n % 6, rng)
            for n in range(150)
        ),
    ]
    texts += [
        apply_random_edits(
            generate_text(n // 3, 4 + n // 3 * 7), n % 3 * (1 + n // 40), rng
        )
        for n in range(120)
    ]
    texts += [f"{passage} {generate_text(-n, n)}" for n in range(1, 40)]
    texts += [
        " ".join(generate_text("chain", 400).split()[n * 4 : n * 4 + 100])
        for n in range(30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_shingles"), [(3, "0.9", 20_000), (5, "0.8", 1 << 20)]
)
def test_jaccard_join_matches_brute_force(cluster, width, threshold, chunk_shingles):
    texts = generate_mixed_texts(width)
    docs = add_conflicting_columns(documents(cluster, texts))
    actual = jaccard_join(
        docs, width, float(threshold), chunk_shingles=chunk_shingles
    ).collect()
    assert sorted(actual) == reference_similarity_join(
        texts, width, Fraction(threshold)
    )


def test_jaccard_groups_matches_brute_force(cluster):
    texts = generate_mixed_texts(0)
    links = reference_links(
        [reference_shingles(text, 5) for text in texts], Fraction(4, 5)
    )
    component_ids = reference_component_ids(range(len(texts)), links)
    actual = jaccard_groups(
        add_conflicting_columns(documents(cluster, texts)), chunk_shingles=5_000
    ).collect()
    assert sorted(actual) == [(id_, component_ids[id_]) for id_ in np.unique(links)]


@pytest.fixture
def visits(monkeypatch):
    """Record the number of sets that each pass sends to the signature trees."""
    set_counts, join_chunks = [], join._join_chunks
    monkeypatch.setattr(
        join,
        "_join_chunks",
        lambda sets, *args: set_counts.append(sets.count()) or join_chunks(sets, *args),
    )
    return set_counts


def test_skips_redundant_comparisons_within_connected_component(spark, visits):
    near_duplicates = [f"{generate_text('hot', 100)} {n}" for n in range(1000)]
    actual = jaccard_groups(
        documents(spark, near_duplicates), chunk_shingles=10_000
    ).collect()
    assert sorted(actual) == [(id_, 0) for id_ in range(1000)] and sum(
        visits
    ) <= 3 * len(near_duplicates)


@pytest.mark.parametrize(
    ("search", "width", "threshold"), [(jaccard_join, 3, 0.9), (jaccard_groups, 5, 0.8)]
)
def test_shared_template_has_bounded_replication_and_no_missed_pairs(
    spark, visits, search, width, threshold
):
    template = generate_text("template", 350)
    texts = [f"{template} {generate_text(n, 50 + n % 20)}" for n in range(2000)]
    texts += [f"{texts[n]} {generate_text(-n - 1, 10)}" for n in range(20)]
    duplicates_df = search(
        documents(spark, texts), width, threshold, chunk_shingles=40_000
    ).filter("doc_id > component_id")
    assert sorted(duplicates_df.select("doc_id", "component_id").collect()) == [
        (2000 + n, n) for n in range(20)
    ]
    assert len(visits) == 2 and visits[0] <= 3 * len(texts) and 0 < visits[1] < 200


@pytest.mark.parametrize("broadcast_ids", [100, 0], ids=["sent", "sifted"])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("fourleaf.llm.verdicts.BROADCAST_IDS", broadcast_ids)
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (4, text),
        (7, other_text),
        (8, None),
        (9, None),
        (10, " "),
        (None, text),
        (11, generate_text(3, 9)),
    ]
    docs = add_conflicting_columns(
        documents(
            spark, [(5, text + " more"), (6, text.upper()), *expected, (7, other_text)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert_preserves_conflicting_columns(deduplicated_df.collect())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)


def test_job_matches_brute_force_and_sql(spark, data_dir):
    result_df = jobs.similar_documents(spark, data_dir)
    docs = stored(data_dir, "documents").sort_values("doc_id")
    ids = docs.doc_id.tolist()
    expected = reference_similarity_join(docs.text.tolist(), 3, Fraction(9, 10))
    assert sorted(result_df.collect()) == [
        (ids[row], size, ids[component], degree)
        for row, size, component, degree in expected
    ]
    assert_matches_statement(result_df, data_dir, "similar_documents")
