"""Tests for line deduplication against exact line counts, and for Bloom filters against known duplicates."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fourleaf.llm import jobs
from fourleaf.llm.lines.bloom import (
    BloomFilterShape,
    collect_filter,
    build_duplicate_filter,
)
from fourleaf.llm.lines.dedup import (
    RepeatedLineConfig,
    drop_repeated_lines,
    find_candidate_lines,
)
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import assert_matches_statement, assert_same_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line):
    return line.encode().strip().lower().decode()


def reference_line_dedup(rows, config):
    doc_ids_by_key = defaultdict(list)
    for id_, text in rows:
        for key in set(map(key_of, (text or "").split("\n"))):
            doc_ids_by_key[key].append(id_)
    retained_id_by_key = {
        key: (max if config.newest_first else min)(
            (id_ for id_ in ids if id_ is not None), default=None
        )
        for key, ids in doc_ids_by_key.items()
        if len(key) >= config.min_chars and len(ids) >= config.min_documents
    }
    for id_, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if retained_id_by_key.get(key_of(line), id_) == id_
        ]
        yield id_, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def mixed():
    """Rows whose lines occur in few, five or most documents, with varied case, padding and 39/40-code-point keys."""
    rng = random.Random(0)
    line_pool = [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        *[generate_text("hot", 12)] * 60,
        *(generate_text(n, 12) for n in range(200)),
    ]
    padding_templates = ["{}", "{}", " {}\r", "\t\v{}\f", "\xa0{}"]

    def generate_line():
        return rng.choice(padding_templates).format(
            rng.choice([str, str.upper])(rng.choice(line_pool))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 5,
        "\n".join([generate_text("hot", 12), "own"] * 30_000),
        generate_text("hot", 12),
    ]
    return [
        *enumerate(texts),
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[2]),
        *[(None, generate_text("no id", 12))] * 5,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cluster):
    rng = np.random.default_rng(0)
    unique_hashes = rng.integers(-(1 << 63), 1 << 63, 60_000)
    duplicate_hashes = rng.integers(-(1 << 63), 1 << 63, 3000)
    hashes = rng.permutation(
        np.concatenate(
            [
                unique_hashes,
                duplicate_hashes,
                duplicate_hashes,
                np.repeat(duplicate_hashes[0], 30_000),
            ]
        )
    )
    shape = BloomFilterShape.holding(
        len(unique_hashes) + len(duplicate_hashes), least_slices=3
    )
    hashes_df = create_small_table(
        cluster, zip(np.array_split(hashes, 50)), "hashes array<bigint>"
    )
    single_partition_filter, merged_filter = (
        collect_filter(
            build_duplicate_filter(hashes_df.repartition(n_partitions), shape), shape
        )
        for n_partitions in (1, 7)
    )
    assert (
        np.array_equal(single_partition_filter, merged_filter)
        and merged_filter.nbytes == shape.n_bytes
    )
    assert (
        shape.passes(duplicate_hashes, merged_filter).all()
        and shape.passes(unique_hashes, merged_filter).mean() < 0.04
    )


def test_filter_slice_size_is_bounded_for_large_corpora():
    assert (
        BloomFilterShape.holding(10**13).words
        <= 2 * BloomFilterShape.holding(10**8).words
        <= 1 << 19
    )


def test_spark_and_numpy_compute_same_word_index(spark):
    hashes = np.array([-(1 << 63), -1, 0, 12345, (1 << 63) - 1])
    shape = BloomFilterShape.holding(10**13)
    word_indices = (
        create_small_table(spark, zip(hashes.tolist()), "hash bigint")
        .select(shape.word_of("hash"))
        .collect()
    )
    assert [index for (index,) in word_indices] == shape.address(hashes)[0].tolist()


@pytest.mark.parametrize(
    ("broadcast_bytes", "travelling"),
    [(1 << 20, bytes), (0, lambda line: hashlib.sha256(line).digest())],
    ids=["sent", "joined"],
)
def test_candidate_lines_include_duplicates_and_few_unique_lines(
    spark, broadcast_bytes, travelling
):
    docs = documents(
        spark,
        [f"own line {n}\nshared line {n // 2 if n < 100 else -n}" for n in range(5000)],
    )
    keyed_df = docs.selectExpr("struct(doc_id AS id, 0L AS text) AS document", "text")
    keys = [
        bytes(row.key)
        for row in find_candidate_lines(keyed_df, 1, broadcast_bytes).collect()
    ]
    assert (
        all(keys.count(travelling(b"shared line %d" % n)) == 2 for n in range(50))
        and len(keys) < 400
    )


@pytest.mark.parametrize(
    ("repeats", "broadcast_bytes"),
    [(RepeatedLineConfig(newest_first=True), 1 << 20), (RepeatedLineConfig(0, 2), 0)],
    ids=["sent", "joined"],
)
def test_edge_cases_and_skewed_lines_match_reference(
    cluster, monkeypatch, mixed, repeats, broadcast_bytes
):
    monkeypatch.setattr("fourleaf.llm.verdicts.BROADCAST_IDS", broadcast_bytes)
    docs = add_conflicting_columns(documents(cluster, mixed))
    rows = drop_repeated_lines(docs, repeats, broadcast_bytes=broadcast_bytes).collect()
    assert_same_rows(
        ([row[name] for name in RESULT_COLUMNS] for row in rows),
        reference_line_dedup(mixed, repeats),
    )
    assert_preserves_conflicting_columns(rows, "n_lines", "n_dropped")


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, mixed):
    monkeypatch.setattr(
        BloomFilterShape, "holding", classmethod(lambda cls, *_: cls(1, 1))
    )
    actual = (
        drop_repeated_lines(documents(spark, mixed)).select(*RESULT_COLUMNS).collect()
    )
    assert_same_rows(actual, reference_line_dedup(mixed, RepeatedLineConfig()))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert drop_repeated_lines(documents(spark, texts)).collect() == [
        (*row, 1, 0) for row in enumerate(texts)
    ]


def test_job_matches_reference_and_sql(spark, data_dir):
    result_df = jobs.deduplicated_lines(spark, data_dir)
    docs = stored(data_dir, "documents")
    reference_rows = list(
        reference_line_dedup(
            list(zip(docs.doc_id, docs.text)), RepeatedLineConfig(newest_first=True)
        )
    )
    expected = [
        (id_, *counts, hashlib.sha256(text.encode()).hexdigest())
        for id_, text, *counts in reference_rows
    ]
    assert_same_rows(result_df.collect(), expected)
    assert_matches_statement(result_df, data_dir, "deduplicated_lines")
    assert any(n_dropped for *_, n_dropped in reference_rows)
