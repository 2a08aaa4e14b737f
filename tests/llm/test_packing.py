"""Tests for tokenized pieces against the tokenizers library, and for packing invariants and efficiency."""

import os
import re
import uuid
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fourleaf.llm import jobs
from fourleaf.llm.frames import cache_per_worker
from fourleaf.llm.packing.patterns import fit_patterns, plan_layouts
from fourleaf.llm.packing.pieces import _make_text_encoder, _words, tokenize_into_pieces
from fourleaf.llm.packing.placement import assemble_sequences, pack_pieces
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    stored,
    add_conflicting_columns,
)


def reference_pieces(tokenizer_name, texts, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def assert_gapless(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset + packed_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=20),
    st.integers(2, 4),
)
def test_plan_assigns_every_piece_exactly_once(counts, depth):
    assigned_counts = Counter()
    for contents, repeats in plan_layouts(np.array([0, *counts]), depth):
        assert repeats > 0 and 0 < sum(
            length * copies for length, copies in contents
        ) <= len(counts)
        for length, copies in contents:
            assigned_counts[length] += copies * repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_is_least_squares_optimum_over_all_patterns():
    histogram = np.append(0, np.random.default_rng(3).integers(0, 1000, 16))
    patterns, repeats = fit_patterns(histogram, 3)
    weighted_residuals = (
        (histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), 17))
        * np.arange(17)
        / 16
    )
    all_patterns = [
        list(pattern)
        for pattern in combinations_with_replacement(range(17), 3)
        if sum(pattern) == 16
    ]
    assert (patterns.sum(axis=1) == 16).all() and repeats.min() > 0
    assert (
        weighted_residuals[all_patterns].sum(axis=1).max() < 0.5
        and np.abs(weighted_residuals[patterns].sum(axis=1)).max() < 0.5
    )


@pytest.mark.parametrize(
    ("low", "high", "pieces"), [(1, 600, 10**5), (900, 2048, 10**5), (1, 2048, 12)]
)
def test_fit_converges_without_warnings(caplog, low, high, pieces):
    fit_patterns(
        np.bincount(
            np.random.default_rng(0).integers(low, high, pieces), minlength=2049
        ),
        4,
    )
    assert not caplog.records


def test_pattern_packing_outperforms_best_fit_decreasing():
    # On this input, best-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert sum(layout.repeats for layout in plan_layouts(histogram)) == 9000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_tokenizers_library(spark, name):
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(documents(spark, texts)),
        resolve_tokenizer_path(name),
        1000,
        0,
    )
    assert pieces_df.collect() == list(reference_pieces(name, texts, 1000))


@pytest.fixture(scope="module")
def word_encoders():
    reference_tokenizer, encoder_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
        for _ in range(2)
    )
    return reference_tokenizer, _make_text_encoder(encoder_tokenizer)


FRAGMENTS = [
    *"'.,. \n\t sA1éİΣ²!\xa0\x1c\x85\u0301",
    "ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoders, texts):
    reference_tokenizer, encode = word_encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.text("aZ@[`{é1., \n", max_size=8), min_size=1, max_size=5))
def test_splits_words_between_letter_and_period_or_comma(texts):
    words, offsets = _words(pa.array(["skipped", *texts])[1:])
    actual = [
        part.tolist()
        for part in np.split(words.to_numpy(zero_copy_only=False), offsets[1:-1])
    ]
    assert actual == [
        re.sub("([A-Za-z])([.,])", r"\1 \2", text).split() for text in texts
    ]


def test_cache_per_worker_reuses_value_across_tasks(spark):
    get_marker = cache_per_worker(spark, lambda: uuid.uuid4().hex)
    n_tasks = 8 * spark.sparkContext.defaultParallelism

    def emit_worker_markers(batches):
        for _ in batches:
            yield pa.record_batch({"worker": [os.getpid()], "mark": [get_marker()]})

    rows = (
        spark.range(n_tasks, numPartitions=n_tasks)
        .mapInArrow(emit_worker_markers, "worker bigint, mark string")
        .collect()
    )
    assert len(set(rows)) == len({row.worker for row in rows}) < len(rows) == n_tasks


def test_handles_skewed_lengths_duplicate_rows_and_missing_lengths(cluster):
    rows = (
        [(7, 0, 3)] * 400
        + [(None, 0, 1 + n % 16) for n in range(160)]
        + [(1, 0, 0), (2, 0, None)]
    )
    pieces_df = add_conflicting_columns(
        create_small_table(cluster, rows, "doc_id bigint, piece int, length int")
    )
    packed_df = pack_pieces(pieces_df, 16)
    packed_pdf = packed_df.toPandas()
    assert len(packed_pdf) == len(rows) and sorted(
        packed_pdf.doc_id[packed_pdf.sequence_id.isna()]
    ) == [1, 2]
    assert_gapless(packed_pdf.dropna(subset="sequence_id"), 16)
    assert_preserves_conflicting_columns(packed_df.collect(), "sequence_id", "offset")
    assert pack_pieces(pieces_df.limit(0), 16).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, 15)


def test_assembled_sequences_contain_pieces_at_their_offsets(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_TEXTS[:11]),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        8,
        0,
    )
    packed_df = pack_pieces(pieces_df, 8)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_job_packs_within_one_sequence_of_lower_bound(spark, data_dir):
    packed_pdf = jobs.packed_pieces(spark, data_dir).toPandas()
    docs = stored(data_dir, "documents")
    expected = reference_pieces(
        jobs.PACKING_TOKENIZER, zip(docs.doc_id, docs.text), 2048
    )
    actual = packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False
    )
    assert sorted(actual) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert_gapless(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= -(-packed_pdf.length.sum() // 2048) + 1
