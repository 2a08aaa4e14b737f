"""Test BPE encoding and decoding against the tokenizers library, and the transducer against its lexicon."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fourleaf.llm import jobs
from fourleaf.llm.bpe.codec import build_lexicon, decode, encode, make_text_encoder
from fourleaf.llm.bpe.merges import read_byte_bpe
from fourleaf.llm.bpe.transducer import Transducer, compile_transducer
from fourleaf.llm.texts import WordCache
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"'' \n\t  sdl1é²!\xa0\x1c\x85",
    "re",
    "ll",
    "the",
    "a" * 20,
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def bpe():
    return read_byte_bpe(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(bpe):
    return make_text_encoder(
        bpe,
        Transducer(
            compile_transducer(
                {token: (id_,) for token, id_ in bpe.special_ids.items()}
            )
        ),
    )


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, text):
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=4).map(tuple),
    )
)
def test_transducer_maps_exactly_the_lexicon_words(lexicon):
    words = [*lexicon, b"", b"a", b"abab", b"c", b"aaaaaa"]
    ids, is_known = Transducer(compile_transducer(lexicon)).translate(pa.array(words))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.filter(is_known).to_pylist() == [
        pack_ids(lexicon[word]) for word in words if word in lexicon
    ]


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: the start, one after each letter of "_alk", one each after "i", "in" and "e",
    # and one before and one after the end of the word.
    assert Transducer(compile_transducer(lexicon)).n_states == 10


def test_word_cache_resets_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity_bytes=25
    )
    for words in (["a", "b", "a"], ["b", "c"], ["a"]):
        assert cache(pa.array(words)).to_pylist() == words
    assert cache_misses == ["a", "b", "c", "a"]


@pytest.mark.parametrize("max_words", [0, 20])
def test_edge_case_rows_round_trip_with_any_lexicon_size(
    spark, bpe, library, max_words
):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, generate_text(1, 3000))] * 2])
    )
    lexicon = build_lexicon(docs, bpe, max_words=max_words)
    rows = decode(encode(docs, lexicon), bpe, text="again").collect()
    assert (
        max_words / 2 < lexicon.n_words <= max_words + 1
        and len(rows) == len(EDGE_CASE_TEXTS) + 2
    )
    assert all(
        row.ids == reference_token_ids(library, row.text)
        and row.again == (row.text or "")
        for row in rows
    )
    assert_preserves_conflicting_columns(rows, "ids")


def test_encode_handles_empty_input(spark, bpe):
    docs = documents(spark, [])
    assert encode(docs, build_lexicon(docs, bpe)).collect() == []


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, bpe, library):
    sequences = [
        *np.random.default_rng(1).integers(90, 260, (50, 8)).tolist(),
        [50256, 60000, 13],
        [],
    ]
    ids_df = create_small_table(
        spark, [(pack_ids(ids),) for ids in sequences] + [(None,)], "ids binary"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.text for row in decode(ids_df, bpe).collect()] == [*expected, ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_digests_match_reference_tokenizer(spark, data_dir, library):
    result_pdf = stored(data_dir, "documents").merge(
        jobs.bpe_round_trip(spark, data_dir).toPandas(), "left"
    )
    for row in result_pdf.itertuples():
        ids = reference_token_ids(library, row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
