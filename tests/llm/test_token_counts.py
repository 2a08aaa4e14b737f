"""Tests for the token-counting automaton against greedy longest-match tokenization with backtracking."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from fourleaf.llm import jobs
from fourleaf.llm.token_counts import (
    WordPieceVocabulary,
    compile_automaton,
    count_tokens,
    read_word_pieces,
)
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    stored,
    add_conflicting_columns,
)

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def reference_token_count(word, initial, continuing):
    match_length = next(
        (n for n in range(len(word), 0, -1) if word[:n] in initial), None
    )
    if match_length is None:
        return None if word else 0
    suffix_count = reference_token_count(word[match_length:], continuing, continuing)
    return None if suffix_count is None else suffix_count + 1


@settings(max_examples=500, deadline=None)
@given(PIECES, PIECES, st.sets(st.sampled_from("abc")), st.text("abc", max_size=14))
def test_automaton_count_matches_reference(initial, continuing, letters, word):
    vocabulary = WordPieceVocabulary(initial | letters, continuing | letters)
    assert compile_automaton(vocabulary).count_pieces(word) == reference_token_count(
        word, *vocabulary
    )


def test_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "un\n##able\n##a\n##ab\n,\n冒\nx\n##xx\n", encoding="utf-8"
    )
    vocabulary = read_word_pieces(f"{tmp_path}/vocab.txt")
    expected = {
        None: (0, 0, 0),
        "": (0, 0, 0),
        " \xa0\n": (0, 0, 0),
        "unable,unaba\xa0unabl": (4, 7, 1),
        "冒険": (2, 2, 1),
        "x" * 200_001: (1, 100_001, 0),
        "x" * 200_000: (1, 1, 1),
    }
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    rows = count_tokens(docs, vocabulary).collect()
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in rows] == list(
        expected.values()
    ) * 2
    assert_preserves_conflicting_columns(rows, "n_words")
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_job_matches_tokenizers_library(spark, tiny_dir):
    initial, continuing = read_word_pieces(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    pieces = dict.fromkeys(["[UNK]", *initial, *(f"##{piece}" for piece in continuing)])
    model = WordPiece(
        {piece: id_ for id_, piece in enumerate(pieces)},
        unk_token="[UNK]",
        max_input_chars_per_word=10**6,
    )
    counts_pdf = stored(tiny_dir, "documents").merge(
        jobs.document_token_counts(spark, tiny_dir).toPandas()
    )
    words_per_doc = counts_pdf.text.map(regex.compile(r"\w+|\S").findall)
    assert len(counts_pdf) == 200 and counts_pdf.n_words.equals(words_per_doc.map(len))
    assert counts_pdf.n_tokens.tolist() == [
        sum(len(model.tokenize(word)) for word in words) for words in words_per_doc
    ]
