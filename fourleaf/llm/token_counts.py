"""Linear-time WordPiece token counting without materializing the tokens.

Greedy longest-match tokenization backtracks after every failed extension. To avoid this, the vocabulary is
compiled into a trie in which each node stores the number of pieces greedy matching would emit before it can
resume (its pops) and the node to resume from (its failure link), so each character is read only once.
Based on Song et al., "Fast WordPiece tokenization", 2021. The automaton is broadcast, and no shuffle is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fourleaf.llm.texts import (
    ChunkFunction,
    WordCache,
    row_sums,
    split_words,
    with_text_columns,
)

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_CHUNK_BYTES = 4 << 20
# Each punctuation mark, symbol and Chinese character counts as a separate word.
_WORD_PATTERN = r"[^\s\p{P}\p{S}\p{Han}]+|\S"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class WordPieceVocabulary(NamedTuple):
    """A vocabulary split into word-initial pieces and continuation pieces."""

    initial: Iterable[str]
    continuing: Iterable[str]


def read_word_pieces(path: str) -> WordPieceVocabulary:
    """Read a SentencePiece `.model`, or a text file with one piece per line where `##` marks continuation pieces.

    SentencePiece marks word-initial pieces instead, and its single-character pieces are valid at any position.
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return WordPieceVocabulary(
            [p for p in pieces if p[:2] != "##"],
            [p[2:] for p in pieces if p[:2] == "##"],
        )
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = model.id_to_piece(list(regular_ids))
    initial = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    ]
    return WordPieceVocabulary(initial, [piece for piece in pieces if piece[0] != "▁"])


class MatchAutomaton(NamedTuple):
    """A trie indexed by node: `children` by character, `failure` links, and `pops` (pieces emitted on failure)."""

    children: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    def count_pieces(self, word: str) -> int | None:
        """Count the pieces in a word's greedy longest-match tokenization, or return None if it cannot be tokenized."""
        children, failure, pops = self
        node, num_pieces = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                num_pieces = num_pieces + pops[node]
                node = failure[node]
                if node == _NOWHERE:
                    return None
            node = child
        while node > _WORD_REST:
            num_pieces = num_pieces + pops[node]
            node = failure[node]
        return None if node == _NOWHERE else num_pieces


def compile_automaton(vocabulary: WordPieceVocabulary) -> MatchAutomaton:
    """Build the trie, then compute its failure links and pop counts breadth-first."""
    children, terminal_nodes = [{}, {}], set()
    for root, pieces in zip((_WORD_START, _WORD_REST), vocabulary):
        for piece in filter(None, pieces):
            node = root
            for char in piece:
                node = children[node].setdefault(char, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

    failure = [_NOWHERE] * len(children)
    pops = [0] * len(children)
    queue = deque([_WORD_START, _WORD_REST])
    while queue:
        parent = queue.popleft()
        for char, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pops[node] = _WORD_REST, 1
                continue
            fallback, num_pops = failure[parent], pops[parent]
            while fallback != _NOWHERE and char not in children[fallback]:
                fallback, num_pops = failure[fallback], num_pops + pops[fallback]
            if fallback != _NOWHERE:
                failure[node], pops[node] = children[fallback][char], num_pops
    return MatchAutomaton(children, failure, pops)


def count_tokens(
    docs: DataFrame, vocabulary: WordPieceVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns, computed over the full text.

    Words are split on whitespace, and each punctuation mark, symbol or Chinese character is a separate word.
    A word that cannot be tokenized greedily counts as one unknown token, and word length is unlimited. Null,
    empty and blank texts have counts of 0, duplicate rows get the same counts, and empty input produces empty output.
    """
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(compile_automaton(vocabulary))
    )

    def make_chunk_fn() -> ChunkFunction:
        count_pieces = MatchAutomaton(*automaton_broadcast.value).count_pieces
        find_words = regex.compile(_WORD_PATTERN).findall

        def count_segment_tokens(segments: pa.Array) -> pa.Array:
            counts = []
            for segment in segments.to_numpy(zero_copy_only=False):
                piece_counts = [count_pieces(word) for word in find_words(segment)]
                num_unknown = piece_counts.count(None)
                counts += (
                    len(piece_counts),
                    sum(filter(None, piece_counts)) + num_unknown,
                    num_unknown,
                )
            return pa.FixedSizeListArray.from_arrays(
                pa.array(counts, pa.int32()), len(_COUNT_COLUMNS)
            )

        cache = WordCache(count_segment_tokens)

        def count_chunk_tokens(texts: pa.Array) -> dict:
            segments, offsets = split_words(texts)
            counts = np.asarray(cache(segments).flatten()).reshape(
                -1, len(_COUNT_COLUMNS)
            )
            return {
                name: row_sums(column, offsets)
                for name, column in zip(_COUNT_COLUMNS, counts.T)
            }

        return count_chunk_tokens

    return with_text_columns(
        docs,
        text_col,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        make_chunk_fn,
        _CHUNK_BYTES,
    )
