"""Pre-tokenization: split each chunk of texts into the words within which byte-level BPE merges apply.

A word is a special token, an English contraction, or a run of letters, of digits or of other symbols, with an
optional leading space. Any remaining whitespace also forms words.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from fourleaf.llm.texts import (
    CharacterLookupTable,
    to_binary_array,
    buffers,
    to_code_points,
)

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example per character class: letter, digit and other symbol. The fourth class is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


class WordSplitter:
    """Splits texts into words. Create one per task, as it caches the class of each character it sees."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._special_tokens = sorted(
            (token.decode() for token in special_tokens), key=len, reverse=True
        )
        # Classify characters with the tokenizers library, since Python may use a different Unicode version.
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = CharacterLookupTable(
            lambda char: next(
                (
                    char_class
                    for char_class, example in enumerate(_CHAR_CLASS_EXAMPLES)
                    if len(pre_tokenize(example + char)) == 1
                ),
                _WHITESPACE_CLASS,
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a binary array, and each text's offset into that array."""
        code_points, offsets = to_code_points(texts)
        special_spans = self._special_spans(texts, offsets)
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True

        char_classes = self._kinds(code_points)
        word_starts = hard_boundaries.copy()
        word_starts[1:-1] |= char_classes[1:] != char_classes[:-1]
        whitespace_ends = np.flatnonzero(
            (char_classes[:-1] == _WHITESPACE_CLASS)
            & (char_classes[1:] != _WHITESPACE_CLASS)
            & ~hard_boundaries[1:-1]
        )
        word_starts[whitespace_ends] = True
        word_starts[whitespace_ends + 1] = code_points[whitespace_ends] != ord(" ")
        self._join_contractions(code_points, word_starts, hard_boundaries)
        for start, end in special_spans:
            word_starts[start + 1 : end] = False

        data = buffers(texts)[0]
        word_starts = np.flatnonzero(word_starts)
        char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return to_binary_array(
            data, char_byte_offsets[word_starts]
        ), word_starts.searchsorted(offsets)

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        pattern = "|".join(map(re.escape, self._special_tokens))
        spans = []
        for row in (
            np.flatnonzero(pc.match_substring_regex(texts, pattern)) if pattern else ()
        ):
            spans += [
                offsets[row] + match.span()
                for match in re.finditer(pattern, texts[row].as_py())
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    @staticmethod
    def _join_contractions(
        code_points: np.ndarray, word_starts: np.ndarray, hard_boundaries: np.ndarray
    ) -> None:
        apostrophes = np.flatnonzero(word_starts[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, char in enumerate(suffix, 1):
                positions = positions[~hard_boundaries[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(char)]
            word_starts[positions + 1], word_starts[positions + 1 + len(suffix)] = (
                False,
                True,
            )
