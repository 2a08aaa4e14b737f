"""Text measures used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.llm.texts import (
    CharacterLookupTable,
    buffers,
    to_code_points,
    factorize,
    offsets_to_row_indices,
    row_sums,
    split_words,
)

WHITESPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in target_bytes for byte in range(256))),
        bool,
    )


def _count_words_and_chars(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = buffers(texts)
    is_space = _byte_mask(data, WHITESPACE)
    follows_space = np.concatenate([[True], is_space])
    follows_space[offsets] = True
    return row_sums(follows_space[:-1] & ~is_space, offsets), pc.utf8_length(
        texts
    ).to_numpy() - row_sums(is_space, offsets)


def _count_symbols(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = buffers(texts)
    return (row_sums(_byte_mask(data, SYMBOLS), offsets),)


def _count_letters(texts: pa.Array) -> tuple[np.ndarray, ...]:
    code_points, offsets = to_code_points(texts)
    char_classes = CharacterLookupTable(
        lambda char: char.isalpha() * (1 + char.isupper())
    )(code_points)
    return row_sums(char_classes > 0, offsets), row_sums(char_classes > 1, offsets)


def _count_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    offsets = line_lists.offsets.to_numpy()
    char_counts = _count_words_and_chars(lines)[1]
    is_duplicate = char_counts > 0
    is_duplicate[
        np.unique(
            offsets_to_row_indices(offsets) * len(lines) + factorize(lines),
            return_index=True,
        )[1]
    ] = False
    return row_sums(is_duplicate, offsets), row_sums(
        is_duplicate * char_counts, offsets
    )


def _count_repeated_phrase_coverage(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words, offsets = split_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    word_ids = factorize(words)
    num_words = len(words)
    starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    # Factorize each half of (row, word, word, word) first so the composite key fits in 64 bits without collisions.
    head = row_indices[starts] * num_words + word_ids[starts]
    tail = word_ids[starts + 1] * num_words + word_ids[starts + 2]
    trigram_ids = factorize(factorize(head) * num_words + factorize(tail))
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(num_words, bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return (row_sums(is_covered, offsets),)


_MEASURE_FUNCTIONS: dict[
    tuple[str, ...], Callable[[pa.Array], tuple[np.ndarray, ...]]
] = {
    ("n_words", "word_chars"): _count_words_and_chars,
    ("n_symbols",): _count_symbols,
    ("n_letters", "n_capitals"): _count_letters,
    ("n_dup_lines", "dup_line_chars"): _count_repeated_lines,
    ("n_repeat_words",): _count_repeated_phrase_coverage,
}
MEASURE_NAMES = tuple(name for names in _MEASURE_FUNCTIONS for name in names)


class TextMeasures:
    """Per-text counts for `texts`, looked up by name, computed lazily and cached.

    - `n_words`, `word_chars`: the number of words and of code points in them.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_letters`, `n_capitals`: the number of letters and of uppercase letters.
    - `n_dup_lines`, `dup_line_chars`: the number of non-blank lines that duplicate an earlier line, and of code
      points in their words.
    - `n_repeat_words`: the number of words covered by word trigrams that occur more than once.
    """

    def __init__(
        self, texts: pa.Array, precomputed: dict[str, np.ndarray] | None = None
    ):
        self.texts, self._known = texts, precomputed or {}

    def __getitem__(self, name: str) -> np.ndarray:
        for names, compute in _MEASURE_FUNCTIONS.items():
            if name in names and name not in self._known:
                self._known.update(zip(names, compute(self.texts)))
        return self._known[name]

    def known_with(self, names: Iterable[str]) -> dict[str, np.ndarray]:
        """Compute the named measures and return them along with all other cached measures."""
        return {name: self[name] for name in names} | self._known

    def only(self, mask: np.ndarray) -> TextMeasures:
        """Return the measures for the texts selected by `mask`, preserving cached values."""
        if mask.all():
            return self
        return TextMeasures(
            self.texts.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )
