"""A minimal acyclic finite-state transducer that maps words to token ids.

Each arc consumes a byte and emits the common prefix of the remaining ids of all words through it, so ids are emitted
as early as possible. States that map the same suffixes to the same ids are then merged, so words share both prefixes
and suffixes. (Based on Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001.)
The transducer is serialized as one flat array so that it can be memory-mapped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa

from fourleaf.llm.texts import (
    to_binary_array,
    buffers,
    concat_binary_rows,
    lengths_to_offsets,
)

TokenIds = tuple[int, ...]

_END_OF_WORD = 256
_NUM_LABELS = 257
_HEADER_SIZE = 3


def _common_prefix(sequences: list[TokenIds]) -> TokenIds:
    low, high = min(sequences), max(sequences)
    return (
        low
        if low == high
        else low[: next((i for i, id_ in enumerate(low) if id_ != high[i]), len(low))]
    )


def compile_transducer(lexicon: Mapping[bytes, TokenIds]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly the words in `lexicon` to their ids."""
    words = sorted(lexicon)
    outputs = [lexicon[word] for word in words]
    states: dict[tuple[tuple[int, TokenIds, int], ...], int] = {(): 0}

    def build_state(start: int, end: int, depth: int, n_emitted: int) -> int:
        """Return the state reached after the `depth` bytes and `n_emitted` ids shared by words[start:end]."""
        arcs = []
        while start < end:
            if len(words[start]) == depth:
                group_end = start + 1
                arc = (_END_OF_WORD, outputs[start][n_emitted:], 0)
            else:
                group_end = bisect_right(
                    words, words[start][depth], start, end, key=itemgetter(depth)
                )
                prefix = _common_prefix(outputs[start:group_end])
                arc = (
                    words[start][depth],
                    prefix[n_emitted:],
                    build_state(start, group_end, depth + 1, len(prefix)),
                )
            arcs.append(arc)
            start = group_end
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(0, len(words), 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    emissions = [ids for arcs in states for _, ids, _ in arcs]
    # Append a sentinel arc that never matches and emits nothing, so binary searches stay in bounds.
    keys, targets, emissions = (
        [*keys, len(states) * _NUM_LABELS],
        [*targets, 0],
        [*emissions, ()],
    )
    tables = np.concatenate(
        [
            [root, len(states), len(keys)],
            keys,
            targets,
            lengths_to_offsets(list(map(len, emissions))),
        ]
    )
    return (
        tables.astype("<i8").tobytes()
        + np.array([id_ for ids in emissions for id_ in ids], "<u4").tobytes()
    )


class Transducer:
    """Zero-copy view of a serialized transducer, so all workers on a machine share one memory-mapped file."""

    def __init__(self, serialized: bytes | np.ndarray):
        self._root, self.n_states, n_arcs = np.frombuffer(
            serialized, "<i8", _HEADER_SIZE
        ).tolist()
        tables = np.frombuffer(serialized, "<i8", _HEADER_SIZE + 3 * n_arcs + 1)
        self._keys, self._targets, offsets = np.split(
            tables[_HEADER_SIZE:], [n_arcs, 2 * n_arcs]
        )
        self._emissions = to_binary_array(
            np.frombuffer(serialized, "<u4")[2 * len(tables) :], offsets
        )

    def translate(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up all words at once, returning packed ids and a mask of known words. Unknown words get invalid ids."""
        data, offsets = buffers(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        path = np.full(len(labels), len(self._keys) - 1)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self._root)
        while len(active_words):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = self._keys.searchsorted(lookup_keys)
            is_match = self._keys[arcs] == lookup_keys
            is_end = labels[positions] == _END_OF_WORD
            path[positions] = arcs
            is_known[active_words[is_match & is_end]] = True
            is_active = is_match & ~is_end
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        return concat_binary_rows(self._emissions.take(path), offsets), is_known
