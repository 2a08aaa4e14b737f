"""Byte-level BPE vocabulary loading and exact merging of arbitrary words."""

from __future__ import annotations

import heapq
import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.llm.texts import to_binary_array, buffers

_NO_MERGE = (1 << 31) - 1
_SHORT_WORD_BYTES = 32


class ByteBpe(NamedTuple):
    """A byte-level BPE tokenizer stored as lookup tables.

    `tokens` maps ids to bytes and `byte_ids` maps single bytes to ids. `pairs` lists the mergeable id pairs in
    ascending order, packed as left << 32 | right and aligned with `ranks`. `merged` maps each rank to the merged id.
    """

    tokens: list[bytes]
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def read_byte_bpe(path: str) -> ByteBpe:
    """Load a tokenizer.json. Raise ValueError for settings under which this package would produce different ids."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    vocab = model["vocab"]
    char_to_byte = _build_char_to_byte_map()
    special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if token.encode() not in special_ids
    }
    id_to_bytes |= {id_: token for token, id_ in special_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    order = np.argsort(pairs)
    return ByteBpe(
        [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
        special_ids,
        np.array([vocab[char] for char in char_to_byte], np.int64),
        np.append(pairs[order], np.iinfo(np.int64).max),
        np.append(order, _NO_MERGE),
        np.array([vocab[left + right] for left, right in merges], np.int64),
    )


class BpeMerger:
    """Repeatedly merges a word's lowest-rank pair, leftmost on ties, until no mergeable pair remains."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._rank_of = dict(zip(bpe.pairs.tolist(), bpe.ranks.tolist()))
        self._merged = bpe.merged.tolist()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. Words must be non-empty."""
        is_long = pc.greater(pc.binary_length(words), _SHORT_WORD_BYTES)
        ids = self._merge_side_by_side(
            pc.if_else(is_long, pa.scalar(b" ", words.type), words)
        )
        long_word_ids = [
            self._merge_by_heap(word) for word in words.filter(is_long).to_pylist()
        ]
        return (
            pc.replace_with_mask(ids, is_long, pa.array(long_word_ids, ids.type))
            if long_word_ids
            else ids
        )

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        pairs = ids[positions] << 32 | ids.take(positions + 1, mode="clip")
        indices = self._bpe.pairs.searchsorted(pairs)
        return np.where(
            (self._bpe.pairs[indices] == pairs) & ~is_last[positions],
            self._bpe.ranks[indices],
            _NO_MERGE,
        )

    def _merge_side_by_side(self, words: pa.Array) -> pa.Array:
        """Apply one merge per word in each vectorized step, so the longest word bounds the number of steps."""
        data, offsets = buffers(words)
        ids = self._bpe.byte_ids[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._ranks_at(np.arange(len(ids)), ids, is_last)
        while ranks.min(initial=_NO_MERGE) < _NO_MERGE:
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            positions = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions], is_last[positions] = (
                self._bpe.merged[ranks[positions]],
                is_last[positions + 1],
            )
            remaining = np.delete(np.arange(len(ids)), positions + 1)
            ids = ids[remaining]
            is_last = is_last[remaining]
            ranks = ranks[remaining]
            offsets[1:] -= np.cumsum(has_merge)
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions, np.maximum(positions - 1, 0)])
            ranks[changed] = self._ranks_at(changed, ids, is_last)
        return to_binary_array(ids.astype("<u4"), offsets)

    def _merge_by_heap(self, word: bytes) -> bytes:
        """Merge a word of any length in O(n log n), using a heap and a linked list with -1 marking deleted entries."""
        ids = [*self._bpe.byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(word)))

        def rank_at(pos: int) -> int | None:
            return (
                self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
                if ids[pos] >= 0
                else None
            )

        heap = [
            rank << 32 | pos
            for pos in range(len(word))
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos], next_pos[pos] = (
                    self._merged[rank],
                    -1,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[pos]] = pos
                for changed in (prev_pos[pos], pos):
                    if (rank := rank_at(changed)) is not None:
                        heapq.heappush(heap, rank << 32 | changed)
        return np.array([id_ for id_ in ids if id_ >= 0], "<u4").tobytes()
