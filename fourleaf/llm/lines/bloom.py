"""Which 64-bit hashes may occur more than once, by two Bloom filters: of the bits set once, and of those set twice.

Every task fills a pair of filters with its own hashes. Pairs merge in any order: a bit is set twice if it is in
either pair, or if both have it once. So a repeated hash always passes the second filter, and few others do.

The filters grow with the number of hashes, and no machine needs the whole of them. Tasks send only the words that
they have touched, each slice is merged by a task of its own, and all bits of a hash lie in one word, so that a
lookup can also be a join. (Putze et al., "Cache-, hash- and space-efficient Bloom filters", 2007.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.texts import mix64, run_start_mask
from fourleaf.workspace import materialize

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 4
_SLICE_WORDS = 1 << 20
# Far fewer bits are set twice than once, so this many merged words are folded into one.
_FOLD_FACTOR = 4
_HASH_BATCH_SIZE = 1 << 20


class BloomFilterShape(NamedTuple):
    """A finished filter has so many `slices` of so many 64-bit `words`."""

    slices: int
    words: int

    @classmethod
    def holding(cls, hashes: int, least_slices: int = 1) -> BloomFilterShape:
        """The shape in which about one in fifty of so many hashes is wrongly taken for a repeat."""
        words = max(hashes / (_HASHES_PER_WORD * _FOLD_FACTOR), 1)
        slices = max(math.ceil(words * _FOLD_FACTOR / _SLICE_WORDS), least_slices)
        return cls(slices, math.ceil(words / slices))

    @property
    def n_bytes(self) -> int:
        """The size of the finished filter."""
        return 8 * self.slices * self.words

    def address(
        self, hashes: np.ndarray, folded: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """The word of each hash, and its bits there."""
        word = hashes % (self.slices * self.words * _FOLD_FACTOR)
        lots = mix64(hashes.view(np.uint64))
        bits = np.bitwise_or.reduce(
            [1 << (lots >> 6 * draw & 63) for draw in range(_BITS_PER_HASH)]
        )
        return word // _FOLD_FACTOR if folded else word, bits.view(np.int64)

    def word_of(self, column: str) -> Column:
        """The word that `address` gives, for a column of hashes."""
        return F.expr(
            f"pmod({column}, {self.slices * self.words * _FOLD_FACTOR}L) div {_FOLD_FACTOR}"
        )

    def passes(self, hashes: np.ndarray, twice: np.ndarray) -> np.ndarray:
        """Marks the hashes whose bits are all set in the finished filter."""
        word, bits = self.address(hashes)
        return twice[word] & bits == bits


def _compute_word_masks(
    hashes: np.ndarray, shape: BloomFilterShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that the hashes touch, ascending, with their bits in the first and in the second filter."""
    hashes, times = np.unique(hashes, return_counts=True)
    word, bits = shape.address(hashes, folded=False)
    words, slot = np.unique(word, return_inverse=True)
    once, twice = np.zeros((2, len(words)), np.int64)
    np.bitwise_or.at(twice, slot[times > 1], bits[times > 1])
    while len(slot):
        # One hash per word at a time, so that each sees the bits of those before it.
        now, first = np.unique(slot, return_index=True)
        twice[now] |= once[now] & bits[first]
        once[now] |= bits[first]
        slot = np.delete(slot, first)
        bits = np.delete(bits, first)
    return words, once, twice


def _coalesce_hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The hashes of a task, in one piece unless they are very many."""
    held, size = [], 0
    for batch in batches:
        held.append(batch[0].flatten().to_numpy())
        size += len(held[-1])
        if size >= _HASH_BATCH_SIZE:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def build_duplicate_filter(hashes: DataFrame, shape: BloomFilterShape) -> DataFrame:
    """The finished filter of a column of arrays of hashes, stored as a row of `bits` for each `slice` in use."""
    slice_words = shape.words * _FOLD_FACTOR

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for load in _coalesce_hash_batches(batches):
            words, *filters = _compute_word_masks(load, shape)
            slices, places = np.divmod(words, slice_words)
            bounds = np.append(
                np.flatnonzero(run_start_mask(slices)), len(words)
            ).astype(np.int32)
            lists = (
                pa.ListArray.from_arrays(bounds, values)
                for values in (places.astype(np.int32), *filters)
            )
            yield pa.record_batch(
                [slices[bounds[:-1]].astype(np.int32), *lists],
                ["slice", "places", "once", "twice"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, (once, twice) = None, np.zeros((2, slice_words), np.int64)
        for batch in batches:
            places, their_once, their_twice = (
                column.values.to_numpy() for column in batch.columns[1:]
            )
            for first, end in pairwise(batch["places"].offsets.to_numpy()):
                at = places[first:end]
                twice[at] |= their_twice[first:end] | once[at] & their_once[first:end]
                once[at] |= their_once[first:end]
            number = batch["slice"][:1]
        if number is not None:
            yield pa.record_batch(
                {
                    "slice": number,
                    "bits": [
                        np.bitwise_or.reduce(twice.reshape(-1, _FOLD_FACTOR), axis=1)
                    ],
                }
            )

    pairs = hashes.mapInArrow(
        fill, "slice int, places array<int>, once array<bigint>, twice array<bigint>"
    )
    return materialize(
        pairs.repartitionById(shape.slices, "slice").mapInArrow(
            merge, "slice int, bits array<bigint>"
        )
    )


def collect_filter(twice: DataFrame, shape: BloomFilterShape) -> np.ndarray:
    """The whole of a stored filter, for one whose `n_bytes` the caller has checked."""
    stored = twice.toArrow()
    words = np.zeros(shape, np.int64)
    for number, bits in zip(stored["slice"].to_pylist(), stored["bits"]):
        words[number] = bits.values
    return words.ravel()


def explode_filter_words(twice: DataFrame, shape: BloomFilterShape) -> DataFrame:
    """A stored filter as a row per `word` that has `set_bits`."""
    words = twice.selectExpr("slice", "posexplode(bits) AS (place, set_bits)").filter(
        "set_bits <> 0"
    )
    return words.selectExpr(f"slice * {shape.words}L + place AS word", "set_bits")
