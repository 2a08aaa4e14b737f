"""Helpers for processing text columns in Python tasks as flat arrays, in chunks of bounded size.

Variable-length rows are stored as a flat values array plus `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fourleaf.llm.frames import sanitize_text, temp_column_name

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_LONG_WORD_BYTES = 64

ChunkFunction = Callable[[pa.Array], Mapping[str, Any]]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES` unless a limit is already set, and return `df`.

    Several copies of each batch are held off-heap, and by default a batch of texts can be tens of megabytes.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    chunk_fn_factory: Callable[[], ChunkFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from full texts by a function that `chunk_fn_factory` creates per task.

    Only the text column is sent to the Python workers.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = chunk_fn_factory()
        for texts in batches:
            for row_slice in chunks(texts, chunk_bytes):
                columns = chunk_fn(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so that filtering on a result column does not make Spark evaluate it twice.
    text_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name("result")
    result_df = limit_arrow_batch_size(df).withColumn(
        result_col, text_udf(sanitize_text(text_col))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `chunk_bytes`, excluding each slice's last row. Texts are never split.

    Unused Arrow memory is released to the OS afterwards, because workers are reused in later stages.
    """
    offsets = buffers(texts)[1]
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_bytes))
    yield from (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with the bytes of each row of `values`."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def concat_binary_rows(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `parts` of each row."""
    data, part_offsets = buffers(parts)
    return to_binary_array(data, part_offsets[offsets])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array."""
    points = np.frombuffer(
        str(buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def iter_code_point_slices(
    texts: pa.Array, slice_bytes: int, overlap: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the code points of the concatenated texts in slices that overlap by `overlap` code points.

    Each slice is paired with its stride: the number of leading code points not repeated in the next slice.
    """
    data = buffers(texts)[0]
    decoder = codecs.getincrementaldecoder("utf-8")()
    carryover = ""
    for start in range(0, len(data), slice_bytes):
        decoded = carryover + decoder.decode(
            data[start : start + slice_bytes].tobytes()
        )
        stride = (
            max(len(decoded) - overlap, 0)
            if start + slice_bytes < len(data)
            else len(decoded)
        )
        yield np.frombuffer(decoded.encode("utf-32-le"), np.uint32), stride
        carryover = decoded[stride:]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and their row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    words = (
        word_lists.values if non_empty.all() else word_lists.values.filter(non_empty)
    )
    return words, lengths_to_offsets(row_sums(non_empty, word_lists.offsets.to_numpy()))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of all bytes of each word.

    Hashing is vectorized, eight bytes at a time. Words longer than `_LONG_WORD_BYTES` fall back to xxHash.
    """
    data, offsets = buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    hashes = mix64(lengths.astype(np.uint64))
    pending = np.arange(len(words))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + byte_offset]
            & masks[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[offsets[word_idx] : offsets[word_idx + 1]]
        )
    return hashes


class CharacterLookupTable:
    """Memoizes a function from characters to non-negative integers and applies it to arrays of code points."""

    def __init__(self, char_fn: Callable[[str], int], dtype: type = np.int8):
        self._describe = char_fn
        self._table = np.full(0x110000, -1, dtype)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._table.take(points)
        if values.min(initial=0) >= 0:
            return values
        uncached_points = np.unique(points[values < 0])
        self._table[uncached_points] = [
            self._describe(chr(point)) for point in uncached_points
        ]
        return self._table.take(points)


class WordCache:
    """Caches per-word results of an expensive batch function. The cache is cleared when it exceeds its capacity."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._capacity_bytes
        ):
            self._words, self._values = words[:0], self._compute(words[:0])
        # Build the hash table on the distinct input words and probe it with the larger cache, to keep the table small.
        encoded = pc.dictionary_encode(words)
        dict_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        return self._values.take(cache_indices).take(encoded.indices)
