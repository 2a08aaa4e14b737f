"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fourleaf.llm.frames import cache_per_worker, sanitize_text
from fourleaf.llm.texts import (
    WordCache,
    to_binary_array,
    buffers,
    chunks,
    concat_binary_rows,
    limit_arrow_batch_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    places,
    split_words,
)

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WHITESPACE_PROBE_TEXT = " One word,\tthen  two:\n3 4\r\n it 's\v!\f? "


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before a period or comma that follows a letter, which yields far fewer distinct words."""
    data, offsets = buffers(texts)
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    split_points = punctuation_idx[_IS_LETTER[data[punctuation_idx - 1]]]
    spaced_texts = to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    )
    return split_words(spaced_texts.view(pa.large_string()))


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed token ids, cached per word if the tokenizer drops whitespace."""

    def tokenize(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )

    per_word_ids = np.concatenate(
        [
            tokenize(word)
            for word in _words(pa.array([_WHITESPACE_PROBE_TEXT]))[0].to_pylist()
        ]
    )
    if not np.array_equal(tokenize(_WHITESPACE_PROBE_TEXT), per_word_ids):
        return lambda texts: pa.array(
            [tokenize(text).tobytes() for text in texts.to_pylist()]
        )

    # Words never contain a newline, so it can be used as a special token that delimits each word's ids.
    tokenizer.add_special_tokens(["\n"])
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or "\n"
    is_word_end = np.array(
        [
            tokenizer.id_to_token(id_).endswith(suffix)
            for id_ in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_newline_delimited(words: np.ndarray) -> pa.Array:
        ids = tokenize("\n".join([*words, ""]))
        word_ends = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
        return to_binary_array(
            np.delete(ids, word_ends), np.append(0, word_ends - np.arange(len(words)))
        )

    def encode_space_delimited(words: np.ndarray) -> pa.Array:
        """Fast path that needs exactly one end-of-word token per word; otherwise falls back to newline delimiters."""
        ids = tokenize(" ".join(words))
        word_ends = np.flatnonzero(is_word_end[ids])
        return (
            to_binary_array(ids, np.append(0, word_ends + 1))
            if len(word_ends) == len(words)
            else encode_newline_delimited(words)
        )

    def encode_words(words: pa.Array) -> pa.Array:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        encoded_batches = []
        for encode, mask in (
            (encode_newline_delimited, ~is_alpha),
            (encode_space_delimited, is_alpha),
        ):
            selected_words = words.filter(mask).to_numpy(zero_copy_only=False)
            encoded_batches += map(
                encode,
                np.array_split(
                    selected_words, len(selected_words) // _WORDS_PER_CALL + 1
                ),
            )
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    cache = WordCache(encode_words)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        return concat_binary_rows(cache(words), offsets)

    return encode_texts


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Tokenize each text with a tokenizer.json, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Returns only `id_col`, `piece` (0-based), `start` (token offset within the document), `length` and `ids`, packed
    as little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only `eos_id`.
    Rows with a null or duplicate id are processed like any other, and an empty input produces no rows.
    """
    tokenizer_json = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def load_encoder() -> Callable[[pa.Array], pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _make_text_encoder(tokenizer)

    get_encoder = cache_per_worker(docs_df.sparkSession, load_encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in batches:
            for chunk in chunks(batch[1], _CHUNK_BYTES):
                data, offsets = buffers(encode(batch[1][chunk]))
                ids = np.insert(data.view("<u4"), offsets[1:] // 4, eos_id)
                token_counts = np.diff(offsets) // 4 + 1
                piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
                doc_idx = offsets_to_row_indices(piece_offsets)
                piece_idx = places(piece_offsets)
                lengths = np.minimum(
                    token_counts[doc_idx] - piece_idx * capacity, capacity
                )
                packed_ids = to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                    pa.binary()
                )
                columns = [
                    batch[0][chunk].take(doc_idx),
                    piece_idx.astype(np.int32),
                    piece_idx * capacity,
                    lengths,
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, [id_col, "piece", "start", "length", "ids"]
                )

    id_type = docs_df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary"
    return (
        limit_arrow_batch_size(docs_df)
        .select(id_col, sanitize_text(text_col))
        .mapInArrow(tokenize_and_split, schema)
    )
