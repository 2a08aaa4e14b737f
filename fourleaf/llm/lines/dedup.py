"""Deduplicate lines shared by many documents, such as licences, menus and footers, keeping each in one document.

1. The first pass hashes each document's distinct lines, and two Bloom filters flag the possible duplicates.
2. The second pass emits only those candidate lines. They are grouped by their full text, so neither a false positive
   nor a hash collision can drop a line. The same aggregation selects the document that keeps each line.
3. The line numbers to drop are joined back to their documents.

A filter that is too large to broadcast is joined instead. Lines are then shuffled and counted by their SHA-256.

Counts are pre-aggregated within each task and hot keys are salted, so a line in every document causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import bind_once, sanitize_text, temp_column_name
from fourleaf.llm.lines.bloom import (
    BloomFilterShape,
    collect_filter,
    explode_filter_words,
    build_duplicate_filter,
)
from fourleaf.llm.lines.keys import extract_line_keys
from fourleaf.llm.texts import (
    chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    with_text_columns,
)
from fourleaf.llm.verdicts import join_verdicts
from fourleaf.operators.joins import SaltedRows, lookup_join
from fourleaf.workspace import materialize, materialize_with_metrics, scratch

BROADCAST_FILTER_BYTES = 96 << 20

_LINE_SCHEMA = "document struct<id: bigint, text: bigint>, key binary, lines array<int>, word bigint, bits bigint"


@dataclass(frozen=True)
class RepeatedLineConfig:
    """Criteria for line deduplication.

    A line is a duplicate if its key has at least `min_chars` code points and occurs in at least `min_documents`
    documents. All its occurrences are kept in the document with the smallest id, or the largest if `newest_first`.
    """

    min_chars: int = 40
    min_documents: int = 5
    newest_first: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("A repeat stands in two documents at least.")


def _document_key(text: str, id_col: str) -> Column:
    """Build a composite key of id and text hash, to distinguish texts with a null or duplicate id."""
    return F.struct(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text")
    )


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(chunk: pa.Array) -> dict:
        keys = extract_line_keys(chunk, min_chars)
        offsets = lengths_to_offsets(
            np.bincount(keys.row, minlength=len(chunk))
        ).astype(np.int32)
        return {"hashes": pa.ListArray.from_arrays(offsets, keys.hash)}

    return with_text_columns(
        texts, "text", "hashes array<bigint>", lambda: hash_lines
    ).select("hashes")


def _extract_keyed_lines(
    texts: DataFrame,
    min_chars: int,
    shape: BloomFilterShape,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per document and line key, with the key's filter word index and bit mask.

    If `bloom_filter` is given, only keys that pass it are returned.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                keys = extract_line_keys(batch["text"][rows], min_chars)
                columns = [
                    batch["document"][rows].take(keys.row),
                    keys.key,
                    keys.lines,
                    *shape.address(keys.hash),
                ]
                lines = pa.record_batch(
                    columns, ["document", "key", "lines", "word", "bits"]
                )
                yield (
                    lines.filter(shape.passes(keys.hash, bloom_filter.value))
                    if bloom_filter
                    else lines
                )

    return limit_arrow_batch_size(texts).mapInArrow(split_lines, _LINE_SCHEMA)


def find_candidate_lines(
    texts: DataFrame, min_chars: int, broadcast_bytes: int = BROADCAST_FILTER_BYTES
) -> DataFrame:
    """Given rows of `document` and `text`, return each possibly duplicated `key`, with its line numbers as `lines`.

    The filter takes half a byte per line and is broadcast if it fits in `broadcast_bytes`. Otherwise the lines are
    joined to it, and each `key` is replaced by its digest so that the shuffle size does not depend on line length.
    """
    sc = texts.sparkSession.sparkContext
    hashes, metrics = materialize_with_metrics(
        _line_hashes(texts, min_chars), lines=F.expr("ifnull(sum(size(hashes)), 0)")
    )
    shape = BloomFilterShape.holding(metrics["lines"], sc.defaultParallelism)
    filter_df = build_duplicate_filter(hashes, shape)
    if shape.n_bytes <= broadcast_bytes:
        candidates = _extract_keyed_lines(
            texts, min_chars, shape, sc.broadcast(collect_filter(filter_df, shape))
        )
    else:
        digests = _extract_keyed_lines(texts, min_chars, shape).withColumn(
            "key", F.unhex(F.sha2("key", 256))
        )
        words = hashes.select(F.explode("hashes").alias("hash")).select(
            shape.word_of("hash").alias("word")
        )
        candidates = (
            SaltedRows(digests, ["word"], words)
            .join(explode_filter_words(filter_df, shape))
            .filter("set_bits & bits = bits")
        )
    return materialize(candidates.select("document", "key", "lines"))


def _find_lines_to_drop(candidates: DataFrame, config: RepeatedLineConfig) -> DataFrame:
    """Return each `document` that has lines to remove, with their line numbers as `dropped`."""
    retained_id = (F.max if config.newest_first else F.min)("document.id").alias(
        "keeper"
    )
    key_counts = candidates.groupBy("key").agg(
        retained_id, F.count("*").alias("holders")
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("holders") >= config.min_documents).drop("holders")
    )
    duplicates = lookup_join(candidates, duplicate_keys, "key").filter(
        "NOT document.id <=> keeper"
    )
    lines = duplicates.select("document", F.explode("lines").alias("line"))
    return lines.groupBy("document").agg(F.collect_set("line").alias("dropped"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)


def drop_repeated_lines(
    docs: DataFrame,
    config: RepeatedLineConfig = RepeatedLineConfig(),
    text: str = "text",
    id_col: str = "doc_id",
    broadcast_bytes: int = BROADCAST_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines, as defined by `config`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds, and lines are compared after ASCII whitespace trimming and ASCII lowercasing.
    A null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty.
    Texts and lines may be of any length. Duplicate rows count as separate documents, and rows that tie on the
    retained integer `id_col` all keep the line. Null ids sort last in either order. Empty input gives empty output,
    and existing `n_lines` and `n_dropped` columns are overwritten.
    """
    key_col = temp_column_name("key")
    dropped_col = temp_column_name("dropped")
    texts = docs.select(
        _document_key(text, id_col).alias("document"), sanitize_text(text).alias("text")
    )
    with scratch(docs.sparkSession) as keep:
        lines_to_drop = _find_lines_to_drop(
            find_candidate_lines(texts, config.min_chars, broadcast_bytes), config
        )
        value_count = F.expr("ifnull(sum(size(dropped) + 2), 0)")
        lines_to_drop, metrics = materialize_with_metrics(
            lines_to_drop, rows=F.count("*"), numbers=value_count
        )
        lines_to_drop = keep(lines_to_drop).toDF(key_col, dropped_col)
    keyed = docs.withColumn(key_col, _document_key(text, id_col))
    joined = join_verdicts(
        keyed, lines_to_drop, key_col, "left", metrics["rows"], metrics["numbers"]
    )
    cleaned_text = F.when(
        F.isnotnull(dropped_col) & F.isnotnull(text),
        _remove_lines(sanitize_text(text), F.col(dropped_col)),
    )
    output_columns = {
        text: F.coalesce(cleaned_text, text),
        "n_lines": F.size(F.split(sanitize_text(text), "\n")).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(key_col, dropped_col)
