"""Document quality signals used by common corpus filters, as a narrow table an audit can scan instead of the texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import sanitize_text, temp_column_name
from fourleaf.llm.texts import (
    buffers,
    factorize,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    split_words,
    with_text_columns,
)
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize

MARKUP_CHARS = b"#$%&*|"

_SIGNALS_SCHEMA = "n_words bigint, n_distinct_words bigint, n_code_points bigint, n_capitals bigint, n_markup_signs bigint"


def _compute_text_counts(texts: pa.Array) -> dict:
    (words, word_offsets), (data, byte_offsets) = split_words(texts), buffers(texts)
    row_word_keys = np.sort(
        offsets_to_row_indices(word_offsets) * len(words) + factorize(words)
    )
    return {
        "n_words": np.diff(word_offsets),
        "n_distinct_words": row_sums(run_start_mask(row_word_keys), word_offsets),
        "n_code_points": pc.utf8_length(texts).to_numpy(),
        "n_capitals": row_sums((data >= ord("A")) & (data <= ord("Z")), byte_offsets),
        "n_markup_signs": row_sums(
            np.logical_or.reduce([data == char for char in MARKUP_CHARS]), byte_offsets
        ),
    }


def compute_document_signals(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = (),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return only `id_col`, `passthrough_cols`, five counts over the full text, and `is_copy` for each row.

    The counts are `n_words` (split on ASCII whitespace), `n_distinct_words` (case-sensitive), `n_code_points`,
    `n_capitals` (A-Z) and `n_markup_signs`. `is_copy` flags exact duplicates: rows with the same text as any row
    with a smaller id. Texts are compared by SHA-256 digest, so they are read once and never shuffled.

    Null text is treated as empty, and there is no length limit. Rows tied for the smallest id, including repeated
    rows, are not flagged, nor are rows with a null id. Empty input gives empty output. An output column replaces a
    passthrough column of the same name.
    """
    digest_col = temp_column_name("digest")
    min_id_col = temp_column_name("first")
    hashed_df = docs.select(
        id_col,
        *passthrough_cols,
        text_col,
        F.unhex(F.sha2(sanitize_text(text_col), 256)).alias(digest_col),
    )
    signals_df = materialize(
        with_text_columns(
            hashed_df, text_col, _SIGNALS_SCHEMA, lambda: _compute_text_counts
        ).drop(text_col)
    )
    min_ids_df = signals_df.groupBy(digest_col).agg(
        F.nullif(F.min(id_col), F.max(id_col)).alias(min_id_col)
    )
    joined_df = lookup_join(
        signals_df, materialize(min_ids_df.dropna()), digest_col, "left"
    )
    return joined_df.withColumn(
        "is_copy", (F.col(id_col) > F.col(min_id_col)).eqNullSafe(True)
    ).drop(digest_col, min_id_col)
