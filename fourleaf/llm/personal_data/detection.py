"""Detect spans of personal data in each document and redact them.

Emails, IP addresses, card numbers and phone numbers are detected by format and checksum. They seed a bootstrap that
finds other identifiers from their context. Only mentions are shuffled for that step, and only the identifier spans
are joined back to the texts; format-based spans are computed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import bind_once, sanitize_text, temp_column_name
from fourleaf.llm.personal_data.bootstrap import TrustThresholds, discover_values
from fourleaf.llm.personal_data.mentions import (
    IDENTIFIER,
    form_spans,
    may_contain_mentions,
    mentions,
)
from fourleaf.llm.personal_data.spans import replace_spans
from fourleaf.llm.verdicts import join_verdicts
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize, materialize_with_metrics, scratch

# Estimated size of one span, including its kind and document key, as a multiple of the size of an id.
_SPAN_WEIGHT = 8


def _document_key(text_col: str, id_col: str) -> Column:
    """Build a join key from hashes of the id and the text.

    The text hash distinguishes documents with a null or duplicate id. The id hash avoids skew from duplicate texts.
    """
    return F.struct(F.xxhash64(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def find_personal_data(
    docs_df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    spans_col: str = "spans",
    seeds: Collection[str] = (),
    thresholds: TrustThresholds = TrustThresholds(),
) -> DataFrame:
    """Add `spans_col`, an array of `start`, exclusive `end` (in code points) and `kind`, sorted by start.

    Spans of different formats may overlap, but an `identifier` span never overlaps another. `seeds` lists additional
    identifiers known to be personal. Every mention of a discovered value is marked, regardless of context. Null and
    empty texts get an empty array, long texts are searched in full, and rows with a null or duplicate id get the
    spans of their own text. An empty input produces no rows.
    """
    key_col = temp_column_name("key")
    identifier_spans_col = temp_column_name("spans")
    texts_df = docs_df.select(
        _document_key(text_col, id_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )
    with scratch(docs_df.sparkSession) as keep:
        mention_array = mentions(
            F.col("text"), min([thresholds.shortest, *map(len, seeds)])
        )
        mentions_df = texts_df.filter(may_contain_mentions(F.col("text"))).select(
            "document", F.inline(mention_array)
        )
        is_seed = (F.col("kind") != IDENTIFIER) | F.col("value").isin(*seeds)
        mentions_df = materialize(mentions_df.withColumn("is_seed", is_seed))
        discovered_df = lookup_join(
            mentions_df.filter("NOT is_seed"),
            discover_values(mentions_df, texts_df, thresholds),
            "value",
            "semi",
        )
        seed_identifiers_df = mentions_df.filter(
            F.col("is_seed") & (F.col("kind") == IDENTIFIER)
        )
        identifiers_by_doc = seed_identifiers_df.unionByName(discovered_df).groupBy(
            "document"
        )
        spans_df = identifiers_by_doc.agg(
            F.collect_set(F.struct("start", "end", "kind")).alias("spans")
        )
        spans_df, metrics = materialize_with_metrics(
            spans_df, rows=F.count("*"), spans=F.expr("ifnull(sum(size(spans)), 0)")
        )
        spans_df = keep(spans_df).toDF(key_col, identifier_spans_col)
    keyed_df = docs_df.withColumn(key_col, _document_key(text_col, id_col))
    joined_df = join_verdicts(
        keyed_df,
        spans_df,
        key_col,
        "left",
        metrics["rows"],
        _SPAN_WEIGHT * metrics["spans"],
    )
    all_spans = F.concat(
        bind_once(sanitize_text(text_col), form_spans),
        F.coalesce(identifier_spans_col, F.array()),
    )
    return joined_df.withColumn(spans_col, F.sort_array(all_spans)).drop(
        key_col, identifier_spans_col
    )


def redact_personal_data(
    docs_df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    seeds: Collection[str] = (),
    thresholds: TrustThresholds = TrustThresholds(),
) -> DataFrame:
    """Replace each span from `find_personal_data` with its kind, e.g. `[EMAIL]`. Other texts and nulls are unchanged."""
    spans_col = temp_column_name("spans")
    redacted_text = replace_spans(
        sanitize_text(text_col),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    annotated_df = find_personal_data(
        docs_df, text_col, id_col, spans_col, seeds, thresholds
    )
    return annotated_df.withColumn(
        text_col,
        F.when(F.size(spans_col) > 0, redacted_text).otherwise(F.col(text_col)),
    ).drop(spans_col)
