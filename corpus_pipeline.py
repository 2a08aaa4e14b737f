"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. `run` checkpoints every stage as Parquet in the shared
directory, so losing an executor only recomputes part of one stage. Every stage handles texts of any length without
truncation and returns empty output for empty input. All but the last pass through extra columns with any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.llm.jaccard.join import drop_near_duplicates
from fourleaf.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    load_corpus_table,
)
from fourleaf.llm.language import fit_language_model, filter_by_language
from fourleaf.llm.packing.pieces import tokenize_into_pieces
from fourleaf.llm.packing.placement import pack_pieces
from fourleaf.llm.personal_data.detection import redact_personal_data
from fourleaf.llm.quality import filter_by_quality
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from fourleaf.workspace import release, scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in the `lang` column.

    Null and empty texts are dropped. Rows with a null `lang` are not used for training. Duplicate rows get the
    same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or have null or empty text. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null and empty texts and
    rows with a null id are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept and nulls are preserved."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its position in a training sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately.
    """
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = load_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as checkpoint_result:
            docs, previous_docs = checkpoint_result(stage(spark, docs, data_dir)), docs
        release(previous_docs)
    return docs
