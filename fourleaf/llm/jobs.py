"""Jobs that run the operators over the full tables in a data directory and return a compact result per row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.llm.audit.orders import audit_filter_orders
from fourleaf.llm.audit.signals import compute_document_signals
from fourleaf.llm.bpe.codec import build_lexicon, encode
from fourleaf.llm.bpe.merges import read_byte_bpe
from fourleaf.llm.embeddings.dedup import find_embedding_near_duplicates
from fourleaf.llm.jaccard.join import jaccard_join
from fourleaf.llm.language import fit_language_model, identify_languages
from fourleaf.llm.lines.dedup import RepeatedLineConfig, drop_repeated_lines
from fourleaf.llm.packing.pieces import tokenize_into_pieces
from fourleaf.llm.packing.placement import pack_pieces
from fourleaf.llm.personal_data.detection import find_personal_data
from fourleaf.llm.personal_data.mentions import PII_FORMATS, PII_KINDS
from fourleaf.llm.quality import with_quality_verdict
from fourleaf.llm.sharding import assign_shards, stored_size
from fourleaf.llm.token_counts import count_tokens, read_word_pieces
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from fourleaf.llm.webpages.extraction import extract_main_text, fit_block_classifier
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.sizing import ensure_parallelism
from fourleaf.sources.tables import get_table_path
from fourleaf.workspace import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"

# Failure condition of each audited filter: too short, repetitive, too much uppercase, contains markup, duplicate.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_markup_signs > 0",
    "E": "is_copy",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table."""
    return ensure_parallelism(spark.read.parquet(get_table_path(data_dir, name)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = with_quality_verdict(
        load_corpus_table(spark, data_dir, "documents"), report=metrics
    )
    return evaluated.selectExpr(
        "doc_id",
        *metrics,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and token id checksum."""
    docs = load_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards balanced by bytes and return each one's shard, slot, size and text checksum."""
    docs = spark.read.parquet(get_table_path(data_dir, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    manifest = materialize(
        docs.select(
            "doc_id",
            stored_size().alias("size"),
            checksum,
            F.xxhash64("text").alias("key"),
        )
    )
    return assign_shards(manifest, F.col("key"), F.col("size"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    lexicon = build_lexicon(
        docs, read_byte_bpe(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    )
    return encode(docs, lexicon, decoded="decoded").selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        load_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces, and words that the vocabulary cannot encode."""
    vocabulary = read_word_pieces(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    token_counts = count_tokens(
        load_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(kinds: Iterable[str]) -> Column:
    spans = F.concat(*map(_filter_spans_by_kind, kinds))
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by format, a digest of those spans, and all spans as kind:start:end."""
    return find_personal_data(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_FORMATS
        ),
        F.sha2(_format_spans(PII_FORMATS), 256).alias("base_sha256"),
        _format_spans(PII_KINDS).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and keep flag at cosine similarity 0.9, plus the audited recall."""
    results, recall = find_embedding_near_duplicates(
        load_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return results.withColumn("audited_recall", F.lit(recall).cast("double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About a third are flagged `held_out` and excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = load_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's original and dropped line counts, and a digest of the remaining text.

    A line that occurs in five or more documents is kept only in the newest of them.
    """
    config = RepeatedLineConfig(min_chars=40, min_documents=5, newest_first=True)
    cleaned = drop_repeated_lines(
        load_corpus_table(spark, data_dir, "documents"), config
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(ifnull(text, ''), 256) AS kept_sha256"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each ordering of `AUDITED_FILTERS` removes and how much is labelled good or toxic."""
    signals = compute_document_signals(
        load_corpus_table(spark, data_dir, "documents"), ["source"]
    )
    labels = spark.read.parquet(get_table_path(data_dir, "labels"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    fail_conditions = {
        name: F.expr(condition) for name, condition in AUDITED_FILTERS.items()
    }
    loss_metrics = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filter_orders(
        lookup_join(signals, doc_labels, "doc_id", "left"),
        fail_conditions,
        "source",
        loss_metrics,
        separator="",
    )
