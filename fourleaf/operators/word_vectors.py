"""Inference with a pretrained word-vector model: a table of lowercase `token`, positive `weight` and `embedding`.

Text is lowercased and tokenized into runs of letters and decimal digits. Out-of-vocabulary tokens are
ignored. The model may be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.vectors import dot
from fourleaf.operators.batches import to_matrix
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.sizing import fits_broadcast
from fourleaf.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_COSINES_PER_BATCH = 4_000_000


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_column, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _count_known_words(
    texts: DataFrame, keys: Sequence[str], model: DataFrame
) -> DataFrame:
    """Return one row per text and in-vocabulary token, with `weight` scaled by count. Only words are shuffled by text."""
    words = texts.repartition(*keys).select(
        *keys, F.explode(_words("text")).alias("token")
    )
    known_words = lookup_join(words.groupBy(*keys, "token").count(), model, "token")
    return known_words.select(
        *keys, "token", F.expr("weight * count AS weight"), "embedding"
    )


def encode_texts(texts: DataFrame, keys: Sequence[str], model: DataFrame) -> DataFrame:
    """Return the L2-normalised weighted mean `embedding` of the words in `text`, grouped by `keys`.

    Texts with no in-vocabulary words are omitted.
    """
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("embedding")), F.col("weight"))
    )
    means = (
        _count_known_words(texts, keys, model).groupBy(*keys).agg(mean.alias("mean"))
    )
    with_norm = means.withColumn("length", F.sqrt(dot(F.col("mean"), F.col("mean"))))
    return with_norm.selectExpr(
        *keys,
        "IF(length > 0, transform(mean, value -> float(value / length)), NULL) AS embedding",
    )


def _lookup_token_ids(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of every in-vocabulary word in a list column."""
    ids = pc.index_in(words.flatten(), vocabulary)
    return (
        pc.list_parent_indices(words).filter(ids.is_valid()).to_numpy(),
        ids.drop_null().to_numpy(),
    )


def _max_cosine_similarity(
    unit_vectors: np.ndarray,
    query_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Return each query token's maximum cosine similarity over its span of `doc_tokens`. Spans must be non-empty."""
    lengths = spans[:, 1] - spans[:, 0]
    offsets = lengths.cumsum() - lengths
    span_tokens = doc_tokens[
        np.repeat(spans[:, 0] - offsets, lengths) + np.arange(lengths.sum())
    ]
    in_spans = np.bincount(span_tokens, minlength=len(unit_vectors)) > 0
    unique_tokens, rows = np.unique(query_tokens, return_inverse=True)
    cosines = unit_vectors[unique_tokens] @ unit_vectors[in_spans].T
    return np.maximum.reduceat(
        cosines[np.repeat(rows, lengths), (in_spans.cumsum() - 1)[span_tokens]], offsets
    )


def _relevance_by_broadcast(
    query_column: str, document_column: str, model: DataFrame
) -> Column:
    """Broadcast the model and score batches of query-document pairs by token id."""
    table = model.select("token", "weight", "embedding").toArrow()
    if not len(table):
        return F.lit(0.0)
    vectors = to_matrix(table["embedding"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model_arrays = table["token"].combine_chunks(), np.asarray(table["weight"]), vectors
    broadcast_model = model.sparkSession.sparkContext.broadcast(model_arrays)

    @F.arrow_udf("double")
    def relevance(query_words: pa.Array, document_words: pa.Array) -> pa.Array:
        vocabulary, weights, unit_vectors = broadcast_model.value
        (query_rows, query_tokens), (doc_rows, doc_tokens) = _lookup_token_ids(
            query_words, vocabulary
        ), _lookup_token_ids(document_words, vocabulary)
        spans = doc_rows.searchsorted(query_rows[:, None] + [0, 1])
        max_cosines = np.zeros(len(query_tokens))
        matched = np.flatnonzero(spans[:, 0] < spans[:, 1])
        chunk_size = max(_COSINES_PER_BATCH // len(vocabulary), 1)
        for start in range(0, len(matched), chunk_size):
            chunk = matched[start : start + chunk_size]
            max_cosines[chunk] = _max_cosine_similarity(
                unit_vectors, query_tokens[chunk], doc_tokens, spans[chunk]
            )
        weighted_sum, total_weight = (
            np.bincount(query_rows, weights[query_tokens] * value, len(query_words))
            for value in (max_cosines, 1)
        )
        return pa.array(weighted_sum / np.where(total_weight > 0, total_weight, 1))

    return relevance(_words(query_column), F.array_distinct(_words(document_column)))


def _relevance_by_joins(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Score distinct (query, document) rows. Embeddings are joined to distinct token pairs rather than to the texts."""
    texts = materialize(texts.withColumn("pair", F.monotonically_increasing_id()))
    query_tokens, doc_tokens = (
        materialize(
            _count_known_words(
                texts.selectExpr("pair", f"{column} AS text"), ["pair"], model
            ).drop("embedding")
        )
        for column in ("query", "document")
    )
    token_pairs = query_tokens.join(
        doc_tokens.selectExpr("pair", "token AS partner"), "pair"
    )
    distinct_pairs = materialize(token_pairs.select("token", "partner").distinct())
    with_embeddings = lookup_join(
        distinct_pairs, model.selectExpr("token", "embedding AS one"), "token"
    )
    doc_embeddings = model.selectExpr("token AS partner", "embedding AS other")
    with_embeddings = lookup_join(
        with_embeddings, doc_embeddings, "partner", keys_like=distinct_pairs
    )
    query_vec, doc_vec = F.col("one"), F.col("other")
    cosine = dot(query_vec, doc_vec) / F.sqrt(
        dot(query_vec, query_vec) * dot(doc_vec, doc_vec)
    )
    cosines = materialize(
        with_embeddings.select(*distinct_pairs.columns, cosine.alias("cosine"))
    )
    max_cosines = (
        lookup_join(token_pairs, cosines, distinct_pairs.columns)
        .groupBy(*query_tokens.columns)
        .agg(F.max("cosine").alias("cosine"))
    )
    scores = max_cosines.groupBy("pair").agg(
        F.expr("sum(weight * cosine) / sum(weight) AS relevance")
    )
    return materialize(texts.join(scores, "pair").drop("pair"))


def with_relevance(
    pairs: DataFrame, query_column: str, document_column: str, model: DataFrame
) -> DataFrame:
    """Add `relevance`, the weighted mean over query words of their maximum cosine similarity to any document word.

    Based on MaxSim (Khattab and Zaharia, "ColBERT", 2020). The score is 0 if either text has no in-vocabulary words.
    No shuffle is needed if the model is small enough to broadcast.
    """
    if fits_broadcast(model):
        return pairs.withColumn(
            "relevance", _relevance_by_broadcast(query_column, document_column, model)
        )
    pairs = materialize(pairs)
    text_columns = [query_column, document_column]
    scores = _relevance_by_joins(
        pairs.select(text_columns).distinct().toDF("query", "document"), model
    )
    scored = lookup_join(
        pairs, scores.toDF(*text_columns, "relevance"), text_columns, "left"
    )
    return scored.select(
        *pairs.columns, F.coalesce("relevance", F.lit(0.0)).alias("relevance")
    )
