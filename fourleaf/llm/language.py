"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text: each task pre-aggregates its counts, Spark sums them, and the
driver collects one count per language and bucket. That matrix is broadcast as log-probabilities, and a chunk of
texts is scored by multiplying its sparse n-gram rows by the matrix. Nothing else is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import sanitize_text, temp_column_name
from fourleaf.llm.texts import (
    CharacterLookupTable,
    ChunkFunction,
    iter_code_point_slices,
    limit_arrow_batch_size,
    lengths_to_offsets,
    row_sums,
    with_text_columns,
)

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_CELLS = 1 << 26

_CHUNK_BYTES = 1 << 18
_SLICE_BYTES = 1 << 17
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes model.

    `log_probabilities` has a row per language and a column per bucket, with 0 for buckets unseen in training.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    bucket_bits: int


class _NgramHasher:
    """Hashes lowercased character n-grams into buckets, treating non-letters as spaces."""

    def __init__(self, longest_ngram: int, bucket_bits: int):
        self._longest = longest_ngram
        self._bits = bucket_bits
        self._fold = CharacterLookupTable(
            lambda char: ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT,
            np.int32,
        )

    def _buckets(self, points: np.ndarray, n_starts: int) -> np.ndarray:
        """Return the bucket of the n-gram of each length starting at each of the first `n_starts` positions."""
        letters = np.concatenate(
            [self._fold(points), np.full(self._longest, _SPACE_CODE_POINT, np.int32)]
        ).view(np.uint32)
        buckets = np.empty((n_starts, self._longest), np.intp)
        hashes = np.zeros(n_starts, np.uint32)
        has_letter = np.zeros(n_starts, bool)
        for n in range(self._longest):
            next_chars = letters[n : n + n_starts]
            hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_MULTIPLIER
            has_letter |= next_chars != _SPACE_CODE_POINT
            buckets[:, n] = np.where(
                has_letter, hashes >> (32 - self._bits), 1 << self._bits
            )
        return buckets

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the texts' sparse n-gram rows as (buckets, offsets), in bounded slices that sum to the full rows.

        N-grams with no letters map to a sentinel bucket one past the last.
        """
        padded = pc.binary_join_element_wise(" ", texts, " " * (self._longest - 1), "")
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        # Mask n-grams that start in a text's trailing padding, as they would extend into the next text.
        padding_idx = (offsets[1:, None] - np.arange(1, self._longest)).ravel()
        slice_start = 0
        for points, n_starts in iter_code_point_slices(
            padded, _SLICE_BYTES, self._longest - 1
        ):
            buckets = self._buckets(points, n_starts)
            buckets[
                padding_idx[
                    (slice_start <= padding_idx)
                    & (padding_idx < slice_start + n_starts)
                ]
                - slice_start
            ] = (1 << self._bits)
            yield buckets.ravel(), (offsets - slice_start).clip(
                0, n_starts
            ) * self._longest
            slice_start += n_starts


def _count_ngrams(
    labelled: DataFrame, longest_ngram: int, bucket_bits: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher(longest_ngram, bucket_bits)
        n_buckets = (1 << bucket_bits) + 1
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for buckets, _ in hasher(texts):
                    totals[language] += np.bincount(buckets, minlength=n_buckets)
        for language, total in totals.items():
            seen = np.flatnonzero(total[:-1])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": total[seen],
                }
            )

    partial_counts = limit_arrow_batch_size(labelled).mapInArrow(
        count_partition, "language string, bucket bigint, n bigint"
    )
    return partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    longest_ngram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full text of every labelled row. Duplicate rows are counted each time.

    With no labelled rows, the model has no languages. The model is broadcast, so a `ValueError` is raised if
    languages times buckets exceeds `MAX_MODEL_CELLS`; lower `bucket_bits` in that case.
    """
    labelled = docs.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(
        sorted(labelled.groupBy("language").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {bucket_bits} bucket bits."
        )
    ngram_counts = _count_ngrams(labelled, longest_ngram, bucket_bits).toArrow()
    counts = np.zeros((len(doc_counts), (1 << bucket_bits) + 1))
    language_idx = pc.index_in(
        ngram_counts["language"], pa.array(list(doc_counts), pa.string())
    ).to_numpy()
    counts[language_idx, ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "n"
    ].to_numpy()

    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        tuple(doc_counts), np.log(priors), log_probabilities, longest_ngram, bucket_bits
    )


def _predict(
    model: LanguageModel, hasher: _NgramHasher, seen_mask: np.ndarray, texts: pa.Array
) -> tuple:
    """Return each text's predicted language and score. `seen_mask` flags the buckets seen in training."""
    log_likelihoods, n_ngrams, n_seen = 0, 0, 0
    for buckets, offsets in hasher(texts):
        log_likelihoods += np.column_stack(
            [
                row_sums(row.take(buckets), offsets, np.float64)
                for row in model.log_probabilities
            ]
        )
        n_ngrams += row_sums(buckets < 1 << model.bucket_bits, offsets)
        n_seen += row_sums(seen_mask.take(buckets), offsets)
    # Each character is counted once per n-gram length; dividing that out tempers the posterior.
    logits = log_likelihoods / model.longest_ngram + model.log_priors
    posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    best_idx = np.where(n_ngrams > 0, logits.argmax(axis=1), len(model.languages))
    return pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(
        best_idx
    ), posterior * n_seen / np.maximum(n_ngrams, 1)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    language: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add the most probable `language` of each full text, and a `score` from 0 to 1.

    The score is that language's posterior times the fraction of the text's n-grams seen in training, so text in
    an unknown script scores low. Ties are broken alphabetically. A text that is null or has no letters gets `und`
    and 0, as does every text if the model has no languages. Very long texts are scored in slices, with the same
    result. Duplicate rows get identical predictions, and empty input gives empty output.
    """
    if not model.languages:
        return docs.withColumns(
            {language: F.lit(UNDETERMINED_LANGUAGE), score: F.lit(0.0)}
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_predictor() -> ChunkFunction:
        local_model = LanguageModel(**broadcast_model.value)
        hasher = _NgramHasher(local_model.longest_ngram, local_model.bucket_bits)
        seen_mask = local_model.log_probabilities.any(axis=0)
        return lambda texts: dict(
            zip((language, score), _predict(local_model, hasher, seen_mask, texts))
        )

    return with_text_columns(
        docs,
        text,
        f"`{language}` string, `{score}` double",
        make_predictor,
        _CHUNK_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. If the model has none, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text).rlike(r"\p{L}"))
    language_col = temp_column_name("language")
    score_col = temp_column_name("score")
    is_allowed = F.col(language_col).isin(
        *(model.languages if languages is None else languages)
    )
    predictions = identify_languages(docs, model, text, language_col, score_col)
    return predictions.filter(is_allowed & (F.col(score_col) >= min_score)).drop(
        language_col, score_col
    )
