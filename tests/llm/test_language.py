"""Tests for language identification: held-out accuracy and agreement with naive Bayes on unhashed n-grams."""

import math
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fourleaf.llm import jobs, language
from fourleaf.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from fourleaf.sources.tables import create_small_table, get_table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)

SYLLABLES = {"aa": ("ta", "ren", "sho"), "bb": ("tö", "ren", "zu")}
TRAINING_ROWS = [
    (generate_text(n, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "aa", "bb"])
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, ("zu zu zu zu", None)]
    return fit_language_model(
        create_small_table(spark, rows, "text string, lang string"),
        longest_ngram=2,
        bucket_bits=20,
    )


def ngrams(text):
    padded = (
        " " + "".join(char.lower()[0] if char.isalpha() else " " for char in text) + " "
    )
    return [
        gram
        for n in (1, 2)
        for i in range(len(padded) - n + 1)
        if (gram := padded[i : i + n]).strip()
    ]


def test_scores_match_naive_bayes(spark, model):
    counts = {
        lang: Counter(
            g for text, label in TRAINING_ROWS if label == lang for g in ngrams(text)
        )
        for lang in SYLLABLES
    }
    vocabulary = set().union(*counts.values())
    for row in identify_languages(
        documents(spark, ["ren", "Ren, TÖ!", "ren q", "ta zu"]), model
    ).collect():
        grams, odds = [gram for gram in ngrams(row.text) if gram in vocabulary], {}
        for lang, prior in (("aa", 2), ("bb", 1)):
            likelihood = math.prod(
                (counts[lang][g] + 0.1) / (counts[lang].total() + 0.1 * len(vocabulary))
                for g in grams
            )
            odds[lang] = prior * math.sqrt(likelihood)
        assert row.lang_pred == max(odds, key=odds.get)
        assert row.score == pytest.approx(
            max(odds.values())
            / sum(odds.values())
            * len(grams)
            / len(ngrams(row.text)),
            rel=1e-4,
        )


def test_handles_edge_case_rows(spark, model):
    long_mixed_row = (
        None,
        generate_text(0, 50, SYLLABLES["aa"])
        + " " * 400_000
        + generate_text(0, 500, SYLLABLES["bb"]),
    )
    rows = identify_languages(
        add_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, long_mixed_row, long_mixed_row])
        ),
        model,
    ).collect()
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.lang_pred for row in rows if row.doc_id is None] == ["bb", "bb"]
    assert_preserves_conflicting_columns(rows, "lang_pred", "score")


def test_prediction_is_independent_of_adjacent_rows(spark):
    model = fit_language_model(
        create_small_table(spark, TRAINING_ROWS, "text string, lang string")
    )
    texts = [None, "", "1234", "ta", "zu", "ren"]
    docs = documents(
        spark, [text for first in texts for second in texts for text in (first, second)]
    ).coalesce(1)
    predictions = {
        (row.text, row.lang_pred, row.score)
        for row in identify_languages(docs, model).collect()
    }
    assert len(predictions) == len(texts) and predictions >= {
        (text, "und", 0) for text in texts[:3]
    }


def predict_locally(model, texts):
    hasher = language._NgramHasher(model.longest_ngram, model.bucket_bits)
    languages, scores = language._predict(
        model, hasher, model.log_probabilities.any(axis=0), texts
    )
    return languages.to_pylist(), scores


@pytest.mark.parametrize("slice_bytes", [1, 7])
def test_predictions_are_independent_of_slice_size(spark, monkeypatch, slice_bytes):
    model = fit_language_model(
        create_small_table(spark, TRAINING_ROWS, "text string, lang string")
    )
    texts = pa.array([*EDGE_CASE_TEXTS[1:11], "ren tö", "tashoren zu"])
    languages, scores = predict_locally(model, texts)
    monkeypatch.setattr(language, "_SLICE_BYTES", slice_bytes)
    sliced_languages, sliced_scores = predict_locally(model, texts)
    assert sliced_languages == languages and sliced_scores == pytest.approx(
        scores, rel=1e-12
    )


def test_large_text_is_fully_scored_in_bounded_memory(model):
    texts = pa.array(["tasho " * 500_000 + "tözu " * 4_500_000])
    tracemalloc.start()
    (predicted_lang,), _ = predict_locally(model, texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predicted_lang == "bb" and peak_bytes < texts.nbytes


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        create_small_table(
            spark, [("same", "zz"), ("same", "mm")], "text string, lang string"
        )
    )
    assert identify_languages(documents(spark, ["same"]), model).collect() == [
        (0, "same", "mm", 0.5)
    ]


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = documents(spark, ["tasho shota", "tözu zutö", "冒険の書", "123", None])
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0, 1]
    assert filter_by_language(docs, model, ["bb"]).collect() == [(1, "tözu zutö")]


@pytest.mark.parametrize("label", [None, "aa"])
@pytest.mark.parametrize("texts", [[], [None, "1"], ["words", "1"]])
def test_handles_empty_or_minimal_training_data(spark, texts, label):
    docs = documents(spark, texts).withColumn("lang", F.lit(label).cast("string"))
    model = fit_language_model(docs)
    expected = [label if text == "words" and label else "und" for text in texts]
    assert [
        row.lang_pred for row in identify_languages(docs, model).collect()
    ] == expected
    assert filter_by_language(docs, model).count() == texts.count("words")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    ground_truth = stored(data_dir, "documents")
    held_out = ground_truth.doc_id.map(
        lambda id_: zlib.crc32(str(id_).encode()) % 3 == 1
    )
    ground_truth.assign(lang=ground_truth.lang.mask(held_out, "xx")).to_parquet(
        get_table_path(tmp_path, "documents")
    )
    results = ground_truth.merge(
        jobs.document_languages(spark, str(tmp_path)).toPandas()
    )
    assert (
        results.held_out.equals(held_out)
        and (results.lang == results.lang_pred)[held_out].mean() > 0.99
    )
