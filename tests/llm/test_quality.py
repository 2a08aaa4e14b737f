"""Tests for the quality rule cascade against a pure-Python reference, SQL and ground-truth labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fourleaf.llm import jobs
from fourleaf.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    RuleProfile,
    with_quality_verdict,
    filter_by_quality,
    order_rules,
    profile_rules,
    run_cascade,
)
from fourleaf.llm.text_measures import MEASURE_NAMES, TextMeasures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_statement


def measured_by_hand(text):
    text, words = text or "", words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    line_counts = Counter(filter(words_of, text.split("\n")))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(char.isalpha() and char.isupper() for char in text),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(words_of(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@settings(deadline=None)
@given(st.lists(st.text("aaB é#\n\n \t\xa0", max_size=40), min_size=1, max_size=6))
def test_measures_match_reference(texts):
    measures = TextMeasures(pa.array(["skipped", *texts])[1:])
    assert [
        {name: measures[name][i] for name in MEASURE_NAMES} for i in range(len(texts))
    ] == list(map(measured_by_hand, texts))


def test_measures_edge_case_rows_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "no id"), (3, "one")])
    )
    rows = with_quality_verdict(docs, report=MEASURE_NAMES).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        {name: row[name] for name in MEASURE_NAMES} == measured_by_hand(row.text)
        and row.rejected_by
        for row in rows
    )
    assert_preserves_conflicting_columns(rows, "n_words", "rejected_by")
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_each_rule_rejects_text_that_violates_it(spark):
    clean_text = generate_text(1, 80)
    texts_by_rule = {
        None: clean_text,
        "too_few_words": generate_text(1, 49),
        "repeated_phrases": clean_text + " again" * 81,
        "repeated_lines": clean_text + "\nantidisestablishmentarianism" * 12,
        "many_symbols": clean_text.replace(" ", "# ", 9),
        "odd_word_length": clean_text.replace(" ", "xxxxxxxxxxxx "),
        "few_letters": clean_text.replace(" ", "12345678 "),
        "mostly_capitals": clean_text.upper(),
    }
    docs = documents(spark, texts_by_rule.values())
    assert [
        row.rejected_by
        for row in with_quality_verdict(docs).orderBy("doc_id").collect()
    ] == list(texts_by_rule)
    assert filter_by_quality(docs).collect() == [(0, clean_text)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, None)
        for name in ("dear", "cheap", "shadowed", "other", "idle")
    ]
    rejected = np.array(
        [[1, 1, 1, 0, 0]] * 4 + [[1, 0, 0, 1, 0]] * 2 + [[1, 0, 0, 0, 0]], bool
    )
    ordered = order_rules(rules, RuleProfile(np.array([50, 1, 1.5, 2, 0.1]), rejected))
    assert [rule.name for rule in ordered] == [
        "cheap",
        "other",
        "dear",
        "idle",
        "shadowed",
    ]


def test_profile_measures_cost_and_selectivity_on_bounded_sample(spark):
    slow_rule = QualityRule("slow", lambda m: m["n_words"] < min(range(5, 3_000_000)))
    docs = documents(spark, [generate_text(n, 1 + n % 2 * 60) for n in range(400)])
    seconds, rejected = profile_rules(
        docs, [slow_rule, DEFAULT_RULES[3]], sample_rows=100
    )
    assert (
        60 < len(rejected) <= 100
        and 0.3 < rejected[:, 0].mean() < 0.7
        and not rejected[:, 1].any()
    )
    assert seconds[0] > 5 * seconds[1]


def test_rule_cost_excludes_reported_measures(spark):
    docs = documents(spark, [generate_text(n, 2000) for n in range(50)])
    rules = DEFAULT_RULES[1:2]
    full_cost, precomputed_cost = (
        profile_rules(docs, rules, free=free).seconds[0]
        for free in ([], ["n_words", "n_repeat_words"])
    )
    assert full_cost > 5 * precomputed_cost


def test_cascade_skips_rows_rejected_by_earlier_rules():
    evaluated_texts = []

    def spy_predicate(measures):
        evaluated_texts.extend(measures.texts.to_pylist())
        return measures["n_words"] > 2

    cascade = [
        QualityRule("single", lambda m: m["n_words"] == 1),
        QualityRule("long", spy_predicate),
    ]
    assert run_cascade(
        TextMeasures(pa.array(["a", "a b", "a b c"])), cascade
    ).tolist() == ["single", None, "long"]
    assert evaluated_texts == ["a b", "a b c"]


def test_job_matches_sql_reference_and_labels(spark, data_dir):
    quality_df = jobs.document_quality(spark, data_dir)
    assert_matches_statement(quality_df, data_dir, "document_quality")
    for row in (
        quality_df.toPandas().merge(stored(data_dir, "documents")).to_dict("records")
    ):
        assert all(
            row.get(name, value) == value
            for name, value in measured_by_hand(row["text"]).items()
        )
    labelled_pdf = (
        quality_df.toPandas().merge(stored(data_dir, "labels")).query("~base_failed")
    )
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1)).mean() > 0.99
