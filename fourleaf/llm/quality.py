"""Text quality filtering with a short-circuiting cascade of rules.

Each rule is profiled on a sample to measure its cost and which texts it rejects. The rules are then ordered
greedily by rejections per second among the texts that passed the earlier rules (Babu et al., "Adaptive ordering
of pipelined stream filters", 2004), and each rule runs only on the remaining texts. The order affects the cost
and which rule a rejection is attributed to, never whether a text is kept. Only the sample is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import sanitize_text, temp_column_name
from fourleaf.llm.text_measures import TextMeasures
from fourleaf.llm.texts import chunks, with_text_columns

SAMPLE_ROWS = 1000


class QualityRule(NamedTuple):
    """A named rule. `rejects` returns a boolean mask of the texts to reject, based on their measures or content."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


class RuleProfile(NamedTuple):
    """Profiling results for a sample: CPU `seconds` per rule and a boolean `rejected` matrix of texts by rules."""

    seconds: np.ndarray
    rejected: np.ndarray


DEFAULT_RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
    QualityRule(
        "repeated_lines", lambda m: 100 * m["dup_line_chars"] > 30 * m["word_chars"]
    ),
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule(
        "odd_word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
    QualityRule("few_letters", lambda m: 100 * m["n_letters"] < 50 * m["word_chars"]),
    QualityRule(
        "mostly_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    free: Sequence[str] = (),
) -> RuleProfile:
    """Profile each rule independently on an executor, using a random sample of at most `sample_rows` full texts.

    Measures listed in `free` are excluded from the timings because the caller needs them for every text anyway.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch[0]):
                texts = batch[0][row_slice]
                seconds = []
                rejection_masks = []
                precomputed = TextMeasures(texts).known_with(free)
                for rule in rules:
                    start_time = time.thread_time()
                    rejection_masks.append(
                        rule.rejects(TextMeasures(texts, dict(precomputed)))
                    )
                    seconds.append((time.thread_time() - start_time) / len(texts))
                rejected = (
                    np.array(rejection_masks, bool)
                    .reshape(len(rules), len(texts))
                    .T.tolist()
                )
                yield pa.record_batch(
                    {"seconds": [seconds] * len(texts), "rejected": rejected}
                )

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = (
        docs.sample(fraction, seed=0).limit(sample_rows).select(sanitize_text(text_col))
    )
    results = (
        sample_df.mapInArrow(
            profile_batches, "seconds array<double>, rejected array<boolean>"
        )
        .toArrow()
        .to_pydict()
    )
    seconds, rejected = (
        np.array(results[name]).reshape(-1, len(rules))
        for name in ("seconds", "rejected")
    )
    return RuleProfile(seconds.sum(axis=0), rejected.astype(bool))


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile
) -> list[QualityRule]:
    """Order rules greedily by descending rejections per second on the remaining texts, breaking ties by lower cost."""
    seconds = np.maximum(profile.seconds, 1e-9)
    remaining_rejections = profile.rejected
    pending, ordered = list(range(len(rules))), []
    while pending:
        rejection_rates = remaining_rejections.sum(axis=0) / seconds
        best_idx = min((-rejection_rates[i], seconds[i], i) for i in pending)[2]
        pending.remove(best_idx)
        ordered.append(rules[best_idx])
        remaining_rejections = remaining_rejections[~remaining_rejections[:, best_idx]]
    return ordered


def run_cascade(measures: TextMeasures, cascade: Sequence[QualityRule]) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or None for texts that pass every rule."""
    rejected_by = np.full(len(measures.texts), None)
    remaining_indices = np.arange(len(measures.texts))
    for rule in cascade:
        if not len(remaining_indices):
            break
        rejected = np.asarray(rule.rejects(measures), bool)
        rejected_by[remaining_indices[rejected]] = rule.name
        remaining_indices = remaining_indices[~rejected]
        measures = measures.only(~rejected)
    return rejected_by


def with_quality_verdict(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
    report: Sequence[str] = (),
    verdict: str = "rejected_by",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a column named by `verdict` with the name of the rule that rejected the text, or null if all rules passed.

    Measures listed in `report` are added as columns for every row, including rejected ones. Null text is treated
    as empty, with all measures 0. Texts are never truncated, duplicate rows get the same result, and empty input
    produces empty output.
    """
    cascade = (
        order_rules(rules, profile_rules(docs, rules, text_col, sample_rows, report))
        if rules
        else []
    )

    def evaluate_chunk(texts: pa.Array) -> dict:
        measures = TextMeasures(texts)
        return {name: measures[name] for name in report} | {
            verdict: run_cascade(measures, cascade)
        }

    schema = ", ".join([*(f"{name} bigint" for name in report), f"`{verdict}` string"])
    return with_text_columns(docs, text_col, schema, lambda: evaluate_chunk)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    verdict_col = temp_column_name("verdict")
    return (
        with_quality_verdict(docs, rules, text_col, verdict=verdict_col)
        .filter(F.col(verdict_col).isNull())
        .drop(verdict_col)
    )
