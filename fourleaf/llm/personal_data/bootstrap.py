"""Bootstrap PII detection: learn the context patterns of known personal data and use them to discover new values.

A pattern is the one or two words before or after a mention, such as `reach me _`. Patterns and the distinct values
they match form a bipartite graph. Seeds have confidence 1, a pattern's confidence is the mean over its values, and a
value takes the confidence of its best trusted pattern, so each iteration can add new trusted patterns.
Based on Agichtein and Gravano, "Snowball", 2000. Words like "the" precede personal data only because they precede
everything, so patterns are first filtered by comparing their hits with their words' frequency in the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import BROADCAST_IDS
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize, materialize_with_metrics

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]"
_WORDS_BEFORE_PATTERN = rf"(?<!\p{{L}})(?:(\p{{L}}++){_SEPARATOR_PATTERN}++)?(\p{{L}}++){_SEPARATOR_PATTERN}*+\z"
_WORDS_AFTER_PATTERN = (
    rf"\A{_SEPARATOR_PATTERN}*+(\p{{L}}++)(?:{_SEPARATOR_PATTERN}++(\p{{L}}++))?"
)


@dataclass(frozen=True)
class TrustThresholds:
    """Thresholds a pattern must meet to be trusted.

    A pattern needs at least `support` distinct known values and a mean confidence of at least `confidence`, and at
    least the fraction `specificity` of its words' occurrences must be adjacent to a mention. `rounds` caps the
    iterations to limit semantic drift from the seeds. Identifiers shorter than `shortest` characters, such as years
    and amounts, are not treated as mentions unless a seed is equally short.
    """

    support: int = 3
    confidence: float = 0.5
    specificity: float = 0.1
    rounds: int = 5
    shortest: int = 6


def _build_context_pattern(template: str, *words: Column) -> Column:
    pattern_struct = F.struct(
        F.format_string(template, *words).alias("pattern"),
        F.xxhash64(*words).alias("cue"),
    )
    return F.when(F.concat(*words).isNotNull(), pattern_struct)


def _extract_context_patterns() -> Column:
    """Return a mention's context patterns, each with `cue`, a hash of its words. Patterns missing a word are null."""
    far_left, left = (
        F.nullif(
            F.regexp_extract(F.lower("before"), _WORDS_BEFORE_PATTERN, n), F.lit("")
        )
        for n in (1, 2)
    )
    right, far_right = (
        F.nullif(F.regexp_extract(F.lower("after"), _WORDS_AFTER_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    return F.array(
        _build_context_pattern("%s _", left),
        _build_context_pattern("%s %s _", far_left, left),
        _build_context_pattern("_ %s", right),
        _build_context_pattern("_ %s %s", right, far_right),
    )


def _count_cues(texts_df: DataFrame, cues_df: DataFrame, num_cues: int) -> DataFrame:
    """Count the `occurrences` of each cue. If there are too many cues to broadcast, all n-grams are counted instead."""
    words_df = texts_df.select(F.split(F.lower("text"), r"\P{L}+").alias("word"))
    bigrams_df = words_df.withColumn("next", F.slice("word", 2, F.size("word"))).select(
        F.inline(F.arrays_zip("word", "next"))
    )
    ngrams_df = bigrams_df.selectExpr(
        "explode(array(xxhash64(word), xxhash64(word, ifnull(next, '')))) AS cue"
    )
    if num_cues <= BROADCAST_IDS:
        ngrams_df = ngrams_df.join(F.broadcast(cues_df.select("cue")), "cue", "semi")
    return ngrams_df.groupBy("cue").agg(F.count("*").alias("occurrences"))


def _build_pattern_graph(
    mentions_df: DataFrame, texts_df: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    """Return the edges of patterns that are specific enough, have enough values to be trusted, and match a non-seed."""
    contexts_df = mentions_df.select(
        "value", "is_seed", F.inline(_extract_context_patterns())
    ).filter("pattern IS NOT NULL")
    edges_df = materialize(
        contexts_df.groupBy("pattern", "cue", "value", "is_seed").count()
    )
    pattern_stats_df = edges_df.groupBy("pattern", "cue").agg(
        F.count("*").alias("n_values"),
        F.count_if("is_seed").alias("n_seeds"),
        F.sum("count").alias("hits"),
    )
    candidates_df = pattern_stats_df.filter(
        f"n_values > greatest(n_seeds, {thresholds.support})"
    )
    patterns_df, metrics = materialize_with_metrics(candidates_df, rows=F.count("*"))
    if metrics["rows"]:
        counts_df = patterns_df.join(
            _count_cues(texts_df, patterns_df, metrics["rows"]), "cue"
        )
        patterns_df = materialize(
            counts_df.filter(
                F.col("hits") >= thresholds.specificity * F.col("occurrences")
            )
        )
    return lookup_join(edges_df, patterns_df, "pattern").select(
        "pattern", "n_values", "value", "is_seed"
    )


def _select_trusted_patterns(
    graph_df: DataFrame, discovered_df: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    """Return the patterns supported by the seeds and the values discovered so far, with their `confidence`."""
    value_confidence = F.when(F.col("is_seed"), 1.0).otherwise(F.col("confidence"))
    # Smooth with one negative pseudo-count so that a pattern with few values cannot reach full confidence.
    pattern_confidence = F.sum(value_confidence) / (F.max("n_values") + 1)
    return materialize(
        lookup_join(graph_df, discovered_df.drop("pattern"), "value", "left")
        .groupBy("pattern")
        .agg(
            pattern_confidence.alias("confidence"),
            F.count(value_confidence).alias("support"),
        )
        .filter(
            (F.col("confidence") >= thresholds.confidence)
            & (F.col("support") >= thresholds.support)
        )
    )


def discover_values(
    mentions_df: DataFrame,
    texts_df: DataFrame,
    thresholds: TrustThresholds = TrustThresholds(),
) -> DataFrame:
    """Return the non-seed values that match a trusted pattern, with their `confidence` and best `pattern`.

    `mentions_df` has `value`, `is_seed`, `before` and `after` columns, and `texts_df` has the `text` of the whole
    corpus. Duplicate documents add no support, since each value is counted once. Frequent patterns and values are
    salted in the joins.
    """
    graph_df, graph_metrics = materialize_with_metrics(
        _build_pattern_graph(mentions_df, texts_df, thresholds), edges=F.count("*")
    )
    discovered_df = graph_df.selectExpr("value", "0D AS confidence", "pattern").limit(0)
    prev_total_confidence = 0.0
    for _ in range(thresholds.rounds if graph_metrics["edges"] else 0):
        matches_df = lookup_join(
            graph_df.filter("NOT is_seed"),
            _select_trusted_patterns(graph_df, discovered_df, thresholds),
            "pattern",
        )
        best_match_df = matches_df.groupBy("value").agg(
            F.max(F.struct("confidence", "pattern")).alias("best")
        )
        discovered_df, metrics = materialize_with_metrics(
            best_match_df.select("value", "best.*"),
            belief=F.expr("ifnull(sum(confidence), 0)"),
        )
        if metrics["belief"] <= prev_total_confidence * (1 + 1e-9):
            break
        prev_total_confidence = metrics["belief"]
    return discovered_df
