"""Rank fused search candidates and select the top five recommendations per request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.operators.retrieval import SCORE_DECIMALS
from fourleaf.plans.games.catalog import PLATFORMS, search_document, parse_catalog
from fourleaf.plans.games.search import (
    NUM_CANDIDATES,
    GameSearch,
    load_requests,
    load_search,
)
from fourleaf.workspace import materialize

NUM_RECOMMENDATIONS = 5
MAX_DISPLAYED_TAGS = 8

# Adds a `relevance` column to a DataFrame with `search_string` and game `document` columns.
Scorer = Callable[[DataFrame], DataFrame]

# Used to exclude games named in the query: a search for "games like X" should not return X.
_QUERY_MENTIONS_GAME = "contains(lower(raw_query), lower(name))"


def term_overlap(pairs: DataFrame) -> DataFrame:
    """Score each pair by the fraction of distinct search terms found in the document. Requires no model."""

    def distinct_terms(col_name: str) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(F.lower(col_name), F.lit(r"[\p{L}\p{N}]+"), 0)
        )

    shared_terms = F.array_intersect(
        distinct_terms("search_string"), distinct_terms("document")
    )
    return pairs.withColumn(
        "relevance",
        F.size(shared_terms)
        / F.greatest(F.size(distinct_terms("search_string")), F.lit(1)),
    )


def _join_details(
    candidates: DataFrame, search: GameSearch, requests: DataFrame
) -> DataFrame:
    """Join query text and catalog columns to the candidates, parsing JSON only for candidate games."""
    candidates = materialize(candidates)
    candidate_games = search.games.join(
        candidates.select("appid").distinct(), "appid", "semi"
    )
    query_texts = requests.select("request_id", "raw_query", "search_string")
    return lookup_join(candidates, parse_catalog(candidate_games), "appid").join(
        query_texts, "request_id"
    )


def score_candidates(
    search: GameSearch, requests: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Return the fused candidates with catalog columns, a `score` and their original rank as `fused_rank`.

    If no scorer is given, or it returns null for any of a request's candidates, that request's
    scores decrease linearly from 1 by fused rank.
    """
    candidates = _join_details(
        search.hybrid(requests), search, requests
    ).withColumnRenamed("rank", "fused_rank")
    request_window = "OVER (PARTITION BY request_id)"
    score_expr = f"1 - (fused_rank - 1) / count(*) {request_window}"
    if scorer is not None:
        candidates = scorer(candidates.withColumn("document", search_document()))
        score_expr = f"IF(bool_and(relevance IS NOT NULL) {request_window}, relevance, {score_expr})"
    return candidates.withColumn("score", F.expr(score_expr))


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(
        candidates,
        ["request_id"],
        [F.round("score", SCORE_DECIMALS).desc(), "fused_rank"],
        k,
    )


def select_top_games(
    search: GameSearch,
    requests: DataFrame,
    scorer: Scorer | None = None,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top `k` games per request with `rank` and catalog columns, excluding games named in the query."""
    top_games = _rank_candidates(
        score_candidates(search, requests, scorer).filter(
            f"NOT {_QUERY_MENTIONS_GAME}"
        ),
        k,
    )
    return top_games.withColumn("score", F.round("score", 4))


def select_top_games_with_status(
    search: GameSearch, requests: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Return `select_top_games` with each request's `status`. Requests with no results get one row with rank 0."""
    top_games = select_top_games(search, requests, scorer)
    return (
        requests.select("request_id", "status")
        .join(top_games, "request_id", "left")
        .fillna({"rank": 0})
    )


def recommend(
    search: GameSearch,
    requests: DataFrame,
    scorer: Scorer | None = None,
    page_url: str | None = None,
) -> DataFrame:
    """Return recommendations formatted for display. Requests with no results get one row with rank 0.

    `page_url` is a format string with `%d` for the appid. If given, a `store_page` column is added.
    """
    recommendations = select_top_games_with_status(search, requests, scorer).selectExpr(
        *("request_id", "rank", "status", "appid", "score", "name", "genres"),
        f"slice(tags, 1, {MAX_DISPLAYED_TAGS}) AS tags",
        *("price", "release_date", *PLATFORMS),
    )
    if page_url is None:
        return recommendations
    return recommendations.withColumn(
        "store_page", F.when(F.col("rank") > 0, F.format_string(page_url, "appid"))
    )


def recommend_games(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Recommend five games per raw request using validation, hybrid retrieval and optional re-ranking."""
    return recommend(
        load_search(spark, data_dir), load_requests(spark, data_dir), scorer
    )


def rerank(search: GameSearch, requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Re-rank all fused candidates of each request with `scorer`."""
    candidates = score_candidates(search, requests, scorer)
    return _rank_candidates(candidates, NUM_CANDIDATES).select(
        "request_id", "rank", "appid", "score", "fused_rank"
    )


def rerank_by_word_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank all fused candidates by the fraction of search terms found in their document."""
    return rerank(
        load_search(spark, data_dir), load_requests(spark, data_dir), term_overlap
    )


def search_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's candidates per search stage to show where they are retrieved and dropped."""
    search = load_search(spark, data_dir)
    requests = load_requests(spark, data_dir)
    stage_counts = (
        _join_details(
            search.hybrid(requests, keep=2 * NUM_CANDIDATES), search, requests
        )
        .groupBy("request_id")
        .agg(
            F.expr("count(vector_rank) AS n_vector"),
            F.expr("count(keyword_rank) AS n_keyword"),
            F.expr(f"count_if(rank <= {NUM_CANDIDATES}) AS n_fused"),
            F.expr("min_by(appid, rank) AS top_appid"),
            F.expr(
                f"count_if(rank <= {NUM_CANDIDATES} AND {_QUERY_MENTIONS_GAME}) AS n_excluded"
            ),
        )
    )
    return (
        requests.select("request_id", "status", "free_only")
        .join(stage_counts, "request_id", "left")
        .fillna(0, ["n_vector", "n_keyword", "n_fused", "n_excluded"])
        .withColumn(
            "n_returned", F.expr(f"least({NUM_RECOMMENDATIONS}, n_fused - n_excluded)")
        )
    )
