"""Build the answer to each search request and the context used to generate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.plans.games.catalog import select_top_reviews, voted_tags
from fourleaf.plans.games.recommend import select_top_games
from fourleaf.plans.games.search import load_requests, load_search
from fourleaf.sources.tables import load_table
from fourleaf.workspace import materialize

# Template for one game in the context passed to an answer generator.
GAME_CONTEXT_TEMPLATE = """Rank #%d (Relevance Score: %.2f)
Game: %s
Price: %s | Released: %s
Top Tags: %s
Reception: %d Positive vs %d Negative reviews
Description: %s
Player Reviews:
"""
NO_REVIEWS_TEXT = "No English reviews available."
NO_PRICE_TEXT = "Free/Unknown"

ANSWER_TEMPLATE = "Have a look at %s: they seem to fit your search for %s."
# Messages for requests with no results, keyed by request status.
REFUSAL_MESSAGES = {
    "empty": "Please describe the kind of game you are looking for.",
    "off_topic": "Sorry, this search only finds games.",
    "ok": "No game matches this description.",
}


def _format_game_context() -> Column:
    formatted_price = F.concat(
        F.lit("$"), F.expr(f"format_number(price, '0.0{'#' * 30}')")
    )
    return F.format_string(
        GAME_CONTEXT_TEMPLATE,
        "rank",
        F.bround("score", 2),
        "name",
        F.when(F.col("price") != 0, formatted_price).otherwise(NO_PRICE_TEXT),
        F.coalesce("release_date", F.lit("Unknown")),
        F.array_join(F.slice(voted_tags(), 1, 5), ", "),
        "positive",
        "negative",
        "short_description",
    )


def _collect_in_rank_order(text_expr: str) -> Column:
    """Aggregate `text_expr` into an array sorted by rank. Groups must already be bounded by a top-k."""
    return F.expr(f"sort_array(collect_list(struct(rank, {text_expr} AS text))).text")


def build_contexts(recommendations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build `context` (game details and reviews) and `fallback_names` (top three games) for each request with results."""
    game_blocks = materialize(
        recommendations.select(
            "request_id", "rank", "appid", "name", _format_game_context().alias("block")
        )
    )
    relevant_reviews = lookup_join(
        reviews, game_blocks.select("appid").distinct(), "appid", "semi"
    )
    bullet_list = F.array_join(_collect_in_rank_order("'- ' || excerpt || '...'"), "\n")
    review_quotes = (
        select_top_reviews(relevant_reviews)
        .groupBy("appid")
        .agg(bullet_list.alias("quotes"))
    )
    return (
        lookup_join(game_blocks, materialize(review_quotes), "appid", "left")
        .fillna({"quotes": NO_REVIEWS_TEXT})
        .groupBy("request_id")
        .agg(
            F.array_join(_collect_in_rank_order("block || quotes"), "\n\n").alias(
                "context"
            ),
            F.array_join(F.slice(_collect_in_rank_order("name"), 1, 3), ", ").alias(
                "fallback_names"
            ),
        )
    )


def build_answers(requests: DataFrame, contexts: DataFrame) -> DataFrame:
    """Build an `answer` for each parsed request: a sentence listing its top games, or a refusal message."""
    templated_answer = F.when(
        F.col("fallback_names").isNotNull(),
        F.format_string(ANSWER_TEMPLATE, "fallback_names", "raw_query"),
    )
    refusals = (
        F.when(F.col("status") == status, message)
        for status, message in REFUSAL_MESSAGES.items()
    )
    requests_with_context = requests.join(contexts, "request_id", "left")
    return requests_with_context.select(
        "request_id", "status", F.coalesce(templated_answer, *refusals).alias("answer")
    )


def _load_contexts(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    recommendations = select_top_games(load_search(spark, data_dir), requests)
    return build_contexts(recommendations, load_table(spark, data_dir, "game_reviews"))


def recommendation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's context for answer generation: its recommended games and their reviews."""
    return _load_contexts(spark, data_dir, load_requests(spark, data_dir))


def recommendation_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer to each request: a sentence listing up to three games, or a refusal message."""
    requests = load_requests(spark, data_dir)
    return build_answers(requests, _load_contexts(spark, data_dir, requests))
