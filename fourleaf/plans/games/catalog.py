"""Parse the game catalog, build search documents and select top reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.json_cells import parse_integer_entries, string_array
from fourleaf.operators.ordering import top_k
from fourleaf.operators.sizing import ensure_parallelism
from fourleaf.sources.tables import load_table

_DESCRIPTION_COLUMNS = ("short_description", "about_the_game", "detailed_description")
_LIST_COLUMNS = ("developers", "publishers", "categories", "genres")
PLATFORMS = ("windows", "mac", "linux")

# A duplicate tag keeps the position of its first occurrence and the vote count of its last.
_LAST_VOTES_SQL = "transform(tags, tag -> element_at(voted.value, -int(array_position(reverse(voted.key), tag))))"
_TAG_VOTES_SQL = f"IF(voted IS NULL, array(), IF(size(voted) = size(tags), voted.value, {_LAST_VOTES_SQL}))"


def parse_catalog(games: DataFrame) -> DataFrame:
    """Drop unnamed games, parse JSON columns and fill nulls with defaults. Malformed JSON yields an empty array."""
    tags = F.coalesce(F.array_distinct("voted.key"), string_array(F.col("tags_json")))
    return (
        games.filter("trim(name) <> ''")
        .withColumn("voted", parse_integer_entries(F.col("tags_json")))
        .withColumns(
            {"tags": tags}
            | {name: string_array(F.col(f"{name}_json")) for name in _LIST_COLUMNS}
        )
        .selectExpr(
            "appid",
            "name",
            *(f"coalesce({name}, '') AS {name}" for name in _DESCRIPTION_COLUMNS),
            "release_date",
            "price",
            "header_image",
            *(f"coalesce({name} <> 0, false) AS {name}" for name in PLATFORMS),
            "coalesce(positive, 0) AS positive",
            "coalesce(negative, 0) AS negative",
            *_LIST_COLUMNS,
            "tags",
            f"{_TAG_VOTES_SQL} AS tag_votes",
        )
    )


def voted_tags() -> Column:
    """Return a catalog game's tags if they have vote counts, otherwise an empty array."""
    return F.expr("slice(tags, 1, size(tag_votes))")


def search_document() -> Column:
    """Build a catalog game's document text for embedding and re-ranking."""
    return F.format_string(
        "Name: %s\nGenres: %s\nTags: %s\nDescription: %s",
        "name",
        F.array_join("genres", ", "),
        F.array_join(voted_tags(), ", "),
        "short_description",
    )


def keyword_text() -> Column:
    """Build a catalog game's text for keyword search."""
    return F.concat_ws(" ", "name", "short_description", F.array_join("genres", " "))


def select_top_reviews(
    reviews: DataFrame, k: int = 3, language: str = "english", excerpt_length: int = 200
) -> DataFrame:
    """Return excerpts of each game's `k` most helpful reviews. Empty reviews count towards `k` but are dropped."""
    # Truncate before ranking to avoid sorting the full review text.
    excerpt = F.substring("review", 1, excerpt_length)
    excerpts = reviews.filter(F.col("language") == language).withColumn(
        "excerpt", excerpt
    )
    ranked = top_k(
        excerpts, ["appid"], [F.desc_nulls_last("weighted_vote_score"), "review_id"], k
    )
    return ranked.filter("excerpt <> ''").select(
        "appid", "rank", "review_id", "weighted_vote_score", "excerpt"
    )


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped games and parse them into a typed catalog."""
    return parse_catalog(ensure_parallelism(load_table(spark, data_dir, "games")))


def top_game_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's three most helpful English reviews."""
    return select_top_reviews(load_table(spark, data_dir, "game_reviews"))
