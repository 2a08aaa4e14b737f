"""Search stages that use the pretrained text model: game and request embedding, and re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.word_vectors import encode_texts, with_relevance
from fourleaf.plans.games.catalog import search_document, parse_catalog
from fourleaf.plans.games.indexing import open_index, update_index
from fourleaf.plans.games.recommend import Scorer, select_top_games_with_status, rerank
from fourleaf.plans.games.requests import parse_search_requests
from fourleaf.plans.games.search import GameSearch, load_requests, load_search
from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.sources.tables import load_table, load_tables
from fourleaf.workspace import materialize, generate_folder_path, run_concurrently


def embed_documents(games: DataFrame, model: DataFrame) -> DataFrame:
    """Encode each catalog game's search document. `embedding` is null if all its words are out of vocabulary."""
    documents = parse_catalog(games).select("appid", search_document().alias("text"))
    return documents.select("appid").join(
        encode_texts(documents, ["appid"], model), "appid", "left"
    )


def to_vector_records(embeddings: DataFrame) -> DataFrame:
    """Convert embeddings to materialized `game_vectors` rows stamped with the current time."""
    return materialize(
        embeddings.select("appid", F.localtimestamp().alias("embedded_at"), "embedding")
    )


def index_new_games(
    index: KeyedTable, games: DataFrame, model: DataFrame, num_batches: int = 1
) -> None:
    """Embed and index only the games that are not already in the index."""
    new_games = games.join(index.stored_keys(), "appid", "anti")
    update_index(
        index, games, to_vector_records(embed_documents(new_games, model)), num_batches
    )


def embed_requests(parsed_requests: DataFrame, model: DataFrame) -> DataFrame:
    """Set the `query_vector` of parsed requests, encoding each distinct search string once."""
    search_strings = parsed_requests.selectExpr(
        "search_string", "search_string AS text"
    ).distinct()
    vectors = encode_texts(search_strings, ["search_string"], model).withColumnRenamed(
        "embedding", "query_vector"
    )
    return lookup_join(
        parsed_requests.drop("query_vector"),
        materialize(vectors),
        "search_string",
        "left",
    )


def build_model_scorer(model: DataFrame) -> Scorer:
    """Build a scorer that matches each search term to the most similar word in the game's document."""
    return lambda pairs: with_relevance(pairs, "search_string", "document", model)


def embed_game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's search document as a sentence embedding using the pretrained text model."""
    return embed_documents(*load_tables(spark, data_dir, "games", "text_model"))


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank all fused candidates by the pretrained text model's relevance score."""
    scorer = build_model_scorer(load_table(spark, data_dir, "text_model"))
    return rerank(load_search(spark, data_dir), load_requests(spark, data_dir), scorer)


def embed_and_recommend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed games and requests from raw text, then retrieve, re-rank and select five games per request.

    Game embeddings are persisted in the index in `out_dir`. Reruns with the same directory embed only new games.
    """
    games, model = load_tables(spark, data_dir, "games", "text_model")
    index = open_index(spark, out_dir or generate_folder_path(spark, "text-index"))
    _, requests = run_concurrently(
        spark,
        lambda: index_new_games(index, games, model),
        lambda: materialize(
            embed_requests(parse_search_requests(spark, data_dir), model)
        ),
    )
    top_games = select_top_games_with_status(
        GameSearch(games, index.read()), requests, build_model_scorer(model)
    )
    return top_games.select(
        "request_id", "rank", "status", "appid", "name", "fused_rank", "score"
    )
