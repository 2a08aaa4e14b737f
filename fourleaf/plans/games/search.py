"""Candidate game retrieval using keyword, vector and hybrid search."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.vectors import is_valid_vector
from fourleaf.operators.retrieval import top_k_matches, effort
from fourleaf.operators.retrieval.bm25 import Bm25Index
from fourleaf.operators.retrieval.cells import IvfIndex, find_nearest_items
from fourleaf.operators.retrieval.fusion import reciprocal_rank_fusion
from fourleaf.operators.sizing import ensure_parallelism
from fourleaf.plans.games import EMBEDDING_DIM
from fourleaf.plans.games.catalog import keyword_text, parse_catalog
from fourleaf.plans.games.indexing import build_index_entries
from fourleaf.plans.games.requests import parse_requests
from fourleaf.sources.tables import load_table
from fourleaf.workspace import materialize, run_concurrently

NUM_CANDIDATES = 30
NUM_SIMILAR_GAMES = 10

_IS_FREE = "price <=> 0 AS eligible"


def _get_valid_queries(requests: DataFrame) -> DataFrame:
    """Convert valid parsed requests to retrieval queries, filtering out empty and off-topic ones."""
    return requests.filter("status = 'ok'").selectExpr(
        "request_id AS query",
        "free_only AS restricted",
        "search_string AS text",
        "query_vector AS vector",
    )


def _get_vector_queries(requests: DataFrame) -> DataFrame:
    return _get_valid_queries(requests).filter(
        is_valid_vector(F.col("vector"), EMBEDDING_DIM)
    )


def _rename_match_columns(matches: DataFrame, score_col: str) -> DataFrame:
    return matches.withColumnsRenamed(
        {"query": "request_id", "item": "appid", "score": score_col}
    )


class GameSearch:
    """Runs parsed requests against raw `games` and their `index`. Search tables are built lazily and cached."""

    def __init__(
        self, games: DataFrame, index: DataFrame, candidates: int = NUM_CANDIDATES
    ):
        self.games = games
        self._index = index
        self._candidates = candidates

    @cached_property
    def keywords(self) -> Bm25Index:
        """The BM25 keyword index of the catalog."""
        catalog = parse_catalog(ensure_parallelism(self.games)).withColumn(
            "text", keyword_text()
        )
        return Bm25Index.build(catalog.selectExpr("appid AS item", _IS_FREE, "text"))

    @cached_property
    def _vectors(self) -> DataFrame:
        # Older indexes have no price column to filter on, so all of their games are eligible.
        eligible_expr = (
            _IS_FREE if "price" in self._index.columns else "true AS eligible"
        )
        embedded_games = self._index.filter("embedding IS NOT NULL")
        return materialize(
            embedded_games.selectExpr(
                "appid AS item", eligible_expr, "embedding AS vector"
            )
        )

    @cached_property
    def _cells(self) -> IvfIndex:
        return IvfIndex.build(self._vectors)

    def _nearest(self, requests: DataFrame) -> DataFrame:
        return find_nearest_items(
            _get_vector_queries(requests),
            self._vectors,
            self._candidates,
            lambda items: self._cells,
        )

    def prepared(self) -> GameSearch:
        """Build the hybrid search tables eagerly so they outlive the scratch space of later requests."""
        run_concurrently(
            self.games.sparkSession, lambda: self.keywords.lists, lambda: self._cells
        )
        return self

    def by_keywords(self, requests: DataFrame) -> DataFrame:
        """Return the top games per request by BM25 `score`."""
        return _rename_match_columns(
            self.keywords.search(_get_valid_queries(requests), self._candidates),
            "score",
        )

    def by_vector(self, requests: DataFrame) -> DataFrame:
        """Return the top games per request by cosine `similarity`."""
        return _rename_match_columns(self._nearest(requests), "similarity")

    def by_nearby_cells(self, requests: DataFrame) -> DataFrame:
        """Approximate `by_vector` by probing only the nearest IVF cells."""
        return _rename_match_columns(
            self._cells.search(_get_vector_queries(requests), self._candidates),
            "similarity",
        )

    def hybrid(self, requests: DataFrame, keep: int | None = None) -> DataFrame:
        """Fuse vector and keyword results into the top `keep` games per request (default: the candidate limit)."""
        vector_matches, keyword_matches = run_concurrently(
            requests.sparkSession,
            lambda: self._nearest(requests),
            lambda: self.keywords.search(
                _get_valid_queries(requests), self._candidates
            ),
        )
        fused = reciprocal_rank_fusion(
            keep or self._candidates,
            vector_rank=vector_matches,
            keyword_rank=keyword_matches,
        )
        return _rename_match_columns(fused, "fused_score")

    def neighbors(self, k: int = NUM_SIMILAR_GAMES) -> DataFrame:
        """Return the `k` nearest neighbors of each embedded game by cosine `similarity`, excluding itself."""
        queries = self._vectors.selectExpr(
            "item AS query", "false AS restricted", "vector"
        )
        matches = top_k_matches(
            self._cells.exact_findings(queries, k + 1).filter("item <> query"), k
        )
        return matches.toDF("appid", "rank", "similar_appid", "similarity")

    def effort(self, requests: DataFrame) -> DataFrame:
        """Count the games each index scores to find the exact top results for each valid request."""
        keyword_counts, vector_counts = run_concurrently(
            requests.sparkSession,
            lambda: self.keywords.effort(
                _get_valid_queries(requests), self._candidates
            ),
            lambda: effort(
                self._cells.exact_findings(
                    _get_vector_queries(requests), self._candidates
                )
            ),
        )
        counts = keyword_counts.toDF("query", "keywords").join(
            vector_counts.toDF("query", "vectors"), "query", "left"
        )
        return counts.selectExpr(
            "query AS request_id",
            f"{self.keywords.documents.count()}L AS n_games",
            "keywords AS n_scored_by_keywords",
            "coalesce(vectors, 0) AS n_scored_by_vector",
        )


def load_search(spark: SparkSession, data_dir: str) -> GameSearch:
    """Create a `GameSearch` over the games and vectors in `data_dir`."""
    games = load_table(spark, data_dir, "games")
    return GameSearch(
        games, build_index_entries(games, load_table(spark, data_dir, "game_vectors"))
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the requests in `data_dir`, materializing the result so they are parsed only once."""
    return materialize(parse_requests(load_table(spark, data_dir, "search_requests")))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's inverted index with its BM25 statistics."""
    return (
        load_search(spark, data_dir)
        .keywords.entries()
        .withColumnRenamed("item", "appid")
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 games per request by BM25 score."""
    return load_search(spark, data_dir).by_keywords(load_requests(spark, data_dir))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 30 nearest games per request by cosine similarity."""
    return load_search(spark, data_dir).by_vector(load_requests(spark, data_dir))


def vector_search_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 30 nearest games per request. Measured recall determines how much is scanned."""
    matches = load_search(spark, data_dir).by_nearby_cells(
        load_requests(spark, data_dir)
    )
    return matches.select("request_id", "appid", "rank", "similarity")


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 games per request by reciprocal rank fusion of vector and keyword results."""
    return load_search(spark, data_dir).hybrid(load_requests(spark, data_dir))


def similar_games(
    spark: SparkSession, data_dir: str, k: int = NUM_SIMILAR_GAMES
) -> DataFrame:
    """Return each game's exact `k` nearest neighbors by cosine similarity, for 'more like this' recommendations."""
    return load_search(spark, data_dir).neighbors(k)


def search_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games scored by the exact searches per request, to identify expensive requests."""
    return load_search(spark, data_dir).effort(load_requests(spark, data_dir))
