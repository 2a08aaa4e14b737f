"""Build, update and inspect the persisted index of game documents and embeddings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.vectors import is_valid_vector
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.pca import fit_pca
from fourleaf.plans.games import EMBEDDING_DIM
from fourleaf.plans.games.catalog import search_document, parse_catalog
from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.sources.tables import load_tables
from fourleaf.workspace import (
    materialize,
    materialize_with_metrics,
    generate_folder_path,
)

log = logging.getLogger(__name__)

INDEX_SCHEMA = """appid bigint, name string, price double, document string,
    embedding array<float>, embedded_at timestamp_ntz"""


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return each game's latest valid embedding, breaking ties by the greatest vector. Supports streaming input."""
    valid_vectors = vectors.filter(is_valid_vector(F.col("embedding"), EMBEDDING_DIM))
    latest_per_game = valid_vectors.groupBy("appid").agg(
        F.expr("max(struct(embedded_at, embedding)) AS latest")
    )
    return latest_per_game.select("appid", "latest.*")


def build_index_entries(games: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build an index entry for each catalog game. The embedding is null if the game has no valid vector yet."""
    documents = parse_catalog(games).select(
        "appid", "name", "price", search_document().alias("document")
    )
    return documents.join(latest_vectors(vectors), "appid", "left")


def open_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open the index at `path`, which need not exist yet."""
    return KeyedTable(spark, path, INDEX_SCHEMA, ["appid"])


def update_index(
    index: KeyedTable,
    games: DataFrame,
    vectors: DataFrame,
    num_batches: int = 4,
    limit: int | None = None,
) -> int:
    """Upsert games missing from the index, writing at most `limit` batches, and return the number of batches remaining.

    Progress is derived from the index itself, so an interrupted or failed run can be resumed by rerunning it.
    """
    missing_entries = build_index_entries(
        games.join(index.stored_keys(), "appid", "anti"), vectors
    )
    pending_entries, metrics = materialize_with_metrics(
        missing_entries.withColumn(
            "part", F.pmod(F.xxhash64("appid"), F.lit(num_batches))
        ).sortWithinPartitions("part"),
        parts=F.collect_set("part"),
    )
    batch_ids = sorted(metrics["parts"])
    for batch_id in batch_ids[:limit]:
        index.upsert(pending_entries.filter(F.col("part") == batch_id))
    log.info(
        "Wrote %d of %d pending batches to %s",
        len(batch_ids[:limit]),
        len(batch_ids),
        index.path,
    )
    return len(batch_ids) - len(batch_ids[:limit])


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "games", "game_vectors")


def game_index_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches_per_run: int = 2,
) -> DataFrame:
    """Incrementally update the index in `out_dir` in short, resumable runs, then return its contents."""
    index = open_index(spark, out_dir or generate_folder_path(spark, "game-index"))
    while update_index(index, *_load_inputs(spark, data_dir), limit=batches_per_run):
        log.info("Resuming the index at %s", index.path)
    return index.read()


def game_index_status(
    spark: SparkSession, data_dir: str, snippet_length: int = 100
) -> DataFrame:
    """Report each `appid` as indexed (has a valid vector), pending (has none) or orphan (not in the catalog)."""
    games, vectors = _load_inputs(spark, data_dir)
    snippets = parse_catalog(games).select(
        "appid", F.substring(search_document(), 1, snippet_length).alias("snippet")
    )
    vector_stats = vectors.groupBy("appid").agg(
        F.count("*").alias("n_writes"),
        F.bool_or(is_valid_vector(F.col("embedding"), EMBEDDING_DIM)).alias("usable"),
    )
    statuses = materialize(
        snippets.join(vector_stats, "appid", "full").selectExpr(
            "appid",
            "CASE WHEN snippet IS NULL THEN 'orphan' WHEN usable THEN 'indexed' ELSE 'pending' END AS status",
            "coalesce(n_writes, 0) AS n_writes",
            "snippet",
        )
    )
    status_counts = materialize(
        statuses.groupBy("status").agg(F.count("*").alias("n_in_status"))
    )
    return lookup_join(statuses, status_counts, "status").select(
        *statuses.columns, "n_in_status"
    )


def game_vector_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each game's embedding onto the first two principal components to visualise the catalog."""
    games = materialize(
        build_index_entries(*_load_inputs(spark, data_dir))
        .select("appid", "name", "embedding")
        .dropna()
    )
    embedding = F.col("embedding")
    pca = fit_pca(games, embedding, EMBEDDING_DIM, 2)
    return games.select(
        "appid",
        "name",
        pca.score(embedding, 0).alias("x"),
        pca.score(embedding, 1).alias("y"),
    )
