"""The four streaming result tables, each with a job that backfills it from a stored input table.

`out_dir` contains the result `table` and the stream's `checkpoint`. Reuse the same directory to resume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.graph.property_graph import PropertyGraph
from fourleaf.plans.customers.profiles import COMPACT_PROFILE_AGGREGATES
from fourleaf.plans.games.indexing import latest_vectors
from fourleaf.plans.games.recommend import recommend
from fourleaf.plans.games.requests import parse_requests
from fourleaf.plans.games.search import GameSearch, load_search
from fourleaf.plans.graph.money import (
    FLOW_VOCABULARY,
    MIN_TRANSACTIONS,
    MoneyVocabulary,
    pair_tallies,
    find_recurring_flows,
)
from fourleaf.sources.graph_store import load_graph
from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.streaming.runner import LiveTable
from fourleaf.workspace import materialize, generate_folder_path

_PROFILE_INPUT_COLUMNS = (
    "cust_id",
    "order_date",
    "prod_brand",
    "sale_revenue",
    "sale_discount_applied",
    "returned_to_shop_id",
)
_PROFILE_SCHEMA = """cust_id bigint, total_rev double, avg_rev double, rev_volatility double, avg_discount double,
    return_rate double, brand_loyalty bigint, total_items bigint, customer_tenure bigint, order_count bigint"""


def _aggregate_running_profiles(lines: DataFrame) -> DataFrame:
    """Aggregate a stream of purchase lines into running customer profiles.

    Streaming does not support distinct counts, and a set per customer would grow without bound in one
    state row. Instead, each customer's brands and order dates are deduplicated into extra rows and counted.
    """
    new_brands = lines.selectExpr("cust_id", "prod_brand AS new_brand").dropDuplicates()
    new_days = lines.selectExpr("cust_id", "order_date AS new_day").dropDuplicates()
    events = lines.unionByName(new_brands, allowMissingColumns=True).unionByName(
        new_days, allowMissingColumns=True
    )
    agg_exprs = COMPACT_PROFILE_AGGREGATES | {
        "brand_loyalty": "count(new_brand)",
        "order_count": "count(new_day)",
    }
    return events.groupBy("cust_id").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def live_customer_profiles(spark: SparkSession, out_dir: str) -> LiveTable:
    """Build a live table of compact customer profiles from a stream of purchase lines."""
    table = KeyedTable(spark, f"{out_dir}/table", _PROFILE_SCHEMA, ["cust_id"])
    return LiveTable(
        table, out_dir, _PROFILE_INPUT_COLUMNS, on_stream=_aggregate_running_profiles
    )


def live_game_vectors(spark: SparkSession, out_dir: str) -> LiveTable:
    """Build a live table of each game's latest valid vector from a stream of embedding writes."""
    schema = "appid bigint, embedded_at timestamp_ntz, embedding array<float>"
    table = KeyedTable(spark, f"{out_dir}/table", schema, ["appid"])
    return LiveTable(table, out_dir, on_stream=latest_vectors)


def live_answers(search: GameSearch, out_dir: str) -> LiveTable:
    """Build a live table of recommendations from a stream of requests. All batches share the search indexes."""
    schema = "request_id bigint, rank int, status string, appid bigint, score double"
    table = KeyedTable(
        search.games.sparkSession, f"{out_dir}/table", schema, ["request_id", "rank"]
    )
    search.prepared()

    def recommend_batch(requests: DataFrame) -> DataFrame:
        return recommend(search, materialize(parse_requests(requests)))

    return LiveTable(table, out_dir, on_batch=recommend_batch)


def live_money_flows(
    graph: PropertyGraph,
    out_dir: str,
    vocabulary: MoneyVocabulary = FLOW_VOCABULARY,
    min_transactions: int = MIN_TRANSACTIONS,
) -> LiveTable:
    """Build a live table of recurring money flows between the graph's entities from a stream of edges."""
    schema = "src bigint, dst bigint, n_transactions bigint"
    return LiveTable(
        KeyedTable(
            graph.nodes.sparkSession, f"{out_dir}/table", schema, ["src", "dst"]
        ),
        out_dir,
        columns=("src", "dst", "edge_type", "action"),
        on_stream=partial(pair_tallies, vocabulary=vocabulary),
        on_batch=lambda batch_df: find_recurring_flows(
            graph, materialize(batch_df), vocabulary, min_transactions
        ),
    )


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the purchase lines and return every customer's final compact profile."""
    live_table = live_customer_profiles(
        spark, out_dir or generate_folder_path(spark, "live-profiles")
    )
    return live_table.backfill(data_dir, "purchase_lines")


def stream_game_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the embedding writes, including late and retried ones, and return every game's latest vector."""
    live_table = live_game_vectors(
        spark, out_dir or generate_folder_path(spark, "live-vectors")
    )
    return live_table.backfill(data_dir, "game_vectors")


def stream_search_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the search requests against a static catalog and return each request's results exactly once."""
    live_table = live_answers(
        load_search(spark, data_dir),
        out_dir or generate_folder_path(spark, "live-answers"),
    )
    return live_table.backfill(data_dir, "search_requests")


def stream_money_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the graph's edges and return the final recurring money flows."""
    live_table = live_money_flows(
        load_graph(spark, data_dir),
        out_dir or generate_folder_path(spark, "live-flows"),
    )
    return live_table.backfill(data_dir, "graph_edges")
