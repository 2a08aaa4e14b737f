"""Identify and aggregate money flows between entities."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.text import contains_any
from fourleaf.operators.graph.property_graph import PropertyGraph, edge_endpoints
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.plans.graph.patterns import (
    ENDPOINT_COLUMNS,
    RELATED_TO,
    filter_entity_edges,
)
from fourleaf.plans.graph.travel import get_cotravel_edges
from fourleaf.sources.graph_store import load_graph
from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.workspace import materialize, generate_folder_path


@dataclass(frozen=True)
class MoneyVocabulary:
    """Substrings that flag a relation as money-related when found in its action or endpoint names."""

    in_action: tuple[str, ...]
    in_src_name: tuple[str, ...] = ()
    in_dst_name: tuple[str, ...] = ()
    ignore_action_case: bool = True

    def matches_action(self) -> Column:
        """Return whether `action` contains a money term."""
        return contains_any(
            F.lower("action") if self.ignore_action_case else F.col("action"),
            self.in_action,
        )

    def matches_names(self) -> Column:
        """Return whether `src_name` or `dst_name` contains a money term, e.g. an amount extracted as an entity."""
        return contains_any(F.col("src_name"), self.in_src_name) | contains_any(
            F.col("dst_name"), self.in_dst_name
        )

    def matches(self) -> Column:
        """Return whether the action or either endpoint name contains a money term."""
        return self.matches_action() | self.matches_names()


# Four vocabularies: KEYWORD for initial exploration, BROAD for ranking payers, FLOW for flows, DETAIL for transfers.
CURRENCY_SYMBOLS = ("$", "€", "£")
CORE_WORDS = (
    "pay",
    "paid",
    "transfer",
    "wire",
    "fund",
    "settle",
    "loan",
    "cheque",
    "cash",
    "dollar",
    "donat",
)
KEYWORD_VOCABULARY = MoneyVocabulary(
    ("paid", "$", "money", "transfer"), in_dst_name=("$",), ignore_action_case=False
)
BROAD_VOCABULARY = MoneyVocabulary(
    (*CORE_WORDS, *CURRENCY_SYMBOLS, "euro/", "pound/"),
    CURRENCY_SYMBOLS,
    CURRENCY_SYMBOLS,
)
FLOW_VOCABULARY = MoneyVocabulary(
    (*BROAD_VOCABULARY.in_action, "money"), CURRENCY_SYMBOLS, CURRENCY_SYMBOLS
)
DETAIL_VOCABULARY = MoneyVocabulary(
    (*CORE_WORDS, *CURRENCY_SYMBOLS, "money", "euro", "pound"), ("$",), ("$",)
)

MIN_TRANSACTIONS = 5
FLOW_SCHEMA = (
    "src bigint, src_name string, dst bigint, dst_name string, n_transactions bigint"
)


def _get_entity_relations(graph: PropertyGraph) -> DataFrame:
    return filter_entity_edges(graph, graph.typed(RELATED_TO)).select(
        "edge_id", *ENDPOINT_COLUMNS, "action", "doc_id"
    )


def pair_tallies(
    edges: DataFrame, vocabulary: MoneyVocabulary = FLOW_VOCABULARY
) -> DataFrame:
    """Count all relations and those with a money-related action per (src, dst) pair. Supports streaming input."""
    return (
        edges.filter(F.col("edge_type") == RELATED_TO)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("n_relations"),
            F.count_if(vocabulary.matches_action()).alias("n_by_action"),
        )
    )


def find_recurring_flows(
    graph: PropertyGraph,
    pair_counts: DataFrame,
    vocabulary: MoneyVocabulary = FLOW_VOCABULARY,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return entity pairs with at least `min_transactions` money relations. Names are joined per pair, not per edge."""
    transaction_count = F.when(
        vocabulary.matches_names(), F.col("n_relations")
    ).otherwise(F.col("n_by_action"))
    entity_pairs = filter_entity_edges(
        graph, pair_counts.filter(F.col("n_relations") >= min_transactions)
    )
    return entity_pairs.select(
        *ENDPOINT_COLUMNS, transaction_count.alias("n_transactions")
    ).filter(F.col("n_transactions") >= min_transactions)


def money_flows(
    graph: PropertyGraph,
    vocabulary: MoneyVocabulary = FLOW_VOCABULARY,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return the recurring money flows in a graph."""
    return find_recurring_flows(
        graph, pair_tallies(graph.edges, vocabulary), vocabulary, min_transactions
    )


def money_flow_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: MoneyVocabulary = FLOW_VOCABULARY,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Upsert recurring money flows into the edge table in `out_dir` and return the active rows.

    A rerun overwrites the counts and soft-deletes flows that no longer qualify by setting their count to 0.
    """
    table = KeyedTable(
        spark,
        out_dir or generate_folder_path(spark, "money-flows"),
        FLOW_SCHEMA,
        ["src", "dst"],
    )
    flows = money_flows(load_graph(spark, data_dir), vocabulary, min_transactions)
    stale_flows = (
        table.read().filter("n_transactions > 0").join(flows, table.keys, "anti")
    )
    table.upsert(flows.unionByName(stale_flows.withColumn("n_transactions", F.lit(0))))
    return table.read().filter("n_transactions > 0")


def money_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money-related relations with a match flag for each of the four vocabularies."""
    vocabularies = {
        "by_keywords": KEYWORD_VOCABULARY,
        "by_broad": BROAD_VOCABULARY,
        "by_flow": FLOW_VOCABULARY,
        "by_detail": DETAIL_VOCABULARY,
    }
    flags = {name: vocabulary.matches() for name, vocabulary in vocabularies.items()}
    return (
        _get_entity_relations(load_graph(spark, data_dir))
        .withColumns(flags)
        .filter(reduce(operator.or_, map(F.col, flags)))
    )


def top_payers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` entities with the most outgoing money relations."""
    payer_counts = (
        _get_entity_relations(load_graph(spark, data_dir))
        .filter(BROAD_VOCABULARY.matches())
        .groupBy("src", "src_name")
        .count()
    )
    ranked_payers = top_k(payer_counts, [], [F.desc("count"), "src"], k)
    return ranked_payers.selectExpr(
        "rank", "src AS node_id", "src_name AS name", "count AS n_outgoing"
    )


def recurring_transfer_details(
    spark: SparkSession, data_dir: str, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Return the individual transfers in each recurring money flow, with their source documents."""
    transfers = materialize(
        _get_entity_relations(load_graph(spark, data_dir)).filter(
            DETAIL_VOCABULARY.matches()
        )
    )
    pair_counts = transfers.groupBy("src", "dst").agg(F.count("*").alias("pair_count"))
    recurring = lookup_join(
        transfers,
        pair_counts.filter(F.col("pair_count") >= min_transactions),
        ["src", "dst"],
    )
    return recurring.select(*transfers.columns, "pair_count")


def cross_layer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's travel and money edges, and classify it as active in one layer or both."""
    graph = load_graph(spark, data_dir)
    travel_endpoints = edge_endpoints(get_cotravel_edges(graph), "true AS travel")
    money_endpoints = edge_endpoints(
        _get_entity_relations(graph).filter(FLOW_VOCABULARY.matches()),
        "false AS travel",
    )
    activity = (
        travel_endpoints.union(money_endpoints)
        .groupBy("node_id")
        .agg(
            F.expr("count_if(travel) AS travel_activity"),
            F.expr("count_if(NOT travel) AS money_activity"),
        )
    )
    layer_expr = "CASE WHEN money_activity = 0 THEN 'travel_only' WHEN travel_activity = 0 THEN 'money_only' ELSE 'both' END"
    return (
        graph.labelled("Entity", name_as="name")
        .join(activity, "node_id")
        .withColumn("layer", F.expr(layer_expr))
    )
