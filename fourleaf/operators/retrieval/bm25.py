"""Keyword ranking by Okapi BM25."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.retrieval import top_k_matches, effort, with_score_threshold
from fourleaf.operators.retrieval.max_score import posting_searcher
from fourleaf.operators.retrieval.shards import (
    ITEMS_PER_SHARD,
    search_shards,
    shard_replica_count,
)
from fourleaf.operators.sizing import broadcast_if_small, get_shuffle_partitions
from fourleaf.workspace import materialize, materialize_with_metrics

# The standard BM25 parameters, and the fraction of the mean IDF that replaces a negative IDF.
K1 = 1.5
B = 0.75
COMMON_TERM_SHARE = 0.25

# Splitting on each single space preserves empty tokens.
_TOKENS_SQL = "split(lower(text), ' ')"
_PILOT_SHARD_STRIDE = 8


def _build_postings(documents: DataFrame) -> DataFrame:
    """Return one row per item and term. `tf` is a run length in the sorted tokens, which avoids a shuffle."""
    run_ends_sql = (
        "filter(sequence(1, size(tokens)), i -> NOT tokens[i - 1] <=> get(tokens, i))"
    )
    run_length_sql = "bigint(last - coalesce(get(ends, i - 1), 0))"
    term_freqs_sql = f"transform(ends, (last, i) -> struct(tokens[last - 1] AS term, {run_length_sql} AS tf))"
    return (
        documents.withColumn("tokens", F.sort_array("tokens"))
        .withColumn("ends", F.expr(run_ends_sql))
        .selectExpr(
            "item",
            "eligible",
            "bigint(size(tokens)) AS doc_length",
            f"inline({term_freqs_sql})",
        )
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return materialize(
        queries.groupBy("text", "restricted").agg(F.min("query").alias("query"))
    )


def _expand_to_all_queries(
    queries: DataFrame, distinct_queries: DataFrame, results: DataFrame
) -> DataFrame:
    """Join the results of the deduplicated queries back to every original query."""
    join_keys = ["text", "restricted"]
    renames = {"query": "first"}
    query_mapping = lookup_join(
        queries.select("query", *join_keys),
        distinct_queries.withColumnsRenamed(renames),
        join_keys,
    )
    return lookup_join(
        query_mapping.drop(*join_keys),
        materialize(results.withColumnsRenamed(renames)),
        "first",
    ).drop("first")


@dataclass(frozen=True)
class Bm25Index:
    """A sharded BM25 index of tokenized `documents`, and their `terms` with `doc_freq` and `idf`."""

    documents: DataFrame
    terms: DataFrame
    mean_length: float
    shards: int

    @classmethod
    def build(
        cls, items: DataFrame, items_per_shard: int = ITEMS_PER_SHARD
    ) -> Bm25Index:
        """Build an index from rows of (item, eligible, text)."""
        documents, corpus_stats = materialize_with_metrics(
            items.selectExpr("item", "eligible", f"{_TOKENS_SQL} AS tokens"),
            size=F.count("*"),
            mean_length=F.avg(F.size("tokens")),
        )
        doc_freqs = (
            documents.selectExpr("explode(array_distinct(tokens)) AS term")
            .groupBy("term")
            .count()
        )
        idf_sql = f"ln(({corpus_stats['size']} - count + 0.5D) / (count + 0.5D))"
        terms, term_stats = materialize_with_metrics(
            doc_freqs.selectExpr("term", "count AS doc_freq", f"{idf_sql} AS idf"),
            mean_idf=F.avg("idf"),
        )
        idf = F.when(
            F.col("idf") < 0, COMMON_TERM_SHARE * (term_stats["mean_idf"] or 0.0)
        ).otherwise(F.col("idf"))
        num_shards = max(math.ceil(corpus_stats["size"] / items_per_shard), 1)
        return cls(
            documents,
            terms.withColumn("idf", idf),
            corpus_stats["mean_length"] or 1.0,
            num_shards,
        )

    def entries(self) -> DataFrame:
        """Return the inverted index as rows of (term, item, tf, doc_length, doc_freq, idf)."""
        entries = lookup_join(_build_postings(self.documents), self.terms, "term")
        return entries.select("term", "item", "tf", "doc_length", "doc_freq", "idf")

    @cached_property
    def lists(self) -> DataFrame:
        """Posting lists per `shard` and `term`, sorted by item. A posting's `impact` is its score contribution.

        List length is bounded by the shard size, even for common terms. The null term lists all items in the shard.
        """
        saturated_tf_sql = f"tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * doc_length / {self.mean_length}D))"
        postings = _build_postings(self.documents).selectExpr(
            "term", "item", "eligible", f"{saturated_tf_sql} AS impact"
        )
        posting_lists = (
            postings.union(self.documents.selectExpr("NULL", "item", "eligible", "0D"))
            .groupBy(F.pmod(F.xxhash64("item"), self.shards).alias("shard"), "term")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(item, eligible, impact))) AS postings"
                )
            )
        )
        weighted_postings_sql = "transform(postings, p -> struct(p.item, p.eligible, p.impact * coalesce(idf, 0) AS impact))"
        lists_with_idf = posting_lists.join(
            broadcast_if_small(self.terms), "term", "left"
        )
        return materialize(
            lists_with_idf.selectExpr(
                "shard", "term", f"{weighted_postings_sql} AS postings"
            )
        )

    def _findings(self, distinct_queries: DataFrame, k: int) -> DataFrame:
        """Find matches, shuffling only the query terms' posting lists. Pilot shards set a threshold for the rest."""
        queries = distinct_queries.selectExpr(
            "query", "restricted", f"{_TOKENS_SQL} AS tokens"
        )
        num_queries = distinct_queries.count()
        query_terms = queries.selectExpr(
            "explode(array_append(tokens, NULL)) AS asked"
        ).distinct()
        posting_lists = self.lists.join(query_terms, F.expr("term <=> asked"), "semi")

        def search_shard_range(queries_df: DataFrame, shard_ids: range) -> DataFrame:
            num_replicas = shard_replica_count(
                F.lit(num_queries),
                F.lit(num_queries * len(shard_ids)),
                get_shuffle_partitions(posting_lists),
            )
            routed_queries = queries_df.withColumn(
                "shard", F.expr(f"explode(sequence({shard_ids[0]}L, {shard_ids[-1]}L))")
            )
            inputs = (
                posting_lists.filter(
                    F.col("shard").between(shard_ids[0], shard_ids[-1])
                ),
                routed_queries,
            )
            return search_shards(
                *(df.withColumn("copies", num_replicas) for df in inputs),
                partial(posting_searcher, k=k),
            )

        unbounded_queries = queries.selectExpr("*", "double(NULL) AS floor")
        num_pilot_shards = self.shards // _PILOT_SHARD_STRIDE
        if not num_pilot_shards:
            return search_shard_range(unbounded_queries, range(self.shards))
        pilot_matches = materialize(
            search_shard_range(unbounded_queries, range(num_pilot_shards))
        )
        return pilot_matches.union(
            search_shard_range(
                with_score_threshold(queries, pilot_matches, k),
                range(num_pilot_shards, self.shards),
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` items for each row of (query, restricted, text). Items that match no term score 0.

        Each distinct query runs once, and scores only the items that `max_score` cannot prune.
        """
        distinct_queries = _deduplicate_queries(queries.dropna(subset="text"))
        return _expand_to_all_queries(
            queries,
            distinct_queries,
            top_k_matches(self._findings(distinct_queries, k), k),
        )

    def effort(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the number of items fully or partially `scored` by `search` for each query."""
        distinct_queries = _deduplicate_queries(queries.dropna(subset="text"))
        return _expand_to_all_queries(
            queries, distinct_queries, effort(self._findings(distinct_queries, k))
        )
