"""Deduplicate documents by linking similar shingle sets and keeping one document per connected component.

1. Documents are fingerprinted in one pass. Identical sets collapse into an equivalence class before any comparison.
2. Classes are partitioned into neighborhoods that no link can cross. Most are singletons and need no further work.
3. The rest are sorted by neighborhood and size, then split into chunks of bounded weight. Each task uses signature
   trees to join a chunk with itself or with the next chunk in its neighborhood.
4. In neighborhoods of more than two chunks, a set is also compared with the non-adjacent chunks selected by prefix
   filtering on its rarest shingles.
5. Tasks return only counts and spanning links, from which the connected components are computed.

Every step is exact, except that shingles are 64-bit hashes. Counting the links within a group of distinct
near-duplicates is quadratic in the group size, but the work is spread over tasks of bounded size. When only the
components are needed, sets already connected through adjacent chunks are not compared with each other again.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.jaccard.chunks import (
    chunk_spans,
    assign_chunks,
    get_unconnected_classes,
    with_adjacent_partners,
)
from fourleaf.llm.jaccard.neighborhoods import (
    assign_neighborhoods,
    compute_blocking_keys,
)
from fourleaf.llm.jaccard.prefixes import find_distant_candidates
from fourleaf.llm.jaccard.shingles import (
    FINGERPRINT_COLUMNS,
    compute_fingerprints,
    shingle_sets,
)
from fourleaf.llm.jaccard.signature_tree import find_similar_pairs
from fourleaf.llm.linking import LinkStats, build_equivalence_classes, with_components
from fourleaf.llm.texts import (
    ChunkFunction,
    to_binary_array,
    buffers,
    run_start_mask,
    with_text_columns,
)
from fourleaf.llm.verdicts import join_verdicts
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.sizing import broadcast_if_small
from fourleaf.workspace import materialize, materialize_with_metrics, release, scratch

CHUNK_SHINGLES = 1 << 20

_FINGERPRINT_SCHEMA = ", ".join(f"{name} bigint" for name in FINGERPRINT_COLUMNS)


class _SearchContext(NamedTuple):
    """The input `texts`, keyed by `id`, and the parameters used to compare them."""

    texts: DataFrame
    width: int
    threshold: Fraction
    chunk_shingles: int


def _describe(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's fingerprint and `n_shingles`, plus blocking `keys` for a set's first occurrence per task."""

    def init_task() -> ChunkFunction:
        seen_fingerprints = set()

        def compute_features(chunk: pa.Array) -> dict:
            shingles, offsets = shingle_sets(chunk, width)
            fingerprints = compute_fingerprints(shingles, offsets)
            is_first = []
            for fingerprint in zip(
                *(column.tolist() for column in fingerprints.values())
            ):
                is_first.append(fingerprint not in seen_fingerprints)
                seen_fingerprints.add(fingerprint)
            keys = compute_blocking_keys(
                shingles, offsets, np.array(is_first), threshold
            )
            return fingerprints | {"n_shingles": np.diff(offsets), "keys": keys}

        return compute_features

    schema = f"{_FINGERPRINT_SCHEMA}, n_shingles bigint, keys array<bigint>"
    return with_text_columns(texts, "text", schema, init_task).drop("text")


def _with_shingles(classes_df: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> dict:
        shingles, offsets = shingle_sets(chunk, width)
        return compute_fingerprints(shingles, offsets) | {
            "shingles": to_binary_array(shingles, offsets)
        }

    classes_df, metrics = materialize_with_metrics(classes_df, rows=F.count("*"))
    class_texts_df = join_verdicts(
        texts, classes_df.select("id"), "id", "semi", metrics["rows"]
    )
    sets_df = with_text_columns(
        class_texts_df,
        "text",
        f"{_FINGERPRINT_SCHEMA}, shingles binary",
        lambda: compute_shingles,
    ).drop("text")
    return sets_df.dropDuplicates(["id", *FINGERPRINT_COLUMNS]).join(
        classes_df, ["id", *FINGERPRINT_COLUMNS]
    )


def _link_neighborhood(sets: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Compute link statistics for one neighborhood's classes within a task."""
    data, offsets = buffers(sets["shingles"])
    stats = LinkStats(sets["copies"].to_numpy())
    sides = np.asarray(sets["side"])
    if sets["low"][0] == sets["high"][0] or sides.min() < sides.max():
        for pairs in find_similar_pairs(
            data.view(np.uint64), offsets // 8, sides, threshold
        ):
            stats.add(*pairs)
    columns = {
        "node": sets["node"],
        "id": sets["id"],
        "links": stats.links,
        "leader": sets["id"].take(stats.leader),
    }
    return pa.record_batch(columns).filter(stats.links > 0)


def _join_chunks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by their unordered (`chunk`, `partner`) pair and materialize the link statistics of each group."""

    def join_chunk_pair(table: pa.Table) -> pa.Table:
        (batch,) = table.sort_by("neighborhood").combine_chunks().to_batches()
        boundaries = [
            *np.flatnonzero(run_start_mask(batch["neighborhood"].to_numpy())),
            len(batch),
        ]
        return pa.Table.from_batches(
            _link_neighborhood(batch[start:end], threshold)
            for start, end in pairwise(boundaries)
        )

    return materialize(
        sets.withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .selectExpr(
            "low",
            "high",
            "chunk > partner AS side",
            "neighborhood",
            "node",
            "id",
            "copies",
            "shingles",
        )
        .groupBy("low", "high")
        .applyInArrow(
            join_chunk_pair, "node bigint, id bigint, links bigint, leader bigint"
        )
    )


def _compute_link_stats(
    candidates: DataFrame, context: _SearchContext, every_link: bool
) -> DataFrame:
    """Compute statistics for all links if `every_link` is set, otherwise for enough links to give the same components."""
    chunked_df = assign_chunks(candidates, context.chunk_shingles)
    spans_df, metrics = materialize_with_metrics(
        chunk_spans(chunked_df), wide=F.count_if("wide")
    )
    adjacent_df = _with_shingles(
        with_adjacent_partners(chunked_df, spans_df), context.texts, context.width
    )
    link_stats_df = _join_chunks(
        adjacent_df.withColumn("partner", F.explode("partners")), context.threshold
    )
    if not metrics["wide"]:
        return link_stats_df

    wide_df = lookup_join(chunked_df, spans_df.filter("wide"), "neighborhood", "semi")
    if every_link:
        wide_df = wide_df.withColumn("bloc", F.lit(None).cast("bigint"))
    elif (
        wide_df := get_unconnected_classes(
            wide_df, link_stats_df, context.chunk_shingles
        )
    ).isEmpty():
        return link_stats_df
    sets_df = materialize(_with_shingles(wide_df, context.texts, context.width))
    distant_candidates_df = broadcast_if_small(
        materialize(find_distant_candidates(sets_df, context.threshold))
    )
    return link_stats_df.union(
        _join_chunks(sets_df.join(distant_candidates_df, "node"), context.threshold)
    )


def _build_search_context(
    docs: DataFrame,
    width: int,
    threshold: float,
    text: str,
    identity: str,
    chunk_shingles: int,
) -> _SearchContext:
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < rational_threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    text_if_has_id = F.when(F.col(identity).isNotNull(), F.col(text))
    texts = docs.select(
        F.col(identity).cast("bigint").alias("id"), text_if_has_id.alias("text")
    )
    return _SearchContext(texts, width, rational_threshold, chunk_shingles)


def _assign_components(context: _SearchContext, every_link: bool) -> DataFrame:
    """Return each row's `id`, `n_shingles`, `component_id` and `n_links`. Link counts may be partial unless `every_link`."""
    keyed_df = materialize(_describe(context.texts, context.width, context.threshold))
    fingerprints_df = materialize(keyed_df.drop("keys"))
    # Half of the fingerprint is enough here: a collision only puts the sets in the same neighborhood.
    neighborhoods_df = assign_neighborhoods(
        keyed_df.selectExpr(f"{FINGERPRINT_COLUMNS[0]} AS node", "keys")
    )
    release(keyed_df)

    classes_df = build_equivalence_classes(
        fingerprints_df.filter("n_shingles > 0"), [*FINGERPRINT_COLUMNS, "n_shingles"]
    )
    candidates = materialize(
        classes_df.join(
            neighborhoods_df.withColumnRenamed("node", FINGERPRINT_COLUMNS[0]),
            FINGERPRINT_COLUMNS[0],
        )
    )
    return with_components(
        fingerprints_df,
        classes_df,
        _compute_link_stats(candidates, context, every_link),
        FINGERPRINT_COLUMNS,
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    identity: str = "doc_id",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row, with only the integer `identity` column, `n_shingles`, `component_id` (the
    smallest id in the row's connected component) and `n_links` (the number of other rows linked directly).

    The threshold is inclusive. A row is never linked if its id is null, or if its text is null or has no words.
    A repeated row is treated like any other duplicate, and rows with the same id share a component once either is
    linked to a different text. Texts are never truncated, empty input gives empty output, and other columns are
    ignored.
    """
    with scratch(docs.sparkSession) as keep:
        components_df = _assign_components(
            _build_search_context(
                docs, width, threshold, text, identity, chunk_shingles
            ),
            every_link=True,
        )
        return keep(
            components_df.select(
                F.col("id").alias(identity), "n_shingles", "component_id", "n_links"
            )
        )


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    identity: str = "doc_id",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return the `identity` and `component_id` of each linked row, matching `jaccard_join` including in edge cases.

    Links are not counted, so the cost for a group of mutual near-duplicates is linear in the group size.
    """
    with scratch(docs.sparkSession) as keep:
        components_df = _assign_components(
            _build_search_context(
                docs, width, threshold, text, identity, chunk_shingles
            ),
            every_link=False,
        )
        return keep(
            components_df.filter("n_links > 0").select(
                F.col("id").alias(identity), "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    identity: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, with its columns unchanged.

    All unlinked rows are kept, including those with null or empty text. Linked rows with the same id and text are
    deduplicated to one. Texts are never truncated, and empty input gives empty output.
    """
    linked_df = jaccard_groups(docs, width, threshold, text, identity)
    id_summary_df = linked_df.groupBy(identity).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    is_representative = F.col("component_id") == F.col(identity)
    duplicates_df = id_summary_df.filter(~is_representative | (F.col("n_rows") > 1))
    removed_df, metrics = materialize_with_metrics(
        duplicates_df, all=F.count("*"), repeated=F.count_if(is_representative)
    )
    deduplicated_df = join_verdicts(
        docs, removed_df.select(identity), identity, "anti", metrics["all"]
    )
    if metrics["repeated"]:
        repeated_df = join_verdicts(
            docs,
            removed_df.filter(is_representative).select(identity),
            identity,
            "semi",
            metrics["repeated"],
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_df.dropDuplicates([identity, text])
        )
    return deduplicated_df.select(docs["*"])
