"""Exact prefix filtering to find the non-adjacent chunks of a neighbourhood that each set must be compared with.

Documents that share a long template form one neighbourhood, even if few or none of them are similar. With shingles
sorted by ascending frequency, the overlap of two sets is bounded by the suffix of either one that starts at their
first common shingle. That shingle must therefore be in the prefix of both, and its position gives `reach`: the
maximum size of a set that could still be similar. A set is compared only with chunks in which another set shares
one of its prefix shingles and both pass the size filter.
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.)
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.texts import buffers, offsets_to_row_indices, places
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize

_PREFIX_SCHEMA = (
    "node bigint, chunk bigint, bloc bigint, token bigint, size bigint, reach bigint"
)
_SIZE_FILTER_EXPR = "size <= their_reach AND their_size <= reach"


def _tokens(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, XORed with the neighbourhood id to scope them to it, and their offsets."""
    data, offsets = buffers(sets["shingles"].combine_chunks())
    return (
        data.view(np.int64)
        ^ np.repeat(sets["neighborhood"].to_numpy(), np.diff(offsets) // 8),
        offsets // 8,
    )


def _cross_chunk_tokens(sets: DataFrame) -> DataFrame:
    """Return, per chunk, each `token` that also occurs in another chunk, with its global frequency as `holders`.

    Counts are pre-aggregated within each chunk.
    """

    def count_chunk_tokens(chunk: pa.Table) -> pa.Table:
        tokens, frequencies = np.unique(_tokens(chunk)[0], return_counts=True)
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(tokens)),
                "token": tokens,
                "here": frequencies,
            }
        )

    counts = materialize(
        sets.groupBy("chunk").applyInArrow(
            count_chunk_tokens, "chunk bigint, token bigint, here bigint"
        )
    )
    totals = counts.groupBy("token").agg(
        F.sum("here").alias("holders"), F.count("*").alias("chunks")
    )
    return lookup_join(
        counts, materialize(totals.filter("chunks > 1")), "token"
    ).select("chunk", "token", "holders")


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix token, i.e. a token that could be its first match with a similar set."""
    numerator, denominator = threshold.as_integer_ratio()

    def select_prefixes(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(chunk)
        unique_tokens, token_idx, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        frequencies[unique_tokens.searchsorted(global_counts["token"].to_numpy())] = (
            global_counts["holders"].to_numpy()
        )
        set_idx = offsets_to_row_indices(offsets)
        token_idx = token_idx[np.lexsort((token_idx, frequencies[token_idx], set_idx))]
        size = np.diff(offsets)[set_idx]
        suffix_len = size - places(offsets)
        prefix_idx = np.flatnonzero(
            (suffix_len * denominator >= numerator * size)
            & (frequencies[token_idx] > 1)
        )
        set_columns = {
            name: chunk[name].take(set_idx[prefix_idx])
            for name in ("node", "chunk", "bloc")
        }
        max_match_size = (
            suffix_len[prefix_idx] * (numerator + denominator) // numerator
            - size[prefix_idx]
        )
        return pa.table(
            set_columns
            | {
                "token": unique_tokens[token_idx[prefix_idx]],
                "size": size[prefix_idx],
                "reach": max_match_size,
            }
        )

    cogrouped = sets.groupBy("chunk").cogroup(
        _cross_chunk_tokens(sets).groupBy("chunk")
    )
    return materialize(cogrouped.applyInArrow(select_prefixes, _PREFIX_SCHEMA))


def find_distant_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each `node` of the materialized sets with every non-adjacent `partner` chunk that may contain a match.

    Matches within the same `bloc` are excluded. A set with a null bloc is matched against all blocs.
    """
    # Wrap the bloc in a struct to make the join key null-safe.
    prefixes = _prefix_tokens(sets, threshold).withColumn(
        "bloc", F.struct(F.col("bloc").alias("id"))
    )
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    chunk_bounds = materialize(
        prefixes.groupBy("token", "bloc", "chunk").agg(*bound_aggs)
    )
    bloc_bounds = materialize(chunk_bounds.groupBy("token", "bloc").agg(*bound_aggs))

    # Join at bloc level first, so chunk pairs that cannot match, or that share a bloc, are never generated.
    join_keys = ["token", "their_bloc"]
    right_bound_cols = ["their_size", "their_reach"]
    probes = lookup_join(
        chunk_bounds, bloc_bounds.toDF(*join_keys, *right_bound_cols), "token"
    )
    probes = materialize(
        probes.filter(
            f"{_SIZE_FILTER_EXPR} AND (bloc.id = their_bloc.id) IS NOT TRUE"
        ).drop(*right_bound_cols)
    )
    chunk_pairs = lookup_join(
        probes, chunk_bounds.toDF(*join_keys, "partner", *right_bound_cols), join_keys
    )
    chunk_pairs = chunk_pairs.filter(
        f"{_SIZE_FILTER_EXPR} AND abs(chunk - partner) > 1"
    ).drop("size", "reach")
    return (
        prefixes.join(chunk_pairs, ["token", "bloc", "chunk"])
        .filter(_SIZE_FILTER_EXPR)
        .select("node", "partner")
        .distinct()
    )
