"""Reciprocal rank fusion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.ordering import top_k

RRF_RANK_CONSTANT = 60


def reciprocal_rank_fusion(k: int, **rankings: DataFrame) -> DataFrame:
    """Fuse rankings into (query, rank, item, score), plus one rank column per input, named after its keyword.

    Ties are broken by the item's rank in each input, in argument order.
    """
    tagged_dfs = (
        ranking.selectExpr("query", "item", "rank", f"'{name}' AS source")
        for name, ranking in rankings.items()
    )
    fused_df = (
        reduce(DataFrame.union, tagged_dfs)
        .repartition("query")
        .groupBy("query", "item")
        .agg(
            F.expr(f"sum(1 / ({RRF_RANK_CONSTANT} + rank)) AS score"),
            *(
                F.expr(f"min(IF(source = '{name}', rank, NULL)) AS {name}")
                for name in rankings
            ),
        )
    )
    order = [F.round("score", 12).desc(), *map(F.asc_nulls_last, rankings)]
    return top_k(fused_df, ["query"], order, k).select(
        "query", "rank", "item", "score", *rankings
    )
