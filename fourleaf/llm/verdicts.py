"""Join a narrow table of verdicts to documents, choosing a strategy by table size to minimize shuffled text.

1. A small table is broadcast, so no documents are shuffled.
2. For a larger table, only a Bloom filter of its join keys is broadcast. Documents it rules out skip the shuffle,
   and the rest go through an exact join, so false positives add work but never change the result.
3. If even the largest broadcastable filter would be too saturated to help, all documents are shuffled once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import BROADCAST_IDS, temp_column_name
from fourleaf.operators.joins import SaltedRows
from fourleaf.workspace import materialize

FILTER_WORDS = BROADCAST_IDS

# With two bits set per key, the false positive rate is about 2% at the target load and 40% at the maximum load.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def _bloom_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the index of the key's 64-bit word in the Bloom filter and the mask of its two bits in that word."""
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), F.hash(F.lit(seed), key))
        for seed in range(2)
    )
    return F.pmod(F.xxhash64(key), F.lit(num_words)), first_bit.bitwiseOR(second_bit)


def _split_by_bloom_filter(
    docs: DataFrame, verdicts: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows that may match `verdicts` and rows that definitely do not."""
    word_idx, mask = _bloom_word_and_mask(
        F.col(key).cast(verdicts.schema[key].dataType), num_words
    )
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    bloom_df = materialize(
        verdicts.groupBy(word_idx.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    probed_df = docs.withColumn(word_col, word_idx).join(
        F.broadcast(bloom_df), word_col, "left"
    )
    # A null-rejecting predicate would make this an inner join, and Spark would push a semi or anti join below it.
    might_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(might_match).drop(word_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def join_verdicts(
    docs: DataFrame,
    verdicts: DataFrame,
    key: str,
    how: str,
    num_rows: int,
    num_values: int | None = None,
) -> DataFrame:
    """Return the equivalent of `docs.join(verdicts, key, how)` for a left, semi or anti join. Hot keys are salted.

    `verdicts` must be materialized and have `num_rows` rows. If its rows hold more than an ID, `num_values` is
    the total number of numeric values across all rows.
    """
    if (num_rows if num_values is None else num_values) <= BROADCAST_IDS:
        return docs.join(F.broadcast(verdicts), key, how)
    if num_rows > FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return SaltedRows(docs, [key]).join(verdicts, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        docs, verdicts, key, min(math.ceil(num_rows / _KEYS_PER_WORD), FILTER_WORDS)
    )
    joined_df = SaltedRows(candidates_df, [key]).join(verdicts, how)
    return (
        joined_df
        if how == "semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
