"""Tests for shard assignment against a global sort, and for its invariants: balance, order and contiguous slots."""

import zlib

import pytest
from pyspark.sql import functions as F

from fourleaf.llm import jobs
from fourleaf.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    stored,
    add_conflicting_columns,
)


def assert_balanced(sharded_pdf, n_shards):
    shard_sizes = (
        sharded_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
    )
    target_size = sharded_pdf["size"].sum() / n_shards
    assert shard_sizes.sum() == sharded_pdf["size"].sum()
    assert (shard_sizes - target_size).abs().max() <= max(
        0.01 * target_size, sharded_pdf["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


@pytest.mark.parametrize(
    "key", ["IF(id % 3 = 0, 500, id)", "IF(id % 3 = 0, NULL, 'é' || (id % 1000))", "7"]
)
def test_splits_hot_key_and_preserves_key_order(cluster, key):
    df = cluster.range(20_000).selectExpr(
        "id AS doc_id", f"{key} AS key", "1 + id % 7 * (id div 1000) AS size"
    )
    sharded_pdf = (
        assign_shards(df, F.col("key"), F.col("size"), 12)
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert (
        len(sharded_pdf) == 20_000
        and sharded_pdf.key.dropna().is_monotonic_increasing
        and sharded_pdf.key.notna().is_monotonic_increasing
    )
    assert_balanced(sharded_pdf, 12)


def test_spreads_heavily_duplicated_row_across_shards(cluster):
    df = cluster.range(20_000).selectExpr(
        "least(id, 10000) AS doc_id", "hash(doc_id) AS key", "100 AS size"
    )
    sharded_pdf = assign_shards(df, F.col("key"), F.col("size"), 40).toPandas()
    assert (
        list(sharded_pdf) == ["doc_id", "key", "size", "shard", "slot"]
        and len(sharded_pdf) == 20_000
    )
    assert_balanced(sharded_pdf, 40)


def test_shard_boundaries_match_global_sort_and_cumulative_sum(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "xxhash64(id, 1) AS key", "1 + pmod(hash(id), 200) AS size"
    )
    sharded_pdf = (
        assign_shards(df, F.col("key"), F.col("size"), 10).toPandas().sort_values("key")
    )
    fractional_shard = (
        (sharded_pdf["size"].cumsum() - sharded_pdf["size"] / 2)
        * 10
        / sharded_pdf["size"].sum()
    )
    assert sharded_pdf.shard.between(
        (fractional_shard - 0.005) // 1, (fractional_shard + 0.005) // 1
    ).all()
    assert sharded_pdf.slot.equals(sharded_pdf.groupby("shard").cumcount())


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, "repeated row")] * 30])
    )
    sharded_df = assign_shards(docs, F.xxhash64("text"), stored_size(), 40)
    assert sharded_df.count() == docs.count()
    assert_balanced(sharded_df.withColumn("size", stored_size()).toPandas(), 40)
    assert_preserves_conflicting_columns(sharded_df.collect(), "shard", "slot")
    assert (
        assign_shards(docs.limit(0), F.xxhash64("text"), stored_size(), 40).collect()
        == []
    )


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs = documents(spark, [f"text {n}" for n in range(90)])
    write_shards(docs, f"{tmp_path}/shards", 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert (
        sorted(
            spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text").collect()
        )
        == docs.collect()
    )


def test_job_is_balanced_and_deterministic_across_sessions(spark, cluster, data_dir):
    sharded_pdf = stored(data_dir, "documents").merge(
        jobs.document_shards(spark, data_dir).toPandas(), "left"
    )
    assert_balanced(sharded_pdf, 40)
    encoded = sharded_pdf.text.str.encode("utf-8")
    assert sharded_pdf["size"].equals(
        encoded.map(len) + 16
    ) and sharded_pdf.text_crc32.equals(encoded.map(zlib.crc32))
    stats_by_text = sharded_pdf.groupby("text").agg({"shard": "nunique", "size": "sum"})
    assert (
        stats_by_text.shard[stats_by_text["size"] <= sharded_pdf["size"].max()] == 1
    ).all()
    assert len(
        sharded_pdf.merge(jobs.document_shards(cluster, data_dir).toPandas())
    ) == len(sharded_pdf)
