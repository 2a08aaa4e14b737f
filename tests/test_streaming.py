"""Test streaming jobs across failures and restarts."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fourleaf.sources.keyed_table import BATCHES_PER_MERGE, KeyedTable
from fourleaf.sources.schemas import SCHEMAS
from fourleaf.sources.tables import load_table, get_table_path
from fourleaf.streaming import live_tables
from fourleaf.workspace import materialize, get_shared_folder
from tests.support import assert_matches_statement, write_tables


class CrashAfterWriteTable(KeyedTable):
    """A table that raises after writing a micro-batch, before the stream commits it."""

    def upsert(self, df):
        super().upsert(df)
        raise RuntimeError("made-up crash")


def write_landing_batch(landing_dir, batch_name, **tables):
    (landing_dir / batch_name).mkdir(parents=True)
    write_tables(landing_dir / batch_name, **tables)


def test_crash_between_write_and_commit_applies_batch_exactly_once(spark, tmp_path):
    def make_line(day, revenue, brand):
        return {
            "cust_id": 1,
            "order_date": date(2017, 1, day),
            "sale_revenue": revenue,
            "prod_brand": brand,
        }

    live_table = live_tables.live_customer_profiles(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    write_landing_batch(
        landing_dir,
        "first",
        purchase_lines=[make_line(20, 10.0, "A"), make_line(20, None, None)],
    )
    live_table.catch_up(f"{landing_dir}/*", SCHEMAS["purchase_lines"])
    write_landing_batch(
        landing_dir,
        "late",
        purchase_lines=[make_line(20, 10.0, "A"), make_line(1, 40.0, "a")],
    )
    crashing_table = replace(
        live_table,
        table=CrashAfterWriteTable(
            spark, live_table.table.path, live_table.table.schema, live_table.table.keys
        ),
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        crashing_table.catch_up(f"{landing_dir}/*", SCHEMAS["purchase_lines"])
    live_table.catch_up(f"{landing_dir}/*", SCHEMAS["purchase_lines"])

    (profile,) = live_table.table.read().collect()
    assert (
        profile.total_rev,
        profile.avg_rev,
        profile.total_items,
        profile.avg_discount,
    ) == (60, 20, 4, None)
    assert (profile.brand_loyalty, profile.order_count, profile.customer_tenure) == (
        2,
        2,
        19,
    )


def test_late_and_invalid_updates_are_ignored(spark, tmp_path):
    def make_update(appid, day, value):
        return {
            "appid": appid,
            "embedded_at": datetime(2030, 1, day),
            "embedding": [value] * 64,
        }

    live_table = live_tables.live_game_vectors(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    batches = {
        "first": [make_update(1, 5, 1.0), make_update(2, 5, 1.0)],
        "second": [
            make_update(1, 4, 9.0),
            make_update(1, 6, 0.0),
            make_update(2, 5, 2.0),
        ],
    }
    for batch_name, updates in batches.items():
        write_landing_batch(landing_dir, batch_name, game_vectors=updates)
        live_table.catch_up(f"{landing_dir}/*", SCHEMAS["game_vectors"])
    assert {
        row.appid: row.embedding[0] for row in live_table.table.read().collect()
    } == {1: 1.0, 2: 2.0}


def test_backfill_is_idempotent(spark, tiny_dir, tmp_path):
    for _ in range(2):
        assert_matches_statement(
            live_tables.stream_money_flows(spark, tiny_dir, str(tmp_path)),
            tiny_dir,
            "money_flow_counts",
        )


def test_backfill_streams_multi_file_table_in_place(spark, tiny_dir, tmp_path):
    load_table(spark, tiny_dir, "game_vectors").repartition(3).write.parquet(
        get_table_path(tmp_path, "game_vectors")
    )
    live_table = live_tables.live_game_vectors(spark, f"{tmp_path}/live")
    assert_matches_statement(
        live_table.backfill(str(tmp_path), "game_vectors"),
        tiny_dir,
        "latest_game_vectors",
    )
    assert (
        len(list(tmp_path.glob("live/table/*/batch"))) == 3
        and not (tmp_path / "live/landing").exists()
    )


def test_staging_and_batch_folders_do_not_accumulate(spark, tmp_path):
    def count_folders_and_materialize(df):
        folder_counts.append(
            (
                len(set(shared_dir.glob("*/stage-*")) - stages_before),
                len(list(tmp_path.glob("table/*/batch"))),
            )
        )
        return materialize(df)

    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    folder_counts = []
    session = spark.newSession()
    stages_before = set(shared_dir.glob("*/stage-*"))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    live_table = replace(
        live_tables.live_game_vectors(session, str(tmp_path)),
        on_batch=count_folders_and_materialize,
    )
    for day in range(1, 26):
        update = {
            "appid": day % 5,
            "embedded_at": datetime(2030, 1, day),
            "embedding": [day] * 64,
        }
        write_landing_batch(tmp_path / "landing", str(day), game_vectors=[update])
    live_table.catch_up(
        f"{tmp_path}/landing/*", SCHEMAS["game_vectors"], files_per_batch=1
    )

    stage_counts, batch_counts = zip(*folder_counts)
    assert stage_counts == (0,) * 25 and max(batch_counts) <= 2 * BATCHES_PER_MERGE
    assert sorted(row.embedding[0] for row in live_table.table.read().collect()) == [
        21,
        22,
        23,
        24,
        25,
    ]
    assert list(tmp_path.glob("checkpoint/state/**/*.zip")) or list(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    )
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
