"""Round-trip tests for every source and sink. The edge-case strings are synthetic."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fourleaf import workspace
from fourleaf.cli import main
from fourleaf.sources.csv_files import read_csv, write_csv
from fourleaf.sources.json_files import list_files, read_json_records
from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.sources.tables import create_small_table
from tests.support import assert_same_rows

EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "bare\rreturn",
    " padded\t",
    "冒険",
    '"',
    '""',
    "#x",
]


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "null", "\\N", "x" * 200_000, None]
    schema = "text string, id int"
    write_csv(
        create_small_table(
            spark, [("", -1), *((text, id) for id, text in enumerate(texts))], schema
        ),
        f"{tmp_path}/t",
    )
    loaded_df = read_csv(spark, f"{tmp_path}/t", "id int, text string")
    assert dict(loaded_df.collect()) == {-1: None, **dict(enumerate(texts))}


def test_read_csv_raises_descriptive_errors(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,amount\n1,lots\n")
    with pytest.raises(FileNotFoundError, match="No target files found"):
        read_csv(spark, f"{tmp_path}/absent", "id int", "target files")
    with pytest.raises(ValueError, match="lack the column.* price"):
        read_csv(spark, str(tmp_path), "id int, price double")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), "id int, amount double").collect()


def test_json_records_and_file_listing(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        json.dumps([{"id": 1, "tags": ["a"], "extra": 0}, {"id": 2}], indent=2)
    )
    (tmp_path / "é 100%.jpg").write_bytes(b"0")
    records = read_json_records(
        spark, f"{tmp_path}/records.json", "id bigint, tags array<string>"
    )
    assert_same_rows(records.collect(), [(1, ["a"]), (2, None)])
    assert {row.file_name for row in list_files(spark, str(tmp_path)).collect()} == {
        "records.json",
        "é 100%.jpg",
    }


def make_keyed_table(spark, path):
    return KeyedTable(
        spark,
        str(path),
        "key bigint, value string",
        ["key"],
        batches_per_merge=2,
        buckets=4,
    )


def test_keyed_table_upserts_idempotently_and_ignores_failed_writes(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    assert table.read().collect() == []
    for rows in ([], [], [(1, "old"), (2, "kept")], *[[(1, "new"), (3, None)]] * 2):
        table.upsert(create_small_table(spark, rows, table.schema))
    with pytest.raises(Exception, match="made-up crash"):
        table.upsert(
            spark.range(0, 2, 1, 2).selectExpr(
                "id AS key", "IF(id = 0, '', raise_error('made-up crash')) value"
            )
        )
    assert dict(table.read().collect()) == {1: "new", 2: "kept", 3: None}
    make_keyed_table(spark, tmp_path).upsert(
        create_small_table(spark, [(2, "last")], table.schema)
    )
    assert (
        dict(table.read().collect()) == {1: "new", 2: "last", 3: None}
        and table.stored_keys().count() == 3
    )


def test_small_upserts_keep_base_files_and_bound_storage_across_restarts(
    spark, tmp_path
):
    for start in (0, 500):
        make_keyed_table(spark, tmp_path).upsert(
            spark.range(start, start + 500, 1, 1).selectExpr("id key", "'first' value")
        )
    base_files = set(tmp_path.glob("*/bucket=*/*.parquet"))
    file_counts = []
    for restart in range(20):
        table = make_keyed_table(spark, tmp_path)
        table.upsert(
            create_small_table(spark, [(7, f"restart {restart}")], table.schema)
        )
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), "first") | {
        7: "restart 19"
    }
    assert (
        len(base_files) == 4
        and {Path(urlparse(uri).path) for uri in table.read().inputFiles()} > base_files
    )
    assert table.stored_keys().count() == 1001 and max(file_counts[10:]) <= max(
        file_counts[:10]
    )


def test_folders_from_previous_process_are_listed_as_unused_but_not_deleted(
    spark, tmp_path
):
    def upsert_twice(table):
        for value in "ab":
            table.upsert(create_small_table(spark, [(1, value)], table.schema))

    upsert_twice(make_keyed_table(spark, tmp_path / "own"))
    existing_paths = set(
        shutil.copytree(tmp_path / "own", tmp_path / "inherited").rglob("*")
    )
    table = make_keyed_table(spark, tmp_path / "inherited")
    upsert_twice(table)
    assert all(path.exists() for path in existing_paths)
    assert {f"{table.path}/version-{version}" for version in (1, 2, 3)} <= set(
        table.unused_folders()
    )
    assert not [
        uri
        for uri in table.read().inputFiles()
        for folder in table.unused_folders()
        if f"{folder}/" in uri
    ]


def test_scratch_cleanup_skips_retained_and_external_tables(spark, tmp_path):
    def get_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with workspace.scratch(spark):
        with workspace.scratch(spark) as retain:
            (temp_df,) = workspace.run_concurrently(
                spark, lambda: workspace.materialize(spark.range(3))
            )
            retained_df = retain(temp_df.filter("id > 0"))
        assert not get_folder(temp_df).exists() and retained_df.count() == 2
    assert not get_folder(retained_df).exists()

    spark.range(1).write.parquet(f"{tmp_path}/given")
    workspace.release(spark.read.parquet(f"{tmp_path}/given"))
    assert not workspace.try_create_folder(spark, f"{tmp_path}/given")
    with pytest.raises(KeyError):
        workspace.remove_owned_folder(spark, f"{tmp_path}/given")
    assert (tmp_path / "given/_SUCCESS").exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    workspace.get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in workspace.materialize(session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "run",
            "top_payers",
            tiny_dir,
            "--set",
            "k=3",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    main(["list"])
    assert "recommend_games" in capsys.readouterr().out
    for invalid_args in (
        ["run", "no_such_job", tiny_dir],
        ["run", "top_payers", tiny_dir, "--set", "colour=red"],
    ):
        with pytest.raises(SystemExit):
            main(invalid_args)
