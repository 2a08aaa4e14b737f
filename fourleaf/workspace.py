"""Manage intermediate results in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

# Folders created by this process. No other folders are ever deleted.
_OWNED_FOLDERS: set[str] = set()
_STAGE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE_FOLDERS: ContextVar[set[str]] = ContextVar("folders_of_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="fourleaf-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/fourleaf-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to its final path, so that readers never see a partial file."""
    fs, source_path = get_file_system(spark, source)
    if not fs.rename(source_path, get_file_system(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def try_create_folder(spark: SparkSession, folder: str) -> bool:
    """Create a folder that this process may later delete. Return False if the path exists or creation fails."""
    fs, path = get_file_system(spark, folder)
    if fs.exists(path) or not fs.mkdirs(path):
        return False
    _OWNED_FOLDERS.add(folder)
    return True


def is_own_folder(folder: str) -> bool:
    """Return whether this process created the folder or its parent, as a stage or via `try_create_folder`."""
    return folder in _OWNED_FOLDERS or folder.rpartition("/")[0] in _OWNED_FOLDERS


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder owned by this process. Raise KeyError for any other folder."""
    if not is_own_folder(folder):
        raise KeyError(folder)
    _OWNED_FOLDERS.discard(folder)
    fs, path = get_file_system(spark, folder)
    fs.delete(path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the current `scratch` block exits."""
    folder = generate_folder_path(spark, prefix)
    try_create_folder(spark, folder)
    _SCOPE_FOLDERS.get(set()).add(folder)
    return folder


def _register_stage(df: DataFrame, folder: str) -> DataFrame:
    _OWNED_FOLDERS.add(folder)
    _STAGE_FOLDERS[df] = folder
    _SCOPE_FOLDERS.get(set()).add(folder)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df`, preserving its partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    saved_df = df.checkpoint()
    return _register_stage(
        saved_df,
        saved_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has size statistics, which determine
    whether a later join can broadcast it.
    """
    path = generate_folder_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return _register_stage(df.sparkSession.read.schema(df.schema).parquet(path), path)


def with_settings(staged_df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Read a `materialize` result in a copy of its session with config overrides, leaving the original unchanged."""
    session = staged_df.sparkSession.newSession()
    defaults = session.conf.getAll
    for key, value in {**staged_df.sparkSession.conf.getAll, **overrides}.items():
        if value != defaults.get(key):
            session.conf.set(key, value)
    return session.read.schema(staged_df.schema).parquet(_STAGE_FOLDERS[staged_df])


def release(*staged_dfs: DataFrame) -> None:
    """Delete `materialize` or `checkpoint` results that will not be read again. Other DataFrames are ignored."""
    for staged_df in staged_dfs:
        if folder := _STAGE_FOLDERS.pop(staged_df, None):
            _SCOPE_FOLDERS.get(set()).discard(folder)
            remove_owned_folder(staged_df.sparkSession, folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables and checkpoints created inside it on exit.

    Yields `keep`, which materializes a result if needed and moves it to the enclosing scope so that it
    outlives this one.
    """
    parent_folders = _SCOPE_FOLDERS.get(set())
    scope_folders = set()

    def keep(df: DataFrame) -> DataFrame:
        staged_df = df if _STAGE_FOLDERS.get(df) in scope_folders else materialize(df)
        scope_folders.discard(_STAGE_FOLDERS[staged_df])
        parent_folders.add(_STAGE_FOLDERS[staged_df])
        return staged_df

    token = _SCOPE_FOLDERS.set(scope_folders)
    try:
        yield keep
    finally:
        _SCOPE_FOLDERS.reset(token)
        for folder in scope_folders:
            remove_owned_folder(spark, folder)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    saved_df = save(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return saved_df, observation.get


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute global aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, df, metrics)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute global aggregate metrics in the same pass."""
    return _save_with_metrics(materialize, df, metrics)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply `func` to each item in a thread pool to run independent Spark jobs. Return results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
