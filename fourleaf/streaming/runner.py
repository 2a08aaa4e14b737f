"""Run streaming queries that upsert into a keyed table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fourleaf.sources.keyed_table import KeyedTable
from fourleaf.sources.tables import load_table, glob_paths, get_table_path
from fourleaf.workspace import scratch

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STREAM_START_LOCK = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]


def _identity(df: DataFrame) -> DataFrame:
    return df


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the state store provider to RocksDB.

    A streaming query copies the session config when it starts, so the config can be restored afterwards.
    """
    with _STREAM_START_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
        spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB)
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_SETTING)


@dataclass(frozen=True)
class LiveTable:
    """A keyed table that is kept up to date by a streaming query.

    `columns` are selected from the input stream. `on_stream` is the stateful transformation, checkpointed
    under `folder`. `on_batch` transforms the updated rows of each micro-batch before they are upserted.
    """

    table: KeyedTable
    folder: str
    columns: Sequence[str] = ("*",)
    on_stream: Transform = _identity
    on_batch: Transform = _identity

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start upserting from any streaming source, with optional `DataStreamWriter.trigger` arguments.

        State grows with the number of keys, so RocksDB is used unless the session configures a state store.
        """
        update_writer = self.on_stream(
            stream_df.select(*self.columns)
        ).writeStream.outputMode("update")
        writer = update_writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(self._apply)
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.table.spark):
            self.table.upsert(self.on_batch(batch_df))

    def catch_up(
        self,
        path: str,
        schema: StructType | str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> None:
        """Resume from the checkpoint, process any new Parquet files at `path`, and stop."""
        reader = self.table.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files that are over a week older than the latest file it has seen.
        stream_df = reader.option("maxFileAge", "36500d").parquet(path)
        self.start(stream_df, availableNow=True).awaitTermination()

    def backfill(
        self, data_dir: str, table_name: str, min_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Stream an entire input table in at least `min_batches` micro-batches and return the result.

        The table's files are streamed in place. If there are too few files, the rows are hash-partitioned
        into subdirectories of `landing` and the stream is restarted for each one. In both cases the
        backfill is idempotent.
        """
        spark = self.table.spark
        source_df = load_table(spark, data_dir, table_name).select(*self.columns)
        files_per_batch = min(
            len(source_df.inputFiles()) // min_batches, MAX_FILES_PER_BATCH
        )
        if files_per_batch:
            self.catch_up(
                get_table_path(data_dir, table_name), source_df.schema, files_per_batch
            )
            return self.table.read()
        bucket_col = F.pmod(F.xxhash64(*source_df.columns), F.lit(min_batches))
        for bucket in range(min_batches):
            bucket_dir = f"{self.folder}/landing/delivery-{bucket}-of-{min_batches}"
            if not glob_paths(spark, f"{bucket_dir}/_SUCCESS"):
                source_df.filter(bucket_col == bucket).write.parquet(bucket_dir)
            self.catch_up(f"{self.folder}/landing/*", source_df.schema)
        return self.table.read()
