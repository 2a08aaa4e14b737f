"""A Parquet-backed table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fourleaf.operators.ordering import top_k
from fourleaf.sources.tables import glob_paths, create_small_table
from fourleaf.sources.versions import VersionStore
from fourleaf.workspace import is_own_folder, remove_owned_folder

NUM_BUCKETS = 64
BATCHES_PER_MERGE = 8

_VERSION_COLUMN = "_version"


class _TablePart(NamedTuple):
    """A data directory: either an uncompacted upsert batch, or a compacted part of one `bucket` with `rows` rows."""

    folder: str
    bucket: int | None = None
    rows: int = 0


class KeyedTable:
    """A merge-on-read table: upserts are stored as batches, and reads return the latest row for each key.

    An upsert writes only its own rows and becomes visible once a manifest lists it, so a writer that retries
    its last batch after a failure applies every row exactly once. Only one writer at a time is supported.

    Batches are periodically compacted into hash buckets by key. Within the affected buckets, a part is rewritten
    only if it is at most twice the size of the data merged into it, so small batches never rewrite a large table.
    Superseded parts are retained until the next compaction to give readers time to finish. They are then deleted
    if the current process wrote them; parts from earlier processes are kept and listed by `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_merge: int = BATCHES_PER_MERGE,
        buckets: int = NUM_BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self._versions = VersionStore(spark, path)
        self._batches_per_merge = batches_per_merge
        self._buckets = buckets

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in `df`, whose keys must be unique."""
        parts = self._parts()
        version = self._versions.begin()
        version_number = F.lit(int(version.rpartition("-")[2])).cast("bigint")
        batch = df.to(StructType.fromDDL(self.schema)).withColumn(
            _VERSION_COLUMN, version_number
        )
        batch.write.parquet(f"{self.path}/{version}/batch")
        parts.append(_TablePart(f"{version}/batch"))
        self._versions.commit(version, parts)
        if sum(part.bucket is None for part in parts) >= self._batches_per_merge:
            self._remove_own_unused_folders()
            self._merge(parts)

    def stored_keys(self) -> DataFrame:
        """Return the table's keys without deduplicating them, which is sufficient for an anti join."""
        return self._rows(self._parts()).select(*self.keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._parts()).drop(_VERSION_COLUMN)

    def unused_folders(self) -> list[str]:
        """List the directories the table no longer references. The owner may delete them while no writer is active."""
        used, unused = {part.folder for part in self._parts()}, []
        for version in self._names("version-*"):
            folders = {
                f"{version}/{name}"
                for name in self._names(f"{version}/{{batch,bucket=*}}")
            }
            unused += sorted(folders - used) if folders & used else [version]
        return [f"{self.path}/{folder}" for folder in unused]

    def _names(self, pattern: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.path}/{pattern}")
        ]

    def _remove_own_unused_folders(self) -> None:
        for folder in filter(is_own_folder, self.unused_folders()):
            remove_owned_folder(self.spark, folder)

    def _parts(self) -> list[_TablePart]:
        return [_TablePart(*part) for part in self._versions.manifest() or []]

    def _rows(self, parts: Sequence[_TablePart]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION_COLUMN} bigint"
        folders = [f"{self.path}/{part.folder}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if parts
            else create_small_table(self.spark, [], schema)
        )

    def _latest(self, parts: Sequence[_TablePart]) -> DataFrame:
        return top_k(
            self._rows(parts), self.keys, [F.desc(_VERSION_COLUMN)], 1, "_newest"
        ).drop("_newest")

    def _merge(self, parts: Sequence[_TablePart]) -> None:
        bucket_expr = F.pmod(F.xxhash64(*self.keys), self._buckets)
        parts_to_compact = [part for part in parts if part.bucket is None]
        affected_buckets = (
            self._rows(parts_to_compact)
            .groupBy(bucket_expr)
            .count()
            .take(self._buckets)
        )
        for bucket_id, n_rows in affected_buckets:
            for part in reversed([part for part in parts if part.bucket == bucket_id]):
                if part.rows > 2 * n_rows:
                    break
                parts_to_compact.append(part)
                n_rows += part.rows

        version = self._versions.begin()
        compacted_df = (
            self._latest(parts_to_compact)
            .withColumn("bucket", bucket_expr)
            .hint("rebalance", "bucket")
        )
        compacted_df.write.partitionBy("bucket").parquet(
            f"{self.path}/{version}", mode="append"
        )
        written_df = self._rows(
            [
                _TablePart(f"{version}/bucket={bucket_id}")
                for bucket_id, _ in affected_buckets
            ]
        )
        bucket_counts = written_df.groupBy(bucket_expr).count().take(self._buckets)
        new_parts = [
            _TablePart(f"{version}/bucket={bucket_id}", bucket_id, n_rows)
            for bucket_id, n_rows in bucket_counts
        ]
        self._versions.commit(
            version,
            [part for part in parts if part not in parts_to_compact] + new_parts,
        )
