"""Numbered version directories, each committed atomically by publishing its manifest."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from fourleaf.sources.tables import glob_paths
from fourleaf.workspace import try_create_folder, get_file_system, rename

_MANIFEST = "/_manifest.json"


@dataclass(frozen=True)
class VersionStore:
    """Versioned storage under `path`.

    A manifest may reference files from earlier versions, so unchanged data is never copied.
    Only one writer is supported at a time. Output from a failed write has no manifest and is ignored.
    """

    spark: SparkSession
    path: str

    def _newest(self, suffix: str = "") -> int:
        paths = glob_paths(self.spark, f"{self.path}/version-*{suffix}")
        return max(
            (int(path.removesuffix(suffix).rpartition("-")[2]) for path in paths),
            default=0,
        )

    def manifest(self) -> Any:
        """Return the manifest of the latest committed version, or None if there is none."""
        if not (version := self._newest(_MANIFEST)):
            return None
        fs, path = get_file_system(
            self.spark, f"{self.path}/version-{version}{_MANIFEST}"
        )
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def begin(self) -> str:
        """Create the directory for the next version and return its name."""
        version_name = f"version-{self._newest() + 1}"
        if not try_create_folder(self.spark, f"{self.path}/{version_name}"):
            raise FileExistsError(
                f"Another writer has begun {self.path}/{version_name}"
            )
        return version_name

    def commit(self, version_name: str, manifest: Any) -> None:
        """Commit a version by publishing its manifest. Call this only after all its files are written."""
        manifest_path = f"{self.path}/{version_name}{_MANIFEST}"
        fs, pending_path = get_file_system(self.spark, f"{manifest_path}.pending")
        stream = fs.create(pending_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        rename(self.spark, f"{manifest_path}.pending", manifest_path)
