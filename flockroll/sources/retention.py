"""Expire a long run's own outdated versions, so that disk usage scales with table size rather than run duration."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from flockroll.sources.folders import Folder


def _paths(tables: Mapping[str, dict]) -> set[str]:
    return {path for entry in tables.values() for path in entry["paths"]}


class VersionRetention:
    """Track and expire the versions published by one run. Other runs' versions are never affected."""

    def __init__(self, spark: SparkSession):
        self._spark, self._first = spark, None
        self._manifests: list[str] = []
        self._written: dict[str, set[str]] = {}

    def note(self, manifest: str, folder: str, tables: Mapping[str, dict]) -> None:
        """Register a manifest that this run just created, and the tables it wrote to the new ``folder``."""
        self._first = self._first or manifest
        self._manifests.append(manifest)
        self._written[folder] = {
            path for path in _paths(tables) if path.startswith(f"{folder}/")
        }

    def expire(self, manifest_dir: str, max_versions: int) -> None:
        """Delete all but this run's latest ``max_versions`` versions, and its folders that are no longer referenced.

        Manifests are deleted first, so an interruption may leave orphan files but never a version with missing files.
        """
        if len(self._manifests) <= max_versions:
            return
        while len(self._manifests) > max_versions:
            Folder(self._spark, f"{manifest_dir}/{self._manifests.pop(0)}").remove()
        manifests = Folder(self._spark, manifest_dir)
        retained_names = (
            name
            for name in manifests.names()
            if name.endswith(".json") and name >= self._first
        )
        live_paths = set().union(
            *(
                _paths(json.loads(manifests.read_text(name))["tables"])
                for name in retained_names
            )
        )
        for folder, paths in self._written.items():
            for orphan_path in paths - live_paths if paths & live_paths else [folder]:
                Folder(self._spark, orphan_path).remove()
        self._written = {
            folder: paths & live_paths
            for folder, paths in self._written.items()
            if paths & live_paths
        }
