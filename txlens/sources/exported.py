"""Export results for external consumers as a plain Parquet directory that is replaced on each run.

New data is staged under ``<path>/_store``, which Parquet readers ignore. The previous export's entries are then
archived there, and the staged ones are moved into ``<path>``. Nothing is deleted, and readers never see a mix of
two runs. ``_SUCCESS`` is moved out first and moved in last, so it exists if and only if the export is complete.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txlens.sources.files import HadoopPath
from txlens.sources.stored import Metadata, VersionedTable, Version

_SUCCESS_MARKER = "_SUCCESS"
# Manifest of a version's entries. Written after all older entries are archived and before any new one is published.
_ENTRIES_FILE = "_entries.json"


class Export:
    """A Parquet export at a given path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._location = HadoopPath(spark, path)
        self._store = VersionedTable(spark, f"{self._location.uri}/_store")

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Metadata | None = None,
    ) -> DataFrame:
        """Replace the export with ``df`` and return the stored rows. Fail if the directory contains untracked files."""
        previous_version = self._last_shown()
        entries = (
            json.loads((self._home(previous_version) / _ENTRIES_FILE).read())
            if previous_version
            else []
        )
        if untracked := [
            name
            for name in self._location.names()
            if name[0] not in "._" and name not in entries
        ]:
            raise FileExistsError(
                f"{self._location.uri} holds {untracked[0]}, which no earlier export wrote"
            )
        self._store.replace(df, partition_by, notes)
        for name in reversed(entries):
            if (self._location / name).exists():
                (self._location / name).move_to(self._home(previous_version) / name)
        staging_dir = self._home(self._store.version())
        if not (staging_dir / _SUCCESS_MARKER).exists():
            (staging_dir / _SUCCESS_MARKER).create(b"")
        entries = [
            *(name for name in staging_dir.names() if name[0] not in "._"),
            _SUCCESS_MARKER,
        ]
        (staging_dir / _ENTRIES_FILE).create(json.dumps(entries).encode())
        for name in entries:
            (staging_dir / name).move_to(self._location / name)
        return self.read()

    def read(self) -> DataFrame:
        """Read the exported rows using the schema they were written with."""
        schema = StructType.fromJson(self._complete().schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self._location.uri)
            .select(*schema.names)
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the export."""
        return self._complete().notes

    def _complete(self) -> Version:
        version = self._last_shown()
        if not (version and (self._location / _SUCCESS_MARKER).exists()):
            raise FileNotFoundError(f"no finished export at {self._location.uri}")
        return version

    def _last_shown(self) -> Version | None:
        version = self._store.version()
        while version and not (self._home(version) / _ENTRIES_FILE).exists():
            version = (
                self._store.version(version.number - 1) if version.number > 1 else None
            )
        return version

    def _home(self, version: Version) -> HadoopPath:
        (version_dir,) = version.folders
        return self._store.location / version_dir
