"""Versioned Parquet tables with atomic commits.

Plain Parquet is not transactional: overwriting a directory deletes it first. Each write therefore goes to
a new directory and becomes the current version only once a manifest referencing it has been created::

    <path>/_versions/00000002.json
    <path>/v00000002-5f3a9c1e/part-....parquet

The manifest also stores job metadata (``notes``), such as the last applied batch ID, so data and metadata
are committed together. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txlens.sources.files import HadoopPath

log = logging.getLogger(__name__)

Metadata = Mapping[str, Any]

MERGE_EVERY = 8
_MANAGED_ENTRY_PATTERN = re.compile(r"_versions|v\d{8}-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A version manifest. ``folders`` maps each data directory to its compaction level (0 if uncompacted)."""

    number: int
    schema: dict
    folders: dict[str, int]
    notes: dict[str, Any]


class VersionedTable:
    """A Parquet table whose versions are stored under a single root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self._manifests = self.location / "_versions"
        self._written: list[tuple[Version, str]] = []

    def version(self, version_number: int | None = None) -> Version | None:
        """Return the given version (the latest by default), or None if nothing has been committed."""
        version_number = version_number or self._latest_number()
        return (
            Version(**json.loads(self._manifest(version_number).read()))
            if version_number
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest_number() > 0

    def holds_other_files(self) -> bool:
        """Return whether the path has unmanaged files a commit would hide. Uncommitted versions count as managed."""
        return not all(map(_MANAGED_ENTRY_PATTERN.fullmatch, self.location.names()))

    def notes(self) -> dict[str, Any]:
        """Return the job metadata committed with the current version."""
        current = self.version()
        return current.notes if current else {}

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version (the latest by default) using the schema it was written with."""
        version = self._finished_version(version_number)
        return self._scan(list(version.folders), StructType.fromJson(version.schema))

    def data_paths(self) -> list[str]:
        """Return the current version's Parquet directories, for use by external readers."""
        return [
            f"{self.location.uri}/{folder}"
            for folder in self._finished_version().folders
        ]

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Metadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Commit ``rows`` as the current version and return a DataFrame backed by the written files.

        ``check`` validates the written data before the commit. If it raises, the previous version stays current.
        """
        return self._write(rows, {}, 0, notes, partition_by, check)

    def build_once(
        self,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        notes: Metadata | None = None,
    ) -> DataFrame:
        """Return the current version if it matches ``notes``; otherwise build a new one with ``build_fn``."""
        current = self.version()
        if current and all(
            current.notes.get(key) == value for key, value in (notes or {}).items()
        ):
            log.info("reusing version %d of %s", current.number, self.location.uri)
            return self.read(current.number)
        return self.replace(build_fn(), partition_by, notes)

    def append(
        self,
        rows: DataFrame,
        notes: Metadata | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        instead_of: Collection[str] = (),
    ) -> None:
        """Append to an unpartitioned table without a full rewrite, replacing any ``data_paths`` in ``instead_of``.

        Every ``MERGE_EVERY`` directories at the same level are compacted into one, applying ``merge_fn`` if given.
        Directory count and write amplification both grow logarithmically with the number of appends.
        """
        current = self.version()
        folders, level = current.folders if current else {}, 0
        retained = {
            name: lvl
            for name, lvl in folders.items()
            if f"{self.location.uri}/{name}" not in instead_of
        }
        while (
            len(to_compact := [name for name in retained if retained[name] == level])
            >= MERGE_EVERY - 1
        ):
            rows = rows.unionByName(self._scan(to_compact, rows.schema))
            retained = {
                name: retained[name] for name in retained if name not in to_compact
            }
            level += 1
        self._write(
            merge_fn(rows) if merge_fn and level else rows, retained, level, notes
        )

    def prune(self, keep: int = 10) -> None:
        """Delete superseded versions written by this instance, retaining the latest ``keep`` versions.

        Versions written by earlier runs are never deleted.
        """
        referenced_folders = {
            folder for version, _ in self._written[-keep:] for folder in version.folders
        }
        for version, folder in self._written[:-keep]:
            self._manifest(version.number).remove()
            if folder not in referenced_folders:
                (self.location / folder).remove()
        self._written = [
            (version, folder)
            for version, folder in self._written
            if folder in referenced_folders
        ]

    def _write(
        self,
        rows: DataFrame,
        kept: dict[str, int],
        level: int,
        notes: Metadata | None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        version_number = self._latest_number() + 1
        folder = f"v{version_number:08d}-{uuid4().hex[:8]}"
        rows.write.parquet(
            f"{self.location.uri}/{folder}", partitionBy=list(partition_by) or None
        )
        written_df = self._scan([folder], rows.schema)
        if check:
            check(written_df)
        version = Version(
            version_number,
            rows.schema.jsonValue(),
            {**kept, folder: level},
            dict(notes or {}),
        )
        self._manifest(version_number).create(
            json.dumps(asdict(version), indent=1).encode()
        )
        self._written.append((version, folder))
        log.info(
            "stored version %d of %s in %s", version_number, self.location.uri, folder
        )
        return written_df

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.location.uri}/{folder}" for folder in folders]
        # Spark puts partition columns last; the select restores the declared order.
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*(f"`{name}`" for name in schema.names))
        )

    def _finished_version(self, version_number: int | None = None) -> Version:
        version = self.version(version_number)
        if version is None:
            raise FileNotFoundError(f"no finished table at {self.location.uri}")
        return version

    def _manifest(self, version_number: int) -> HadoopPath:
        return self._manifests / f"{version_number:08d}.json"

    def _latest_number(self) -> int:
        names = self._manifests.names() if self.location.is_folder() else []
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
