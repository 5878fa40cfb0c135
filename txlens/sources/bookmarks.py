"""Job bookmarks that let incremental runs skip data that has already been processed."""

from __future__ import annotations

import hashlib
import json
from contextlib import suppress

from pyspark.sql import SparkSession

from txlens.sources.files import HadoopPath


class HighWaterMark:
    """A monotonically increasing integer, stored under ``base_dir/bookmarks`` and identified by ``key_parts``.

    Each value is stored as the name of an empty marker file, so multiple processes can advance it without a lock.
    """

    def __init__(self, spark: SparkSession, base_dir: str, *key_parts: str):
        key_hash = hashlib.sha256(json.dumps(key_parts).encode()).hexdigest()[:16]
        self._location = HadoopPath(spark, f"{base_dir}/bookmarks/{key_hash}")

    def read(self) -> int:
        """Return the highest recorded value, or 0 if there is none."""
        return max(
            (int(name) for name in self._location.names() if name.isdigit()), default=0
        )

    def advance(self, value: int) -> None:
        """Record ``value`` if it exceeds the current high-water mark."""
        if value > self.read():
            with suppress(FileExistsError):
                (self._location / str(value)).create(b"")
