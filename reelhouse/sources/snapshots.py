"""Versioned Parquet tables: each write goes to a new folder, readers take the newest complete one.

A job cannot overwrite the Parquet folder it is reading from, and a failed
run must leave the previous table readable. So every write of table ``t``
goes to ``<root>/t/v=<n>/`` with the next ``n``; Spark's ``_SUCCESS``
marker shows that the write committed. A reader takes the greatest committed
version. Dropping a table commits an empty version holding a ``_DROPPED``
marker and deletes the versions that this process wrote; those of earlier
processes stay on disk for whoever manages retention. The next write simply
starts again from an empty table.

Tables that belong together are written inside :meth:`SnapshotStore.together`:
a marker next to each new version hides it from other readers until all of
them are complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import fs

#: Takes a third less room than Spark's default, which counts as every load writes whole tables.
COMPRESSION = "zstd"

_VERSION_PREFIX = "v="
_DROPPED = "_DROPPED"
_COMMITTED = "_SUCCESS"
_META = "_reelhouse_meta.json"
_HELD = "held-"

# Version folders that this process wrote, whichever store object did it.
_WRITTEN: set[str] = set()


class SnapshotStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._held: list[str] | None = None

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str, bool]]:
        """Number, folder and visibility of every version; one that another writer holds back is not visible."""
        entries = fs.list_dir(self.spark, self.table_path(name))
        hidden = {e.name[len(_HELD):] for e in entries if e.name.startswith(_HELD)}
        own = {path.rsplit("/", 1)[-1] for path in self._held or [] if path.startswith(f"{self.table_path(name)}/")}
        out = []
        for entry in entries:
            if entry.is_dir and entry.name.startswith(_VERSION_PREFIX):
                try:
                    number = int(entry.name[len(_VERSION_PREFIX):])
                except ValueError:
                    continue
                out.append((number, entry.path, entry.name not in hidden or entry.name in own))
        return sorted(out)

    def _committed(self, name: str) -> list[tuple[int, str, bool]]:
        out = []
        for number, path, visible in self._versions(name):
            if not visible:
                continue
            if fs.exists(self.spark, f"{path}/{_DROPPED}"):
                out.append((number, path, True))
            elif fs.exists(self.spark, f"{path}/{_COMMITTED}"):
                out.append((number, path, False))
        return out

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None if absent or dropped."""
        committed = self._committed(name)
        if not committed:
            return None
        _, path, dropped = committed[-1]
        return None if dropped else path

    def versions(self, name: str) -> list[str]:
        """Committed, not-dropped version folders since the last drop, oldest first."""
        out = []
        for _, path, dropped in self._committed(name):
            out = [] if dropped else out + [path]
        return out

    def names(self) -> list[str]:
        """Every table that was ever written here, dropped ones included."""
        return [entry.name for entry in fs.list_dir(self.spark, self.root) if entry.is_dir]

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.latest_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def _next_path(self, name: str) -> str:
        versions = self._versions(name)
        number = versions[-1][0] + 1 if versions else 1
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{number:06d}"

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name``; returns its folder."""
        path = self._next_path(name)
        if self._held is not None:
            fs.mkdirs(self.spark, self.table_path(name))
            fs.touch(self.spark, self._marker(path))
            self._held.append(path)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        _WRITTEN.add(fs.qualify(self.spark, path))
        return path

    @staticmethod
    def _marker(path: str) -> str:
        folder, version = path.rsplit("/", 1)
        return f"{folder}/{_HELD}{version}"

    @contextmanager
    def together(self) -> Iterator[None]:
        """Hide the versions written inside from other readers until the block ends well.

        If it fails, they stay hidden for good and every table keeps its previous version.
        """
        self._held = []
        try:
            yield
            for path in self._held:
                fs.delete(self.spark, self._marker(path))
        finally:
            self._held = None

    def put_meta(self, path: str, meta: dict) -> None:
        """Attach small facts about a written version (row count, largest id) to its folder."""
        fs.touch(self.spark, f"{path}/{_META}", json.dumps(meta, sort_keys=True))

    def meta(self, name: str) -> dict:
        """Facts attached to the newest committed version of ``name`` ({} if none)."""
        path = self.latest_path(name)
        if path is None or not fs.exists(self.spark, f"{path}/{_META}"):
            return {}
        return json.loads(fs.read_text(self.spark, f"{path}/{_META}"))

    def drop(self, name: str) -> bool:
        """Drop ``name`` if it exists; True when something was dropped.

        Versions that this process wrote are deleted. Older ones stay on disk behind the drop marker.
        """
        if not self.exists(name):
            return False
        own = [path for _, path, _ in self._versions(name) if fs.qualify(self.spark, path) in _WRITTEN]
        path = self._next_path(name)
        fs.mkdirs(self.spark, path)
        fs.touch(self.spark, f"{path}/{_DROPPED}")
        for written in own:
            fs.delete(self.spark, written)
            _WRITTEN.discard(fs.qualify(self.spark, written))
        return True

    def drop_earlier(self, name: str) -> list[str]:
        """Delete all versions before the newest one that this process wrote; returns the others, which stay on disk."""
        newest, others = self.latest_path(name), []
        for _, path, _ in self._versions(name):
            if path == newest:
                continue
            written = fs.qualify(self.spark, path)
            if written in _WRITTEN:
                fs.delete(self.spark, path)
                _WRITTEN.discard(written)
            else:
                others.append(path)
        return others
