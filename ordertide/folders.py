"""Directory and metadata file operations on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it.

    An instance only deletes entries that it created, so a misconfigured path never causes
    data loss.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()
        self.location: str = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        """Return whether the location exists and is a directory."""
        return self._system.isDirectory(self._hadoop_path(self.location))

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted non-hidden entry names in a subdirectory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._entry(name)) if self.has(name) else []
        return sorted(
            entry_name
            for entry in entries
            if not (entry_name := entry.getPath().getName()).startswith(("_", "."))
        )

    def new_name(self, prefix: str) -> str:
        """Reserve a unique entry name. Only entries with reserved names can be deleted by ``discard``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.path(new_name))
        self._system.mkdirs(self._entry(new_name).getParent())
        if not self._system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")
        self._created.discard(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden temporary name to write to, and delete anything left there on exit."""
        name = self.new_name("_draft")
        try:
            yield name
        finally:
            self.discard(name)

    def set_aside(self, name: str) -> str | None:
        """Move an entry to ``_replaced``, which readers ignore. Return its backup name, or None if it is missing."""
        if not self.has(name):
            return None
        backup_name = f"_replaced/{name}-{uuid.uuid4().hex}"
        self.rename(name, backup_name)
        return backup_name

    def swap_in(self, temp_name: str, name: str) -> None:
        """Replace an entry with a completed temporary one, backing up the original and restoring it on failure."""
        backup_name = self.set_aside(name)
        try:
            self.rename(temp_name, name)
        except BaseException:
            if backup_name:
                self.rename(backup_name, name)
            raise

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._created:
            self._system.delete(self._entry(name), True)
            self._created.remove(name)

    def read_record(self, name: str) -> Any:
        """Read and parse a JSON file written by ``create_record``."""
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, value: Any) -> None:
        """Write a small JSON file atomically. Fails if the entry already exists."""
        with self.draft() as temp_name:
            stream = self._system.create(self._entry(temp_name), False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()
            self.rename(temp_name, name)

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))
