"""Path utilities for the session's configured file system. This module never deletes files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._hadoop_path(f"{self}/{name}")
        return child

    @property
    def bare_path(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def uri(self) -> str:
        """The path as an encoded URI, for use outside the JVM."""
        return self._path.toUri().toASCIIString()

    def new_child(self) -> Location:
        """Return a unique child path without creating it."""
        return self / uuid4().hex

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List child names in sorted order, excluding hidden entries as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._system.create(self._path).close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def take_place_of(self, target: Location, archive: Location) -> None:
        """Move this path to ``target``, first moving any existing target to ``archive``."""
        if target.exists():
            target.move_to(archive)
        self.move_to(target)


@contextmanager
def new_version(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path and publish it as ``folder/name`` once the write succeeds.

    On failure the previous version stays in place. On success it is archived under ``_versions``.
    """
    parent_dir = Location(spark, folder)
    version_dir = (parent_dir / f"_versions/{name}").new_child()
    yield str(version_dir / "new")
    (version_dir / "new").take_place_of(
        parent_dir / name, archive=version_dir / "replaced"
    )
