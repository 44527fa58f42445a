"""File operations not covered by the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def existing(self, paths: Sequence[str]) -> list[str]:
        """Return the paths that exist. Checks run concurrently, which object stores handle well."""
        with ThreadPoolExecutor(max_workers=32) as pool:
            return list(compress(paths, pool.map(self.exists, paths)))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, excluding Spark's marker and checksum files."""
        entry_names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def find(self, pattern: str) -> list[str]:
        matches = self._hadoop.globStatus(self._path(pattern))
        return [entry.getPath().toString() for entry in matches]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        return ManagedFolder(self, parent, prefix)


class ManagedFolder:
    """A directory with a unique random name. This is the only kind of path the library deletes.

    When used as a context manager, the directory is deleted if the block raises.
    """

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._hadoop, self._target = fs._hadoop, fs._path(self.path)

    def discard(self) -> None:
        self.keep_at_exit()
        self._hadoop.delete(self._target, True)

    def discard_at_exit(self) -> None:
        self._hadoop.mkdirs(self._target)
        self._hadoop.deleteOnExit(self._target)

    def keep_at_exit(self) -> None:
        self._hadoop.cancelDeleteOnExit(self._target)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.discard()
