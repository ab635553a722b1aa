"""Uniform file access for local disks, HDFS and object stores through the Hadoop FileSystem API."""

from __future__ import annotations

import atexit
import re
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import count
from typing import TypeVar

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from weirhouse.session import get_scratch_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

_THREAD_POOL = ThreadPoolExecutor(max_workers=8, thread_name_prefix="weirhouse-storage")


class Storage:
    """Wrapper around the Hadoop file system for ``path``. An instance only deletes paths that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_paths: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the absolute paths that match ``pattern``."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def matches(self, directory: str, pattern: str) -> bool:
        """Return whether any file name in ``directory`` matches the glob ``pattern``."""
        return bool(
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
        )

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the number of files under ``directory`` and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination's parent directory must exist."""
        try:
            moved = self._fs.rename(self._path(source), self._path(destination))
        except Py4JJavaError as error:
            raise OSError(f"Could not move {source} to {destination}") from error
        if not moved:
            raise OSError(f"Could not move {source} to {destination}")
        if source in self._own_paths:
            self._own_paths.remove(source)
            self._own_paths.add(destination)

    def date_in_order(self, paths: Sequence[str]) -> None:
        """Set increasing modification times so that Spark streams the files in the given order."""
        mtime_seconds = dict(zip(paths, count(int(time.time()) - len(paths))))
        map_concurrently(
            lambda path: self._fs.setTimes(
                self._path(path), mtime_seconds[path] * 1000, -1
            ),
            paths,
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        self._own_paths.add(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_folder(self, prefix: str) -> str:
        """Return a unique directory path without creating it. This instance may later delete anything under it."""
        directory = prefix + uuid.uuid4().hex
        self._own_paths.add(directory)
        return directory

    def owns(self, path: str) -> bool:
        """Return whether ``path`` was written by this instance, or is at or under a path from :meth:`new_folder`."""
        parts = path.split("/")
        ancestors = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
        return ".." not in parts and not self._own_paths.isdisjoint(ancestors)

    def remove(self, path: str) -> None:
        """Delete a file or directory owned by this instance."""
        if not self.owns(path):
            raise PermissionError(
                f"Refusing to delete {path}, which this run did not create"
            )
        self._fs.delete(self._path(path), True)
        self._own_paths.discard(path)


class ScratchDir:
    """A temporary directory at ``path``, under the shared scratch directory. Deleted at process exit at the latest."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        scratch_root = get_scratch_dir(spark)
        self.storage = Storage(spark, scratch_root)
        self.path = self.storage.new_folder(f"{scratch_root}/{label}-")
        atexit.register(self._discard_if_possible)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self.storage.remove(self.path)
        atexit.unregister(self._discard_if_possible)

    def _discard_if_possible(self) -> None:
        # The JVM may have already shut down.
        with suppress(Py4JError, OSError):
            self.storage.remove(self.path)


def resolve_path(base_dir: str, location: str) -> str:
    """Resolve ``location`` against ``base_dir``, unless it is absolute or has a scheme."""
    return (
        location
        if re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:/", location)
        else f"{base_dir.rstrip('/')}/{location}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Build a reader for new files of any age. By default Spark skips those a week older than the newest seen."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file from any file system."""
    return Storage(spark, path).read_text(path)


def map_concurrently(
    func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool, since storage and catalog calls are I/O-bound."""
    if len(items) < 2:
        return [func(item) for item in items]
    futures = [_THREAD_POOL.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]
