"""File operations on any storage that the cluster has a Hadoop connector for.

Handles only file metadata and header lines, as Spark does when listing or committing files, never row data.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook.functions.clock import time_token

FILE_THREADS, PATHS_AT_A_TIME = 16, 1024
FIRST_LINE_BYTES = 256
SUPERSEDED_FOLDER = "superseded"


class Entry(NamedTuple):
    """A file, or a folder of part files with its first part and latest modification time."""

    path: str
    first_piece: str | None
    modified_at: int

    @property
    def is_folder(self) -> bool:
        return self.first_piece != self.path


def join_storage_path(root: str, prefix: str = "") -> str:
    """Join a storage root and an optional prefix, stripping any whitespace and quotes left by a config file."""
    root, prefix = (str(part or "").strip().strip("'\"") for part in (root, prefix))
    if not root.rpartition("://")[2].strip("/"):
        raise ValueError("The storage location is empty.")
    return "/".join(part for part in (root.rstrip("/"), prefix.strip("/")) if part)


class Storage:
    """A Hadoop FileSystem wrapper. All paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(join_storage_path(root, prefix))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(path).toString().rstrip("/")

    def uri(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, pattern: str, only_folders: bool = False) -> list[str]:
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            self._relative(status)
            for status in statuses
            if not only_folders or status.isDirectory()
        )

    def entries(self, pattern: str) -> list[Entry]:
        """List the entries matching a glob pattern. Only folders need an extra listing for their modification time."""

        def build_entry(status) -> Entry:
            path = self._relative(status)
            if not status.isDirectory():
                return Entry(path, path, status.getModificationTime())
            children = {
                self._relative(child): child
                for child in self._files.listStatus(status.getPath())
            }
            part_files = [
                name
                for name in children
                if not name.rpartition("/")[2].startswith(("_", "."))
            ]
            modified_times = [
                children[name].getModificationTime() for name in part_files
            ]
            return Entry(
                path, min(part_files, default=None), max(modified_times, default=0)
            )

        with ThreadPoolExecutor(FILE_THREADS) as pool:
            return list(
                pool.map(build_entry, self._files.globStatus(self._path(pattern)) or [])
            )

    def first_line(self, entry: Entry) -> str:
        """Read the first line, up to ``FIRST_LINE_BYTES``, without a byte order mark or carriage return."""
        if not entry.first_piece:
            return ""
        stream = self._files.open(self._path(entry.first_piece))
        try:
            head = bytes(stream.readNBytes(FIRST_LINE_BYTES))
        finally:
            stream.close()
        return (
            head.partition(b"\n")[0].decode("utf-8-sig", "replace").removesuffix("\r")
        )

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Raises ``FileExistsError`` rather than overwriting the target."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(self.uri(target))
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {self.uri(source)} to {self.uri(target)}.")

    def swap_in(self, source: str, target: str) -> None:
        """Move a file or folder, first backing up any existing target under ``superseded/``."""
        if self.exists(target):
            self.move(target, f"{SUPERSEDED_FOLDER}/{time_token()}/{target}")
        self.move(source, target)

    def for_each(self, operation: Callable, paths: Iterable) -> None:
        """Apply a file operation to many paths in parallel, in chunks to bound memory use."""
        with ThreadPoolExecutor(FILE_THREADS) as pool:
            for chunk in batched(paths, PATHS_AT_A_TIME):
                list(pool.map(operation, chunk))

    @contextmanager
    def work_folder(self) -> Iterator[str]:
        """Yield a unique temporary folder and delete it on exit. This library deletes no other folders."""
        folder = f"_work-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def _path(self, path: str):
        return self._hadoop_path(self.uri(path))

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")
