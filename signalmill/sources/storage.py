"""Directory operations on any Hadoop file system. Caller data is never deleted or overwritten."""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark.sql import SparkSession

# Callback that writes data files to a new directory at the given path.
Writer = Callable[[str], None]
# Moves run in parallel because on object stores each one is an I/O-bound copy.
PARALLEL_MOVES, MOVES_PER_THREAD = 32, 8

# Attempts committed by this process, keyed by (directory, write name). Only these may be deleted.
_own_attempts: dict[tuple[str, str], str] = {}


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop treat as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that may not exist yet. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._as_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_hadoop_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        """Return the path of ``name`` within this directory."""
        return f"{self.path}/{name}" if name else self.path

    def subfolder(self, name: str) -> "Folder":
        """Return a :class:`Folder` for a subdirectory."""
        return Folder(self.spark, self.path_of(name))

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._files.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        """Check whether ``name`` exists. Defaults to the directory itself."""
        return self._files.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._locate(name)):
            raise OSError(f"Cannot create {self.path_of(name)}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of immediate subdirectories, excluding hidden ones (``_`` or ``.`` prefix)."""
        return sorted(
            entry.getPath().getName()
            for entry in self._visible(name)
            if entry.isDirectory()
        )

    def parquet_sizes(self, name: str) -> dict[str, int]:
        """Recursively collect the size in bytes of each non-hidden Parquet file in a subdirectory."""
        sizes = {}
        for entry in self._visible(name):
            child_path = f"{name}/{entry.getPath().getName()}"
            if entry.isDirectory():
                sizes |= self.parquet_sizes(child_path)
            elif child_path.endswith(".parquet"):
                sizes[child_path] = entry.getLen()
        return sizes

    def foreign_files(self, name: str) -> list[str]:
        """List the non-hidden files directly in a subdirectory that lack a ``.parquet`` extension."""
        filenames = (
            entry.getPath().getName() for entry in self._visible(name) if entry.isFile()
        )
        return [filename for filename in filenames if not filename.endswith(".parquet")]

    def underscored_folders(self, name: str = "") -> list[str]:
        """Recursively list ``_``-prefixed directories, which Spark ignores, without descending into them."""
        hidden_dirs, glob_prefix = [], ""
        while len(self._matches(f"{glob_prefix}*", name)):
            paths = (
                entry.getPath().toString()
                for entry in self._matches(f"{glob_prefix}_*", name)
                if entry.isDirectory()
            )
            hidden_dirs += [
                "/".join(path.split("/")[-glob_prefix.count("/") - 1 :])
                for path in paths
            ]
            glob_prefix += "[^_.]*/"
        return hidden_dirs

    def find(self, pattern: str, under: str = "") -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to ``under``."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._matches(pattern, under))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        target = self._locate(new_name)
        if self._files.exists(target):
            raise FileExistsError(self.path_of(new_name))
        parent = target.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if not self._files.rename(self._locate(name), target):
            raise OSError(
                f"Cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def move_missing(self, destinations: Mapping[str, str]) -> None:
        """:meth:`move` files in parallel, skipping those whose destination already exists."""

        def move_if_absent(name: str) -> None:
            with suppress(FileExistsError):
                self.move(name, destinations[name])

        with ThreadPoolExecutor(
            min(PARALLEL_MOVES, 1 + len(destinations) // MOVES_PER_THREAD)
        ) as pool:
            list(pool.map(move_if_absent, destinations))

    def _locate(self, name: str):
        return self._as_hadoop_path(self.path_of(name))

    def _matches(self, pattern: str, under: str):
        return (
            self._files.globStatus(
                self._as_hadoop_path(f"{escape_glob(self.path_of(under))}/{pattern}")
            )
            or ()
        )

    def _visible(self, name: str):
        return self._matches("[^_.]*", name)


class OutputFolder(Folder):
    """An output directory for named, idempotent writes that are safe to retry after an interruption.

    Each attempt writes to its own hidden staging directory and takes effect only once its commit marker exists
    in ``_receipts``. Creating a marker is atomic even on object stores, where renaming a directory is not.
    """

    def finished_writes(self) -> dict[str, str]:
        """Map the name of each committed write to its staging directory."""
        return {
            attempt_id.rpartition(".")[0]: f"_writes/{attempt_id}"
            for attempt_id in self.subfolders("_receipts")
        }

    def write_once(self, name: str, write_fn: Writer) -> str:
        """Stage and commit a named write unless it is already committed. Return its staging directory."""
        if committed_dir := self.finished_writes().get(name):
            return committed_dir
        attempt_id = f"{name}.{uuid.uuid4().hex}"
        write_fn(self.path_of(f"_writes/{attempt_id}"))
        self.create(f"_receipts/{attempt_id}")
        _own_attempts[self.path, name] = attempt_id
        return f"_writes/{attempt_id}"

    def append_once(
        self, name: str, write_fn: Writer, pattern: str = "*.parquet"
    ) -> None:
        """:meth:`write_once`, then publish staged paths matching ``pattern``. A retry moves only the remainder."""
        staging_dir = self.write_once(name, write_fn)
        self.move_missing(
            {
                f"{staging_dir}/{match}": match
                for match in self.find(pattern, under=staging_dir)
            }
        )

    def release(self, name: str) -> None:
        """Delete a write's commit marker and staging directory, but only if this process created them."""
        if attempt_id := _own_attempts.pop((self.path, name), None):
            self._files.delete(self._locate(f"_receipts/{attempt_id}"), True)
            self._files.delete(self._locate(f"_writes/{attempt_id}"), True)
