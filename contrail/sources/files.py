"""File system operations that Spark's readers and writers don't provide.

These handle paths and small metadata files. Row data never passes through this module, and it only
deletes what this application created.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from functools import cached_property
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

# Replaced and withdrawn entries are archived in the first; new entries are staged under the second.
# Spark ignores names that start with an underscore.
SUPERSEDED_FOLDER = "_superseded"
STAGING_PREFIX = "_staging-"

_CONCURRENCY = 8
_CALL_BATCH_SIZE = 1024

_WRITE_TOKEN_PATTERN = re.compile("[0-9]{8}_[0-9]{6}-[0-9a-f]{12}")
_own_marks: set[str] = set()


def in_batches(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive batches of at most `size` items."""
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def run_concurrently(func: Callable, items: Iterable) -> None:
    """Run a file system operation on each item in a thread pool, one batch at a time."""
    with ThreadPoolExecutor(_CONCURRENCY) as pool:
        for batch in in_batches(items, _CALL_BATCH_SIZE):
            list(pool.map(func, batch))


def new_write_token() -> str:
    """Generate a unique token for folder names, so this application can identify its own writes."""
    token = f"{_stamp()}-{uuid.uuid4().hex[:12]}"
    _own_marks.add(token)
    return token


def join(root: str, *names: str) -> str:
    """Join path components onto `root`."""
    return "/".join([root.rstrip("/"), *names])


def base_name(location: str) -> str:
    """Return the last component of a path."""
    return location.rstrip("/").rsplit("/", 1)[-1]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def _stamp() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"


class GlobMatches:
    """The paths that matched a glob pattern, kept in the JVM until requested."""

    def __init__(self, jvm: Any, statuses: Any):
        self._count = len(statuses or ())
        if self._count:
            paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            self._paths = jvm.scala.Predef.genericWrapArray(paths)
        self._jvm = jvm

    def __len__(self) -> int:
        return self._count

    def locations(self) -> list[str]:
        """Return the sorted paths. They are joined in the JVM to avoid Py4J calls for each path."""
        return sorted(self._paths.mkString("\0").split("\0")) if self else []

    def write_to(self, stream: Any) -> None:
        """Write the paths to a Java stream, separated by NUL bytes."""
        buffer = self._paths.addString(
            self._jvm.scala.collection.mutable.StringBuilder(), "\0"
        )
        writer = self._jvm.java.io.OutputStreamWriter(stream, "UTF-8")
        writer.append(buffer, 0, buffer.length()).flush()


class FileSystem:
    """A wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def is_file(self, location: str) -> bool:
        return self._fs.isFile(self._path(location))

    def qualified(self, location: str) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(location)).toString()

    def real_name(self, location: str) -> str:
        """Return the base name after resolving `.` and `..`. Raises ValueError for the root."""
        name = self._fs.makeQualified(self._path(location)).getName()
        if name in ("", ".", ".."):
            raise ValueError(f"{location} has no name")
        return name

    def matching(self, pattern: str) -> GlobMatches:
        """Return the files and folders that match a glob pattern."""
        return GlobMatches(self._jvm, self._fs.globStatus(self._path(pattern)))

    def names(self, folder: str) -> list[str]:
        """List a folder's direct children by name, sorted. Empty if the folder doesn't exist."""
        return [
            base_name(path)
            for path in self.matching(join(escape_glob(folder), "*")).locations()
        ]

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(location)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises FileExistsError if the target exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            error_type = FileExistsError if self._fs.exists(target_path) else OSError
            raise error_type(f"could not move {source} to {target}")

    def update_file(self, location: str, replacement: str) -> None:
        """Move `replacement` over a file, atomically where the file system supports it."""
        context, overwrite_options = self._renaming_over
        context.rename(self._path(replacement), self._path(location), overwrite_options)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or folder."""
        copy_args = self._fs, self._path(source), self._fs, self._path(target)
        if not self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, self._conf
        ):
            raise OSError(f"could not copy {source} to {target}")

    def set_aside(self, folder: str, names: Iterable[str]) -> None:
        """Archive entries of a folder by moving them to a timestamped folder in `_superseded`."""
        archive_dir = self.fresh_folder(join(folder, SUPERSEDED_FOLDER), f"{_stamp()}-")
        run_concurrently(
            lambda name: self.move(join(folder, name), join(archive_dir, name)), names
        )

    def remove_if_own(self, folder: str) -> None:
        """Delete a folder only if its name has a token from this application's `new_write_token`."""
        if not _own_marks.isdisjoint(_WRITE_TOKEN_PATTERN.findall(base_name(folder))):
            self._fs.delete(self._path(folder), True)

    def fresh_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder and return its path."""
        folder = join(parent, f"{prefix}{uuid.uuid4().hex}")
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")
        return folder

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self.fresh_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the `with` block exits."""
        folder = self.fresh_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def creating(self, location: str) -> closing:
        """Create a file and return its Java output stream as a context manager."""
        return closing(self._fs.create(self._path(location), False))

    def read_json(self, location: str) -> Any:
        with closing(self._fs.open(self._path(location))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, folder: str, name: str, value: Any) -> None:
        """Create a JSON file atomically. Raises FileExistsError if it already exists."""
        temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
        with self.creating(temp_path) as stream:
            stream.write(json.dumps(value).encode())
        self.move(temp_path, join(folder, name))

    @cached_property
    def _renaming_over(self) -> tuple:
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        return hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf), options
