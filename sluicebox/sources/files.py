"""Paths on any file system Spark is configured for: local, HDFS or an object store."""

import copy
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Spark ignores names that start with an underscore or a dot.
_VISIBLE_FILES_GLOB = "[!_.]*"


class Location:
    """A file or directory accessed through the Hadoop FileSystem API. For metadata and small text files only."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._handle = f"{self.path}/{name}", self._handle.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_path, other_path = (
            f"{loc._system.makeQualified(loc._handle).toString().rstrip('/')}/"
            for loc in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's visible entries."""
        return sorted(
            status.getPath().getName() for status in self._matches(_VISIBLE_FILES_GLOB)
        )

    def count(self, pattern: str = _VISIBLE_FILES_GLOB) -> int:
        """Count the entries under the directory that match a glob pattern (by default, its visible entries)."""
        return len(self._matches(pattern))

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def remove_temporary_folder(self) -> None:
        """Immediately delete a directory created by `make_temporary_folder`. Other paths raise `PermissionError`."""
        if not self._system.cancelDeleteOnExit(self._handle):
            raise PermissionError(
                f"{self.path} is not a temporary folder of this application"
            )
        self._system.delete(self._handle, True)

    def move_to(self, destination: "Location") -> None:
        if destination.exists() or not self._system.rename(
            self._handle, destination._handle
        ):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def modified(self) -> int:
        return self._system.getFileStatus(self._handle).getModificationTime()

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._handle, epoch_millis, -1)

    def write_note(self, text: str) -> None:
        """Write a short string to the file, overwriting any existing content."""
        stream = self._system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str:
        """Read the text written by `write_note`."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus((self / pattern)._handle) or []
