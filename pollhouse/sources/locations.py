"""Path operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory that can be listed, read and renamed, but not overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size, used to detect when this path is rewritten."""
        status = self._files.getFileStatus(self._hadoop_path)
        return status.getModificationTime(), status.getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return (
            self._relative(self._files.listStatus(self._hadoop_path))
            if self.exists()
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        glob = Location(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
        return self._relative(self._files.globStatus(glob))

    def _relative(self, statuses: object) -> list[str]:
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Serialize as "{a,b}" in the JVM: one Py4J call per path takes minutes for a year of runs.
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        base_path = self._files.makeQualified(self._hadoop_path).toString()
        return sorted(f",{listing[1:-1]}".split(f",{base_path}/")[1:])

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Atomically rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} was written by another run")
        if not self._files.exists(parent := target._hadoop_path.getParent()):
            self._files.mkdirs(parent)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder(Location):
    """A uniquely named directory created by the current run.

    Deletion is restricted to these directories and what the run wrote into them, so an incorrect
    path in an argument or config setting cannot cause data loss.
    """

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._hadoop_path)

    def publish(self, name: str, target: Location, arrival: int | None = None) -> None:
        """Rename an entry of this directory to ``target``, which must not exist yet.

        ``arrival`` sets its modification time, which a streaming file source uses to order files.
        """
        if arrival is not None:
            self._files.setTimes((self / name)._hadoop_path, 1000 * (arrival + 1), -1)
        (self / name).move_to(target)

    def discard(self, name: str | None = None) -> None:
        """Delete the named entry, or the whole directory if no name is given."""
        if name is not None and ("/" in name or name in ("", ".", "..")):
            raise ValueError(f"{name!r} is not an entry of {self}")
        self._files.delete((self if name is None else self / name)._hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Mark the whole directory for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path)
