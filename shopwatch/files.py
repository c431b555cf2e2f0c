"""File operations for tables and checkpoints on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that don't read the Hadoop config."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        children = self._system.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob `pattern`, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a staging path in this directory, hidden from Spark readers until `publish_as`."""
        return self / f"_draft-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique temporary path in this directory and delete it on exit."""
        temp_path = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield str(temp_path)
        finally:
            self._system.delete(temp_path._path, True)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create the file `name` in this directory, unless it already exists."""
        if not (self / name).exists():
            staging_path = self.draft()
            staging_path.write_text(text)
            staging_path.publish_as(self / name)

    def publish_as(self, target: "Location") -> None:
        """Commit this file or directory by renaming it to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"Could not publish {self} as {target}. Is another job writing there?"
            )


def get_latest_version(base_dir: Location) -> Location | None:
    """Return the path of the latest version in `base_dir`, or None if there are no versions."""
    name = base_dir.last_match("edition=*")
    return base_dir / name if name else None


def publish_version(base_dir: Location, write: Callable[[str], None]) -> Location:
    """Call `write` on a staging path and publish it as the next ``edition=<n>`` in `base_dir`."""
    staging_path = base_dir.draft()
    write(str(staging_path))
    latest_path = get_latest_version(base_dir)
    next_version = int(str(latest_path).rpartition("=")[2]) + 1 if latest_path else 0
    version_path = base_dir / f"edition={next_version:06d}"
    staging_path.publish_as(version_path)
    return version_path
