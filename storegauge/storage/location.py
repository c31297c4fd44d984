"""Path utilities for any Hadoop-compatible file system configured on the Spark session."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, used for listings and small files. Bulk data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def last(self, pattern: str) -> "Location | None":
        """Return the last entry by name in this folder that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return self / matches[-1].getPath().getName() if len(matches) else None

    def _matches(self, pattern: str):
        """Return glob matches in name order. They stay in the JVM, as the list may be very large."""
        file_system, path = (self / pattern).hadoop()
        return file_system.globStatus(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toUri().toString()

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        file_system, path = self.hadoop()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )


class VersionLog:
    """An append-only log of numbered JSON entries. The latest entry is the current state."""

    def __init__(self, folder: Location):
        self.folder = folder

    def latest(self) -> dict | None:
        latest_file = self.folder.last("[0-9]*.json")
        return latest_file.read_json() if latest_file else None

    def add(self, entry: dict, after: dict | None) -> dict:
        """Commit the entry that follows ``after``; fails if a concurrent writer committed first."""
        entry = entry | {"number": after["number"] + 1 if after else 1}
        (self.folder / f"{entry['number']:010d}.json").create_json(entry)
        return entry
