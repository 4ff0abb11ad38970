"""Directory and metadata file operations on any file system that Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths sorted by name, fetching them from the JVM in a single call."""
        matches = self._system.globStatus(self._path(pattern))
        return (
            []
            if matches is None
            else sorted(
                self._as_sequence(self._paths_of(matches)).mkString("\n").splitlines()
            )
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        return self._system.createNewFile(self._path(path))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created in this run."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        return json.loads(self.read_text(path)) if self.exists(path) else None

    def write_json_once(self, path: str, content: Any) -> Any:
        """Atomically write a JSON file if it does not exist. Return the stored content."""
        if self.exists(path):
            return self.read_json(path)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
        return content
