"""Manage directories and small JSON files on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> dict:
        with closing(self._files.open(self._child(name))) as stream:
            return json.loads(stream.readAllBytes())

    def publish_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._path, name)


class UniqueFolder(Folder):
    """A uniquely named directory that only its creator may remove."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(UniqueFolder):
    """A newly created directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "temporary-")
        self.create()
        self._files.deleteOnExit(self._path)
