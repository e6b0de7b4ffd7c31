"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> set[str]:
        """Return the entry names in this directory, or an empty set if it does not exist."""
        if not self.exists():
            return set()
        return {
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        }

    def copy_to(self, destination: str) -> None:
        """Copy a small file or directory to a new path on the same file system."""
        target = SharedPath(self._spark, destination)._path
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(self._files, self._path, self._files, target, False, self._files.getConf())

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write in-memory bytes to the file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory that is deleted when the Spark application exits.

    This is the only kind of path that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
