"""Folder-level operations on any file system that Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the direct children that start with ``prefix``."""
        if not self.exists():
            return []
        # Fetch all child paths from the JVM in one call, formatted as "{URI/a,URI/b}".
        jvm = self._spark._jvm
        statuses = self._system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{joined_paths[1:-1]}".split(f",{self.uri.removesuffix('/')}/")[1:]
        if len(names) != len(statuses):
            raise OSError(f"the children of {self.uri} are listed under another path")
        return sorted(name for name in names if name.startswith(prefix))

    def file_count(self) -> int:
        """Count the files under the folder recursively."""
        return self._system.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._system.create(self._new_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
