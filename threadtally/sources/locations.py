"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a path must name a file or a folder below the root")

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist.

        The listing is fetched from the JVM as one string because a stream lists its commits in
        every batch, and thousands of per-name Py4J calls would take longer than the batch itself.
        """
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def parquet_rows(self) -> int:
        """Read the row count from a Parquet file's footer without running a Spark job."""
        package = "org.apache.parquet"
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        input_file = self._java(f"{package}.hadoop.util.HadoopInputFile").fromPath(
            self._path, hadoop_conf
        )
        options = (
            self._java(f"{package}.HadoopReadOptions")
            .builder(hadoop_conf, self._path)
            .build()
        )
        reader = self._java(f"{package}.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, text: str = "") -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A folder with a unique random name. These are the only paths that the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)
