"""Path utilities for any file system the session can access: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory path, with the file system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return _get_jvm_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(
            path.rpartition("/")[2] for path in _to_string_list(self.spark, paths)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_note(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not create {target}")

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Like ``new_temporary_folder``, but delete the directory when the ``with`` block exits."""
        temp_dir = self.new_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)


def input_files(df: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return list(map(unquote, _to_string_list(df.sparkSession, df._jdf.inputFiles())))


def input_file_table(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file URIs in a ``path`` column, without copying the list out of the JVM."""
    spark = df.sparkSession
    paths = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    path_dataset = spark._jsparkSession.createDataset(
        paths, _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(path_dataset.toDF(), spark).toDF("path")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array in one call. Iterating like ``DataFrame.inputFiles`` takes minutes for a million files."""
    joined = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []
