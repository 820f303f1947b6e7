"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on a Hadoop file system, such as HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")(path)
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        statuses = self._matches(pattern)
        if len(statuses) == 0:
            return []
        paths = _to_string_list(
            self._spark, self._hadoop("fs.FileUtil").stat2Paths(statuses)
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def read_json(self) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file atomically, so readers see either the old or the new version."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(bytearray(json.dumps(content, default=str).encode()))
        finally:
            stream.close()
        self._swap_in(temp_path)

    def copy_from(self, source: Location) -> None:
        """Copy ``source`` to this path atomically, so readers never see a partial file."""
        temp_path = self._path.suffix(".draft")
        self._hadoop("io.IOUtils").copyBytes(
            source._system.open(source._path),
            self._system.create(temp_path, True),
            self._settings,
        )
        self._swap_in(temp_path)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    def _matches(self, pattern: str) -> Any:
        if not self.exists():
            return []
        return self._system.listStatus(
            self._path, self._hadoop("fs.GlobFilter")(pattern)
        )

    def _swap_in(self, temp_path: Any) -> None:
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(temp_path, self._path, options)


class ManagedFolder(Location):
    """A folder that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``df.inputFiles()``, without the per-file Py4J overhead."""
    return _to_string_list(df.sparkSession, df._jdf.inputFiles())


def can_upload_local_files(spark: SparkSession) -> bool:
    """Return whether Hadoop can copy from local disk, which fails with a raw local file system."""
    required_class = "org.apache.hadoop.fs.LocalFileSystem"
    return is_instance_of(
        spark.sparkContext._gateway, Location(spark, "file:///")._system, required_class
    )


def _to_string_list(spark: SparkSession, java_array: Any) -> list[str]:
    # Joining in the JVM takes one Py4J call instead of two per element.
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []
