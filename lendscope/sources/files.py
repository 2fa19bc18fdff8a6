"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write Parquet without a ``_SUCCESS`` marker, since readers only get the path after the write completes."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._columns_by_schema: dict[str, list[str]] = {}

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(self._fs.getConf(), self._path(path))
            .getFileMetaData()
            .getSchema()
        )
        cache_key = schema.toString()
        if cache_key not in self._columns_by_schema:
            self._columns_by_schema[cache_key] = [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        return self._columns_by_schema[cache_key]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        return self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = self.new_name(path.rpartition("/")[0], "_draft")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        created = not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        )
        self.discard(temp_path)
        return created

    def new_name(self, parent: str, prefix: str) -> str:
        """Generate a unique path under ``parent``. ``discard`` only deletes paths generated here."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._made.add(path)
        return path

    def new_folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = self.new_name(parent, prefix)
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def discard(self, path: str) -> None:
        """Recursively delete a path generated by this instance. Any other path is ignored."""
        if path in self._made:
            self._made.remove(path)
            self._fs.delete(self._path(path), True)
