"""Source tables stored in one folder as ``<table>.<format>``, each a single file or a folder of files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lendscope.errors import UnreadableTableError
from lendscope.schemas import TableSpec, require_columns
from lendscope.sources.files import FileSystem, list_input_files, literal_pattern
from lendscope.sources.reports import CSV_READ_OPTIONS

FILE_FORMATS = ("parquet", "orc", "csv")
# Maximum number of files whose schemas are read concurrently.
FILES_AT_ONCE = 32
# Maximum files per micro-batch, which limits the work lost to a failure while processing a backlog.
DEFAULT_FILES_PER_BATCH = 1000

# The path, size and modification time of each file in a table.
FileMetadataSet = frozenset[tuple[str, int, int]]


@dataclass(frozen=True)
class StreamInput:
    """A streaming DataFrame and an input validation callback that raises if a micro-batch must not be processed."""

    rows: DataFrame
    check: Callable[[], None] = lambda: None


class TableFolder:
    """A read-only source of file-based tables.

    With an explicit schema, a column missing from a file would read as all null, and missing arrears data would be
    scored as no arrears. Each file's columns are therefore validated once before its rows are used.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self._options = CSV_READ_OPTIONS if file_format == "csv" else {}
        self._sound_files: dict[TableSpec, set[str]] = {}

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.{self.file_format}"

    def read(self, spec: TableSpec) -> DataFrame:
        df = self._load(spec, self.path(spec))
        self._require_columns(spec, list_input_files(df))
        return df

    def read_as_supplied(self, spec: TableSpec) -> DataFrame:
        """Read the table with its files' own schema. A required column present in one file must be present in all."""
        with self._opening(spec):
            df = self.spark.read.load(
                self.path(spec), self.file_format, mergeSchema=True, **self._options
            )
        self._require_columns(
            spec.needing(*set(spec.needed).intersection(df.columns)),
            list_input_files(df),
        )
        return df

    def stream(
        self, spec: TableSpec, max_files_per_batch: int | None = DEFAULT_FILES_PER_BATCH
    ) -> StreamInput:
        """Read the table as a file stream: existing files first, then new files as they arrive."""
        self.verify(spec)
        path = self.path(spec)
        if FileSystem(self.spark, path).is_file(path):
            # A file stream source needs a folder or a glob pattern, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        rate_limit_options = (
            {"maxFilesPerTrigger": str(max_files_per_batch)}
            if max_files_per_batch
            else {}
        )
        with self._opening(spec):
            stream_df = self.spark.readStream.load(
                path,
                self.file_format,
                spec.schema,
                **self._options,
                **rate_limit_options,
            )
        return StreamInput(stream_df, partial(self.verify, spec))

    def verify(self, *specs: TableSpec) -> None:
        for spec in specs:
            self.read(spec)

    def state(self, spec: TableSpec) -> FileMetadataSet:
        """Return the metadata of the table's files without opening them."""
        with self._opening(spec):
            files_df = self.spark.read.load(self.path(spec), "binaryFile")
            files_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
            return frozenset(
                map(
                    tuple,
                    files_df.selectExpr(
                        "path", "length", "unix_micros(modificationTime)"
                    ).collect(),
                )
            )

    def changes(
        self,
        spec: TableSpec,
        old_state: FileMetadataSet,
        new_state: FileMetadataSet,
        *,
        additions_only: bool = False,
    ) -> DataFrame | None:
        """Return the rows of newly added files, or None if any file was deleted or overwritten."""
        if old_state <= new_state:
            return self._load(
                spec, [literal_pattern(path) for path, _, _ in new_state - old_state]
            )
        self._sound_files.pop(spec, None)
        return None

    def _load(self, spec: TableSpec, paths: str | list[str]) -> DataFrame:
        with self._opening(spec):
            return self.spark.read.load(
                paths, self.file_format, spec.schema, **self._options
            )

    def _require_columns(self, spec: TableSpec, paths: Sequence[str]) -> None:
        validated_paths = self._sound_files.setdefault(spec, set())
        new_paths = [path for path in paths if path not in validated_paths]
        is_parquet = self.file_format == "parquet"
        read_columns = (
            FileSystem(self.spark, self.folder).parquet_columns
            if is_parquet
            else self._inferred_columns
        )
        common_columns = set(spec.needed)
        with self._opening(spec), ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            for path, columns in zip(
                new_paths,
                (pool.map if len(new_paths) > 1 else map)(read_columns, new_paths),
            ):
                # Skip empty CSV files, which have no header or rows. Partition columns are parsed from the path.
                if columns:
                    common_columns &= {
                        name.lower()
                        for name in (*columns, *re.findall(r"/(\w+)=", path))
                    }
        require_columns(common_columns, spec.needed, table=spec.name)
        validated_paths.update(new_paths)

    def _inferred_columns(self, path: str) -> list[str]:
        return self.spark.read.load(
            literal_pattern(path), self.file_format, **self._options
        ).columns

    @contextmanager
    def _opening(self, spec: TableSpec) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(
                f"Cannot read table {spec.name} at {self.path(spec)}"
            ) from error
