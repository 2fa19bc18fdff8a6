"""Parquet tables with atomic append and merge operations."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from lendscope.errors import UnreadableTableError
from lendscope.schemas import TableSpec, require_columns
from lendscope.sources.base import (
    DELETE_FLAG_COLUMN,
    Source,
    build_change_set,
    create_empty_df,
)
from lendscope.sources.files import (
    FileSystem,
    list_input_files,
    literal_pattern,
    write_parquet,
)
from lendscope.sources.folder import TableFolder
from lendscope.sources.versions import Version, VersionLog

# Once a table has this many base folders or delta layers, the next write triggers a compaction first.
MAX_FOLDERS = 24
MAX_LAYERS = 8
# Compaction merges the delta layers into the base only when they exceed this fraction of the base size.
MAX_CHANGES_SHARE = 0.2
# An incremental reader that lags by more than this many versions must do a full refresh.
MAX_TRACED_VERSIONS = 256

_APPEND = "append"
_MERGE = "merge"
_REPLACE = "replace"
_COMPACTION = "compaction"
_MANIFEST_FILE = ".files.json"

ProgressMarkers = Mapping[str, int]


class StoredTable:
    """A keyed, merge-on-read table with atomic writes. Each append or merge writes only its own rows to a new folder.

    Merges are stored as delta layers on top of the base data, and reads resolve each key to the latest layer that
    contains it. Writes periodically trigger a compaction first, which leaves the table's contents unchanged.

    A write can include ``marks``, numeric progress markers committed atomically with the rows. Incremental jobs use
    them to track how much of their input has been applied to the table.
    """

    def __init__(self, spark: SparkSession, log: VersionLog, spec: TableSpec):
        self._spark = spark
        self._log = log
        self.spec = spec

    @property
    def version(self) -> int:
        return self._log.current().number

    def mark(self, name: str) -> int | None:
        return self._log.current().details.get("marks", {}).get(name)

    def read(self, *, adopted: bool = True) -> DataFrame:
        """Return a snapshot of the current version; later writes are not visible in it.

        If ``adopted`` is false, exclude rows still stored in the external files the table was initialized from.
        """
        current = self._log.current()
        require_columns(
            current.details.get("columns", self.spec.columns),
            self.spec.needed,
            table=self.spec.name,
        )
        base, layers = self._parts(current)
        return self._applied(
            [path for path in base if adopted or not path.endswith(_MANIFEST_FILE)],
            layers,
        )

    def changes_since(
        self, version: int, *, additions_only: bool = False
    ) -> DataFrame | None:
        """Return the rows written after ``version``, plus a key-only tombstone for each delete.

        Return None if the changes cannot be determined (e.g. after an overwrite), or if ``additions_only`` is set
        and a merge has occurred.
        """
        latest_version, folders = self.version, []
        if latest_version - version > MAX_TRACED_VERSIONS:
            return None
        for commit in map(self._log.version, range(version + 1, latest_version + 1)):
            operation = commit.details.get("write")
            if operation == _APPEND or (operation == _MERGE and not additions_only):
                folders.append(commit.folders[-1])
            elif operation != _COMPACTION:
                return None
        return (
            self._scan(folders) if all(map(self._log.files.exists, folders)) else None
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        current = self._log.current()
        if current.number == 0:
            self._publish(current, _REPLACE, [])

    def adopt(self, files: Sequence[str], root: str) -> None:
        """Replace the table's contents with the given Parquet files under ``root``, referencing them in place."""
        current = self._log.current()
        fs = FileSystem(self._spark, root)
        folder = (
            fs.absolute(root).rpartition("/")[0]
            if fs.is_file(root)
            else fs.absolute(root)
        )
        manifest = self._log.new_folder() + _MANIFEST_FILE
        self._log.files.create_text(
            manifest,
            json.dumps({"folder": folder, "bytes": fs.size(root), "files": files}),
        )
        self._publish(current, _REPLACE, [manifest] if files else [])

    def replace(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        current = self._log.current()
        self._publish(
            current, _REPLACE, [self._write(df.select(self.spec.columns))], marks=marks
        )

    def append(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        current = self._compacted()
        base, layers = self._parts(current)
        if layers:
            # An existing layer may have deleted one of these keys, so the rows must go in a newer layer.
            layers.append(
                self._write(build_change_set(self._spark, self.spec, df, None))
            )
        else:
            base.append(self._write(df.select(self.spec.columns)))
        self._publish(current, _APPEND, base, layers, marks)

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        marks: ProgressMarkers | None = None,
    ) -> None:
        current = self._compacted()
        base, layers = self._parts(current)
        if current.folders:
            layers.append(
                self._write(build_change_set(self._spark, self.spec, upserts, deletes))
            )
        else:
            base.append(
                self._write(
                    build_change_set(self._spark, self.spec, upserts, None).drop(
                        DELETE_FLAG_COLUMN
                    )
                )
            )
        self._publish(current, _MERGE, base, layers, marks)

    def _compacted(self) -> Version:
        """Compact the table if it has too many base folders or delta layers, then return the current version."""
        current = self._log.current()
        base, layers = self._parts(current)
        if len(base) >= MAX_FOLDERS:
            base.sort(key=self._size, reverse=True)
            base[MAX_FOLDERS // 2 :] = [
                self._write(self._scan(base[MAX_FOLDERS // 2 :]).hint("rebalance"))
            ]
        elif len(layers) >= MAX_LAYERS:
            sizes = list(map(self._size, layers))
            if sum(sizes) > MAX_CHANGES_SHARE * sum(map(self._size, base)):
                base = [self._write(self._applied(base, layers))]
                layers = []
            else:
                # To limit write amplification, compact a layer only together with at least as much newer data.
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(layers) - 2,
                )
                layers[start:] = [self._write(self._newest(layers[start:]))]
        else:
            return current
        self._publish(current, _COMPACTION, base, layers)
        return self._log.current()

    def _applied(self, base: Sequence[str], layers: Sequence[str]) -> DataFrame:
        if not layers:
            return self._scan(base)
        unchanged = self._scan(base).join(
            self._scan(layers).select(self.spec.key), self.spec.key, "left_anti"
        )
        return unchanged.unionByName(
            self._newest(layers)
            .filter(f"NOT {DELETE_FLAG_COLUMN}")
            .drop(DELETE_FLAG_COLUMN)
        )

    def _newest(self, layers: Sequence[str]) -> DataFrame:
        """Return the latest change for each key across the given delta layers."""
        schema = self.spec.schema.add(DELETE_FLAG_COLUMN, BooleanType())
        dfs = [self._spark.read.schema(schema).parquet(layer) for layer in layers]
        if len(dfs) == 1:
            return dfs[0]
        changes = reduce(
            DataFrame.union,
            (df.selectExpr("*", f"{i} AS layer") for i, df in enumerate(dfs)),
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.spec.key)} ORDER BY layer DESC) AS layer_age"
        return (
            changes.selectExpr("*", rank_expr)
            .filter("layer_age = 1")
            .select(schema.names)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.spec.schema
        folders = [path for path in paths if not path.endswith(_MANIFEST_FILE)]
        dfs = [self._spark.read.schema(schema).parquet(*folders)] if folders else []
        for manifest in (
            self._listing(path) for path in paths if path.endswith(_MANIFEST_FILE)
        ):
            reader = self._spark.read.schema(schema).option(
                "basePath", manifest["folder"]
            )
            dfs.append(
                reader.parquet(*map(literal_pattern, manifest["files"])).select(
                    schema.names
                )
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self._spark, schema)
        )

    def _listing(self, path: str) -> dict[str, Any]:
        return json.loads(self._log.files.read_text(path))

    def _size(self, path: str) -> int:
        return (
            self._listing(path)["bytes"]
            if path.endswith(_MANIFEST_FILE)
            else self._log.files.size(path)
        )

    def _write(self, df: DataFrame) -> str:
        folder = self._log.new_folder()
        write_parquet(df, folder)
        return folder

    def _publish(
        self,
        previous: Version,
        operation: str,
        base: Sequence[str],
        layers: Sequence[str] = (),
        marks: ProgressMarkers | None = None,
    ) -> None:
        marks = {**previous.details.get("marks", {}), **(marks or {})}
        details = {
            "write": operation,
            "layers": len(layers),
            "columns": self.spec.columns,
            "marks": marks,
        }
        self._log.publish(previous, [*base, *layers], details)

    @staticmethod
    def _parts(version: Version) -> tuple[list[str], list[str]]:
        """Split a version's folders into base folders and delta layers, with the oldest layer first."""
        num_base = len(version.folders) - version.details.get(
            "layers", version.details.get("ends_with_changes", 0)
        )
        return list(version.folders[:num_base]), list(version.folders[num_base:])


class Store:
    """A folder with one subfolder per stored table. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._logs: dict[str, VersionLog] = {}

    def table(self, spec: TableSpec) -> StoredTable:
        if spec.name not in self._logs:
            self._logs[spec.name] = VersionLog(self.spark, f"{self.root}/{spec.name}")
        return StoredTable(self.spark, self._logs[spec.name], spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def verify(self, *specs: TableSpec) -> None:
        for spec in specs:
            if self.table(spec).version == 0:
                raise UnreadableTableError(
                    f"The store at {self.root} has no table {spec.name}"
                )

    def state(self, spec: TableSpec) -> int:
        return self.table(spec).version

    def changes(
        self,
        spec: TableSpec,
        old_state: int,
        new_state: int,
        *,
        additions_only: bool = False,
    ) -> DataFrame | None:
        return self.table(spec).changes_since(old_state, additions_only=additions_only)

    def adopt(self, source: Source, *specs: TableSpec) -> Store:
        """Initialize missing tables from a snapshot of ``source``. Files added to the source later are not included.

        Parquet files are referenced in place, never copied or modified.
        """
        for spec in specs:
            table = self.table(spec)
            if table.version:
                continue
            df = source.read(spec)
            if isinstance(source, TableFolder) and source.file_format == "parquet":
                table.adopt(list_input_files(df), source.path(spec))
            else:
                table.replace(df)
        return self
