"""Source and table protocols used by jobs and implemented by Parquet folders, stores and databases."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.schemas import TableSpec

DELETE_FLAG_COLUMN = "is_deleted"


class Source(Protocol):
    """Read access to a set of tables."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows with its declared schema. Raises if a required column is missing."""

    def verify(self, *specs: TableSpec) -> None:
        """Raise unless each table is readable and has its declared columns."""

    def state(self, spec: TableSpec) -> Hashable | None:
        """Return a token that changes whenever the table's rows do, without scanning them. None if unavailable."""
        return None

    def changes(
        self,
        spec: TableSpec,
        old_state: Any,
        new_state: Any,
        *,
        additions_only: bool = False,
    ) -> DataFrame | None:
        """Return a superset of the rows inserted, updated or deleted between two states, or None if unknown."""
        return None


class Table(Protocol):
    """A table with atomic writes. Assumes a single writer at a time."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table."""

    def merge(
        self, upserts: DataFrame | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``. No key may appear in both."""


class WritableSource(Source, Protocol):
    """Read and write access to a set of tables."""

    def table(self, spec: TableSpec) -> Table: ...


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns_sql} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def build_change_set(
    spark: SparkSession,
    spec: TableSpec,
    upserts: DataFrame | None,
    deletes: DataFrame | None,
) -> DataFrame:
    """Union upserts and deletes into one DataFrame with the table's columns and a delete flag."""
    upserts_df = create_empty_df(spark, spec.schema) if upserts is None else upserts
    changes_df = upserts_df.selectExpr(*spec.columns, f"false AS {DELETE_FLAG_COLUMN}")
    if deletes is None:
        return changes_df
    return changes_df.unionByName(
        deletes.selectExpr(*spec.key, f"true AS {DELETE_FLAG_COLUMN}"),
        allowMissingColumns=True,
    )
