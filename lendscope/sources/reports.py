"""CSV reports for spreadsheets and reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.sources.base import create_empty_df
from lendscope.sources.versions import VersionLog

# Escape quotes by doubling them and preserve whitespace; by default Spark escapes with a backslash and trims on write.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class CsvReport:
    """A versioned report that each run fully replaces. A version is a folder of UTF-8 files, each with a header."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._editions = VersionLog(spark, str(root), grace_replacements=0)

    def location(self) -> str | None:
        """Return the folder of the current version, or None if there is no current version."""
        return next(iter(self._editions.current().folders), None)

    def replace(self, df: DataFrame, *, keep_if_empty: bool = True) -> int:
        """Write a new version and return its row count. If it is empty, unpublish unless ``keep_if_empty`` is set."""
        previous_version = self._editions.current()
        folder = self._editions.new_folder()
        observation = Observation()
        df.observe(observation, F.expr("count(*) AS row_count")).write.options(
            **CSV_WRITE_OPTIONS
        ).csv(folder)
        row_count = observation.get["row_count"]
        if row_count or keep_if_empty:
            self._editions.publish(previous_version, [folder])
        else:
            self._editions.files.discard(folder)
            self.withdraw()
        return row_count

    def amend(self, df: DataFrame, stale_keys_df: DataFrame) -> int:
        """Replace the rows matching ``stale_keys_df`` with ``df``. Unpublish the report if the result is empty."""
        retained_df = self.read(df.schema).join(
            stale_keys_df, stale_keys_df.columns, "left_anti"
        )
        return self.replace(df.unionByName(retained_df), keep_if_empty=False)

    def withdraw(self) -> None:
        """Unpublish the report, leaving it with no current version."""
        previous_version = self._editions.current()
        if previous_version.folders:
            self._editions.publish(previous_version, [])

    def read(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from the current version. Empty strings and missing columns read as null."""
        folder = self.location()
        if folder is None:
            return create_empty_df(self._spark, schema)
        raw_df = self._spark.read.options(**CSV_READ_OPTIONS, lineSep="\n").csv(folder)
        raw_columns = (
            F.col(f"`{name}`") if name in raw_df.columns else F.lit(None)
            for name in schema.names
        )
        return raw_df.select(
            *(
                column.cast(field.dataType).alias(field.name)
                for column, field in zip(raw_columns, schema)
            )
        )
