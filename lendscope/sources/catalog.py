"""Source tables and views registered in the Spark catalog, in any storage format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendscope.errors import UnreadableTableError
from lendscope.schemas import TableSpec
from lendscope.sources.base import Source


class Catalog(Source):
    """A source for the tables in one ``namespace``. ``table_names`` maps default table names to their catalog names.

    The catalog stores each table's physical layout. If loans, repayments and scores are bucketed identically by
    ``loan_id``, the rollup and the joins between them need no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = "",
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._prefix = f"{namespace}." if namespace else ""
        self._table_names = dict(table_names or {})

    def read(self, spec: TableSpec) -> DataFrame:
        qualified_name = self._prefix + self._table_names.get(spec.name, spec.name)
        try:
            # Spark caches file listings, and a long-running job must see files added by other writers.
            self.spark.catalog.refreshTable(qualified_name)
            df = self.spark.table(qualified_name)
        except AnalysisException as error:
            raise UnreadableTableError(
                f"Cannot read table {qualified_name} from the catalog"
            ) from error
        return df.selectExpr(*spec.named(qualified_name).conformed(df.columns))

    def verify(self, *specs: TableSpec) -> None:
        for spec in specs:
            self.read(spec)
