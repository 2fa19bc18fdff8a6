"""Count violations of the constraints that a database would enforce but file storage does not."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import to_sql_literals
from lendscope.operators.ids import find_duplicate_ids
from lendscope.schemas import TableSpec


def find_constraint_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the violation count for each constraint. Foreign keys are checked only between the given tables."""
    dfs_by_name = {spec.name: df for spec, df in tables.items()}
    results = []
    for spec, df in tables.items():
        results += [
            _count_value_violations(spec, df),
            _count_unique_violations(spec, df),
        ]
        foreign_keys = (field for field in spec.fields if field.parent in dfs_by_name)
        results += [
            _count_foreign_key_violations(spec, fk.name, df, dfs_by_name[fk.parent])
            for fk in foreign_keys
        ]
    return reduce(DataFrame.union, results).selectExpr("inline(findings)")


def _violation_struct_sql(table: str, column: str, rule: str, count_sql: str) -> str:
    return f"struct('{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {count_sql} AS violations)"


def _value_checks(spec: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield ``(column, rule, violation predicate)`` for each row-level constraint."""
    for field in spec.fields:
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.allowed:
            yield field.name, "allowed_values", f"{field.name} NOT IN ({to_sql_literals(field.allowed)})"
        if field.max_length:
            yield field.name, "max_length", f"char_length({field.name}) > {field.max_length}"


def _count_value_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    structs = (
        _violation_struct_sql(spec.name, column, rule, f"count_if({cond})")
        for column, rule, cond in _value_checks(spec)
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS findings")


def _count_unique_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    (key,) = spec.key
    struct_sql = _violation_struct_sql(
        spec.name, key, "unique", "coalesce(sum(copies), 0L)"
    )
    return find_duplicate_ids(df, key).selectExpr(f"array({struct_sql}) AS findings")


def _count_foreign_key_violations(
    spec: TableSpec, fk_col: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count orphaned rows, aggregating by foreign key before the join to avoid skew."""
    child_counts = (
        child_df.filter(f"{fk_col} IS NOT NULL")
        .groupBy(fk_col)
        .agg(F.expr("count(*) AS children"))
    )
    struct_sql = _violation_struct_sql(
        spec.name, fk_col, "foreign_key", "coalesce(sum(children), 0L)"
    )
    return child_counts.join(parent_df, fk_col, "left_anti").selectExpr(
        f"array({struct_sql}) AS findings"
    )
