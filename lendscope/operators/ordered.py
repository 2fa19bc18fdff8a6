"""Running totals, ranks and row numbers over groups of any size.

A window over an entire group would run in a single task. Instead, rows are range-partitioned into slices. Each slice
is sorted independently and then offset by the totals of the preceding slices, which take only one row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import (
    fits_broadcast,
    materialize_unless_small,
    get_shuffle_partitions,
)
from lendscope.sources.scratch import Scratch

SLICE_COLUMN = "order_slice"
SLICES_PER_PARTITION = 4
MAX_SLICES = 8192


def slice_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Add a slice id that increases with ``value_col``, using quantiles to balance slices even for clustered values.

    The boundaries come from a sketch and affect only how work is distributed, never the results. A DataFrame already
    sliced by this column is returned unchanged, so several metrics can share one sketch.
    """
    if (
        SLICE_COLUMN in df.columns
        and df.schema[SLICE_COLUMN].metadata.get("of") == value_col
    ):
        return df
    spark = df.sparkSession
    num_slices = min(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MAX_SLICES)
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.25 / num_slices,
        inputCol=value_col,
        outputCol=SLICE_COLUMN,
    )
    # Adding zero normalizes -0.0 to 0.0; otherwise the two could fall on opposite sides of a boundary.
    normalized_df = df.withColumn(value_col, F.expr(f"{value_col} + 0D"))
    non_empty_df = normalized_df.select(value_col).union(spark.sql("SELECT 0D"))
    sliced_df = (
        discretizer.fit(non_empty_df)
        .transform(normalized_df)
        .withColumn(SLICE_COLUMN, F.expr(f"coalesce(int({SLICE_COLUMN}), 0)"))
    )
    return sliced_df.withMetadata(SLICE_COLUMN, {"of": value_col})


def slice_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Add a slice id that increases with a 64-bit hash. Hashes are uniformly distributed, so the high bits suffice."""
    return df.withColumn(
        SLICE_COLUMN, F.shiftright(hash_col, 64 - int(math.log2(MAX_SLICES)))
    )


def get_values_at_ranks(
    sliced_df: DataFrame, group_col: str, value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``group_size`` and, for each ``name: rank``, the value at that rank in ascending order.

    Ranks are zero-based, count duplicates, and are given as SQL expressions over ``group_size``. Row counts per slice
    identify the slices that contain the requested ranks, and only those are shuffled and sorted.
    """
    slice_window = f"OVER (PARTITION BY {group_col} ORDER BY {SLICE_COLUMN} ROWS UNBOUNDED PRECEDING)"
    target_slices = (
        sliced_df.groupBy(group_col, SLICE_COLUMN)
        .agg(F.expr("count(*) AS size"))
        .selectExpr(
            "*",
            f"sum(size) {slice_window} - size AS slice_start",
            f"sum(size) OVER (PARTITION BY {group_col}) AS group_size",
        )
        .filter(
            f"exists(array({', '.join(ranks.values())}), rank -> rank >= slice_start AND rank < slice_start + size)"
        )
        .drop("size")
    )
    target_slices = materialize_unless_small(target_slices)
    count_expr = F.expr("count(*) AS size")
    if fits_broadcast(target_slices):
        value_counts = (
            sliced_df.join(target_slices, [group_col, SLICE_COLUMN])
            .groupBy(*target_slices.columns, value_col)
            .agg(count_expr)
        )
    else:
        # With very many groups the join needs a shuffle, so pre-aggregate to keep a frequent value from skewing it.
        value_counts = (
            sliced_df.groupBy(group_col, SLICE_COLUMN, value_col)
            .agg(count_expr)
            .join(target_slices, [group_col, SLICE_COLUMN])
        )
    value_window = f"OVER (PARTITION BY {group_col}, {SLICE_COLUMN} ORDER BY {value_col} ROWS UNBOUNDED PRECEDING)"
    return (
        value_counts.withColumn(
            "start", F.expr(f"slice_start + sum(size) {value_window} - size")
        )
        .groupBy(group_col, "group_size")
        .agg(
            *(
                F.expr(f"max({value_col}) FILTER (WHERE start <= {rank}) AS {name}")
                for name, rank in ranks.items()
            )
        )
    )


def with_descending_running_totals(
    sliced_df: DataFrame, group_col: str, value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` columns for each of ``sum_cols``.

    Running totals go from the highest ``value_col`` down to the current row. Values must be unique within each group.
    """
    slice_window = f"OVER (PARTITION BY {group_col} ORDER BY {SLICE_COLUMN} DESC ROWS UNBOUNDED PRECEDING)"
    offsets = (
        sliced_df.groupBy(group_col, SLICE_COLUMN)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_cols))
        .selectExpr(
            group_col,
            SLICE_COLUMN,
            *(
                f"sum({name}) {slice_window} - {name} AS above_{name}"
                for name in sum_cols
            ),
            *(
                f"sum({name}) OVER (PARTITION BY {group_col}) AS total_{name}"
                for name in sum_cols
            ),
        )
    )
    value_window = f"OVER (PARTITION BY {group_col}, {SLICE_COLUMN} ORDER BY {value_col} DESC ROWS UNBOUNDED PRECEDING)"
    return sliced_df.join(offsets, [group_col, SLICE_COLUMN]).selectExpr(
        *(name for name in sliced_df.columns if name != SLICE_COLUMN),
        *(
            f"above_{name} + sum({name}) {value_window} AS running_{name}"
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    first: int = 1,
    *,
    dtype: str = "int",
    work: Scratch | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given sort order, starting at ``first``.

    The slices here are the range partitions of Spark's distributed sort. Their boundaries are nondeterministic, so the
    sorted rows are materialized before each slice is counted.
    """
    position_exprs = (
        f"spark_partition_id() AS {SLICE_COLUMN}",
        "monotonically_increasing_id() AS serial",
    )
    sorted_df = (work or Scratch(df.sparkSession)).keep(
        df.orderBy(*order_by).selectExpr("*", *position_exprs)
    )
    offsets, next_row_number = [], first
    for partition_id, min_serial, row_count in sorted(
        sorted_df.groupBy(SLICE_COLUMN).agg(F.min("serial"), F.count("*")).collect()
    ):
        offsets += [next_row_number - min_serial] * (partition_id + 1 - len(offsets))
        next_row_number += row_count
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets or [0])})[{SLICE_COLUMN}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{dtype}(serial + {offset_sql}) AS {output_col}"
    )
