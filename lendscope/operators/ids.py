"""Exact membership and duplicate checks on very large sets of ids.

Ids are sequential, so they pack well into bitmaps of 64 consecutive values. Each task builds its bitmaps before the
shuffle, which reduces the shuffled rows by up to 64x. Sparse ids give the same results without the reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    materialize_unless_small,
    prefilter_by_keys,
)
from lendscope.sources.scratch import Scratch

_BLOCK_COLUMN = "id_block"


def flag_existing_keys(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    flag_col: str,
    keys_like: DataFrame | None = None,
    work: Scratch | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if ``key`` exists in ``lookup_df``, whose ids must be unique. Null keys never match.

    ``keys_like`` is a DataFrame that contains every key in ``df`` and is cheaper to scan.
    """
    ids = lookup_df.select(key).filter(f"{key} IS NOT NULL")
    if fits_broadcast(ids):
        joined_df = df.join(ids.selectExpr(key, f"true AS {flag_col}"), key, "left")
        return joined_df.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))
    keys_df = df if keys_like is None else keys_like
    bitmaps = materialize_unless_small(
        _bitmaps(prefilter_by_keys(ids, keys_df, key), key).drop("id_count"), work
    )
    joined_df = skew_aware_join(
        df.selectExpr("*", _block(key)),
        bitmaps,
        _BLOCK_COLUMN,
        "left",
        keys_like=keys_df.selectExpr(_block(key)),
    )
    return joined_df.withColumn(
        flag_col, F.expr(f"(id_bits & {_bit(key)} != 0) IS TRUE")
    ).drop(_BLOCK_COLUMN, "id_bits")


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null ids that occur more than once, with their counts in ``copies``.

    Only blocks with more ids than set bits contain duplicates, so a table with none never shuffles individual ids.
    """
    ids = df.select(key).filter(f"{key} IS NOT NULL")
    if not fits_broadcast(ids):
        blocks_with_duplicates = materialize_unless_small(
            _bitmaps(ids, key)
            .filter("id_count > bit_count(id_bits)")
            .select(_BLOCK_COLUMN)
        )
        ids = prefilter_by_keys(
            ids.selectExpr(key, _block(key)), blocks_with_duplicates, _BLOCK_COLUMN
        )
    return ids.groupBy(key).agg(F.expr("count(*) AS copies")).filter("copies > 1")


def _bitmaps(ids: DataFrame, key: str) -> DataFrame:
    blocks = ids.groupBy(F.expr(_block(key)))
    return blocks.agg(
        F.expr(f"bit_or({_bit(key)}) AS id_bits"), F.expr("count(*) AS id_count")
    )


def _block(key: str) -> str:
    return f"shiftright(bigint({key}), 6) AS {_BLOCK_COLUMN}"


def _bit(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"
