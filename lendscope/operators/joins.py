"""Join helpers that handle key skew and avoid unnecessary work when one side is small."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from lendscope.sources.scratch import Scratch

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
# Tracking this many keys keeps the sketch's count error below half that fraction, so no hot key is missed.
MAX_SKETCH_KEYS = round(6 / HOT_KEY_SHARE)
# Maximum number of salt values, and therefore tasks, per hot key.
MAX_SALTS = 2048
# Maximum number of id ranges pushed down to a scan.
MAX_KEY_RANGES = 16

_SALT_COLUMN = "join_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``. The estimate is based on file sizes; no job is run."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_unless_small(
    df: DataFrame, work: Scratch | None = None, like: DataFrame | None = None
) -> DataFrame:
    """Materialize ``df`` to scratch storage unless it, or its size proxy ``like``, is small enough to broadcast.

    The optimizer estimates an aggregate or filter to be about as large as its input, and would shuffle the other side
    of a join before discovering that few rows remain. Materialized data has accurate size stats and is computed once.
    """
    if fits_broadcast(df if like is None else like):
        return df
    return (work or Scratch(df.sparkSession)).keep(df)


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_df`` if that can be done without a shuffle.

    This is only an optimization; the caller must still join. With few keys, as in a micro-batch, the scan of a large
    table skips files and row groups outside the key ranges, and only matching rows are shuffled. With many keys,
    ``df`` is returned unchanged.
    """
    if fits_broadcast(df):
        return df
    keys_df = filter_df.select(key)
    if not fits_broadcast(keys_df):
        return df
    if isinstance(keys_df.schema[key].dataType, IntegralType):
        df = df.filter(_build_key_range_predicate(keys_df, key))
    return df.join(keys_df, key, "left_semi").select(df.columns)


def semi_join(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Return only the rows of ``df`` whose key is in ``filter_df``."""
    prefiltered_df = prefilter_by_keys(df, filter_df, key)
    return (
        df.join(filter_df.select(key), key, "left_semi").select(df.columns)
        if prefiltered_df is df
        else prefiltered_df
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join key may be heavily skewed, to ``lookup_df``, whose keys must be unique.

    If either side is within the broadcast threshold, this is a plain join. Otherwise, hot keys are salted to spread
    their rows across tasks, and the matching lookup row is replicated for each salt value.

    ``spread_by`` lists the columns hashed into the salt, which should distinguish rows with the same key (default: all
    atomic columns). ``keys_like`` is a DataFrame that has the same hot keys as ``df`` and is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    lookup_key = f"table_{key}"
    lookup_df = lookup_df.withColumnRenamed(key, lookup_key)
    join_condition = f"{key} {'<=>' if nulls_match else '='} {lookup_key}"
    keys_df = df if keys_like is None else keys_like
    if fits_broadcast(keys_df) or fits_broadcast(lookup_df):
        return df.join(lookup_df, F.expr(join_condition), how).drop(lookup_key)

    hot_key_hashes = _find_hot_key_hashes(keys_df, key)
    num_salts = min(get_shuffle_partitions(df.sparkSession) * 4, MAX_SALTS)
    spread_by = spread_by or [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = F.zeroifnull(
        F.when(
            _key_hash_in(key, hot_key_hashes),
            F.pmod(F.hash(*spread_by), F.lit(num_salts)),
        )
    )
    cast_lookup_key = (
        f"try_cast({lookup_key} AS {df.schema[key].dataType.simpleString()})"
    )
    max_salt = F.when(
        _key_hash_in(cast_lookup_key, hot_key_hashes), num_salts - 1
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        f"table_{_SALT_COLUMN}", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        df.withColumn(_SALT_COLUMN, row_salt)
        .join(
            replicated_df,
            F.expr(f"{join_condition} AND {_SALT_COLUMN} = table_{_SALT_COLUMN}"),
            how,
        )
        .drop(lookup_key, _SALT_COLUMN, f"table_{_SALT_COLUMN}")
    )


def _build_key_range_predicate(keys_df: DataFrame, key: str) -> str:
    """Build a pushdown predicate covering a broadcast-sized set of keys, with ranges split at the largest gaps."""
    ids = np.unique(keys_df.toArrow()[key].drop_null().to_numpy()).astype(np.int64)
    if not len(ids):
        return "false"
    gaps = np.diff(ids.view(np.uint64))
    gap_indices = np.sort(np.argsort(gaps)[::-1][: MAX_KEY_RANGES - 1])
    key_ranges = np.split(ids, gap_indices[gaps[gap_indices] > 1] + 1)
    return " OR ".join(
        f"({key} >= {key_range[0]}L AND {key} <= {key_range[-1]}L)"
        for key_range in key_ranges
    )


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Find hot key hashes in one pass with a fixed-size sketch. Filtering by count avoids replicating other keys."""
    sketch = f"approx_top_k(hash, {round(1 / HOT_KEY_SHARE)}, {MAX_SKETCH_KEYS})"
    top_hashes, row_count = (
        df.select(F.xxhash64(key).alias("hash")).selectExpr(sketch, "count(*)").first()
    )
    return [value for value, count in top_hashes if count >= HOT_KEY_SHARE * row_count]


def _key_hash_in(key: str, hashes: Sequence[int]) -> Column:
    return F.expr(
        f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )
