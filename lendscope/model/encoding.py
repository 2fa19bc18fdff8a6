"""Feature encoding: standardize numeric features and one-hot encode categorical features."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import ALL_FEATURES, LABEL, NUMERIC_FEATURES, FeatureSet
from lendscope.model.categories import ROW_BYTES, CategoryTable
from lendscope.operators.ordered import with_row_numbers

# Squaring values above _HUGE could overflow, so they are scaled by _SHRINK before their moments are computed.
# Both are powers of two, so scaling loses no precision.
_HUGE, _SHRINK = 2.0**400, 2.0**-600


class Scale(NamedTuple):
    """Standardization parameters for a numeric feature, applied as ``(value - center) / spread``."""

    center: float
    spread: float


class Moments(NamedTuple):
    """Summary statistics for one feature in one group of loans, which can be pooled across groups."""

    loans: int
    mean: float
    deviation: float
    lowest: float
    highest: float


def compute_moments_by_group(
    loans: DataFrame, features: Sequence[str], group_expr: str
) -> dict[Any, list[Moments]]:
    """Compute each feature's moments, grouped by ``group_expr``, a low-cardinality SQL expression."""
    values_sql = f"CAST(array({', '.join(features)}) AS array<double>)"
    mean_sql, stddev_sql = (
        f"if(max(abs(value)) > {_HUGE}D, {agg_func}(value * {_SHRINK}D) / {_SHRINK}D, {agg_func}(value))"
        for agg_func in ("avg", "stddev_pop")
    )
    per_feature = (
        loans.selectExpr(
            f"{group_expr} AS part", f"posexplode({values_sql}) AS (place, value)"
        )
        .groupBy("place", "part")
        .agg(
            F.expr(
                f"struct(count(*), {mean_sql}, {stddev_sql}, min(value), max(value))"
            )
        )
    )
    moments = defaultdict(list)
    for _, group_key, stats in sorted(per_feature.collect(), key=lambda row: row.place):
        moments[group_key].append(Moments(*stats))
    return moments


def compute_pooled_scales(group_moments: Sequence[Sequence[Moments]]) -> list[Scale]:
    """Compute each feature's mean and population standard deviation across all groups.

    A constant feature gets a spread of 1 and standardizes to exactly 0.
    """
    scales = []
    for feature_moments in zip(*group_moments):
        counts, means, stddevs, minimums, maximums = np.array(feature_moments).T
        magnitude = 2.0 ** (math.frexp(max(-minimums.min(), maximums.max()))[1] - 1)
        mean = magnitude * np.average(means / magnitude, weights=counts)
        variances = (stddevs / magnitude) ** 2 + (
            means / magnitude - mean / magnitude
        ) ** 2
        stddev = magnitude * math.sqrt(np.average(variances, weights=counts))
        has_variance = minimums.min() < maximums.max() and stddev > 0
        scales.append(
            Scale(float(mean), stddev)
            if has_variance
            else Scale(float(minimums.min()), 1.0)
        )
    return scales


def fit_scales(
    loans: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, Scale]:
    """Fit each feature's scale on all loans. Empty input produces identity scales."""
    scales = compute_pooled_scales(
        list(compute_moments_by_group(loans, features, "true").values())
    )
    return dict(zip(features, scales or [Scale(0.0, 1.0)] * len(features)))


def standardize(loans: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Standardize the given columns and store each scale in the column metadata, which Parquet preserves."""
    scaled_columns = {
        name: F.expr(f"({name} - {scale.center}D) / {scale.spread}D").alias(
            name, metadata=scale._asdict()
        )
        for name, scale in scales.items()
    }
    return loans.select(
        *(scaled_columns.get(name, f"`{name}`") for name in loans.columns)
    )


def get_scales(standardized: DataFrame) -> dict[str, Scale]:
    """Read the scales applied by ``standardize`` from the column metadata, for use on new loans."""
    return {
        field.name: Scale(**field.metadata)
        for field in standardized.schema
        if "spread" in field.metadata
    }


def count_categories(
    loans: DataFrame, features: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count ``loans`` and ``defaults`` by feature, category (including null) and ``group_cols``."""
    map_sql = f"CAST(map({', '.join(f'{name!r}, {name}' for name in features)}) AS map<string, string>)"
    return (
        loans.selectExpr(
            LABEL, *group_cols, f"explode({map_sql}) AS (feature, category)"
        )
        .groupBy("feature", "category", *group_cols)
        .agg(F.expr("count(*) AS loans"), F.expr(f"count_if({LABEL} = 1) AS defaults"))
    )


def index_categories(
    loans: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Return ``count_categories`` with each category's ``position`` in the feature vector. Rare categories are kept.

    Positions start after the numeric features, ordered by feature, then by category code point with nulls last.
    """
    feature_order = F.expr(f"find_in_set(feature, '{','.join(features.categorical)}')")
    sort_keys = [feature_order, F.asc_nulls_last("category")]
    counts = count_categories(loans, features.categorical)
    return with_row_numbers(
        counts, sort_keys, "position", first=len(features.numeric)
    ).select("position", *counts.columns)


@dataclass(frozen=True)
class Vocabulary:
    """The categories seen in training, and each feature's range of positions in the feature vector."""

    features: FeatureSet
    table: CategoryTable
    spans: Mapping[str, range]

    @classmethod
    def learn(cls, loans: DataFrame, features: FeatureSet = ALL_FEATURES) -> Vocabulary:
        category_index = index_categories(loans, features)
        per_feature = category_index.groupBy("feature").agg(
            F.expr("min(position) AS first"),
            F.expr("max(position) AS last"),
            F.expr(f"sum({ROW_BYTES}) AS size"),
        )
        feature_stats = per_feature.collect()
        spans = {row.feature: range(row.first, row.last + 1) for row in feature_stats}
        return cls(
            features,
            CategoryTable(category_index, sum(row.size for row in feature_stats)),
            spans,
        )

    @property
    def input_size(self) -> int:
        return len(self.features.numeric) + sum(map(len, self.spans.values()))

    def locate(self, loans: DataFrame) -> DataFrame:
        """Add ``position_<feature>`` for each categorical feature. Categories unseen in training get null."""
        return self.table.attach(loans, self.features.categorical, "position")


def encode(
    df: DataFrame,
    scales: Mapping[str, Scale],
    vocabulary: Vocabulary,
    *passthrough_cols: str,
) -> DataFrame:
    """Encode each row as a vector of length ``input_size``: standardized ``numerics`` and one-hot ``hot_positions``."""
    positions_sql = ", ".join(
        f"position_{name}" for name in vocabulary.features.categorical
    )
    return standardize(vocabulary.locate(df), scales).selectExpr(
        *passthrough_cols,
        f"{vocabulary.input_size} AS input_size",
        f"array({', '.join(scales)}) AS numerics",
        f"array_compact(array({positions_sql})) AS hot_positions",
    )
