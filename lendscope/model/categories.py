"""Lookup tables that map each category to a value such as a weight, position or count.

City and collateral are free text, so their cardinality grows with the portfolio. The categories are therefore stored
in a DataFrame and joined, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import skew_aware_join, materialize_unless_small

MAX_BROADCAST_BYTES = 64 * 1024**2
# Estimated in-memory size of one category table row when broadcast.
ROW_BYTES = "96 + coalesce(octet_length(category), 0)"


@dataclass(frozen=True)
class CategoryTable:
    """Lookup table. ``rows`` is unique on ``(feature, category)``, and ``size_bytes`` is its total ``ROW_BYTES``."""

    rows: DataFrame
    size_bytes: int

    def attach(
        self, loans: DataFrame, features: Sequence[str], value_col: str
    ) -> DataFrame:
        """Add ``<value_col>_<feature>`` for each feature with a null-safe join. Unknown categories get null."""
        if self.size_bytes > MAX_BROADCAST_BYTES:
            return self._attach_feature_by_feature(loans, features, value_col)
        # Include the feature name in the join key so that all joins reuse a single broadcast table.
        lookup = F.broadcast(
            self.rows.selectExpr("concat_ws('=', feature, category)", value_col)
        )
        for name in features:
            feature_lookup = lookup.toDF(f"key_{name}", f"{value_col}_{name}")
            loans = loans.join(
                feature_lookup,
                F.expr(f"concat_ws('=', '{name}', {name}) = key_{name}"),
                "left",
            )
        return loans.drop(*(f"key_{name}" for name in features))

    def _attach_feature_by_feature(
        self, loans: DataFrame, features: Sequence[str], value_col: str
    ) -> DataFrame:
        """Join each feature separately. Low-cardinality features are broadcast; the rest use a skew-aware join."""
        result = loans
        for name in features:
            lookup = (
                self.rows.filter(f"feature = '{name}'")
                .select("category", value_col)
                .toDF(name, f"{value_col}_{name}")
            )
            result = skew_aware_join(
                result,
                materialize_unless_small(lookup),
                name,
                "left",
                nulls_match=True,
                keys_like=loans,
            )
        return result
