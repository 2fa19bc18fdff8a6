"""Risk bands and their cut points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.domain import DEFAULT_CUT_POINTS, RISK_BANDS, TARGET_DEFAULT_RATES

# Cut points are clamped to these bounds. A non-increasing one is moved to CUT_STEP above the previous one.
MIN_CUT_POINT = 0.01
MAX_CUT_POINT = 0.99
CUT_STEP = 0.01


def risk_band(
    probability_col: str, cut_points: Sequence[Column | float] = DEFAULT_CUT_POINTS
) -> Column:
    """Return the first band whose cut point is strictly above the probability, or the last band if there is none.

    A null probability yields null. Cut points are applied as given, even if unsorted.
    """
    probability = F.col(probability_col)
    band = F.when(probability < cut_points[0], RISK_BANDS[0])
    for name, cut_point in zip(RISK_BANDS[1:], cut_points[1:]):
        band = band.when(probability < cut_point, name)
    return band.when(probability.isNotNull(), RISK_BANDS[-1])


def normalize_cut_points(cut_points: Sequence[Column | str]) -> list[Column]:
    """Clamp cut points to the bounds and make them strictly increasing, except for ties at the upper bound."""
    normalized: list[Column] = []
    for cut_point in cut_points:
        value = F.least(
            F.greatest(cut_point, F.lit(MIN_CUT_POINT)), F.lit(MAX_CUT_POINT)
        )
        if normalized:
            fallback = F.least(normalized[-1] + CUT_STEP, F.lit(MAX_CUT_POINT))
            value = F.when(value > normalized[-1], value).otherwise(fallback)
        normalized.append(value)
    return normalized


def target_default_rate(band_col: str) -> Column:
    """Return the band's target default rate, or null for an unknown band."""
    cases = " ".join(
        f"WHEN '{name}' THEN {rate}D" for name, rate in TARGET_DEFAULT_RATES.items()
    )
    return F.expr(f"CASE `{band_col}` {cases} END")
