"""Quantiles of each model version's predicted probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ordered import slice_by_value, get_values_at_ranks

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def compute_exact_quantiles(
    predictions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``loans`` and ``q<percent>`` per model version, interpolating linearly between the two nearest ranks.

    Spark's built-in exact percentile would collect all of a version's values in a single task.
    """
    sliced_df = slice_by_value(predictions, "prob")
    # Positions are integers scaled by 100, so a rounding error cannot move one off an exact rank.
    positions = {percent: f"{percent} * (group_size - 1)" for percent in percentiles}
    ranks = {
        f"low_{percent}": f"({position}) div 100"
        for percent, position in positions.items()
    }
    ranks |= {
        f"high_{percent}": f"({position} + 99) div 100"
        for percent, position in positions.items()
    }
    quantile_exprs = (
        f"low_{percent} + (high_{percent} - low_{percent}) * (mod({position}, 100) / 100) AS q{percent}"
        for percent, position in positions.items()
    )
    bounds_df = get_values_at_ranks(sliced_df, "model_version", "prob", ranks)
    return bounds_df.selectExpr("model_version", "group_size AS loans", *quantile_exprs)


def count_distinct_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the exact number of distinct probabilities per model version."""
    return predictions.groupBy("model_version").agg(
        F.expr("count(DISTINCT prob) AS distinct_probs")
    )


def compute_approx_quantiles(
    predictions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the quantile and distinct count per model version and percent, in one pass with fixed-size sketches."""
    fractions_sql = ", ".join(f"{percent / 100}D" for percent in percentiles)
    estimates = predictions.groupBy("model_version").agg(
        F.expr("count(*) AS loans"),
        F.expr(
            f"percentile_approx(prob, array({fractions_sql}), {SKETCH_ACCURACY}) AS quantiles"
        ),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(prob), {DISTINCT_SKETCH_BITS})) AS distinct_probs"
        ),
    )
    quantile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), quantiles)"
    )
    return estimates.selectExpr(
        "*", f"explode({quantile_map_sql}) AS (percent, quantile)"
    ).select("model_version", "percent", "loans", "quantile", "distinct_probs")
