"""Choose the cut points that bring each model's four risk bands closest to their target default rates.

Predictions are aggregated to one row per model version, holding cumulative loan and default counts at a few candidate
cut points. A band's counts are the difference of two cumulative counts, so the grid search never rescans the loans.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import RISK_BANDS, TARGET_DEFAULT_RATES, CutPoints
from lendscope.functions.bands import MAX_CUT_POINT, MIN_CUT_POINT, normalize_cut_points
from lendscope.functions.text import to_sql_literals
from lendscope.operators.joins import skew_aware_join, materialize_unless_small
from lendscope.operators.quantiles import compute_exact_quantiles

# Percentiles to try as cut points, and the fallback used when no combination is feasible.
CANDIDATE_PERCENTILES = (15, 25, 35, 45, 55, 65, 75, 85)
QUARTILE_PERCENTILES = (25, 50, 75)
ALL_PERCENTILES = tuple(sorted({*CANDIDATE_PERCENTILES, *QUARTILE_PERCENTILES}))
# Each band adds this value divided by its size to the penalty, to discourage small bands.
SMALL_BAND_PENALTY = 0.01

CUT_POINT_COLUMNS = CutPoints._fields


def compute_quartile_cut_points(predictions: DataFrame) -> DataFrame:
    """Return the three quartiles and their normalized cut points for each model version."""
    normalized = normalize_cut_points(
        [f"q{percentile}" for percentile in QUARTILE_PERCENTILES]
    )
    return compute_exact_quantiles(predictions, QUARTILE_PERCENTILES).withColumns(
        dict(zip(CUT_POINT_COLUMNS, normalized))
    )


def compute_candidate_cut_points(predictions: DataFrame) -> DataFrame:
    """Return up to eight ascending candidates per model version, with loan and default counts strictly below each."""
    return (
        _compute_cut_point_stats(predictions)
        .selectExpr("model_version", "posexplode(candidates) AS (index, mark)")
        .selectExpr(
            "model_version",
            "index + 1 AS position",
            "mark.cut AS candidate",
            "mark.loans AS loans_below",
            "mark.defaults AS defaults_below",
        )
    )


def evaluate_cut_point_triples(predictions: DataFrame) -> DataFrame:
    """Return every ascending candidate triple per model version, with its ``verdict`` and, if feasible, ``penalty``."""
    return (
        _with_evaluated_triples(_compute_cut_point_stats(predictions))
        .selectExpr("model_version", "posexplode(triples) AS (index, triple)")
        .selectExpr(
            "model_version",
            "index + 1 AS triple_number",
            *_cut_point_exprs("triple.marks"),
            "triple.verdict",
            "if(triple.verdict = 'feasible', triple.penalty, NULL) AS penalty",
        )
    )


def calibrate(predictions: DataFrame) -> DataFrame:
    """Return the ``method``, three cut points, ``penalty`` and statistics of the four ``bands`` per model version.

    Select the feasible triple with the lowest penalty, breaking ties by the lowest cut points. If none is feasible,
    fall back to the normalized quartiles. Having too few loans, distinct values or candidates needs no separate check,
    as it leaves no feasible triple.
    """
    best_sql = "array_min(filter(triples, triple -> triple.verdict = 'feasible'))"
    return (
        _with_evaluated_triples(_compute_cut_point_stats(predictions))
        .selectExpr("*", f"{best_sql} AS best")
        .selectExpr("*", "coalesce(best.marks, quartiles) AS marks")
        .selectExpr(
            "model_version",
            "if(best IS NULL, 'quartiles', 'search') AS method",
            *_cut_point_exprs("marks"),
            "best.penalty",
            f"{_band_stats_sql('marks')} AS bands",
        )
    )


def band_summary(
    calibration: DataFrame, carry: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Return the size and default rate of the four bands of each calibrated version. Empty bands report zeros."""
    band_map_sql = f"map_from_arrays(array({to_sql_literals(RISK_BANDS)}), bands)"
    return calibration.selectExpr(
        *carry, f"explode({band_map_sql}) AS (risk_band, band)"
    ).selectExpr(
        *carry,
        "risk_band",
        "band.loans",
        "band.defaults",
        "round(coalesce(band.rate, 0D), 4) AS default_rate",
    )


def _compute_cut_point_stats(predictions: DataFrame) -> DataFrame:
    """Return ``loans`` and ``defaults`` totals and the ``quartiles`` and ``candidates`` arrays per model version.

    Each array element (``mark`` in the SQL) is a cut point with the loan and default counts strictly below it.
    """
    quantiles = ", ".join(f"q{percentile}" for percentile in CANDIDATE_PERCENTILES)
    candidates_sql = f"""array_sort(array_distinct(transform(
        filter(array({quantiles}), value -> value > {MIN_CUT_POINT}D AND value < {MAX_CUT_POINT}D), value -> round(value, 4)
    )))"""
    quartiles = normalize_cut_points(
        [f"q{percentile}" for percentile in QUARTILE_PERCENTILES]
    )
    cut_indices = range(len(QUARTILE_PERCENTILES) + len(CANDIDATE_PERCENTILES))
    cut_points = (
        compute_exact_quantiles(predictions, ALL_PERCENTILES)
        .select(
            "model_version",
            F.concat(F.array(*quartiles), F.expr(candidates_sql)).alias("cuts"),
        )
        .selectExpr(
            "model_version",
            *(f"get(cuts, {index}) AS cut_{index}" for index in cut_indices),
        )
    )
    stats = [f"""struct(
            max(cut_{index}) AS cut,
            count_if(prob < cut_{index}) AS loans,
            count_if(prob < cut_{index} AND default_flag = 1) AS defaults
        )""" for index in cut_indices]
    quartile_stats = stats[: len(QUARTILE_PERCENTILES)]
    candidate_stats = stats[len(QUARTILE_PERCENTILES) :]
    return (
        skew_aware_join(
            predictions,
            materialize_unless_small(cut_points, like=predictions),
            "model_version",
        )
        .groupBy("model_version")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count_if(default_flag = 1) AS defaults"),
            F.expr(f"array({', '.join(quartile_stats)}) AS quartiles"),
            F.expr(
                f"filter(array({', '.join(candidate_stats)}), mark -> mark.cut IS NOT NULL) AS candidates"
            ),
        )
    )


def _with_evaluated_triples(stats_df: DataFrame) -> DataFrame:
    """Add ``triples``, an array of up to 56 ``(penalty, marks, verdict)`` structs in ascending cut point order."""
    combos = ", ".join(
        f"array{combo}"
        for combo in combinations(
            range(len(CANDIDATE_PERCENTILES)), len(CUT_POINT_COLUMNS)
        )
    )
    triples_sql = f"""transform(
        filter(array({combos}), pick -> array_max(pick) < size(candidates)),
        pick -> transform(pick, place -> candidates[place])
    )"""
    with_bands_sql = f"transform({triples_sql}, marks -> struct(marks AS marks, {_band_stats_sql('marks')} AS bands))"
    rates = [f"triple.bands[{index}].rate" for index in range(len(RISK_BANDS))]
    penalty_sql = " + ".join(
        f"pow({rates[index]} - {target}D, 2) + try_divide({SMALL_BAND_PENALTY}D, triple.bands[{index}].loans)"
        for index, target in enumerate(TARGET_DEFAULT_RATES.values())
    )
    feasibility_sql = f"""CASE
        WHEN exists(triple.bands, band -> band.loans = 0) THEN 'empty_band'
        WHEN {" OR ".join(f"{lower} > {higher}" for lower, higher in zip(rates, rates[1:]))} THEN 'rates_fall'
        ELSE 'feasible'
    END"""
    evaluation_sql = f"struct(round({penalty_sql}, 8) AS penalty, triple.marks AS marks, {feasibility_sql} AS verdict)"
    return stats_df.selectExpr(
        "*", f"transform({with_bands_sql}, triple -> {evaluation_sql}) AS triples"
    )


def _band_stats_sql(cut_stats_col: str) -> str:
    """Build SQL for the ``(loans, defaults, rate)`` of the four bands defined by three cut points."""

    def band_count_exprs(field: str) -> list[str]:
        cumulative = [
            "0L",
            *(
                f"{cut_stats_col}[{index}].{field}"
                for index in range(len(CUT_POINT_COLUMNS))
            ),
            field,
        ]
        return [
            f"{upper} - {lower}" for lower, upper in zip(cumulative, cumulative[1:])
        ]

    band_structs = (
        f"struct({loans} AS loans, {defaults} AS defaults, try_divide({defaults}, {loans}) AS rate)"
        for loans, defaults in zip(
            band_count_exprs("loans"), band_count_exprs("defaults")
        )
    )
    return f"array({', '.join(band_structs)})"


def _cut_point_exprs(cut_stats_col: str) -> list[str]:
    return [
        f"{cut_stats_col}[{index}].cut AS {name}"
        for index, name in enumerate(CUT_POINT_COLUMNS)
    ]
