"""Monitor a published model against the current portfolio and explain its scores."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import LABEL, REASONS, RISK_BANDS
from lendscope.functions.bands import risk_band
from lendscope.functions.planning import evaluate_once
from lendscope.functions.text import to_sql_literals
from lendscope.model.bundle import Bundle, Model
from lendscope.model.encoding import count_categories
from lendscope.model.logistic import LogisticModel, predict_with_models
from lendscope.operators.portfolio import TOTAL_AMOUNT_SQL
from lendscope.operators.validation import ROW_RULES, validate
from lendscope.sources.base import create_literal_df
from lendscope.sources.scratch import keep

# A value more than this many standard deviations from the training mean is an outlier.
OUTLIER_SPREADS = 3
NUM_TOP_FACTORS = 3
REJECTED_BAND = "Rejected"

_COMPARISON_SCHEMA = """
    bundle_id bigint, model_version string, risk_band string,
    loans bigint, defaults bigint, default_rate double, mean_prob double
"""


def find_unseen_categories(loans: DataFrame, model: Model) -> DataFrame:
    """Return the categories in valid loans that were not seen in training, with their loan count and share."""
    counts = keep(count_categories(loans, model.categorical))
    # Each loan is counted once per feature, so divide by the number of features to get the loan count.
    total_loans = counts.selectExpr(
        f"coalesce(sum(loans), 0) div {max(len(model.categorical), 1)}"
    ).first()[0]
    known = model.categories.rows.selectExpr(
        "feature AS known_feature", "category AS known_category"
    )
    unseen = counts.join(
        known,
        F.expr("feature = known_feature AND category <=> known_category"),
        "left_anti",
    )
    return unseen.selectExpr(
        "feature", "category", "loans", f"loans / {total_loans}L AS share"
    )


def summarize_drift(loans: DataFrame, model: Model) -> DataFrame:
    """Summarize drift on valid loans in one row: ``loans``, ``max_shift``, ``unseen_loans`` and ``brier_score``.

    A shift is the distance between a feature's current and training means, in training standard deviations.
    """
    shifts = (
        f"abs(avg({name}) - {center}D) / {spread}D"
        for name, (center, spread) in model.scales.items()
    )
    return model.predict(loans).selectExpr(
        "count(*) AS loans",
        f"round(array_max(array({', '.join(['avg(0D)', *shifts])})), 4) AS max_shift",
        "count_if(unseen_values > 0) AS unseen_loans",
        f"avg(pow(prob - {LABEL}, 2)) AS brier_score",
    )


def compute_feature_drift(loans: DataFrame, model: Model) -> DataFrame:
    """Compute the standardized mean shift and outlier count per disbursement quarter and numeric feature."""
    drift_structs = ", ".join(f"""struct(
            '{name}' AS feature,
            count(*) AS loans,
            avg({name}) AS mean_value,
            (avg({name}) - {center}D) / {spread}D AS shift,
            count_if(abs({name} - {center}D) > {OUTLIER_SPREADS * spread}D) AS outliers
        )""" for name, (center, spread) in model.scales.items())
    return (
        loans.filter("disdursment_date IS NOT NULL")
        .groupBy(F.expr("trunc(disdursment_date, 'quarter') AS quarter_start"))
        .agg(F.expr(f"array({drift_structs}) AS drifts"))
        .selectExpr("quarter_start", "inline(drifts)")
    )


def get_top_risk_factors(
    loans: DataFrame, model: LogisticModel, top_n: int = NUM_TOP_FACTORS
) -> DataFrame:
    """Return each loan's ``top_n`` features by contribution, breaking ties by name. Ranking needs no shuffle."""
    feature_names = sorted(model.features.columns)
    # Sorting doubles is much faster than sorting structs, so feature names are looked up by value afterwards.
    # Subtracting from zero reverses the sort order without producing negative zero.
    sort_keys = f"array({', '.join(f'coalesce(0D - contribution_{name}, 0D)' for name in feature_names)})"
    df = model.explain(loans).select(
        "loan_id", evaluate_once(F.expr(sort_keys)).alias("ranks")
    )
    df = df.selectExpr("*", "sort_array(ranks) AS sorted")
    position_cols = [
        f"place_{index}" for index in range(min(top_n, len(feature_names)))
    ]
    for index, position_col in enumerate(position_cols):
        offset = (
            f"if(sorted[{index}] = sorted[{index - 1}], {position_cols[index - 1]}, 0)"
            if index
            else "0"
        )
        remaining = f"slice(ranks, {offset} + 1, {len(feature_names)})"
        df = df.selectExpr(
            "*",
            f"int({offset} + array_position({remaining}, sorted[{index}])) AS {position_col}",
        )
    return df.selectExpr(
        "loan_id",
        "sorted",
        f"posexplode(array({', '.join(position_cols)})) AS (index, place)",
    ).selectExpr(
        "loan_id",
        "index + 1 AS position",
        f"element_at(array({to_sql_literals(feature_names)}), place) AS feature",
        "0D - sorted[index] AS contribution",
    )


def compute_band_migration(
    dataset: DataFrame, scores: DataFrame, bundle: Bundle, as_of: date
) -> DataFrame:
    """Aggregate scored loans by stored and current risk band. Loans that now fail validation count as 'Rejected'."""
    validated = validate(
        dataset.selectExpr("*", "loan_amount AS exact_amount"), ROW_RULES, as_of
    )
    current_bands = bundle.score(validated).selectExpr(
        "loan_id",
        "exact_amount AS loan_amount",
        f"if({REASONS} IS NULL, risk_band, '{REJECTED_BAND}') AS current_band",
    )
    return (
        current_bands.join(
            scores.selectExpr("loan_id", "risk_band AS stored_band"), "loan_id"
        )
        .groupBy("stored_band", "current_band")
        .agg(F.expr("count(*) AS loans"), F.expr(TOTAL_AMOUNT_SQL))
        .withColumn(
            "share", F.expr("loans / sum(loans) OVER (PARTITION BY stored_band)")
        )
        .select("stored_band", "current_band", "loans", "share", "total_amount")
    )


def compare_bundles(loans: DataFrame, bundles: Mapping[int, Bundle]) -> DataFrame:
    """Count valid loans and defaults by bundle and risk band in a single pass. Each bundle gets all four bands."""
    spark = loans.sparkSession
    if not bundles:
        return create_literal_df(spark, [], _COMPARISON_SCHEMA)
    predictions = predict_with_models(
        [bundle.model for bundle in bundles.values()], loans
    )
    cut_points = [
        F.expr(f"array({', '.join(f'{cut}D' for cut in per_bundle)})[model]")
        for per_bundle in zip(*(bundle.cut_points for bundle in bundles.values()))
    ]
    bundle_id = F.expr(f"array({', '.join(f'{key}L' for key in bundles)})[model]")
    band_stats = (
        predictions.withColumns(
            {"bundle_id": bundle_id, "risk_band": risk_band("prob", cut_points)}
        )
        .groupBy("bundle_id", "risk_band")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr(f"sum({LABEL}) AS defaults"),
            F.expr("avg(prob) AS mean_prob"),
        )
    )
    all_bands = create_literal_df(
        spark,
        [
            {"bundle_id": key, "model_version": bundle.model_version, "risk_band": band}
            for key, bundle in bundles.items()
            for band in RISK_BANDS
        ],
        "bundle_id bigint, model_version string, risk_band string",
    )
    return all_bands.join(band_stats, ["bundle_id", "risk_band"], "left").selectExpr(
        "bundle_id",
        "model_version",
        "risk_band",
        "coalesce(loans, 0L) AS loans",
        "coalesce(defaults, 0L) AS defaults",
        "coalesce(round(defaults / loans, 4), 0D) AS default_rate",
        "mean_prob",
    )
