"""Portfolio reports built from the stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.domain import DEFAULT_CUT_POINTS, CutPoints
from lendscope.functions.bands import risk_band, target_default_rate
from lendscope.functions.text import strip
from lendscope.operators.dataset import DEFAULT_FLAG_SQL, join_customers

# The columns of the export, in file order.
EXPORT_COLUMNS = (
    "loan_id",
    "customer_id",
    "full_name",
    "gender",
    "marital_status",
    "employment_status",
    "annual_income",
    "city",
    "state",
    "loan_amount",
    "intrest_rate",
    "loan_terms_month",
    "loan_type",
    "colletral_type",
    "prob_default",
    "risk_band",
    "prediction_date",
    "model_version",
)
REVIEW_LIST_LENGTH = 10
TOTAL_AMOUNT_SQL = (
    "CAST(coalesce(sum(loan_amount), 0) AS decimal(30, 2)) AS total_amount"
)


def build_scored_portfolio(
    loans: DataFrame, customers: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join each stored score to its loan and the loan's current borrower. Repayments are not read."""
    scored_loans = loans.join(scores.drop("customer_id"), "loan_id")
    return join_customers(scored_loans, customers, keys_like=loans).select(
        *EXPORT_COLUMNS
    )


def build_scored_dataset(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """Like ``build_scored_portfolio``, but take the loan and borrower columns from a model dataset."""
    return dataset.join(scores.drop("customer_id"), "loan_id").select(*EXPORT_COLUMNS)


def compute_exposure_by_band(portfolio: DataFrame) -> DataFrame:
    """Aggregate loan count, borrower count, total amount and amount at risk by state, loan type and risk band."""
    return portfolio.groupBy(
        strip("state").alias("state"),
        strip("loan_type").alias("loan_type"),
        "risk_band",
    ).agg(
        F.expr("count(*) AS loans"),
        F.expr("count(DISTINCT customer_id) AS borrowers"),
        F.expr(TOTAL_AMOUNT_SQL),
        F.expr(
            "CAST(coalesce(sum(loan_amount * prob_default), 0) AS decimal(37, 6)) AS amount_at_risk"
        ),
    )


def get_riskiest_loans_by_state(
    portfolio: DataFrame, top_n: int = REVIEW_LIST_LENGTH
) -> DataFrame:
    """Return the ``top_n`` loans per state by probability of default, breaking ties by larger loan amount.

    Spark applies the limit within each task before the shuffle, so even a skewed state shuffles few rows per task.
    """
    window = Window.partitionBy("state").orderBy(
        F.desc("prob_default"), F.desc_nulls_last("loan_amount"), "loan_id"
    )
    return (
        portfolio.withColumn("state", strip("state"))
        .filter("state != '' AND prob_default IS NOT NULL")
        .withColumn("position", F.row_number().over(window))
        .filter(f"position <= {top_n}")
        .select(
            "state",
            "position",
            "loan_id",
            "customer_id",
            "loan_amount",
            "prob_default",
            "risk_band",
        )
    )


def reassign_risk_bands(
    scores: DataFrame, cut_points: CutPoints = DEFAULT_CUT_POINTS
) -> DataFrame:
    """Recompute each score's risk band using ``cut_points`` and compare it with the band its model assigned."""
    return scores.select(
        "loan_id",
        "prob_default",
        F.col("risk_band").alias("stored_band"),
        risk_band("prob_default", cut_points).alias("risk_band"),
    ).selectExpr("*", "NOT (stored_band <=> risk_band) AS changed")


def backtest_risk_bands(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare observed, predicted and target default rates for each stored model version and risk band."""
    outcomes = loans.selectExpr("loan_id", f"{DEFAULT_FLAG_SQL} AS outcome")
    return (
        scores.join(outcomes, "loan_id")
        .groupBy("model_version", "risk_band")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(outcome) AS defaults"),
            F.expr("avg(outcome) AS default_rate"),
            F.expr(
                "try_divide(double(sum(prob_default)), count(prob_default)) AS mean_prob"
            ),
            F.expr("avg(pow(prob_default - outcome, 2)) AS brier_score"),
        )
        .withColumn("target_rate", target_default_rate("risk_band"))
    )
