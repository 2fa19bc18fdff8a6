"""Roll instalments up to the behaviour figures of their loans.

The figures are built from sums and counts. Those are added up within each task before anything is shuffled, so a loan
with a billion instalments costs one row per task, and they can be carried forward as new instalments arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.domain import REPAYMENT_FEATURES
from lendscope.operators.joins import skew_aware_join
from lendscope.schemas import BIGINT, Field

SERIOUSLY_LATE_SQL = "days_late > 30"
MISSED_SQL = "status = 'Missed'"

# What a stored table must hold beside the rounded mean for the mean to be updated exactly.
LATENESS_TOTAL_FIELDS = (
    Field("days_late_sum", BIGINT),
    Field("days_late_count", BIGINT),
)

# What one instalment adds to each of its loan's totals.
_SUM_INPUT_EXPRS = {
    "days_late_sum": "coalesce(days_late, 0)",
    "days_late_count": "if(days_late IS NULL, 0, 1)",
    "num_30_plus_late": f"if({SERIOUSLY_LATE_SQL}, 1, 0)",
    "num_missed_payments": f"if({MISSED_SQL}, 1, 0)",
    "total_sheduled_payments": "1",
}
TOTAL_COLUMNS = tuple(_SUM_INPUT_EXPRS)


def aggregate_repayments(repayments: DataFrame) -> DataFrame:
    """One row of additive totals per loan that has instalments. The input may be a stream."""
    return repayments.groupBy("loan_id").agg(*_sums())


def derive_figures_from_totals(totals: DataFrame) -> DataFrame:
    """Add ``avg_days_late``, to four places, and set the totals of loans without instalments to zero."""
    return totals.withColumns(
        {
            "avg_days_late": F.expr(
                "coalesce(round(try_divide(days_late_sum, days_late_count), 4), 0D)"
            ),
            **{name: F.expr(f"coalesce({name}, 0L)") for name in TOTAL_COLUMNS},
        }
    )


def with_repayment_figures(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each loan with the totals and figures of all its instalments, whatever their dates."""
    return derive_figures_from_totals(
        loans.join(aggregate_repayments(repayments), "loan_id", "left")
    )


def increment_repayment_totals(loans: DataFrame, added: DataFrame) -> DataFrame:
    """Loans that have their totals so far, with those advanced by further instalments and the mean worked out anew."""
    gains = aggregate_repayments(added).withColumnsRenamed(
        {name: f"added_{name}" for name in TOTAL_COLUMNS}
    )
    advanced = {
        name: F.expr(f"{name} + coalesce(added_{name}, 0)") for name in TOTAL_COLUMNS
    }
    return derive_figures_from_totals(
        loans.join(gains, "loan_id", "left").withColumns(advanced).select(loans.columns)
    )


def compute_figures_as_of_scoring(
    scores: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Each dated score's figures over the instalments entered by then, and the arrears entered since."""
    dated = scores.filter("prediction_date IS NOT NULL").select(
        "loan_id", "prediction_date"
    )
    entered = repayments.select(
        "repayment_id", "loan_id", "days_late", "status", "created_at"
    )
    later = {
        "later_payments": "true",
        "later_missed": MISSED_SQL,
        "later_30_plus_late": SERIOUSLY_LATE_SQL,
    }
    totals = (
        skew_aware_join(entered, dated, "loan_id", spread_by=["repayment_id"])
        .groupBy("loan_id")
        .agg(
            *_sums("created_at <= prediction_date"),
            *(
                F.expr(f"count_if(created_at > prediction_date AND {test}) AS {name}")
                for name, test in later.items()
            ),
        )
    )
    return derive_figures_from_totals(dated.join(totals, "loan_id", "left")).selectExpr(
        "loan_id",
        *REPAYMENT_FEATURES,
        *(f"coalesce({name}, 0L) AS {name}" for name in later),
    )


def _sums(condition: str | None = None) -> list[Column]:
    only = f"FILTER (WHERE {condition})" if condition else ""
    return [
        F.expr(f"sum({amount}) {only} AS {name}")
        for name, amount in _SUM_INPUT_EXPRS.items()
    ]
