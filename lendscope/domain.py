"""Domain definitions: feature lists, allowed values, risk bands and their defaults.

Column names such as ``intrest_rate`` and ``colletral_type`` are spelled as they are in the lender's tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

LABEL = "default_flag"
REASONS = "rejection_reasons"
REASON_SEPARATOR = "; "

# Model features, in input order.
LOAN_NUMERIC_FEATURES = (
    "loan_amount",
    "intrest_rate",
    "loan_terms_month",
    "annual_income",
)
REPAYMENT_FEATURES = (
    "avg_days_late",
    "num_30_plus_late",
    "num_missed_payments",
    "total_sheduled_payments",
)
DERIVED_FEATURES = (
    "age_years",
    "loan_to_income_ratio",
    "missed_payment_percentage",
    "is_secured",
)
NUMERIC_FEATURES = LOAN_NUMERIC_FEATURES + REPAYMENT_FEATURES + DERIVED_FEATURES
CATEGORICAL_FEATURES = (
    "gender",
    "marital_status",
    "employment_status",
    "city",
    "state",
    "loan_type",
    "colletral_type",
)

# Target default rate for each risk band, from lowest to highest risk.
TARGET_DEFAULT_RATES = {"Low": 0.05, "Medium": 0.15, "High": 0.35, "Very High": 0.60}
RISK_BANDS = tuple(TARGET_DEFAULT_RATES)

# Allowed values for each enum column.
ALLOWED_VALUES = {
    "gender": ("Male", "Female", "Other"),
    "marital_status": ("Single", "Married", "Divorced", "Widowed"),
    "employment_status": ("Employed", "Business", "Retired", "Student", "Unemployed"),
    "loan_status": ("Active", "Close", "Default"),
    "loan_type": ("Home", "Education", "Business", "Personal", "Gold", "Agriculture"),
    "status": ("Paid", "Missed", "Partial"),
    "risk_band": RISK_BANDS,
}


class CutPoints(NamedTuple):
    """Exclusive upper probability bounds of the first three risk bands."""

    low_max: float
    medium_max: float
    high_max: float


# Defaults, used unless a model bundle or caller overrides them.
DEFAULT_CUT_POINTS = CutPoints(0.10, 0.25, 0.50)
DEFAULT_THRESHOLD = 0.5
DEFAULT_MODEL_VERSION = "v2_logreg_guarded"
DEFAULT_DATASET_NAME = "vm_model_dataset"


@dataclass(frozen=True)
class FeatureSet:
    """The feature columns used to train a model."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    def without(self, *names: str) -> FeatureSet:
        """Return a copy excluding the given features, for lenders that are not permitted to use them."""
        unknown = sorted(set(names) - set(self.columns))
        if unknown:
            raise ValueError(f"Not features of this set: {', '.join(unknown)}")
        return FeatureSet(
            tuple(name for name in self.numeric if name not in names),
            tuple(name for name in self.categorical if name not in names),
        )


ALL_FEATURES = FeatureSet()
PROTECTED_ATTRIBUTES = ("gender", "marital_status", "age_years")
