"""A fitted logistic model stored as coefficients, which any Spark session can apply with joins and SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.domain import FeatureSet
from lendscope.functions.planning import evaluate_once
from lendscope.model.categories import CategoryTable
from lendscope.model.encoding import Scale
from lendscope.sources.base import create_literal_df

_TERM_SCHEMA = "kind string, feature string, category string, center double, spread double, weight double"

# Log-odds terms are scaled by this power of two before summing. This loses no precision and prevents extreme inputs
# from overflowing to +inf and -inf, which would sum to NaN.
_OVERFLOW_GUARD_SCALE = 2.0**-128


class NumericTerm(NamedTuple):
    """Adds ``weight * (value - center) / spread`` to the log-odds."""

    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``categories`` holds each known category's ``weight``; unseen categories contribute 0."""

    intercept: float
    numeric: tuple[NumericTerm, ...]
    categorical: tuple[str, ...]
    categories: CategoryTable

    @property
    def features(self) -> FeatureSet:
        return FeatureSet(
            tuple(term.feature for term in self.numeric), self.categorical
        )

    @property
    def scales(self) -> dict[str, Scale]:
        return {term.feature: Scale(term.center, term.spread) for term in self.numeric}

    def predict(self, loans: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of default, and ``unseen_values``, the number of unseen categories."""
        weight_cols = [f"weight_{name}" for name in self.categorical]
        numeric_terms = [
            (term.feature, f"{term.center}D", f"{term.weight / term.spread}D")
            for term in self.numeric
        ]
        output_cols = {
            "prob": _probability(f"{self.intercept}D", numeric_terms, weight_cols),
            "unseen_values": F.expr(
                " + ".join(["0", *(f"int({weight} IS NULL)" for weight in weight_cols)])
            ),
        }
        return (
            self.categories.attach(loans, self.categorical, "weight")
            .withColumns(output_cols)
            .drop(*weight_cols)
        )

    def explain(self, loans: DataFrame) -> DataFrame:
        """Add ``contribution_<feature>`` for each feature. The contributions and intercept sum to the log-odds."""
        terms = {
            name: f"{weight}D * ({name} - {center}D) / {spread}D"
            for name, center, spread, weight in self.numeric
        }
        terms |= {name: f"coalesce(weight_{name}, 0D)" for name in self.categorical}
        return (
            self.categories.attach(loans, self.categorical, "weight")
            .withColumns(
                {f"contribution_{name}": F.expr(term) for name, term in terms.items()}
            )
            .drop(*(f"weight_{name}" for name in self.categorical))
        )

    def terms(self) -> DataFrame:
        """Return the model as rows of ``kind``, ``feature``, ``category``, ``center``, ``spread`` and ``weight``."""
        intercept = {
            "kind": "intercept",
            **NumericTerm("intercept", 0.0, 1.0, self.intercept)._asdict(),
        }
        numeric = [{"kind": "numeric", **term._asdict()} for term in self.numeric]
        categories = self.categories.rows.selectExpr(
            "'category'", "feature", "category", "0D", "1D", "weight"
        )
        return create_literal_df(
            categories.sparkSession, [intercept, *numeric], _TERM_SCHEMA
        ).union(categories)


def predict_with_models(models: Sequence[LogisticModel], loans: DataFrame) -> DataFrame:
    """Return one row per loan and model, with the model's index in ``model`` and its prediction in ``prob``.

    The loans are scanned once and joined to a merged weight table, and a single expression scores all models.
    """
    numeric = list(
        dict.fromkeys(name for model in models for name in model.features.numeric)
    )
    categorical = list(
        dict.fromkeys(name for model in models for name in model.categorical)
    )

    def build_params_sql(model: LogisticModel) -> str:
        params = {"intercept": model.intercept}
        terms = {term.feature: term for term in model.numeric}
        for name, center, spread, weight in (
            terms.get(name, NumericTerm(name, 0.0, 1.0, 0.0)) for name in numeric
        ):
            params |= {f"center_{name}": center, f"slope_{name}": weight / spread}
        return f"struct({', '.join(f'{value}D AS {name}' for name, value in params.items())})"

    prob = _probability(
        "parameters.intercept",
        [
            (name, f"parameters.center_{name}", f"parameters.slope_{name}")
            for name in numeric
        ],
        [f"get(weights_{name}, model)" for name in categorical],
    )
    return (
        _merge_category_weights(models)
        .attach(loans, categorical, "weights")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(build_params_sql, models))})) AS (model, parameters)",
        )
        .select(*loans.columns, "model", prob.alias("prob"))
    )


def _merge_category_weights(models: Sequence[LogisticModel]) -> CategoryTable:
    weight_dfs = (
        model.categories.rows.selectExpr(
            "feature", "category", "weight", f"{index} AS model"
        )
        for index, model in enumerate(models)
    )
    pivot_sql = ", ".join(
        f"max(weight) FILTER (WHERE model = {index})" for index in range(len(models))
    )
    merged = (
        reduce(DataFrame.union, weight_dfs)
        .groupBy("feature", "category")
        .agg(F.expr(f"array({pivot_sql}) AS weights"))
    )
    return CategoryTable(merged, sum(model.categories.size_bytes for model in models))


def _probability(
    intercept: str,
    numeric_terms: Iterable[tuple[str, str, str]],
    weights: Iterable[str],
) -> Column:
    """Build the probability of default from SQL for the intercept, ``(value, center, slope)`` terms and weights."""
    bounded_sum = " + ".join(
        [intercept, *(f"coalesce({weight}, 0D)" for weight in weights)]
    )
    scaled_terms = (
        f"{slope} * ({_OVERFLOW_GUARD_SCALE}D * ({value} - {center}))"
        for value, center, slope in numeric_terms
    )
    scaled_log_odds = " + ".join(
        [f"({bounded_sum}) * {_OVERFLOW_GUARD_SCALE}D", *scaled_terms]
    )
    return evaluate_once(
        F.expr(f"1 / (1 + exp(({scaled_log_odds}) * {-1 / _OVERFLOW_GUARD_SCALE}D))")
    )
