"""Tree-based loan default models, trained with MLlib.

One-hot encoding would make the trees' cost grow with cardinality. Instead, each categorical feature is target-encoded
as the smoothed default rate of its category. A single split can then separate any number of high-risk categories from
low-risk ones, and the encoding is the same for three categories as for a million.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import LABEL, FeatureSet
from lendscope.model.categories import CategoryTable
from lendscope.model.derivatives import LEADING_COLUMNS
from lendscope.model.encoding import Scale, count_categories, fit_scales
from lendscope.model.fitting import TrainingSet
from lendscope.model.folds import SHUFFLE_SEED
from lendscope.sources.scratch import Scratch

# Weight of the prior, in loans, when smoothing a category's default rate towards the overall rate.
SMOOTHING_WEIGHT = 20

_INPUT = "model_input"
_WEIGHT = "class_weight"
_OUTPUT = "class_probabilities"

ClassifierFactory = Callable[..., Classifier]


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree model with its target encoding.

    ``categories`` holds the default ``rate`` of each known category; unseen categories fall back to ``base_rate``.
    Trees need no feature scaling, so ``scales`` only records the training statistics used to measure drift.
    """

    trees: PipelineModel
    scales: Mapping[str, Scale]
    categorical: tuple[str, ...]
    categories: CategoryTable
    base_rate: float

    @property
    def features(self) -> FeatureSet:
        return FeatureSet(tuple(self.scales), self.categorical)

    def predict(self, loans: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of default, and ``unseen_values``, the number of unseen categories."""
        rate_cols = [f"rate_{name}" for name in self.categorical]
        feature_exprs = [
            *self.scales,
            *(f"coalesce({rate_col}, {self.base_rate}D)" for rate_col in rate_cols),
        ]
        unseen_count = F.expr(
            " + ".join(["0", *(f"int({rate_col} IS NULL)" for rate_col in rate_cols)])
        )
        encoded_df = self.categories.attach(loans, self.categorical, "rate").withColumn(
            "unseen_values", unseen_count
        )
        return _with_probability(
            self.trees, _with_feature_vector(encoded_df, feature_exprs)
        ).drop(*rate_cols)


class TreeTrainingSet:
    """Training loans with per-fold category counts, materialized once and reused across fits.

    Target encoding is out-of-fold to prevent label leakage: a loan's rates exclude its own fold and the held-out fold.
    """

    def __init__(self, training_set: TrainingSet, loans: DataFrame, work: Scratch):
        self._features = training_set.vocabulary.features
        self._balance = training_set.balance
        categorical = self._features.categorical
        df = training_set.rows.select(*LEADING_COLUMNS, *self._features.numeric)
        df = df.join(loans.select("loan_id", *categorical), "loan_id")
        fold_filters = [
            *(f"fold = {fold}" for fold in range(self._balance.folds)),
            "true",
        ]
        counts_template = "named_struct('loans', sum(if({0}, loans, 0)), 'defaults', sum(if({0}, defaults, 0)))"
        fold_counts = F.expr(
            f"array({', '.join(map(counts_template.format, fold_filters))}) AS tallies"
        )
        counts_df = work.keep(
            count_categories(df, categorical, "fold")
            .groupBy("feature", "category")
            .agg(fold_counts)
        )
        # The per-fold counts take about three times the space of a plain category row.
        self._tallies = CategoryTable(
            counts_df, 4 * training_set.vocabulary.table.size_bytes
        )
        self._rows = work.keep(
            self._tallies.attach(df, categorical, "tallies").drop(*categorical)
        )

    def held_out_predictions(
        self, classifier_factory: ClassifierFactory, fold: int | None
    ) -> DataFrame:
        """Predict ``prob`` for ``fold`` with a model fitted on the other folds. If None, fit and score all loans."""
        df = _with_feature_vector(
            self._rows if fold is None else self._rows.filter(f"fold = {fold}"),
            self._inputs(fold),
        )
        return _with_probability(self._fit(classifier_factory, fold), df).select(
            *LEADING_COLUMNS, "prob"
        )

    def final_model(self, classifier_factory: ClassifierFactory) -> TreeModel:
        """Fit the final model and its target encoding on all loans."""
        rate_sql = self._rate("tallies", held_out=None, without=[])
        rates_df = self._tallies.rows.selectExpr(
            "feature", "category", f"{rate_sql} AS rate"
        )
        return TreeModel(
            self._fit(classifier_factory, None),
            fit_scales(self._rows, self._features.numeric),
            self._features.categorical,
            CategoryTable(rates_df, self._tallies.size_bytes // 4),
            self._base_rate(None),
        )

    def _fit(
        self, classifier_factory: ClassifierFactory, held_out: int | None
    ) -> PipelineModel:
        balance = self._balance.without_fold(held_out)
        class_weight = F.expr(
            f"if({LABEL} = 1, {balance.weight(1)}D, {balance.weight(0)}D)"
        )
        train_df = (
            self._rows if held_out is None else self._rows.filter(f"fold != {held_out}")
        )
        classifier = classifier_factory(
            featuresCol=_INPUT, labelCol=LABEL, weightCol=_WEIGHT, seed=SHUFFLE_SEED
        )
        model = classifier.fit(
            _with_feature_vector(train_df, self._inputs(held_out)).withColumn(
                _WEIGHT, class_weight
            )
        )
        if getattr(model, "hasSummary", False):
            # Drop the summary: it references the session, which Spark 4.1 cannot serialize after observing a metric.
            model._java_obj.setSummary(
                getattr(train_df.sparkSession._jvm, "scala.Option").empty()
            )
        return PipelineModel(
            [
                model.setProbabilityCol(_OUTPUT)
                .setRawPredictionCol("")
                .setPredictionCol("")
            ]
        )

    def _inputs(self, held_out: int | None) -> list[str]:
        excluded_folds = [
            "fold",
            *([] if held_out is None else [f"nullif({held_out}, fold)"]),
        ]
        rate_exprs = (
            self._rate(f"tallies_{name}", held_out, excluded_folds)
            for name in self._features.categorical
        )
        return [*self._features.numeric, *rate_exprs]

    def _rate(
        self, counts_col: str, held_out: int | None, without: Sequence[str]
    ) -> str:
        """Build SQL for a category's smoothed default rate, excluding the folds given by the ``without`` expressions.

        The last element of ``counts_col`` is the total across all folds.
        """
        terms = [
            f"element_at({counts_col}, -1)",
            *(f"get({counts_col}, {fold})" for fold in without),
        ]
        defaults, loans = (
            " - ".join(f"nvl({term}.{name}, 0)" for term in terms)
            for name in ("defaults", "loans")
        )
        return f"({defaults} + {SMOOTHING_WEIGHT * self._base_rate(held_out)}D) / ({loans} + {SMOOTHING_WEIGHT})"

    def _base_rate(self, held_out: int | None) -> float:
        balance = self._balance.without_fold(held_out)
        return balance.sizes[1] / balance.loans


def _with_feature_vector(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Assemble the feature vector, filling nulls with 0.

    Only loans that failed validation can have null features, and their predictions are not used.
    """
    values = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn(_INPUT, array_to_vector(F.expr(f"array({values})")))


def _with_probability(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    return (
        pipeline.transform(df)
        .withColumn("prob", vector_to_array(F.col(_OUTPUT))[1])
        .drop(_INPUT, _OUTPUT)
    )
