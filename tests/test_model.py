"""Tests for cross-validation folds, feature encoding and model fitting."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lendscope.domain import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PROTECTED_ATTRIBUTES,
    FeatureSet,
)
from lendscope.errors import TrainingDataError
from lendscope.jobs.training import train_on_dataset
from lendscope.model import newton
from lendscope.model.bundle import score_frame
from lendscope.model.derivatives import Candidate, cell_count, loss_and_derivatives
from lendscope.model.encoding import get_scales
from lendscope.model.families import CHALLENGERS, LOGISTIC, choose_model
from lendscope.model.fitting import TrainingSet, fit_model
from lendscope.model.folds import ClassBalance, assign_folds
from lendscope.model.trees import TreeModel
from lendscope.plans import training
from lendscope.plans.training import OUT_OF_TIME_CUTOFF
from lendscope.sources.scratch import Scratch
from tests.books import NOW, make_random_book, write_tables
from tests.exact_model import ReferenceModel
from tests.support import collect_by_key, run_named_sql


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("book"), **make_random_book(400))


@pytest.fixture(scope="module")
def loans(data):
    return run_named_sql("training_input", data).to_pylist()


@pytest.fixture(scope="module")
def loan_frame(spark, data):
    return spark.createDataFrame(run_named_sql("training_input", data))


@pytest.fixture(scope="module")
def exact(loans):
    return ReferenceModel(loans)


def assert_predictions_match(model, loans, predictions, column="prob"):
    assert [predictions[loan["loan_id"]][column] for loan in loans] == pytest.approx(
        model.predict(loans), abs=1e-5
    )


@pytest.mark.parametrize(
    ("sizes", "folds"),
    [((3, 2), 0), ((9, 1), 0), ((4, 2), 2), ((3, 3), 3), ((90, 10), 5)],
)
def test_fold_count_depends_on_minority_class_size(sizes, folds):
    assert ClassBalance(sizes).folds == folds


@pytest.mark.parametrize("sizes", [(9, 0), (0, 9), (0, 0)])
def test_class_balance_requires_both_classes(sizes):
    with pytest.raises(TrainingDataError, match="both classes"):
        ClassBalance(sizes)


def test_folds_are_stratified_shuffled_and_deterministic(spark):
    labels_df = spark.range(6003).selectExpr(
        "id * 5 + 4000000000 AS loan_id", "int(id >= 4801) AS default_flag"
    )

    def collect_folds(loans, **options):
        return (
            loans.withColumn("fold", assign_folds(loans, 5, **options))
            .orderBy("loan_id")
            .collect()
        )

    assignments = collect_folds(labels_df)
    assert (
        collect_folds(labels_df.repartition(3).orderBy(F.desc("loan_id")))
        == assignments
        != collect_folds(labels_df, seed=1)
    )
    balance = ClassBalance.of(labels_df)
    for label in (0, 1):
        folds = np.array([row.fold for row in assignments if row.default_flag == label])
        assert np.ptp(np.bincount(folds, minlength=5)) <= 1
        assert np.mean(folds[1:] == folds[:-1]) == pytest.approx(0.2, abs=0.06)
        assert all(
            balance.without_fold(fold).sizes[label] == (folds != fold).sum()
            for fold in range(5)
        )


def test_standardized_features_retain_scaling_parameters(spark, data, exact):
    standardized_df = training.standardized_features(spark, data)
    scales = get_scales(standardized_df)
    assert [scales[name].center for name in NUMERIC_FEATURES] == pytest.approx(
        exact.centers
    )
    assert [scales[name].spread for name in NUMERIC_FEATURES] == pytest.approx(
        exact.spreads
    )
    assert scales["loan_terms_month"] == (36.0, 1.0)
    assert {row.loan_terms_month for row in standardized_df.collect()} == {0.0}


def test_fit_converges_to_reference_minimum(spark, medium_data):
    reference = ReferenceModel(run_named_sql("training_input", medium_data).to_pylist())
    weights = reference.weights_from(
        training.fit_default_model(spark, medium_data).collect()
    )
    assert reference.objective(weights) <= reference.objective(reference.weights) * (
        1 + 1e-9
    )


def test_fit_matches_mllib(spark, loan_frame, exact):
    columns = {
        "inputs": exact.inputs[:, 1:].tolist(),
        "label": exact.labels,
        "importance": exact.importance,
    }
    train_df = (
        spark.createDataFrame(pa.table(columns))
        .coalesce(1)
        .withColumn("features", array_to_vector(F.col("inputs")))
    )
    estimator = LogisticRegression(
        weightCol="importance", regParam=1 / len(exact.labels), standardization=False
    )
    mllib_model = estimator.fit(train_df)
    weights = exact.weights_from(fit_model(loan_frame).terms().collect())
    assert weights == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=0.01
    )


def test_fit_matches_reference_when_vocabulary_exceeds_size_limits(
    spark, loans, loan_frame, exact, monkeypatch
):
    monkeypatch.setattr("lendscope.model.fitting.CURVATURE_ROWS", 24)
    monkeypatch.setattr("lendscope.model.categories.MAX_BROADCAST_BYTES", 0)
    assert len(exact.levels) > 2 * 24
    model = fit_model(loan_frame)
    assert exact.objective(
        exact.weights_from(model.terms().collect())
    ) <= exact.objective(exact.weights) * (1 + 1e-6)
    predictions = collect_by_key(model.predict(loan_frame))
    assert [predictions[loan["loan_id"]].prob for loan in loans] == pytest.approx(
        exact.predict(loans), abs=1e-3
    )


@pytest.mark.parametrize(
    "features", [FeatureSet(("intrest_rate",), ()), FeatureSet((), ("colletral_type",))]
)
def test_fit_supports_numeric_only_or_categorical_only_features(
    loans, loan_frame, features
):
    predictions_df = fit_model(loan_frame, features).predict(loan_frame)
    assert_predictions_match(
        ReferenceModel(loans, features), loans, collect_by_key(predictions_df)
    )


def test_fit_is_numerically_stable_with_extreme_outliers(loans, loan_frame):
    def with_outlier(income):
        return loan_frame.withColumn(
            "annual_income", F.expr(f"if(loan_id = 0, {income}D, annual_income)")
        )

    modified_loans = [
        loan | {"annual_income": 2.5e15} if loan["loan_id"] == 0 else loan
        for loan in loans
    ]
    # All other incomes are negligible relative to each outlier, so the standardized inputs are the same.
    for income in (2.5e15, 1e300, 1.7e308):
        predictions_df = fit_model(with_outlier(income)).predict(with_outlier(income))
        assert_predictions_match(
            ReferenceModel(modified_loans),
            modified_loans,
            collect_by_key(predictions_df),
        )


def test_newton_step_is_halved_on_overshoot():
    batch = pa.record_batch(
        {
            "loan_id": range(4),
            "default_flag": [0, 1, 0, 1],
            "fold": [0] * 4,
            "x": [-9.0, 9, 8, -7],
        }
    )
    groups = np.arange(2)

    def optimize(initial_weights):
        initial_candidate = Candidate(
            None, np.ones(2), np.zeros(1), np.ones(1), np.array(initial_weights)
        )
        optimizer = newton.NewtonOptimizer(
            initial_candidate, np.ones(2, dtype=bool), groups
        )
        while not optimizer.is_done:
            (cells,) = loss_and_derivatives([optimizer.candidate], groups, [batch])
            optimizer.advance(
                np.bincount(cells["cell"], cells["model_0"], cell_count(groups))
            )
        return optimizer.candidate.weights

    assert optimize([2.0, 1.5]) == pytest.approx(optimize([0.0, 0.0]), abs=1e-6)


def test_in_sample_probabilities(spark, data, loans, exact):
    assert_predictions_match(
        exact, loans, collect_by_key(training.in_sample_probabilities(spark, data))
    )


def test_out_of_fold_models_exclude_held_out_fold(spark, data, loans, monkeypatch):
    monkeypatch.setattr("lendscope.model.fitting.MIN_LOANS_PER_TASK", 50)
    predictions = collect_by_key(training.out_of_fold_probabilities(spark, data))
    folds = {
        key: row.fold
        for key, row in collect_by_key(training.stratified_folds(spark, data)).items()
    }
    assert {key: row.fold for key, row in predictions.items()} == folds
    assert sorted(Counter(folds.values())) == [0, 1, 2, 3, 4]
    for fold in range(5):
        model = ReferenceModel(
            [loan for loan in loans if folds[loan["loan_id"]] != fold]
        )
        assert_predictions_match(
            model,
            [loan for loan in loans if folds[loan["loan_id"]] == fold],
            predictions,
        )


def test_fit_raises_when_weights_exceed_broadcast_limit(loan_frame, monkeypatch):
    monkeypatch.setattr("lendscope.model.newton.MAX_WEIGHT_BYTES", 100)
    with pytest.raises(TrainingDataError, match="too many"):
        fit_model(loan_frame)


@pytest.mark.parametrize("models_per_pass", [1, 2])
def test_protected_attributes_can_be_excluded(
    spark, data, loans, exact, monkeypatch, models_per_pass
):
    monkeypatch.setattr(
        "lendscope.model.newton.MAX_WEIGHT_BYTES",
        models_per_pass * exact.weights.nbytes,
    )
    predictions = collect_by_key(training.train_without_personal_traits(spark, data))
    assert_predictions_match(exact, loans, predictions, "prob_full")
    assert_predictions_match(
        ReferenceModel(loans, ALL_FEATURES.without(*PROTECTED_ATTRIBUTES)),
        loans,
        predictions,
        "prob_restricted",
    )


def test_out_of_time_model_trains_on_loans_before_cutoff(spark, data, loans):
    disbursed_on = {
        row["loan_id"]: row["disdursment_date"]
        for row in run_named_sql("model_dataset", data).to_pylist()
    }
    dated_loans = [loan for loan in loans if disbursed_on[loan["loan_id"]]]
    holdout = [
        loan
        for loan in dated_loans
        if disbursed_on[loan["loan_id"]] >= OUT_OF_TIME_CUTOFF
    ]
    model = ReferenceModel([loan for loan in dated_loans if loan not in holdout])
    predictions = collect_by_key(training.out_of_time_probabilities(spark, data))
    unseen_counts = {
        loan["loan_id"]: sum(
            (name, loan[name]) not in model.levels for name in CATEGORICAL_FEATURES
        )
        for loan in holdout
    }
    assert {key: row.unseen_values for key, row in predictions.items()} == unseen_counts
    assert any(unseen_counts.values())
    assert_predictions_match(model, holdout, predictions)


def test_all_model_families_beat_random_baseline_on_held_out_loans(spark, data, loans):
    ranking = training.compare_model_families(spark, data).orderBy("position").collect()
    assert [row.position for row in ranking] == [1, 2, 3, 4]
    assert [row.roc_auc for row in ranking] == sorted(
        (row.roc_auc for row in ranking), reverse=True
    )
    assert all(row.loans == len(loans) and 0.65 < row.roc_auc < 0.97 for row in ranking)
    assert sum(row.selected for row in ranking) == 1


def rank_model_families_on_city(spark, city_count, loan_count, default_condition):
    """Return ROC AUC per model family with city as the only feature, using small models for speed."""
    fast_params = {
        "gradient_boosted_trees": {"maxIter": 1},
        "random_forest": {"numTrees": 3},
        "decision_tree": {},
    }
    challengers = {
        name: partial(family, maxDepth=2, **fast_params[name])
        for name, family in CHALLENGERS.items()
    }
    loans = spark.range(loan_count, numPartitions=1).selectExpr(
        "id AS loan_id", f"'city ' || id % {city_count} AS city"
    )
    with Scratch(spark) as scratch:
        loans = scratch.keep(
            loans.withColumn("default_flag", F.expr(f"int({default_condition})"))
        )
        training_set = TrainingSet.prepare(
            loans, FeatureSet((), ("city",)), folded=True
        )
        return {
            row["family"]: row["roc_auc"]
            for row in choose_model(training_set, loans, scratch, challengers).ranking
        }


@pytest.mark.parametrize("cities", [8, 32, 33, 500])
def test_all_model_families_learn_categorical_feature_of_any_cardinality(spark, cities):
    auc_by_family = rank_model_families_on_city(
        spark, cities, 10_000, f"loan_id % {cities} % 3 = 0"
    )
    assert len(auc_by_family) == 4 and min(auc_by_family.values()) > 0.95


def test_target_encoding_of_rare_categories_does_not_leak_labels(spark):
    assert (
        max(
            rank_model_families_on_city(
                spark, 1_000, 2_000, "pmod(hash(loan_id), 2) = 0"
            ).values()
        )
        < 0.56
    )


def test_selected_tree_model_scores_identically_after_publish_and_reload(
    spark, data, workspace, monkeypatch
):
    published = []
    original_publish = workspace.models.publish
    monkeypatch.setattr(
        workspace.models,
        "publish",
        lambda *args: published.append(args[0]) or original_publish(*args),
    )
    monkeypatch.setattr(Scratch, "__exit__", lambda *_: None)
    dataset = spark.createDataFrame(run_named_sql("model_dataset", data))
    dataset = dataset.withColumn(
        "default_flag", F.expr("int(intrest_rate BETWEEN 12 AND 18)")
    )
    challengers = {
        "tree": DecisionTreeClassifier,
        "forest": partial(RandomForestClassifier, numTrees=3),
    }
    features = FeatureSet(("intrest_rate",), ("city",))
    report = train_on_dataset(
        dataset, workspace, now=NOW, features=features, challengers=challengers
    )
    by_family = {row["family"]: row for row in report["model_families"]}
    assert (
        report["metrics"]["roc_auc"]
        >= by_family["tree"]["roc_auc"]
        > 0.99
        > 0.7
        > by_family[LOGISTIC]["roc_auc"]
    )
    assert not by_family[LOGISTIC]["selected"]

    overrides = {
        "city": "if(loan_id = 1, 'new', city)",
        "intrest_rate": "if(loan_id = 2, NULL, intrest_rate)",
    }
    input_df = dataset.withColumns(
        {name: F.expr(expression) for name, expression in overrides.items()}
    )
    reloaded = workspace.models.current()
    assert isinstance(reloaded.model, TreeModel) and reloaded.model.features == features
    scored = collect_by_key(score_frame(input_df, reloaded, NOW).rows)
    assert scored == collect_by_key(score_frame(input_df, published[0], NOW).rows)
    assert (scored[1].unseen_values, scored.pop(2).prob) == (1, None)
    assert all(round(row.prob) == row.default_flag for row in scored.values())
