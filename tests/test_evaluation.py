"""Tests for metrics, thresholds and risk bands against worked examples and brute-force implementations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.domain import NUMERIC_FEATURES
from lendscope.functions.bands import normalize_cut_points, risk_band
from lendscope.operators.calibration import CUT_POINT_COLUMNS
from lendscope.operators.quantiles import compute_exact_quantiles
from lendscope.plans import book, evaluation
from lendscope.plans.inputs import table
from lendscope.schemas import PREDICTIONS
from tests.books import predictions, write_tables
from tests.support import assert_same_rows, collect_by_key, run_named_sql

# Each entry is (labels, probabilities, (ROC AUC, average precision, Brier score), best threshold, cut points).
WORKED_EXAMPLES = {
    "f1_breaks_the_tie": (
        [0, 0, 1, 1],
        [0.1, 0.4, 0.35, 0.8],
        (0.75, 0.8333, 0.1581),
        0.35,
        (0.2875, 0.375, 0.5),
    ),
    "first_triple_wins": (
        [0, 0, 1, 1],
        [0.1, 0.2, 0.6, 0.9],
        (1.0, 1.0, 0.055),
        0.5,
        (0.145, 0.22, 0.675),
    ),
    "all_tied": ([0, 1, 0, 1], [0.3] * 4, (0.5, 0.5, 0.29), 0.3, (0.3, 0.31, 0.32)),
    "always_wrong": (
        [1, 0],
        [0.01, 0.99],
        (0.0, 0.5, 0.9801),
        0.5,
        (0.255, 0.5, 0.745),
    ),
}


def make_edge_case_versions() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(7)
    probs = rng.beta(1.2, 3, 1500)
    labels = (rng.random(1500) < probs).astype(int)
    return {
        "smooth": (labels, probs),
        "on_the_grid": (labels, np.round(probs, 2)),
        "reversed": (labels, 1 - probs),
        "crowded_in_the_middle": (labels, 0.5003 + probs * 1e-9),
        "crowded_at_the_ends": (
            labels,
            np.where(probs < 0.3, probs**60, 1 - (1 - probs) ** 25),
        ),
        "signed_zeros": (labels[:40], np.array([0.0, -0.0, 1.0, 0.29] * 10)),
        "no_defaults": (np.zeros(12, int), probs[:12]),
        "only_defaults": (np.ones(5, int), probs[:5]),
        "one_row": (np.array([1]), np.array([0.57])),
        **{
            name: (np.array(example[0]), np.array(example[1]))
            for name, example in WORKED_EXAMPLES.items()
        },
    }


VERSIONS = make_edge_case_versions()


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [
        row
        for name, (labels, probs) in VERSIONS.items()
        for row in predictions(name, labels, probs)
    ]
    return write_tables(
        tmp_path_factory.mktemp("predictions"), holdout_predictions=rows
    )


def collect_by_version(df):
    return collect_by_key(df, "model_version")


def brute_force_ranking(labels, probs):
    positives = probs[labels == 1]
    negatives = probs[labels == 0]
    auc = (
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        if len(positives) and len(negatives)
        else None
    )
    return auc, (
        np.mean([labels[probs >= prob].mean() for prob in positives])
        if len(positives)
        else None
    )


def assert_rank_error_is_small(values, estimate, quantile_level):
    tolerance = 0.001 * len(values) + 1
    assert (values < estimate).sum() <= quantile_level * len(values) + tolerance
    assert (values <= estimate).sum() >= quantile_level * len(values) - tolerance


def test_worked_examples(spark, data):
    ranking = collect_by_version(evaluation.ranking_metrics(spark, data))
    best_thresholds = collect_by_version(
        evaluation.best_decision_threshold(spark, data)
    )
    bands = collect_by_version(evaluation.calibrate_risk_bands(spark, data))
    for name, (_, _, metrics, threshold, cut_points) in WORKED_EXAMPLES.items():
        assert (
            ranking[name].roc_auc,
            ranking[name].average_precision,
            ranking[name].brier_score,
        ) == metrics
        assert best_thresholds[name].threshold == threshold
        assert [bands[name][column] for column in CUT_POINT_COLUMNS] == pytest.approx(
            cut_points
        )
    assert (bands["first_triple_wins"].method, bands["first_triple_wins"].penalty) == (
        "search",
        0.6475,
    )
    assert (bands["all_tied"].method, bands["all_tied"].penalty) == ("quartiles", None)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.ranking_curve,
        evaluation.threshold_sweep,
        evaluation.classification_report,
        evaluation.quartile_cut_points,
        evaluation.band_triple_search,
        evaluation.risk_band_summary,
    ],
)
def test_edge_case_versions_match_sql_at_large_scale(spark, data, large_scale, query):
    assert_same_rows(query(spark, data), run_named_sql(query.__name__, data))


@pytest.mark.parametrize(
    ("query", "auc_error", "precision_error"),
    [
        (evaluation.ranking_metrics, 0.000051, 0.000051),
        (evaluation.approx_ranking_metrics, 0.002, 0.005),
    ],
)
def test_ranking_metrics_match_brute_force(
    spark, data, query, auc_error, precision_error
):
    actual = collect_by_version(query(spark, data))
    assert actual.keys() == VERSIONS.keys()
    for name, (labels, probs) in VERSIONS.items():
        auc, average_precision = brute_force_ranking(labels, probs)
        assert (actual[name].loans, actual[name].defaults) == (
            len(labels),
            labels.sum(),
        )
        assert actual[name].roc_auc == pytest.approx(auc, abs=auc_error)
        assert actual[name].average_precision == pytest.approx(
            average_precision, abs=precision_error
        )


def test_exact_quantiles_match_numpy_after_repartition(spark, data):
    percentiles = [0, 1, 33, 50, 99, 100]
    actual = collect_by_version(
        compute_exact_quantiles(
            table(spark, data, PREDICTIONS).repartition(5), percentiles
        )
    )
    for (name, (_, probs)), percentile in product(VERSIONS.items(), percentiles):
        assert actual[name][f"q{percentile}"] == pytest.approx(
            np.percentile(probs, percentile), rel=1e-12, abs=0
        )


@pytest.mark.parametrize(
    "query", [evaluation.ranking_metrics, evaluation.risk_band_summary]
)
def test_empty_predictions_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


def test_approx_quantiles_are_within_error_bounds(spark, data):
    rows = evaluation.approx_probability_quantiles(spark, data).collect()
    assert len(rows) == 9 * len(VERSIONS)
    for row in rows:
        probs = VERSIONS[row.model_version][1]
        assert row.loans == len(probs)
        assert row.distinct_probs == pytest.approx(
            len(np.unique(probs)), rel=0.05, abs=2
        )
        assert_rank_error_is_small(probs, row.quantile, row.percent / 100)


def test_approx_feature_profile_is_within_error_bounds(spark, medium_data):
    features = run_named_sql("loan_features", medium_data)
    profile = collect_by_key(book.approx_feature_profile(spark, medium_data), "feature")
    assert tuple(profile) == NUMERIC_FEATURES
    for name, row in profile.items():
        values = features[name].drop_null().to_numpy()
        assert (row.filled, row.missing) == (len(values), features[name].null_count)
        assert (row.lowest, row.highest) == (values.min(), values.max())
        for estimate, quantile_level in (
            (row.p01, 0.01),
            (row.p50, 0.5),
            (row.p99, 0.99),
        ):
            assert_rank_error_is_small(values, estimate, quantile_level)


@pytest.mark.parametrize(
    ("given", "repaired"),
    [
        ((0, 0, 0), (0.01, 0.02, 0.03)),
        ((0.5, 0.2, 0.9), (0.5, 0.51, 0.9)),
        ((1, 1, 1), (0.99, 0.99, 0.99)),
    ],
)
def test_normalize_cut_points(spark, given, repaired):
    row = (
        spark.range(1)
        .select(*normalize_cut_points([F.lit(float(cut_point)) for cut_point in given]))
        .first()
    )
    assert tuple(row) == pytest.approx(repaired)


def test_probability_at_cut_point_maps_to_higher_band(spark):
    probs_df = spark.sql(
        "SELECT explode(array(-1D, 0.09996D, 0.1D, 0.25D, 0.4999D, 0.5D, NULL)) AS prob"
    )
    bands = [row[0] for row in probs_df.select(risk_band("prob")).collect()]
    assert bands == ["Low", "Low", "Medium", "High", "High", "Very High", None]
