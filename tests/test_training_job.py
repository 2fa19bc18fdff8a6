"""Tests for the training job and the model bundles it publishes."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from lendscope.domain import (
    ALL_FEATURES,
    DEFAULT_CUT_POINTS,
    DEFAULT_MODEL_VERSION,
    PROTECTED_ATTRIBUTES,
    RISK_BANDS,
)
from lendscope.errors import NoModelError, TrainingDataError
from lendscope.jobs.training import train
from lendscope.jobs.workspace import Workspace
from lendscope.plans import extracts, training
from lendscope.plans.inputs import bundles
from lendscope.schemas import LEDGER
from lendscope.sources.folder import TableFolder
from tests.books import (
    EARLIER,
    NOW,
    customer,
    line,
    make_loan,
    make_model_tables,
    predictions,
    write_tables,
)
from tests.exact_model import ReferenceModel
from tests.support import collect_by_key, read_csv_rows, run_named_sql, stop_at


def make_loan_book(statuses, **customer_overrides):
    loans = [
        make_loan(index, 1, loan_status=status, intrest_rate=Decimal(index))
        for index, status in enumerate(statuses)
    ]
    return {"customers": [customer(1, **customer_overrides)], "loan": loans}


@pytest.fixture(scope="module")
def first_run(spark, medium_data, tmp_path_factory):
    workspace_dir = str(tmp_path_factory.mktemp("installation"))
    return training.train_score_export(
        spark, medium_data, workspace_dir=workspace_dir
    ).collect(), Workspace(spark, workspace_dir)


def test_first_run_scores_all_valid_loans_with_reloaded_model(first_run, medium_data):
    exported_rows, workspace = first_run
    loans = run_named_sql("training_input", medium_data).to_pylist()
    expected = dict(
        zip((loan["loan_id"] for loan in loans), ReferenceModel(loans).predict(loans))
    )
    cut_points = workspace.models.current().cut_points
    assert sorted(row.loan_id for row in exported_rows) == sorted(expected)
    for row in exported_rows:
        assert float(row.prob_default) == pytest.approx(
            expected[row.loan_id], abs=0.000051
        )
        assert (
            row.risk_band
            == RISK_BANDS[
                np.searchsorted(cut_points, expected[row.loan_id], side="right")
            ]
        )
        assert (row.prediction_date, row.model_version) == (NOW, DEFAULT_MODEL_VERSION)
    assert len(read_csv_rows(workspace.export.location())) == len(exported_rows)


def test_first_run_records_rejected_loans_in_ledger_and_reports(first_run, medium_data):
    _, workspace = first_run
    rejected_ids = set(
        run_named_sql("training_rejects_report", medium_data)["loan_id"].to_pylist()
    )
    assert collect_by_key(workspace.store.read(LEDGER)).keys() == rejected_ids
    for report in (workspace.training_rejects, workspace.scoring_rejects):
        rows = read_csv_rows(report.location())
        assert {int(row["loan_id"]) for row in rows} == rejected_ids
        assert (
            list(rows[0])[:23]
            == run_named_sql("model_dataset", medium_data).column_names
        )
        assert len(rows[0]) == 28


def test_training_report_uses_out_of_fold_predictions(
    spark, first_run, medium_data, tmp_path
):
    report = first_run[1].models.report()
    oof_pdf = training.out_of_fold_probabilities(spark, medium_data).toPandas()
    data_dir = write_tables(
        tmp_path,
        holdout_predictions=predictions("pooled", oof_pdf.default_flag, oof_pdf.prob),
    )
    (ranking_metrics,), (threshold_stats,), (band_thresholds,) = (
        run_named_sql(name, data_dir).to_pylist()
        for name in (
            "ranking_metrics",
            "best_decision_threshold",
            "calibrate_risk_bands",
        )
    )
    assert report["validation_mode"] == "stratified_cross_validation"
    assert report["dataset_summary"]["valid_rows"] == len(oof_pdf)
    assert report["decision_threshold"] == threshold_stats["threshold"]
    assert report["decision_threshold_stats"].items() <= threshold_stats.items()
    assert report["risk_band_thresholds"].items() <= band_thresholds.items()
    classification_report = report["metrics"].pop("classification_report")
    assert len(report["metrics"]) == 7
    assert report["metrics"].items() <= (ranking_metrics | threshold_stats).items()
    assert set(classification_report) == {
        "0",
        "1",
        "accuracy",
        "macro avg",
        "weighted avg",
    }
    assert classification_report["1"]["support"] == ranking_metrics["defaults"]
    assert report["risk_band_summary"] == {
        row["risk_band"]: {"count": row["loans"], "default_rate": row["default_rate"]}
        for row in run_named_sql("risk_band_summary", data_dir).to_pylist()
    }
    assert (report["trained_at"], report["feature_columns"]) == (
        "2025-01-01T00:00:00",
        list(ALL_FEATURES.columns),
    )


def test_dataset_too_small_for_cross_validation_is_evaluated_in_sample(
    spark, tmp_path, workspace
):
    data_dir = write_tables(
        tmp_path / "book", **make_loan_book(["Close", "Active", "Close", "Default"])
    )
    workspace.training_rejects.replace(spark.range(1))
    features = ALL_FEATURES.without(*PROTECTED_ATTRIBUTES)
    report = train(TableFolder(spark, data_dir), workspace, "pilot", NOW, features)
    assert (report["validation_mode"], report["metrics"]["roc_auc"]) == (
        "training_fallback",
        1.0,
    )
    assert workspace.training_rejects.location() is None
    bundle = workspace.models.current()
    assert (bundle.model_version, bundle.model.features) == ("pilot", features)
    assert bundle.details["metrics"] == report["metrics"]


def test_trains_on_supplied_rows(spark, tmp_path):
    extract_rows = [
        line(index, avg_days_late=str(index), default_flag=int(index >= 6))
        for index in range(9)
    ]
    data_dir = write_tables(
        tmp_path,
        dataset_extracts=[
            *extract_rows,
            line(20, default_flag=7),
            line(21),
            line(22, loan_id=21),
        ],
    )
    row = extracts.train_on_supplied_rows(spark, data_dir).first()
    assert (row.validation_mode, row.total_rows, row.valid_rows) == (
        "stratified_cross_validation",
        12,
        9,
    )
    assert row.roc_auc > 0.9


@pytest.mark.parametrize(
    ("tables", "complaint", "rejects"),
    [
        ({}, "no loans", 0),
        (
            make_loan_book(["Close", "Default"], annual_income=Decimal(0)),
            "rejected all 2 loans",
            2,
        ),
        (make_loan_book(["Close", "Active"]), "both classes", 0),
    ],
)
def test_unusable_training_data_raises_and_keeps_current_bundle(
    spark, tmp_path, workspace, tables, complaint, rejects
):
    data_dir = write_tables(tmp_path / "book", **tables, **make_model_tables())
    workspace.models.publish(bundles(spark, data_dir).current())
    with pytest.raises(TrainingDataError, match=complaint):
        training.train_and_publish_model(spark, data_dir, workspace_dir=workspace.root)
    assert workspace.models.current().model_version == "first"
    report_path = workspace.training_rejects.location()
    assert (len(read_csv_rows(report_path)) if report_path else 0) == rejects


def test_partially_published_bundle_is_not_loaded(spark, tmp_path, workspace):
    first_bundle, second_bundle = (
        bundles(
            spark,
            write_tables(tmp_path / name, **make_model_tables(model_version=name)),
        ).current()
        for name in ("first", "second")
    )
    with pytest.raises(NoModelError):
        workspace.models.current()
    workspace.models.publish(first_bundle)
    with stop_at("lendscope.sources.versions.VersionLog.publish"):
        workspace.models.publish(second_bundle)
    assert workspace.models.current().model_version == "first"
    workspace.models.publish(second_bundle)
    assert workspace.models.current().model_version == "second"


def test_missing_metadata_uses_defaults_but_missing_model_raises(
    spark, tmp_path, workspace
):
    data_dir = write_tables(
        tmp_path / "book",
        **make_model_tables(low_max=0.2, medium_max=0.4, high_max=0.6),
    )
    path = (
        Path(workspace.models.publish(bundles(spark, data_dir).current()))
        / "bundle.json"
    )
    bundle_json = json.loads(path.read_text())
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    path.write_text(
        json.dumps(
            {name: bundle_json[name] for name in ("model", "categorical_features")}
        )
    )
    bundle = workspace.models.current()
    assert (bundle.model_version, bundle.cut_points) == (
        DEFAULT_MODEL_VERSION,
        DEFAULT_CUT_POINTS,
    )
    path.write_text("{}")
    with pytest.raises(NoModelError, match="holds no model"):
        workspace.models.current()


def test_current_bundle_is_selected_by_latest_trained_at_then_highest_id(
    spark, tmp_path
):
    for bundle_id, trained_at in ((9, EARLIER), (2, NOW), (3, NOW)):
        write_tables(
            tmp_path,
            **make_model_tables(
                bundle_id, model_version=f"v{bundle_id}", trained_at=trained_at
            ),
        )
    assert bundles(spark, tmp_path).current().model_version == "v3"
    write_tables(
        tmp_path, model_bundles=make_model_tables(4, trained_at=NOW)["model_bundles"]
    )
    assert list(bundles(spark, tmp_path).with_models()) == [9, 2, 3]
    with pytest.raises(NoModelError, match="Bundle 4"):
        bundles(spark, tmp_path).current()
