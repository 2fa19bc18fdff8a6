"""Tests for scheduled drift detection and retraining."""

from __future__ import annotations

import math
from dataclasses import astuple
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from lendscope.domain import DEFAULT_MODEL_VERSION
from lendscope.errors import NoModelError
from lendscope.jobs.retraining import retrain_if_drifted
from lendscope.model.bundle import Bundle
from lendscope.model.categories import CategoryTable
from lendscope.model.logistic import LogisticModel, NumericTerm
from lendscope.plans.training import retrain_on_drift
from lendscope.sources.folder import TableFolder
from tests.books import NOW, customer, make_loan, write_tables
from tests.exact_model import ReferenceModel
from tests.support import run_named_sql, stop_at


def test_retrains_only_above_drift_threshold_and_keeps_current_model_if_interrupted(
    spark, tmp_path, workspace
):
    loans = [
        make_loan(1, 1),
        make_loan(2, 1),
        make_loan(3, 1),
        make_loan(4, 2, intrest_rate=Decimal(6), loan_status="Default"),
    ]
    source = TableFolder(
        spark,
        write_tables(tmp_path / "book", customers=[customer(1), customer(2, city="a")]),
    )
    with pytest.raises(NoModelError):
        retrain_if_drifted(source, workspace, NOW)

    city_weights = CategoryTable(
        spark.sql("SELECT 'city' AS feature, 'A' AS category, 0D AS weight"), 100
    )
    model = LogisticModel(
        math.log(1 / 3),
        (NumericTerm("intrest_rate", 10.0, 8.0, 0.0),),
        ("city",),
        city_weights,
    )
    workspace.models.publish(Bundle(model, "first"))
    assert astuple(retrain_if_drifted(source, workspace, NOW)) == (
        "first",
        0,
        None,
        0,
        None,
        False,
    )

    write_tables(source.folder, loan=loans)
    files_before = set(Path(workspace.root).rglob("*"))
    drift_check = retrain_if_drifted(
        source, workspace, NOW, shift_limit=0.125, unseen_share_limit=0.25
    )
    assert astuple(drift_check) == ("first", 4, 0.125, 1, pytest.approx(0.1875), False)
    assert set(Path(workspace.root).rglob("*")) == files_before
    with stop_at("lendscope.jobs.retraining.train"):
        retrain_if_drifted(
            source, workspace, NOW, shift_limit=0.124, unseen_share_limit=0.25
        )
    with stop_at("lendscope.jobs.training.evaluate"):
        retrain_if_drifted(
            source, workspace, NOW, shift_limit=0.125, unseen_share_limit=0.24
        )
    assert workspace.models.current().model_version == "first"


def test_no_drift_is_detected_after_retraining(spark, small_data, workspace):
    first_check, second_check = retrain_on_drift(
        spark, small_data, workspace_dir=workspace.root
    ).collect()
    loans = run_named_sql("training_input", small_data).to_pylist()
    labels = {loan["loan_id"]: loan["default_flag"] for loan in loans}
    scores = run_named_sql("score_portfolio", small_data).to_pylist()
    brier_before = np.mean(
        [(row["prob"] - labels[row["loan_id"]]) ** 2 for row in scores]
    )
    brier_after = np.mean(
        (ReferenceModel(loans).predict(loans) - np.array([*labels.values()])) ** 2
    )
    assert (first_check.loans, first_check.brier_score, first_check.retrained) == (
        len(loans),
        pytest.approx(brier_before),
        True,
    )
    assert tuple(second_check) == (
        2,
        DEFAULT_MODEL_VERSION,
        len(loans),
        0,
        0,
        pytest.approx(brier_after, abs=1e-4),
        False,
    )
    assert all(
        workspace.report_places()[name]
        for name in ("training_report", "training_rejections")
    )
