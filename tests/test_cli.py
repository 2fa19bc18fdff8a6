"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from lendscope.cli import main
from lendscope.jobs.workspace import Workspace
from lendscope.plans import book
from lendscope.schemas import MODEL_DATASET, SCORES
from lendscope.streaming.extracts import REASON_COUNTS
from lendscope.streaming.repayments import LOAN_FIGURES
from tests.books import (
    customer,
    append_table_files,
    make_df,
    line,
    make_loan,
    make_loan_message,
    make_model_tables,
    make_repayment,
    score,
    write_tables,
)
from tests.support import collect_by_key, read_csv_rows


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "book",
        customers=[customer(1)],
        loan=[
            make_loan(1, 1),
            make_loan(2, 1, loan_status="Default"),
            make_loan(3, 1, loan_type=None),
        ],
        model_score=[score(1, 1)],
        loan_feed=[make_loan_message(1, 10, 1)],
        **make_model_tables(),
    )


@pytest.fixture
def run(workspace, capsys):
    def run_command(*args):
        assert (
            main(
                [*map(str, args), "--workspace", workspace.root, "--now", "2025-01-01"]
            )
            == 0
        )
        return capsys.readouterr().out

    return run_command


def test_check_train_score_and_export(run, data, tmp_path):
    assert "model_rows" in run("census", "--source", data)
    assert "loan_type must match allowed values" in run("inspect", "--source", data)
    report = json.loads(
        run(
            "train",
            "--source",
            data,
            "--model-version",
            "spring",
            "--without",
            "gender",
        )
    )
    assert "gender" not in report["feature_columns"]
    assert "Pending loans scored successfully." in run("score", "--source", data)
    append_table_files(data, loan=[make_loan(4, 1)])
    run("daemon", "--source", data, "--drain")
    export_result = json.loads(
        run("export", "--source", data, "--output", tmp_path / "out")
    )
    assert export_result["rows_exported"] == 3
    assert {row["model_version"] for row in read_csv_rows(export_result["folder"])} == {
        "spring"
    }
    assert export_result["folder"].startswith(f"{tmp_path}/out/scored_loans/")
    assert json.loads(run("reports", "--output", tmp_path / "out")) == {
        "training_rejections": None,
        "latest_scoring_rejections": None,
        "scored_loans": export_result["folder"],
        "training_report": f"{report['model_artifact']}/training_report.json",
    }
    assert json.loads(run("check-model", "--source", data))["retrained"] is False


def test_commands_run_against_workspace_tables(run, data, workspace):
    run("adopt", "--source", data, "--with-scores")
    daily_result = json.loads(run("daily", "--inbox", data, "--bundles", data))
    assert (daily_result["loan_feed"], daily_result["scoring"]["scored_rows"]) == (
        {"applied": 1, "refused": 0},
        2,
    )
    assert collect_by_key(workspace.store.read(SCORES)).keys() == {1, 2, 10}
    run("refresh-dataset")
    assert workspace.store.read(MODEL_DATASET).count() == 4
    assert "foreign_key" in run("audit")
    assert json.loads(run("retry-orphans"))["loan_feed"] == {"applied": 0, "refused": 0}
    assert "All pending loans failed validation." in run(
        "score", "--dataset", MODEL_DATASET.name, "--bundles", data
    )
    assert "rejected_sample" in run("inspect", "--dataset", MODEL_DATASET.name)
    assert (
        json.loads(run("export", "--dataset", MODEL_DATASET.name))["rows_exported"] == 3
    )


def test_score_file_writes_scores_and_reports_rejections(run, data, tmp_path):
    append_table_files(
        data, dataset_extracts=[line(1, date_of_birth="01.02.1985"), line(2, city="")]
    )
    options = (
        "--bundles",
        data,
        "--output",
        tmp_path / "scores",
        "--date-format",
        "dd.MM.yyyy",
    )
    result = json.loads(run("score-file", f"{data}/dataset_extracts.parquet", *options))
    assert result["rejection_breakdown"] == {"city is required": 1}
    assert {
        row["loan_id"]: row["prob_default"] for row in read_csv_rows(result["folder"])
    } == {"1": "0.4378", "2": ""}


def test_list_unused_reports_stale_directories_without_deleting_them(
    spark, run, workspace
):
    assert run("list-unused") == ""
    workspace.export.replace(spark.range(3))
    stale_dir = workspace.export.location()
    Workspace(spark, workspace.root).export.replace(spark.range(1))
    workspace.store.table(SCORES).append(make_df(spark, SCORES, [score(1, 1)]))
    assert run("list-unused").split() == [f"file:{stale_dir}"]
    assert len(read_csv_rows(stale_dir)) == 3


def test_trains_from_catalog_view(spark, run, data):
    book.model_dataset(spark, data, name="our_dataset")
    report = json.loads(
        run("train", "--source", "catalog:", "--dataset", "our_dataset")
    )
    assert (
        report["dataset_summary"]["total_rows"],
        report["dataset_summary"]["valid_rows"],
    ) == (3, 2)


def test_streaming_commands_process_all_available_input(run, data, workspace):
    append_table_files(
        data, repayments=[make_repayment(1, 1, 40)], dataset_extracts=[line(1)]
    )
    run("adopt", "--source", data)
    run("live", "--inbox", data, "--bundles", data, "--drain")
    run("rollup", "--inbox", data, "--drain")
    run("watch-extracts", "--inbox", data, "--drain")
    assert [
        workspace.store.read(spec).count()
        for spec in (SCORES, LOAN_FIGURES, REASON_COUNTS)
    ] == [3, 1, 1]


def test_known_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["census", "--source", str(tmp_path)]) == 1
    assert "Cannot read table customers" in capsys.readouterr().err
