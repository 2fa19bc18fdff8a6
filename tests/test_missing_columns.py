"""Test that missing required columns raise an error naming them instead of being read as null."""

from __future__ import annotations

import pytest

from lendscope.errors import MissingColumnsError
from lendscope.operators.validation import (
    TRAINING_RULES,
    rejected_rows,
    valid_rows,
    validate,
)
from lendscope.plans import extracts, intake, scoring, streams
from lendscope.plans.inputs import read_raw_extracts
from lendscope.schemas import EXTRACTS, REPAYMENTS, SCORES
from lendscope.sources.folder import TableFolder
from tests.books import (
    NOW,
    customer,
    append_table_files,
    make_df,
    line,
    make_loan,
    make_model_tables,
    make_repayment,
    write_tables,
)


@pytest.mark.parametrize("beside_a_sound_file", [False, True])
@pytest.mark.parametrize(
    "query",
    [
        extracts.score_supplied_frame,
        extracts.validate_extract_rows,
        extracts.train_on_supplied_rows,
        extracts.supplied_rejection_breakdown,
        streams.stream_extract_validation,
    ],
)
def test_rejects_extracts_with_missing_columns(
    spark, tmp_path, query, beside_a_sound_file
):
    append_table_files(
        tmp_path,
        **make_model_tables(),
        **({"dataset_extracts": [line(1)]} if beside_a_sound_file else {}),
    )
    append_table_files(
        tmp_path,
        ["num_missed_payments", "date_of_birth", "avg_days_late"],
        dataset_extracts=[line(2)],
    )
    with pytest.raises(
        MissingColumnsError, match=": avg_days_late, num_missed_payments$"
    ):
        query(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_pending_loans,
        intake.daily_intake_and_scoring,
        streams.stream_scoring_daemon,
        streams.stream_repayment_rollup,
    ],
)
def test_rejects_loan_book_tables_with_missing_columns(
    spark, tmp_path, workspace, query
):
    data_dir = write_tables(
        tmp_path / "book",
        customers=[customer(1)],
        loan=[make_loan(1, 1)],
        **make_model_tables(),
    )
    append_table_files(
        data_dir, ["status", "days_late"], repayments=[make_repayment(1, 1)]
    )
    with pytest.raises(MissingColumnsError, match="repayments: days_late, status$"):
        query(spark, data_dir, workspace_dir=workspace.root)
    assert workspace.store.table(SCORES).version == 0


@pytest.mark.parametrize("file_format", ["orc", "csv"])
def test_rejects_orc_and_csv_files_with_missing_columns(spark, tmp_path, file_format):
    folder = TableFolder(spark, tmp_path, file_format)
    repayments_df = make_df(spark, REPAYMENTS, [make_repayment(1, 1)])
    repayments_df.write.save(folder.path(REPAYMENTS), file_format, header=True)
    assert folder.read(REPAYMENTS).collect() == repayments_df.collect()
    repayments_df.drop("status").write.save(
        folder.path(REPAYMENTS), file_format, "append", header=True
    )
    with pytest.raises(MissingColumnsError, match=": status$"):
        folder.read(REPAYMENTS)


def test_scoring_allows_missing_label_and_rejects_rows_without_birth_date(
    spark, tmp_path
):
    append_table_files(tmp_path, **make_model_tables())
    append_table_files(
        tmp_path, ["date_of_birth", "default_flag"], dataset_extracts=[line(1)]
    )
    assert extracts.score_supplied_frame(
        spark, str(tmp_path)
    ).first().rejection_reasons == (
        "invalid or missing date_of_birth; age_years must be between 18 and 100"
    )


def test_validation_preserves_extra_extract_columns(spark, tmp_path):
    extracts_df = make_df(spark, EXTRACTS, [line(1), line(2, city="")]).selectExpr(
        "*", "'desk ' || loan_id AS branch"
    )
    extracts_df.write.parquet(f"{tmp_path}/dataset_extracts.parquet")
    validated_df = validate(
        read_raw_extracts(spark, str(tmp_path)), TRAINING_RULES, NOW
    )
    assert (
        valid_rows(validated_df).first().branch,
        rejected_rows(validated_df).first().branch,
    ) == ("desk 1", "desk 2")
