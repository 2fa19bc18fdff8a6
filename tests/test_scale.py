"""Tests for the query plans and partitioning that jobs need to scale to very large, heavily skewed data."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lendscope.errors import UnreadableTableError
from lendscope.jobs.inspection import inspect_dataset
from lendscope.operators.dataset import LoanBook, model_dataset
from lendscope.operators.ids import flag_existing_keys, find_duplicate_ids
from lendscope.operators.joins import (
    skew_aware_join,
    prefilter_by_keys,
    get_shuffle_partitions,
)
from lendscope.operators.ordered import SLICE_COLUMN, with_row_numbers, slice_by_value
from lendscope.plans import book, evaluation, extracts, reporting, scoring, training
from lendscope.plans.inputs import DEFAULT_AS_OF, create_scorer, create_seeded_workspace
from lendscope.schemas import BOOK_TABLES, CUSTOMERS, LOANS, SCORES
from lendscope.sources.catalog import Catalog
from lendscope.sources.files import FileSystem
from lendscope.sources.folder import TableFolder
from lendscope.sources.scratch import Scratch
from tests.books import NOW, customer, make_loan, make_repayment, score, write_tables
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_executed_plan,
    run_sql,
    session_settings,
    get_shuffle_stats,
    run_named_sql,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ids = st.one_of(st.integers(-130, 130), st.integers(-(2**63), 2**63 - 1), st.none())


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    ("hot_key", "nulls_match"), [("7", False), ("NULL", False), ("NULL", True)]
)
def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, large_scale, hot_key, nulls_match
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"int(if(pmod(id, 3) = 0, {hot_key}, id)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = skew_aware_join(
            skewed_df, lookup_df, "key", "left", nulls_match=nulls_match
        )
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected_values = {
        row.key: row.value
        for row in lookup_df.collect()
        if nulls_match or row.key is not None
    }
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert all(row.value == expected_values.get(row.key) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 0.2 * len(rows)


@pytest.mark.parametrize(
    ("key", "hot_keys"), [("id", 0), ("if(id % 5 = 0, 7, if(id % 1000 = 1, 8, id))", 2)]
)
def test_skew_aware_join_replicates_only_hot_key_rows(
    spark, large_scale, key, hot_keys
):
    left_df = spark.range(50_000, numPartitions=3).selectExpr("id", f"{key} AS key")
    lookup_df = spark.range(50_000)
    shuffles = get_shuffle_stats(
        skew_aware_join(
            left_df, lookup_df.selectExpr("id AS key", "id * 2 AS value"), "key"
        )
    )
    replica_count = hot_keys * (4 * get_shuffle_partitions(spark) - 1)
    assert [count for columns, count in shuffles if "value" in columns] == [
        50_000 + replica_count
    ]


@pytest.mark.parametrize("loan_count", [0, 3000])
def test_salted_customer_join_handles_null_keys_and_duplicate_ids_like_plain_join(
    spark, large_scale, tmp_path, loan_count
):
    loans = [make_loan(key, (1, None, key)[key % 3]) for key in range(loan_count)]
    data_dir = write_tables(
        tmp_path,
        customers=[
            *map(customer, range(2000)),
            customer(1, last_name=None),
            customer(2),
        ],
        loan=loans + loans[:6],
        repayments=[
            make_repayment(key, key % 7, key or None, "Missed") for key in range(40)
        ],
    )
    salted_result = book.model_dataset(spark, data_dir).toArrow()
    assert (
        salted_result.num_rows
        == run_sql("FROM loan JOIN customers USING (customer_id)", data_dir).num_rows
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_same_rows(book.model_dataset(spark, data_dir), salted_result)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    large_df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df = prefilter_by_keys(large_df, spark.range(5), "id")
        assert filtered_df.count() == 5
        assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
        assert prefilter_by_keys(large_df, spark.range(5_000), "id") is large_df


@settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(ids, min_size=40), st.sets(ids, min_size=40))
def test_id_bitmaps_match_python_sets(spark, large_scale, input_ids, known_ids):
    input_df, known_df = (
        spark.createDataFrame(pa.table({"key": pa.array([*keys], pa.int64())}))
        for keys in (input_ids, known_ids)
    )
    flag_counts = Counter(
        map(tuple, flag_existing_keys(input_df, "key", known_df, "is_known").collect())
    )
    assert flag_counts == Counter(
        (key, key is not None and key in known_ids) for key in input_ids
    )
    expected_duplicates = {
        key: count
        for key, count in Counter(input_ids).items()
        if count > 1 and key is not None
    }
    assert dict(find_duplicate_ids(input_df, "key").collect()) == expected_duplicates


def test_find_duplicate_ids_prefilters_to_blocks_with_duplicates(spark):
    df = spark.range(100_000).selectExpr("if(id = 70, -1, id - 5) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        duplicates_df = find_duplicate_ids(df, "key")
        assert dict(duplicates_df.collect()) == {-1: 2}
        assert re.search(
            "BroadcastHashJoin.*LeftSemi", get_executed_plan(duplicates_df)
        )


def test_slices_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(32_000).selectExpr(
        "0.5 + pow(id / 32000, 8) * 1e-3 AS value"
    )
    stats_df = (
        slice_by_value(skewed_df, "value")
        .groupBy(SLICE_COLUMN)
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    _, sizes, min_values, max_values = zip(*sorted(stats_df.collect()))
    assert max(sizes) < 2_000
    assert all(end < start for end, start in zip(max_values, min_values[1:]))


def test_row_numbers_are_consecutive_across_partitions(spark):
    names_df = spark.range(2_000).selectExpr("md5(string(id)) AS name")
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(names_df, [F.desc("name")], "position", first=12)
    assert len(numbered_df.inputFiles()) > 1
    assert [
        row.position for row in sorted(numbered_df.collect(), reverse=True)
    ] == list(range(12, 2_012))
    assert with_row_numbers(names_df.limit(0), ["name"], "position").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        book.model_dataset,
        book.history_at_scoring_time,
        evaluation.ranking_curve,
        evaluation.calibrate_risk_bands,
        extracts.score_supplied_frame,
        reporting.leading_score_factors,
        reporting.riskiest_loans_by_state,
        training.stratified_folds,
    ],
)
def test_plan_has_no_single_partition_cartesian_join_or_python_udf(
    spark, small_data, large_scale, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|MapInArrow", plan
    )


def test_repayments_are_column_pruned_and_aggregated_before_shuffle(
    spark, small_data, large_scale
):
    plan = get_executed_plan(book.model_dataset(spark, small_data))
    assert {"loan_id", "days_late", "status"} in get_scanned_columns(plan)
    assert re.search(
        r"Exchange hashpartitioning\(loan_id.*\n.*HashAggregate.*partial_sum", plan
    )
    assert "BroadcastExchange" not in plan


def test_bucketed_tables_avoid_shuffle_on_loan_id(spark, small_data, large_scale):
    spark.sql("CREATE DATABASE bucketed")
    for spec in BOOK_TABLES:
        writer = TableFolder(spark, small_data).read(spec).write
        writer.bucketBy(
            4, "loan_id" if "loan_id" in spec.columns else spec.key
        ).saveAsTable(f"bucketed.{spec.name}")
    dataset = model_dataset(LoanBook.read(Catalog(spark, "bucketed")))
    assert "Exchange hashpartitioning(loan_id" not in get_executed_plan(dataset)
    assert_same_rows(dataset, run_named_sql("model_dataset", small_data))
    with pytest.raises(UnreadableTableError, match="bucketed.model_score"):
        Catalog(spark, "bucketed").verify(SCORES)


def test_export_does_not_scan_repayments(spark, small_data):
    assert not any(
        "repayments" in path
        for path in reporting.export_scored_loans(spark, small_data).inputFiles()
    )


def test_export_works_without_repayments_table(spark, small_data, tmp_path):
    for spec in (CUSTOMERS, LOANS, SCORES):
        shutil.copy(TableFolder(spark, small_data).path(spec), tmp_path)
    assert_same_rows(
        reporting.export_scored_loans(spark, str(tmp_path)),
        run_named_sql("export_scored_loans", small_data),
    )


@pytest.mark.parametrize(("scored", "row_count"), [((1, 2, 2, 3, 4, 5), 4), ((), 0)])
def test_export_returns_written_rows_without_recomputing_joins(
    spark, large_scale, tmp_path, workspace, scored, row_count
):
    data_dir = write_tables(
        tmp_path / "book",
        customers=[
            customer(1, city="", state=None),
            customer(1, city=" padded "),
            customer(2, last_name=None),
        ],
        loan=[make_loan(1, 1), make_loan(2, 2), make_loan(3, None), make_loan(4, 99)],
        model_score=[
            score(loan_id, 1, prediction_date=NOW.replace(microsecond=7))
            for loan_id in scored
        ],
    )
    exported_df = reporting.export_scored_loans(spark, data_dir, workspace.root)
    assert_same_rows(exported_df, run_named_sql("export_scored_loans", data_dir))
    assert (
        len(read_csv_rows(workspace.export.location()))
        == exported_df.count()
        == row_count
    )
    assert not re.search("Join|Exchange", get_executed_plan(exported_df))


def test_scoring_reuses_single_model_broadcast(spark, small_data, large_scale):
    plan = get_executed_plan(scoring.score_portfolio(spark, small_data))
    assert (plan.count("BroadcastHashJoin"), plan.count("- BroadcastExchange")) == (
        7,
        1,
    )


def test_riskiest_loans_applies_window_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(reporting.riskiest_loans_by_state(spark, small_data)),
    )


def test_small_batch_key_filters_are_pushed_down_to_scans(spark, medium_data):
    source = TableFolder(spark, medium_data)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with Scratch(spark) as scratch, session_settings(spark, conf):
        batch_df = scratch.keep(
            source.read(LOANS)
            .join(source.read(CUSTOMERS), "customer_id", "left_semi")
            .limit(1)
        )
        plan = get_executed_plan(model_dataset(LoanBook.around(batch_df, source)))
        loan = batch_df.first()
    for table, key in (("repayments", "loan_id"), ("customers", "customer_id")):
        assert re.search(
            rf"{table}\.parquet.*PushedFilters.*LessThanOrEqual\({key},{loan[key]}\)",
            plan,
        )


def test_key_range_prefilter_retains_all_sparse_keys(spark):
    keys = [None, -(2**63), 2**63 - 1, *(i**3 for i in range(-20, 40))]
    keys_df = spark.createDataFrame(pa.table({"id": keys}))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        large_df = spark.range(-8_000, 60_000).union(
            keys_df.filter("abs(id / 2) > 1e9")
        )
        assert {
            row.id for row in prefilter_by_keys(large_df, keys_df, "id").collect()
        } == set(keys[1:])
        assert prefilter_by_keys(large_df, keys_df.limit(0), "id").isEmpty()


def test_scoring_run_scans_scores_once(spark, small_data, large_scale, monkeypatch):
    workspace = create_seeded_workspace(spark, small_data, None)
    rows_scanned = spark.sparkContext.accumulator(0)
    scores_df = workspace.store.read(SCORES)
    original_read = workspace.store.read
    instrumented_df = scores_df.mapInArrow(
        lambda batches: (rows_scanned.add(len(batch)) or batch for batch in batches),
        scores_df.schema,
    )
    monkeypatch.setattr(
        workspace.store,
        "read",
        lambda spec: instrumented_df if spec is SCORES else original_read(spec),
    )
    assert create_scorer(workspace, small_data).run().scored_rows
    assert rows_scanned.value == scores_df.count()


@pytest.mark.parametrize("dataset", [None, "vm_model_dataset"])
def test_inspection_is_read_only(spark, small_data, large_scale, monkeypatch, dataset):
    book.model_dataset(spark, small_data)
    monkeypatch.delattr(DataFrameWriter, "__init__")
    monkeypatch.delattr(FileSystem, "new_name")
    report = inspect_dataset(
        Catalog(spark) if dataset else TableFolder(spark, small_data),
        DEFAULT_AS_OF,
        dataset,
    )
    assert_same_rows(report, run_named_sql("inspect_training_dataset", small_data))
    assert get_executed_plan(report).count("repayments.parquet") <= 1
