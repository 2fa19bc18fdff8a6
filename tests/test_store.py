"""Tests for stored tables, CSV reports and scratch directories."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lendscope.errors import (
    ConfigurationError,
    UnreadableTableError,
    WriteConflictError,
)
from lendscope.schemas import BIGINT, LOANS, TEXT, Field, TableSpec
from lendscope.sources.files import FileSystem
from lendscope.sources.folder import TableFolder
from lendscope.sources.reports import CsvReport
from lendscope.sources.scratch import Scratch, get_shared_folder
from lendscope.sources.store import Store
from lendscope.sources.versions import RETAINED_REPLACEMENTS, VersionLog
from tests.books import append_table_files, make_df, make_loan, write_tables
from tests.support import read_csv_rows

NOTES_SPEC = TableSpec(
    "notes", (Field("id", BIGINT, required=True), Field("note", TEXT))
)


def make_notes_df(spark, start, end, note="old"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{note}' AS note"
    )


def make_failing_notes_df(spark):
    return spark.range(4, numPartitions=2).selectExpr(
        "id", "if(id = 3, raise_error('stop'), 'half') AS note"
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path).table(NOTES_SPEC)


def test_unwritten_table_reads_as_empty(spark, tmp_path, table):
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert table.read().isEmpty()
    with pytest.raises(UnreadableTableError):
        Store(spark, tmp_path).verify(NOTES_SPEC)


def test_read_returns_snapshot_isolated_from_later_writes(spark, table):
    table.append(make_notes_df(spark, 0, 2))
    snapshot_df = table.read()
    table.merge(make_notes_df(spark, 1, 3, "new"))
    assert collect_sorted_rows(snapshot_df) == [(0, "old"), (1, "old")]
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (2, "new")]


@pytest.mark.parametrize("write", ["append", "merge", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_notes_df(spark, 8, 9), marks={"batch": 1})
    with pytest.raises((PySparkException, Py4JJavaError)):
        getattr(table, write)(make_failing_notes_df(spark), marks={"batch": 2})
    assert (collect_sorted_rows(table.read()), table.mark("batch")) == ([(8, "old")], 1)


def count_rows_per_file(folder):
    """Return the row count of each Parquet file under a folder."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).rglob("*.parquet")
    }


def test_small_changes_do_not_rewrite_base_files_of_large_table(
    spark, table, large_scale, monkeypatch
):
    monkeypatch.setattr("lendscope.sources.store.MAX_LAYERS", 2)
    table.append(make_notes_df(spark, 0, 20_000))
    base_files = set(table.read().inputFiles())
    table.merge(make_notes_df(spark, 0, 2, "new"), deletes=spark.range(2, 4))
    table.merge(deletes=spark.range(1, 2))
    table.append(make_notes_df(spark, 3, 4, "back"))
    assert base_files < set(table.read().inputFiles())
    expected = [(0, "new"), (3, "back"), (4, "old")]
    assert collect_sorted_rows(table.read().filter("id < 5")) == expected

    table.merge(make_notes_df(spark, 10_000, 20_000, "new"))
    table.merge(make_notes_df(spark, 20_000, 20_001))
    assert not base_files & set(table.read().inputFiles())
    assert (
        collect_sorted_rows(table.read().filter("id < 5")),
        table.read().count(),
    ) == (expected, 19_999)


def test_single_row_merge_after_large_merge_writes_one_row(spark, tmp_path, table):
    table.append(make_notes_df(spark, 0, 50_000))
    table.merge(make_notes_df(spark, 0, 30_000, "new"))
    existing_files = count_rows_per_file(tmp_path)
    table.merge(make_notes_df(spark, 7, 8, "newest"))
    assert (
        sum(
            row_count
            for path, row_count in count_rows_per_file(tmp_path).items()
            if path not in existing_files
        )
        == 1
    )
    assert collect_sorted_rows(table.read().groupBy("note").count()) == [
        ("new", 29_999),
        ("newest", 1),
        ("old", 20_000),
    ]


def test_disk_usage_stays_bounded_over_many_merges(spark, tmp_path, table, monkeypatch):
    monkeypatch.setattr("lendscope.sources.store.MAX_LAYERS", 3)
    rng, expected = random.Random(0), dict.fromkeys(range(5_000), "old")
    table.append(make_notes_df(spark, 0, 5_000))
    for step in range(30):
        start, size = rng.randrange(3_900), rng.choice([1, 1_000])
        table.merge(
            make_notes_df(spark, start, start + size, step),
            deletes=spark.range(start + size, start + size + 9, 1, 1),
        )
        expected |= dict.fromkeys(range(start, start + size), str(step))
        expected = {
            key: note
            for key, note in expected.items()
            if not 0 <= key - start - size < 9
        }
        assert sum(count_rows_per_file(tmp_path).values()) <= (
            RETAINED_REPLACEMENTS + 1
        ) * (5_000 + 3 * 1_009)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_appends_are_compacted_and_changes_are_readable_while_files_are_retained(
    spark, table, monkeypatch
):
    monkeypatch.setattr("lendscope.sources.store.MAX_FOLDERS", 4)
    for index in range(6):
        table.append(make_notes_df(spark, index, index + 1))
    assert collect_sorted_rows(table.changes_since(3, additions_only=True)) == [
        (3, "old"),
        (4, "old"),
        (5, "old"),
    ]
    for index in range(6, 9):
        table.append(make_notes_df(spark, index, index + 1))
    assert collect_sorted_rows(table.read()) == [(index, "old") for index in range(9)]
    assert len(table.read().inputFiles()) <= 4
    assert table.changes_since(0) is None

    version = table.version
    table.merge(make_notes_df(spark, 0, 1, "new"), deletes=spark.range(1, 2))
    assert collect_sorted_rows(table.changes_since(version)) == [(0, "new"), (1, None)]
    assert table.changes_since(version, additions_only=True) is None
    table.replace(make_notes_df(spark, 0, 1))
    assert table.changes_since(version) is None


@pytest.mark.parametrize("max_layers", [1, 8], ids=["rewritten", "layered"])
def test_adopt_ignores_source_files_added_later(
    spark, tmp_path, monkeypatch, max_layers
):
    monkeypatch.setattr("lendscope.sources.store.MAX_LAYERS", max_layers)
    source = TableFolder(
        spark, write_tables(tmp_path / "our source 100%", loan=[make_loan(1, 1)])
    )
    store = Store(spark, tmp_path / "store").adopt(source, LOANS)
    for step in (1, 2):
        append_table_files(source.folder, loan=[make_loan(10 + step, 1)])
        store.table(LOANS).merge(make_df(spark, LOANS, [make_loan(1 + step, 1)]))
    assert sorted(row.loan_id for row in store.read(LOANS).collect()) == [1, 2, 3]


def test_adopt_supports_partitioned_source(spark, tmp_path):
    make_notes_df(spark, 0, 2).union(
        make_notes_df(spark, 2, 3, "n[e]w")
    ).write.partitionBy("note").parquet(f"{tmp_path}/notes.parquet")
    store = Store(spark, tmp_path / "store").adopt(
        TableFolder(spark, tmp_path), NOTES_SPEC
    )
    store.table(NOTES_SPEC).append(make_notes_df(spark, 3, 4))
    assert collect_sorted_rows(store.read(NOTES_SPEC)) == [
        (0, "old"),
        (1, "old"),
        (2, "n[e]w"),
        (3, "old"),
    ]


def test_adopt_does_not_copy_or_modify_source_files(spark, tmp_path):
    source = TableFolder(
        spark, write_tables(tmp_path / "source", loan=[make_loan(1, 1)])
    )
    store = Store(spark, tmp_path / "store").adopt(source, LOANS)
    assert store.read(LOANS).inputFiles() == source.read(LOANS).inputFiles()
    store.table(LOANS).merge(deletes=source.read(LOANS))
    assert (
        store.adopt(source, LOANS).read(LOANS).count(),
        source.read(LOANS).count(),
    ) == (0, 1)


def test_version_log_returns_latest_version_and_rejects_stale_writer(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for number in range(1, 12):
        base_version = log.current()
        log.publish(base_version, [], {"number": number})
        assert VersionLog(spark, str(tmp_path)).current().details == {"number": number}
    with pytest.raises(WriteConflictError):
        log.publish(base_version, [])


def test_csv_report_is_replaced_atomically_and_removed_when_empty(spark, tmp_path):
    report = CsvReport(spark, tmp_path)
    assert report.replace(make_notes_df(spark, 0, 3)) == 3
    with pytest.raises((PySparkException, Py4JJavaError)):
        report.replace(make_failing_notes_df(spark))
    assert len(read_csv_rows(report.location())) == 3
    assert report.replace(make_notes_df(spark, 7, 8, "new")) == 1
    assert read_csv_rows(report.location()) == [{"id": "7", "note": "new"}]
    assert report.replace(make_notes_df(spark, 0, 0), keep_if_empty=False) == 0
    assert report.location() is None
    assert report.read(NOTES_SPEC.schema).isEmpty()
    assert not list(tmp_path.glob("*/*.csv"))


def test_files_from_previous_run_are_not_deleted(spark, tmp_path):
    previous_report = CsvReport(spark, tmp_path)
    previous_report.replace(make_notes_df(spark, 0, 3))
    report_path = previous_report.location()
    CsvReport(spark, tmp_path).withdraw()
    FileSystem(spark, report_path).discard(report_path)
    assert previous_report.location() is None
    assert len(read_csv_rows(report_path)) == 3


def test_scratch_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert collect_sorted_rows(scratch.keep(make_notes_df(spark, 0, 1))) == [
            (0, "old")
        ]
        assert scratch.folder.startswith(get_shared_folder(spark))
        assert Path(urlparse(scratch.folder).path).exists()
    assert not Path(urlparse(scratch.folder).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
