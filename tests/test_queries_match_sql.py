"""Check that each built-in query with a reference SQL statement matches its columns, types and rows."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from lendscope.plans import (
    book,
    evaluation,
    extracts,
    intake,
    reporting,
    scoring,
    sql,
    streams,
    training,
)
from tests.books import write_tables
from tests.odd_book import make_edge_case_book
from tests.support import assert_same_rows, run_named_sql

QUERIES = [
    function
    for module in (
        book,
        evaluation,
        extracts,
        intake,
        reporting,
        scoring,
        streams,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def folders(medium_data, tmp_path_factory):
    return {
        "sample": medium_data,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_book()),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(results, folders, query, tables):
    expected = run_named_sql(query.__name__, folders[tables])
    assert expected.num_rows
    assert_same_rows(results[query, tables].result(), expected)
