"""Tests for string parsing. The malformed values are synthetic."""

from __future__ import annotations

import json
import math
import sys
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.functions.parsing import (
    replace_bare_nan_with_null,
    parse_json_object,
    parse_date_lenient,
    parse_number_lenient,
    cast_strict,
)
from lendscope.functions.text import WHITE_SPACE, to_sql_literals, strip
from lendscope.schemas import CUSTOMERS, LOANS


def applied(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(expression).collect()]


def assert_parses_as(spark, expression, cases):
    assert dict(zip(cases, applied(spark, expression, cases))) == cases


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.text(
            WHITE_SPACE + "aZ\N{LATIN SMALL LETTER A WITH GRAVE}\N{ZERO WIDTH SPACE}\0"
        ),
        min_size=30,
    )
)
def test_strip_matches_python(spark, texts):
    assert applied(spark, strip("text"), [*texts, None]) == [
        *(text.strip() for text in texts),
        None,
    ]


def test_sql_literals_escape_quotes_and_backslashes(spark):
    values = ["it's", "back\\slash", "\\'", "", "${spark.app.name}"]
    assert (
        spark.range(1).selectExpr(f"array({to_sql_literals(values)})").first()[0]
        == values
    )


def test_parse_number_lenient(spark):
    valid = {" 12 ": 12.0, "+.5": 0.5, "24.": 24.0, "-2.5E3": -2500.0, "1e-999": 0.0}
    infinite = {
        "inf": math.inf,
        "-INFINITY": -math.inf,
        "1e999": math.inf,
        "9" * 3000: math.inf,
    }
    invalid = ["48,500", "12d", "12f", "0x10", "NaN", "", ".", "1e"]
    invalid += ["1 2", "\t1", "1\n", "\N{FULLWIDTH DIGIT ONE}", None]
    assert_parses_as(
        spark, parse_number_lenient("text"), valid | infinite | dict.fromkeys(invalid)
    )


def test_parse_date_lenient(spark):
    invalid = [
        "2023-02-29",
        "2020",
        "2020-1-5",
        "0000-01-01",
        "2020-01-05 10:00:00",
        "05/01/2020",
        "",
        None,
    ]
    assert_parses_as(
        spark,
        parse_date_lenient("text"),
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_date_lenient_accepts_additional_formats(spark):
    cases = {
        "05/01/2020": date(2020, 1, 5),
        "2020-01-06": date(2020, 1, 6),
        "31/02/2020": None,
        "5/1/20 x": None,
    }
    assert_parses_as(spark, parse_date_lenient("text", ["dd/MM/yyyy"]), cases)


@pytest.mark.parametrize(
    ("spec", "column", "fitting", "misfits"),
    [
        (
            LOANS,
            "loan_terms_month",
            {"-07": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1.0", "1\n", ""],
        ),
        (
            LOANS,
            "intrest_rate",
            {"999.99": Decimal("999.99"), "-1": -1},
            ["1000", "1.234", ".5", "5.", "1e1"],
        ),
        (
            LOANS,
            "disdursment_date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 "],
        ),
        (LOANS, "loan_status", {"Close": "Close"}, ["close", " Close", ""]),
        (
            LOANS,
            "loan_name",
            {"": "", "\N{HOUSE BUILDING}" * 100: "\N{HOUSE BUILDING}" * 100},
            ["x" * 101],
        ),
        (
            CUSTOMERS,
            "account_created_at",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            [
                "2024-03-31",
                "2024-03-31T02:30:00",
                "2024-03-31 24:00:00",
                "2024-03-31 02:30:00.5",
            ],
        ),
    ],
)
def test_cast_strict_does_not_trim_or_round(spark, spec, column, fitting, misfits):
    assert_parses_as(
        spark, cast_strict("text", *spec.pick(column)), fitting | dict.fromkeys(misfits)
    )


def test_parse_json_object_requires_single_complete_object(spark):
    valid = {' {"a": "b", "c": null} ': {"a": "b", "c": None}, "{}": {}}
    truncated = ['{"a":"b"', '{"a":"', '{"a":', "{", "", None]
    trailing_data = [
        '{"a":"b"} x',
        '{"a":"b"}]',
        '{"a":"b"}}',
        '{"a":"b"}{"a":"c"}',
        '{"a":"b"},{"a":"c"}',
    ]
    trailing_data += ['{"a":"b"},{"end of text":null}] junk']
    other_invalid = [
        "[]",
        '[{"a":"b"}]',
        "null",
        '"x"',
        "{'a':'b'}",
        '{"a":NaN}',
        '{"a":"b",}',
    ]
    assert_parses_as(
        spark,
        parse_json_object("text"),
        valid | dict.fromkeys(truncated + trailing_data + other_invalid),
    )


def test_only_bare_nan_becomes_null(spark):
    record = {
        "a": math.nan,
        "NaN": "NaN",
        "quoted": 'x": NaN, "\\',
        "long": '\\"' * 20_000,
        "b": math.nan,
    }
    (sanitized,) = applied(
        spark, replace_bare_nan_with_null("text"), [json.dumps(record)]
    )
    assert json.loads(sanitized) == {**record, "a": None, "b": None}
