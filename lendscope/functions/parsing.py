"""Parse strings into typed values. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from lendscope.functions.text import to_sql_literals
from lendscope.schemas import Field

# Spark's casts alone are too permissive: they parse "12d" as 12.0 and "2020" as a date.
_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Matches everything up to the next NaN outside a JSON string.
_UP_TO_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Generated randomly for each run so that senders cannot inject it into a payload.
_END_SENTINEL = uuid4().hex


def _matches(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'^{pattern}\z'"


def parse_number_lenient(column: str) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding spaces. The result may be infinite."""
    return F.expr(
        f"CASE WHEN {_matches(column, f' *{_NUMBER} *')} THEN try_cast(`{column}` AS double) END"
    )


def parse_date_lenient(column: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date in yyyy-MM-dd or one of ``fallback_formats``, ignoring surrounding spaces."""
    iso_date = F.expr(
        f"CASE WHEN {_matches(column, f' *{_DATE} *')} THEN try_cast(`{column}` AS date) END"
    )
    return F.coalesce(
        iso_date,
        *(F.try_to_date(F.trim(column), pattern) for pattern in fallback_formats),
    )


def finite_or_null(column: str) -> Column:
    """Replace infinite and NaN doubles with null."""
    return F.expr(f"CASE WHEN abs(`{column}`) < double('Infinity') THEN `{column}` END")


def cast_strict(column: str, field: Field) -> Column:
    """Cast a string to the type of ``field``. Return null unless it is valid without trimming or rounding."""
    match field.dtype:
        case StringType() if field.allowed:
            is_valid = f"`{column}` IN ({to_sql_literals(field.allowed)})"
        case StringType():
            is_valid = (
                f"char_length(`{column}`) <= {field.max_length}"
                if field.max_length
                else "true"
            )
        case IntegerType() | LongType():
            is_valid = _matches(column, "-?[0-9]++")
        case DecimalType(precision=precision, scale=scale):
            is_valid = _matches(
                column, rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
            )
        case DateType():
            is_valid = _matches(column, _DATE)
        case TimestampNTZType():
            is_valid = _matches(column, _TIME)
        case other:
            raise TypeError(f"No text form is defined for {other.simpleString()}")
    return F.expr(
        f"CASE WHEN {is_valid} THEN try_cast(`{column}` AS {field.dtype.simpleString()}) END"
    )


def parse_json_object(text: Column | str) -> Column:
    """Parse exactly one complete JSON object as ``map<string, string>``. Return null for any other input.

    A map distinguishes an explicit null from a missing key. Spark's parser ignores trailing content after the first
    value, so the input is wrapped in an array that must end with a random sentinel.
    """
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":null}}]'))
    parsed = F.from_json(json_array, "array<map<string, string>>", _STRICT_JSON)

    def extract_single_object(items: Column) -> Column:
        is_single_object = (F.size(items) == 2) & F.map_contains_key(
            F.get(items, 1), _END_SENTINEL
        )
        return F.when(is_single_object, F.get(items, 0))

    # Bind the array to a lambda variable so the JSON is parsed once, however often the result is referenced.
    return F.get(F.transform(F.array(parsed), extract_single_object), 0)


def replace_bare_nan_with_null(column: str) -> Column:
    """Replace each unquoted ``NaN`` (how Python serializes a missing number) in JSON text with ``null``."""
    text = F.col(column)
    return F.when(
        text.contains("NaN"), F.regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    ).otherwise(text)
