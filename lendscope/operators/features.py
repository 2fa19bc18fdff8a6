"""Feature engineering shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from lendscope.domain import (
    CATEGORICAL_FEATURES,
    LOAN_NUMERIC_FEATURES,
    REPAYMENT_FEATURES,
)
from lendscope.functions.parsing import (
    finite_or_null,
    parse_date_lenient,
    parse_number_lenient,
)
from lendscope.functions.text import strip
from lendscope.schemas import require_columns

RAW_NUMERIC_COLUMNS = LOAN_NUMERIC_FEATURES + REPAYMENT_FEATURES
INPUT_COLUMNS = RAW_NUMERIC_COLUMNS + CATEGORICAL_FEATURES

DAYS_PER_YEAR = 365.25
# Values that mean a loan has no collateral (case-insensitive).
NO_COLLATERAL_VALUES = ("", "none", "null", "nan")


def coerce_inputs(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast typed or string input columns to their expected types, preserving all rows and other columns.

    Numeric columns become doubles, categorical columns are trimmed, and unparseable values become null. A missing
    repayment aggregate means no history and is filled with 0, while an infinite one is invalid. No output column
    contains infinite or NaN values.
    """
    schema = df.schema
    require_columns(schema.names, INPUT_COLUMNS)
    string_cols = {
        field.name for field in schema if isinstance(field.dataType, StringType)
    }
    finite_cols = {
        field.name
        for field in schema
        if isinstance(field.dataType, (IntegralType, DecimalType))
    }

    def coerce_numeric(name: str) -> Column:
        if name in string_cols:
            value = parse_number_lenient(name)
        else:
            value = F.expr(
                f"double({name})"
                if name in finite_cols
                else f"nanvl(double({name}), NULL)"
            )
        return F.zeroifnull(value) if name in REPAYMENT_FEATURES else value

    if "date_of_birth" in string_cols:
        birth_date = parse_date_lenient("date_of_birth", date_formats)
    else:
        birth_date = F.expr(
            f"try_cast({'date_of_birth' if 'date_of_birth' in schema.names else 'NULL'} AS date)"
        )
    typed_df = df.withColumns(
        {
            "date_of_birth": birth_date,
            **{name: coerce_numeric(name) for name in RAW_NUMERIC_COLUMNS},
            **{name: strip(name) for name in CATEGORICAL_FEATURES},
        }
    )
    float_cols = {
        field.name
        for field in schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    return typed_df.withColumns(
        {
            name: finite_or_null(name)
            for name in sorted({*RAW_NUMERIC_COLUMNS, *float_cols} - finite_cols)
        }
    )


def with_features(
    df: DataFrame, as_of: date, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Coerce the inputs and add four derived features, none of them NaN or infinite. Age is computed at ``as_of``."""
    unsecured_pattern = rf"(?i)^(?:{'|'.join(NO_COLLATERAL_VALUES)})\z"
    features_df = coerce_inputs(df, date_formats).withColumns(
        {
            "age_years": F.expr(
                f"datediff(DATE '{as_of:%Y-%m-%d}', date_of_birth) / {DAYS_PER_YEAR}D"
            ),
            "loan_to_income_ratio": F.expr(
                "try_divide(loan_amount, coalesce(annual_income, 0) + 1)"
            ),
            "missed_payment_percentage": F.expr(
                "try_divide(num_missed_payments, total_sheduled_payments + 1)"
            ),
            "is_secured": F.expr(
                f"if(colletral_type NOT RLIKE r'{unsecured_pattern}', 1, 0)"
            ),
        }
    )
    return features_df.withColumns(
        {
            name: finite_or_null(name)
            for name in ("loan_to_income_ratio", "missed_payment_percentage")
        }
    )
