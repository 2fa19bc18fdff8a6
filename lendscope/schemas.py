"""Schemas of the lender's tables, with the constraints enforced on load and checked by the audit."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendscope.domain import ALLOWED_VALUES, DEFAULT_DATASET_NAME
from lendscope.errors import MissingColumnsError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``default`` and ``defaults_to_now`` apply when a new row omits the value.

    An input that is missing the column is rejected unless ``may_be_absent`` is set, in which case it reads as null.
    """

    name: str
    dtype: DataType
    required: bool = False
    allowed: tuple[str, ...] = ()
    max_length: int | None = None
    parent: str | None = None
    default: str | int | None = None
    defaults_to_now: bool = False
    may_be_absent: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns. The first ``key_width`` columns form the primary key."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def needed(self) -> list[str]:
        return [field.name for field in self.fields if not field.may_be_absent]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def extended(self, *fields: Field) -> TableSpec:
        """Return a copy with additional optional columns, which read as null from files written without them."""
        return replace(
            self,
            fields=self.fields
            + tuple(replace(field, may_be_absent=True) for field in fields),
        )

    def needing(self, *names: str) -> TableSpec:
        """Return a copy in which only the named columns must be present in the input."""
        fields = tuple(
            replace(field, may_be_absent=field.name not in names)
            for field in self.fields
        )
        return replace(self, fields=fields)

    def conformed(self, input_columns: Iterable[str]) -> list[str]:
        """Return SQL expressions that cast the input to the declared schema. Raises if a required column is missing."""
        input_columns = {name.lower() for name in input_columns}
        require_columns(input_columns, self.needed, table=self.name)
        field_exprs = (
            (field, field.name if field.name in input_columns else "NULL")
            for field in self.fields
        )
        return [
            f"CAST({expr} AS {field.dtype.simpleString()}) AS {field.name}"
            for field, expr in field_exprs
        ]

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)


def require_columns(
    input_columns: Iterable[str],
    required_columns: Iterable[str],
    table: str | None = None,
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them in sorted order."""
    missing_columns = sorted(set(required_columns) - set(input_columns))
    if missing_columns:
        table_suffix = f" in table {table}" if table else ""
        raise MissingColumnsError(
            f"Missing required columns{table_suffix}: {', '.join(missing_columns)}"
        )


def _enum_field(name: str, default: str | None = None) -> Field:
    return Field(name, TEXT, allowed=ALLOWED_VALUES[name], default=default)


def _build_feed_spec(name: str, *ids: str) -> TableSpec:
    return TableSpec(
        name,
        (
            Field("message_id", BIGINT, required=True),
            *(Field(column, BIGINT) for column in ids),
            Field("sent_at", TIME, required=True),
            Field("payload", TEXT),
        ),
    )


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", BIGINT, required=True),
        Field("first_name", TEXT, max_length=100),
        Field("last_name", TEXT, max_length=100),
        Field("date_of_birth", DATE),
        _enum_field("gender"),
        _enum_field("marital_status"),
        _enum_field("employment_status"),
        Field("annual_income", DecimalType(10, 2)),
        Field("city", TEXT, max_length=100),
        Field("state", TEXT, max_length=100),
        Field("account_created_at", TIME, defaults_to_now=True),
    ),
)

LOANS = TableSpec(
    "loan",
    (
        Field("loan_id", BIGINT, required=True),
        Field("loan_name", TEXT, max_length=100),
        Field("customer_id", BIGINT, parent="customers"),
        Field("loan_amount", DecimalType(20, 2)),
        Field("intrest_rate", DecimalType(5, 2)),
        Field("loan_terms_month", INT),
        Field("disdursment_date", DATE),
        _enum_field("loan_status", default="Active"),
        _enum_field("loan_type"),
        Field("colletral_type", TEXT, max_length=150),
    ),
)

REPAYMENTS = TableSpec(
    "repayments",
    (
        Field("repayment_id", BIGINT, required=True),
        Field("loan_id", BIGINT, required=True, parent="loan"),
        Field("due_date", DATE, required=True),
        Field("payment_date", DATE),
        Field("emi_amount", DecimalType(15, 2)),
        Field("principle_component", DecimalType(15, 2)),
        Field("intrest_component", DecimalType(15, 2)),
        Field("days_late", INT, default=0),
        _enum_field("status", default="Missed"),
        Field("created_at", TIME, defaults_to_now=True),
    ),
)

SCORES = TableSpec(
    "model_score",
    (
        Field("loan_id", BIGINT, required=True, parent="loan"),
        Field("customer_id", BIGINT, required=True, parent="customers"),
        Field("prediction_date", TIME),
        Field("prob_default", DecimalType(6, 4)),
        _enum_field("risk_band"),
        Field("model_version", TEXT, max_length=100),
    ),
)

LEDGER = TableSpec(
    "model_score_rejections",
    (
        Field("loan_id", BIGINT, required=True),
        Field("customer_id", BIGINT),
        Field("rejection_stage", TEXT, required=True, max_length=50),
        Field("rejection_reasons", TEXT, required=True),
        Field("source_script", TEXT, required=True, max_length=100),
        Field("snapshot_payload", TEXT),
        Field("created_at", TIME),
        Field("updated_at", TIME),
    ),
)

BOOK_TABLES = (CUSTOMERS, LOANS, REPAYMENTS)
SCORING_TABLES = (SCORES, LEDGER)

MODEL_DATASET = TableSpec(
    DEFAULT_DATASET_NAME,
    (
        *LOANS.pick("loan_id", "loan_name", "customer_id"),
        Field("full_name", TEXT),
        *CUSTOMERS.pick(
            "date_of_birth", "gender", "marital_status", "employment_status"
        ),
        *CUSTOMERS.pick("annual_income", "city", "state"),
        *LOANS.pick(
            "loan_amount", "intrest_rate", "loan_terms_month", "disdursment_date"
        ),
        *LOANS.pick("loan_status", "loan_type", "colletral_type"),
        Field("avg_days_late", DOUBLE),
        Field("num_30_plus_late", BIGINT),
        Field("num_missed_payments", BIGINT),
        Field("total_sheduled_payments", BIGINT),
        Field("default_flag", INT),
    ),
)

BUNDLES = TableSpec(
    "model_bundles",
    (
        Field("bundle_id", BIGINT, required=True),
        Field("model_version", TEXT),
        Field("trained_at", TIME, required=True),
        Field("intercept", DOUBLE, required=True),
        Field("decision_threshold", DOUBLE),
        Field("low_max", DOUBLE),
        Field("medium_max", DOUBLE),
        Field("high_max", DOUBLE),
    ),
)

TERMS = TableSpec(
    "model_terms",
    (
        Field("term_id", BIGINT, required=True),
        Field("bundle_id", BIGINT, required=True),
        Field("feature", TEXT, required=True),
        Field("category", TEXT),
        Field("center", DOUBLE, required=True),
        Field("spread", DOUBLE, required=True),
        Field("weight", DOUBLE, required=True),
    ),
)

PREDICTIONS = TableSpec(
    "holdout_predictions",
    (
        Field("loan_id", BIGINT, required=True),
        Field("model_version", TEXT, required=True),
        Field("default_flag", INT, required=True),
        Field("prob", DOUBLE, required=True),
    ),
    key_width=2,
)

EXTRACTS = TableSpec(
    "dataset_extracts",
    (
        Field("extract_row_id", BIGINT, required=True),
        Field("sender", TEXT),
        Field("loan_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("date_of_birth", TEXT, may_be_absent=True),
        Field("gender", TEXT),
        Field("marital_status", TEXT),
        Field("employment_status", TEXT),
        Field("annual_income", TEXT),
        Field("city", TEXT),
        Field("state", TEXT),
        Field("loan_amount", TEXT),
        Field("intrest_rate", TEXT),
        Field("loan_terms_month", TEXT),
        Field("loan_type", TEXT),
        Field("colletral_type", TEXT),
        Field("avg_days_late", TEXT),
        Field("num_30_plus_late", TEXT),
        Field("num_missed_payments", TEXT),
        Field("total_sheduled_payments", TEXT),
        Field("default_flag", INT),
    ),
)

CUSTOMER_FEED = _build_feed_spec("customer_feed", "customer_id")
LOAN_FEED = _build_feed_spec("loan_feed", "loan_id", "customer_id")
REPAYMENT_FEED = _build_feed_spec("repayment_feed", "repayment_id", "loan_id")
