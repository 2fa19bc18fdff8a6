"""Generate a small synthetic loan book in which any value may be missing, extreme or invalid."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from lendscope.domain import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lendscope.operators.feeds import BORROWER_CHANGES, NEW_LOANS, NEW_REPAYMENTS, Feed
from lendscope.schemas import (
    CUSTOMERS,
    EXTRACTS,
    LEDGER,
    LOANS,
    REPAYMENTS,
    SCORES,
    Field,
    TableSpec,
)
from tests import books

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH TILDE}", "\N{HOUSE BUILDING}"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "null",
    "nan",
    "a=b",
    "a; b",
    'say "x",\r\n\\',
    *HIGH_CODE_POINT_CHARS,
]
EDGE_CASE_NUMERIC_TEXTS = [
    "-1",
    "0",
    " 7 ",
    "2.5e15",
    "1e999",
    "-inf",
    "NaN",
    "48,500",
    "12d",
    ".5",
    "24.",
    "2023-02-29",
]


def make_edge_case_values(field: Field, value) -> list:
    match field.dtype:
        case StringType():
            variants = [
                f"\N{EM SPACE}{value}\t",
                f" {value}",
                str(value).upper(),
                "x" * 151,
            ]
            return variants * 3 + EDGE_CASE_TEXTS + EDGE_CASE_NUMERIC_TEXTS
        case DecimalType(precision=precision, scale=scale):
            return [Decimal(0), Decimal(-1), Decimal(10 ** (precision - scale) - 1)]
        case IntegerType():
            return [0, -1, 2, 2**31 - 1, -(2**31)]
        case LongType():
            return [0, -1, 2**63 - 1, -(2**63)]
        case DateType():
            return [
                date(1500, 3, 1),
                date(1900, 1, 1),
                date(2024, 2, 29),
                date(9999, 12, 31),
            ]
        case _:
            return [datetime(1899, 12, 31), datetime(2024, 3, 10, 2, 30), books.NOW]


def make_edge_case_book(size: int = 150, seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def corrupt_row(spec: TableSpec, row: dict, corruption_rate: float = 0.05) -> dict:
        overrides = {
            field.name: rng.choice(
                [None] * 3 * (not field.required)
                + make_edge_case_values(field, row.get(field.name))
            )
            for field in spec.fields[1:]
            if rng.random() < corruption_rate
        }
        return row | overrides

    def sample_skewed_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(size + 20)

    def make_messages(feed: Feed, rows: list[dict]) -> list[dict]:
        messages = []
        for message_id, row in enumerate(corrupt_row(feed.target, row) for row in rows):
            field_names = [
                field.name
                for field in feed.payload_fields
                if field.name in row and rng.random() < 0.9
            ]
            field_values = {
                name: None if row[name] is None else str(row[name])
                for name in field_names
            }
            field_values |= {
                name: rng.choice(EDGE_CASE_NUMERIC_TEXTS)
                for name in field_names
                if rng.random() < 0.02
            }
            payload = json.dumps(field_values)
            payload = rng.choice(
                [payload] * 20 + [payload[:-1], payload + "}", "[]", "", None]
            )
            ids = {
                name: row[name]
                for name in feed.messages.columns[1:-2]
                if rng.random() < 0.97
            }
            messages.append(
                books.message(
                    message_id,
                    payload,
                    books.EARLIER + timedelta(days=rng.randrange(3)),
                    **ids,
                )
            )
        return messages + rng.sample(messages, size // 10)

    def make_ledger_entry(loan_id: int) -> dict:
        snapshot = json.dumps(
            corrupt_row(LOANS, books.make_loan(loan_id, 1)) | books.customer(1),
            default=str,
        )
        reasons = "; ".join(
            rng.choices(
                ["city is required", " city is required\t", "other", ""],
                k=rng.randrange(4),
            )
        )
        return books.ledger_entry(
            loan_id, snapshot_payload=snapshot, rejection_reasons=reasons
        )

    base_book = books.make_random_book(size, seed)
    numeric_weights = {name: rng.uniform(-0.01, 0.01) for name in NUMERIC_FEATURES}
    numeric_weights |= {"loan_amount": 1e-6, "annual_income": 0.0}
    category_weights = [
        (name, value, rng.uniform(-1, 1))
        for name in CATEGORICAL_FEATURES
        for value in (None, "B", *EDGE_CASE_TEXTS)
    ]
    older_model = books.make_model_tables(
        7, numeric_weights, category_weights[::2], model_version=None, low_max=0.3
    )
    newer_model = books.make_model_tables(
        3,
        numeric_weights,
        category_weights,
        trained_at=books.NOW,
        low_max=0.4,
        medium_max=0.2,
        high_max=0.6,
    )
    tables = {
        CUSTOMERS: base_book["customers"],
        LOANS: [row | {"customer_id": sample_skewed_id()} for row in base_book["loan"]],
        REPAYMENTS: [
            row | {"loan_id": sample_skewed_id()} for row in base_book["repayments"]
        ],
        SCORES: [
            books.score(key, sample_skewed_id())
            for key in rng.sample(range(size + 20), size // 2)
        ],
        LEDGER: [
            make_ledger_entry(key) for key in rng.sample(range(size + 20), size // 3)
        ],
        EXTRACTS: [
            books.line(key, loan_id=rng.choice([key, key, key, 1, None]))
            for key in range(size)
        ],
    }
    repayments = [
        books.make_repayment(sample_skewed_id() + 5, sample_skewed_id(), 40)
        for _ in range(size)
    ]
    labels = [rng.randrange(2) for _ in range(size)]
    probs = [round(rng.random(), 2) for _ in range(size)]
    return {
        **{
            spec.name: [corrupt_row(spec, row) for row in rows]
            for spec, rows in tables.items()
        },
        **{name: older_model[name] + newer_model[name] for name in older_model},
        "holdout_predictions": books.predictions("", labels, probs)
        + books.predictions("tiny", [1], [1.0]),
        "customer_feed": make_messages(
            BORROWER_CHANGES, [books.customer(sample_skewed_id()) for _ in range(size)]
        ),
        "loan_feed": make_messages(
            NEW_LOANS,
            [
                books.make_loan(sample_skewed_id() + size - 10, sample_skewed_id())
                for _ in range(size)
            ],
        ),
        "repayment_feed": make_messages(NEW_REPAYMENTS, repayments),
    }
