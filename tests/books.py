"""Test data builders for small loan books. All customers, loans and messages are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendscope import schemas
from lendscope.domain import ALLOWED_VALUES, NUMERIC_FEATURES
from lendscope.schemas import TableSpec

NOW = datetime(2025, 1, 1)
EARLIER = datetime(2024, 12, 1)
SOURCE_TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, TableSpec) and spec is not schemas.MODEL_DATASET
}


def customer(customer_id, **changes):
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Example",
        "date_of_birth": date(1985, 1, 1),
        "gender": "Female",
        "marital_status": "Married",
        "employment_status": "Employed",
        "annual_income": Decimal(99_999),
        "city": "A",
        "state": "B",
        "account_created_at": EARLIER,
        **changes,
    }


def make_loan(loan_id, customer_id, **changes):
    return {
        "loan_id": loan_id,
        "loan_name": "Home Plus",
        "customer_id": customer_id,
        "loan_amount": Decimal(250_000),
        "intrest_rate": Decimal(10),
        "loan_terms_month": 36,
        "disdursment_date": date(2023, 5, 1),
        "loan_status": "Active",
        "loan_type": "Home",
        "colletral_type": "House",
        **changes,
    }


def make_repayment(repayment_id, loan_id, days_late=0, status="Paid", **changes):
    return {
        "repayment_id": repayment_id,
        "loan_id": loan_id,
        "due_date": date(2024, 6, 1),
        "days_late": days_late,
        "status": status,
        "created_at": EARLIER,
        **changes,
    }


def score(loan_id, customer_id, **changes):
    return {
        "loan_id": loan_id,
        "customer_id": customer_id,
        "prediction_date": EARLIER,
        "prob_default": Decimal("0.3000"),
        "risk_band": "High",
        "model_version": "retired",
        **changes,
    }


def ledger_entry(loan_id, **changes):
    return {
        "loan_id": loan_id,
        "rejection_stage": "earlier_stage",
        "rejection_reasons": "an earlier reason",
        "source_script": "earlier_job",
        "created_at": EARLIER,
        "updated_at": EARLIER,
        **changes,
    }


def line(row_id, **changes):
    """Build a valid partner extract row."""
    return {
        "extract_row_id": row_id,
        "sender": "partner",
        "loan_id": row_id,
        "customer_id": 1,
        "date_of_birth": "1985-01-01",
        "gender": "Female",
        "marital_status": "Married",
        "employment_status": "Employed",
        "annual_income": "99999",
        "city": "A",
        "state": "B",
        "loan_amount": "250000",
        "intrest_rate": "10",
        "loan_terms_month": "36",
        "loan_type": "Home",
        "colletral_type": "House",
        "avg_days_late": "2",
        "num_30_plus_late": "1",
        "num_missed_payments": "1",
        "total_sheduled_payments": "9",
        "default_flag": 0,
        **changes,
    }


def message(message_id, payload, sent_at=EARLIER, **ids):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"message_id": message_id, "sent_at": sent_at, "payload": text, **ids}


def make_loan_message(message_id, loan_id, customer_id, **changes):
    payload = {
        "loan_amount": "1000.00",
        "intrest_rate": "9.5",
        "loan_terms_month": "12",
        "loan_type": "Gold",
    }
    return message(
        message_id, payload | changes, loan_id=loan_id, customer_id=customer_id
    )


def predictions(version, labels, probs):
    return [
        {
            "loan_id": index,
            "model_version": version,
            "default_flag": int(label),
            "prob": float(prob),
        }
        for index, (label, prob) in enumerate(zip(labels, probs))
    ]


def make_model_tables(
    bundle_id=1, weights=None, categories=(("city", "A", 0.25),), **changes
):
    """Build the tables for a model bundle. By default, log-odds are -1 + 0.05 * interest rate, plus 0.25 for city A."""
    weights = {"intrest_rate": 0.05} if weights is None else weights
    terms = [(name, None, weights.get(name, 0.0)) for name in NUMERIC_FEATURES] + list(
        categories
    )
    bundle = {
        "bundle_id": bundle_id,
        "model_version": "first",
        "trained_at": EARLIER,
        "intercept": -1.0,
        **changes,
    }
    common = {"bundle_id": bundle_id, "center": 0.0, "spread": 1.0}
    return {
        "model_bundles": [bundle],
        "model_terms": [
            {
                "term_id": bundle_id * 1000 + index,
                "feature": feature,
                "category": category,
                "weight": weight,
                **common,
            }
            for index, (feature, category, weight) in enumerate(terms)
        ],
    }


def make_random_book(size, seed=0):
    """Generate valid loans whose late payments and interest rate correlate with default."""
    rng = random.Random(seed)
    tables = {"customers": [], "loan": [], "repayments": []}
    for index in range(size):
        risk = rng.random()
        demographics = {
            name: rng.choice(ALLOWED_VALUES[name])
            for name in ("gender", "marital_status", "employment_status")
        }
        tables["customers"].append(
            customer(
                index,
                date_of_birth=date(rng.randint(1950, 2000), 6, 1),
                annual_income=Decimal(rng.randint(10_000, 200_000)),
                city=f"city {int(rng.paretovariate(0.7))}",
                **demographics,
            )
        )
        tables["loan"].append(
            make_loan(
                index,
                index,
                loan_amount=Decimal(rng.randint(1_000, 500_000)),
                intrest_rate=Decimal(round(5 + 20 * risk)),
                disdursment_date=rng.choice(
                    [date(2022, 3, 1), date(2023, 12, 31), date(2024, 1, 1), None]
                ),
                loan_status=(
                    "Default"
                    if rng.random() < risk**3
                    else "Active" if risk > 0.3 else "Close"
                ),
                colletral_type=rng.choice(
                    ["House", " Gold ", "None", "none", "", None]
                ),
            )
        )
        for number in range(rng.randint(0, 4)):
            days_late = int(rng.random() * risk * 90)
            tables["repayments"].append(
                make_repayment(
                    index * 10 + number,
                    index,
                    days_late,
                    "Missed" if days_late > 45 else "Paid",
                )
            )
    return tables


def make_arrow_table(spec: TableSpec, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark, spec: TableSpec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def append_table_files(folder, without=(), **tables) -> None:
    """Append one file to each named table, using an atomic rename so a running stream never sees a partial file."""
    for name, rows in tables.items():
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        temp_path = table_path / f"_{uuid4().hex}"
        pq.write_table(
            make_arrow_table(SOURCE_TABLES[name], rows).drop_columns(list(without)),
            temp_path,
        )
        temp_path.rename(table_path / f"{uuid4().hex}.parquet")


def write_tables(folder, **tables) -> str:
    """Write every source table to ``folder`` and return its path. Unspecified tables are written empty."""
    append_table_files(folder, **{**dict.fromkeys(SOURCE_TABLES, ()), **tables})
    return str(folder)
