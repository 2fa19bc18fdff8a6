"""Build the model dataset: one row per loan, with customer attributes, repayment aggregates and the default label."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import skew_aware_join, prefilter_by_keys, semi_join
from lendscope.operators.repayments import with_repayment_figures
from lendscope.schemas import (
    BOOK_TABLES,
    CUSTOMERS,
    MODEL_DATASET,
    REPAYMENTS,
    TableSpec,
)
from lendscope.sources.base import Source

# Only written-off loans count as defaults; active loans and unknown statuses count as non-defaults.
DEFAULT_FLAG_SQL = "if(loan_status = 'Default', 1, 0)"


@dataclass(frozen=True)
class LoanBook:
    """A lender's customers, loans and repayments. Primary keys are assumed unique, which the audit can verify."""

    customers: DataFrame
    loans: DataFrame
    repayments: DataFrame

    @classmethod
    def read(cls, source: Source) -> LoanBook:
        return cls(*(source.read(spec) for spec in BOOK_TABLES))

    @classmethod
    def around(cls, loans: DataFrame, source: Source) -> LoanBook:
        """Build a book for the given loans. If there are few, filter the other tables by their keys at scan time."""
        customers = prefilter_by_keys(source.read(CUSTOMERS), loans, "customer_id")
        return cls(
            customers,
            loans,
            prefilter_by_keys(source.read(REPAYMENTS), loans, "loan_id"),
        )

    def loan_ids_touched(self, loans: DataFrame) -> DataFrame:
        """Treat this book as a change set and return the distinct ids of the affected loans.

        These are the ids in its loans and repayments, plus those in ``loans`` that belong to its customers.
        """
        customer_loans = semi_join(
            loans.select("loan_id", "customer_id"), self.customers, "customer_id"
        )
        id_dfs = (
            df.select("loan_id") for df in (self.loans, self.repayments, customer_loans)
        )
        return reduce(DataFrame.union, id_dfs).distinct()


def join_customers(
    loans: DataFrame, customers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join loans to their customers and add ``full_name``. Loans without a matching customer are dropped."""
    customers_with_name = customers.withColumn(
        "full_name", F.expr("concat(first_name, ' ', last_name)")
    )
    return skew_aware_join(
        loans,
        customers_with_name,
        "customer_id",
        spread_by=["loan_id"],
        keys_like=keys_like,
    )


def model_dataset(book: LoanBook, spec: TableSpec = MODEL_DATASET) -> DataFrame:
    """Return one row per loan that has a matching customer, with the columns of ``spec``.

    Repayments are aggregated before any join, and the wide customer columns are joined last to shuffle them only once.
    """
    return build_dataset_rows(
        with_repayment_figures(book.loans, book.repayments),
        book.customers,
        spec,
        keys_like=book.loans,
    )


def build_dataset_rows(
    loans: DataFrame, customers: DataFrame, spec: TableSpec, keys_like: DataFrame
) -> DataFrame:
    """Build the same rows as ``model_dataset`` from loans that already have their repayment aggregates."""
    joined_df = join_customers(loans, customers, keys_like)
    return joined_df.withColumn("default_flag", F.expr(DEFAULT_FLAG_SQL)).select(
        spec.columns
    )


def filter_unscored_loans(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the loans that have not been scored by any model version."""
    return loans.join(
        prefilter_by_keys(scores.select("loan_id"), loans, "loan_id"),
        "loan_id",
        "left_anti",
    )


def count_table_rows(book: LoanBook) -> DataFrame:
    """Return a single row with the row counts of the three tables and the model dataset."""
    loans_per_customer = book.loans.groupBy("customer_id").agg(
        F.expr("count(*) AS model_rows")
    )
    count_dfs = {
        "customers_count": book.customers.selectExpr("1L AS customers_count"),
        "loan_count": book.loans.selectExpr("1L AS loan_count"),
        "repayment_count": book.repayments.selectExpr("1L AS repayment_count"),
        "model_rows": loans_per_customer.join(
            book.customers, "customer_id", "left_semi"
        ).select("model_rows"),
    }
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        count_dfs.values(),
    )
    return union_df.selectExpr(
        *(f"coalesce(sum({name}), 0L) AS {name}" for name in count_dfs)
    )
