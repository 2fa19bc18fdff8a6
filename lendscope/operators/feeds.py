"""Validate raw feed messages against column types, primary keys and foreign keys, and convert valid ones to rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.functions.clock import timestamp_ntz_literal
from lendscope.functions.parsing import parse_json_object, cast_strict
from lendscope.functions.planning import evaluate_once
from lendscope.operators.ids import flag_existing_keys
from lendscope.operators.joins import materialize_unless_small, prefilter_by_keys
from lendscope.schemas import (
    BIGINT,
    CUSTOMER_FEED,
    CUSTOMERS,
    LOAN_FEED,
    LOANS,
    REPAYMENT_FEED,
    REPAYMENTS,
    TEXT,
    TIME,
    Field,
    TableSpec,
)
from lendscope.sources.scratch import Scratch

# Rejection reasons in order of precedence; only the first match is reported.
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
UNKNOWN_PARENT = "unknown_parent"
DUPLICATE_KEY = "duplicate_key"

# Rejected messages are stored in full so they can be replayed.
QUARANTINE = TableSpec(
    "feed_quarantine",
    (
        Field("feed", TEXT, required=True),
        Field("message_id", BIGINT, required=True),
        Field("reason", TEXT, required=True),
        Field("payload", TEXT),
        Field("sent_at", TIME),
        Field("customer_id", BIGINT),
        Field("loan_id", BIGINT),
        Field("repayment_id", BIGINT),
    ),
    key_width=2,
)


@dataclass(frozen=True)
class Feed:
    """A feed's message schema, its target table, and the parent table that its rows must reference, if any.

    ``tracked`` is the target plus a lineage column that records each row's source messages. Idempotent loads and the
    handling of redelivered and late messages depend on that column, so other writers must use ``tracked`` too.
    """

    messages: TableSpec
    target: TableSpec
    tracked: TableSpec
    parent: TableSpec | None = None

    @property
    def name(self) -> str:
        return self.messages.name

    @property
    def adds_rows_only(self) -> bool:
        """Whether the feed is insert-only. Loans and repayments are inserted, while customers are upserted."""
        return self.parent is not None

    @property
    def payload_fields(self) -> list[Field]:
        return [
            field
            for field in self.target.fields
            if field.name not in self.messages.columns
        ]


def _column_versions_field(spec: TableSpec) -> Field:
    """Build the field that stores, per non-key column, the send time and id of the message that last set it."""
    version_type = StructType().add("sent_at", TIME).add("message_id", BIGINT)
    versions_schema = StructType()
    for name in spec.columns[spec.key_width :]:
        versions_schema.add(name, version_type)
    return Field("set_by", versions_schema)


_SOURCE_MESSAGE_FIELD = Field("message_id", BIGINT)

BORROWER_CHANGES = Feed(
    CUSTOMER_FEED, CUSTOMERS, CUSTOMERS.extended(_column_versions_field(CUSTOMERS))
)
NEW_LOANS = Feed(
    LOAN_FEED, LOANS, LOANS.extended(_SOURCE_MESSAGE_FIELD), parent=CUSTOMERS
)
NEW_REPAYMENTS = Feed(
    REPAYMENT_FEED, REPAYMENTS, REPAYMENTS.extended(_SOURCE_MESSAGE_FIELD), parent=LOANS
)
# In dependency order: parent tables before their children.
FEEDS = (BORROWER_CHANGES, NEW_LOANS, NEW_REPAYMENTS)


def parse_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate and parse messages into typed values, ``names_<field>`` presence flags and a row-level ``fault``."""
    fields = feed.payload_fields
    raw_df = (
        messages.select(feed.messages.columns)
        .distinct()
        .withColumn("members", parse_json_object("payload"))
        .selectExpr(
            *feed.messages.columns,
            "members IS NOT NULL AS is_object",
            *(
                f"try_element_at(members, '{field.name}') AS text_{field.name}"
                for field in fields
            ),
            *(
                f"map_contains_key(members, '{field.name}') AS names_{field.name}"
                for field in fields
            ),
        )
    )
    typed_df = raw_df.withColumns(
        {field.name: cast_strict(f"text_{field.name}", field) for field in fields}
    )
    cast_failed = " OR ".join(
        f"(text_{field.name} IS NOT NULL AND {field.name} IS NULL)" for field in fields
    )
    missing_required = " OR ".join(
        f"{field.name} IS NULL" for field in feed.target.fields if field.required
    )
    reason_sql = f"""CASE
        WHEN NOT is_object THEN '{MALFORMED}'
        WHEN {cast_failed} THEN '{BAD_VALUE}'
        WHEN {missing_required} THEN '{MISSING_REQUIRED}'
    END"""
    validated_df = typed_df.withColumn("fault", evaluate_once(F.expr(reason_sql)))
    return validated_df.drop("is_object", *(f"text_{field.name}" for field in fields))


def validate_messages(
    messages: DataFrame,
    feed: Feed,
    target_df: DataFrame,
    loaded_df: DataFrame,
    parent_df: DataFrame,
    work: Scratch,
) -> DataFrame:
    """Run ``parse_messages`` on an insert-only feed, check foreign and duplicate keys, and add ``is_new``.

    For each key not yet in the target, the valid message with the lowest id is accepted. A redelivered message that was
    already loaded is neither new nor rejected; ``loaded_df`` must include every row that was loaded from a message.
    """
    (key,), (foreign_key,) = feed.target.key, feed.parent.key
    parsed_df = materialize_unless_small(
        parse_messages(messages, feed), work, like=messages
    )
    fk_checked_df = flag_existing_keys(
        parsed_df, foreign_key, parent_df, "has_parent", messages, work
    )
    orphan_reason_sql = (
        f"if({foreign_key} IS NOT NULL AND NOT has_parent, '{UNKNOWN_PARENT}', NULL)"
    )
    fk_checked_df = fk_checked_df.withColumn(
        "fault", F.expr(f"coalesce(fault, {orphan_reason_sql})")
    )
    # This is read twice below, so materialize it to avoid rescanning a large parent table.
    fk_checked_df = materialize_unless_small(
        fk_checked_df, work, like=parent_df.select(foreign_key)
    )

    candidates = fk_checked_df.groupBy(key).agg(
        F.expr("min(message_id) FILTER (WHERE fault IS NULL) AS message_id")
    )
    candidates = flag_existing_keys(
        candidates, key, target_df, "is_taken", messages, work
    )
    insert_flags = candidates.selectExpr("message_id", "NOT is_taken AS is_new")
    validated_df = flag_existing_keys(
        fk_checked_df, "message_id", loaded_df, "is_loaded", messages, work
    ).join(insert_flags, "message_id", "left")
    return validated_df.withColumns(
        {
            "fault": F.expr(
                f"if(is_new OR is_loaded, NULL, coalesce(fault, '{DUPLICATE_KEY}'))"
            ),
            "is_new": F.expr("is_new IS TRUE"),
        }
    ).drop("has_parent", "is_loaded")


def build_insert_rows(validated_df: DataFrame, feed: Feed, now: datetime) -> DataFrame:
    """Build the rows to insert from accepted messages. Omitted fields get their defaults; explicit nulls stay null."""
    column_exprs = {
        name: F.when(F.col(f"names_{name}"), F.col(name)).otherwise(default)
        for name, default in _default_value_exprs(feed, now).items()
    }
    return (
        validated_df.filter("is_new")
        .withColumns(column_exprs)
        .select(feed.tracked.columns)
    )


def build_upsert_rows(
    parsed_df: DataFrame, feed: Feed, target_df: DataFrame, now: datetime
) -> DataFrame:
    """Build the rows to upsert, taking each column from the latest valid message that includes it.

    Stored column versions are compared too, so a late-arriving message never overwrites a newer value.
    """
    (key,) = feed.target.key
    columns = [field.name for field in feed.payload_fields]
    latest_df = (
        parsed_df.filter("fault IS NULL")
        .groupBy(key)
        .agg(
            *(
                F.expr(
                    f"max(struct(struct(sent_at, message_id) AS stamp, {name} AS value))"
                    f" FILTER (WHERE names_{name}) AS sent_{name}"
                )
                for name in columns
            )
        )
    )
    existing_df = prefilter_by_keys(target_df, parsed_df, key).withColumn(
        "is_stored", F.lit(True)
    )
    initial_values = {
        name: F.when(F.col("is_stored"), F.col(name)).otherwise(default)
        for name, default in _default_value_exprs(feed, now).items()
    }
    should_update = {
        name: f"sent_{name} IS NOT NULL AND (sent_{name}.stamp < set_by.{name}) IS NOT TRUE"
        for name in columns
    }
    versions_sql = ", ".join(
        f"if({should_update[name]}, sent_{name}.stamp, set_by.{name}) AS {name}"
        for name in columns
    )
    return (
        latest_df.join(existing_df, key, "left")
        .withColumns(initial_values)
        .selectExpr(
            key,
            *(
                f"if({should_update[name]}, sent_{name}.value, {name}) AS {name}"
                for name in columns
            ),
            f"struct({versions_sql}) AS set_by",
        )
    )


def build_quarantine_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected messages in the quarantine table's schema."""
    column_exprs = {
        "feed": f"'{feed.name}'",
        "reason": "fault",
        **{name: name for name in feed.messages.columns},
    }
    return validated_df.filter("fault IS NOT NULL").selectExpr(
        *(
            f"{column_exprs.get(name, 'bigint(NULL)')} AS {name}"
            for name in QUARANTINE.columns
        )
    )


def _default_value_exprs(feed: Feed, now: datetime) -> dict[str, Column]:
    return {
        field.name: (
            timestamp_ntz_literal(now)
            if field.defaults_to_now
            else F.lit(field.default)
        )
        for field in feed.payload_fields
        if field.defaults_to_now or field.default is not None
    }
