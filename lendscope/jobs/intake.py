"""Ingestion jobs: load feed messages into the loan book tables and quarantine those that fail validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from lendscope.concurrency import run_concurrently
from lendscope.functions.clock import utc_now
from lendscope.jobs.scoring import PassSummary, Scorer
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import BundleSource
from lendscope.operators.feeds import (
    FEEDS,
    QUARANTINE,
    UNKNOWN_PARENT,
    Feed,
    validate_messages,
    build_upsert_rows,
    build_insert_rows,
    parse_messages,
    build_quarantine_rows,
)
from lendscope.sources.base import Source
from lendscope.sources.scratch import Scratch
from lendscope.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Counts of distinct messages applied and rejected. Rows already inserted by an earlier load count as neither."""

    applied: int
    refused: int


def load_feed(
    store: Store, feed: Feed, messages: DataFrame, now: datetime | None = None
) -> LoadSummary:
    """Write valid messages to the target table and quarantine the rest. The load is idempotent."""
    now = now or utc_now()
    table = store.table(feed.tracked)
    quarantine = store.table(QUARANTINE)
    table.create()
    with Scratch(store.spark) as scratch:
        validated = scratch.keep(_validate_messages(store, feed, messages, scratch))
        summary = LoadSummary(
            *validated.selectExpr("count_if(is_new)", "count(fault)").first()
        )

        def write_valid_rows() -> None:
            if summary.applied and feed.adds_rows_only:
                table.append(build_insert_rows(validated, feed, now))
            elif summary.applied:
                table.merge(build_upsert_rows(validated, feed, table.read(), now))

        def update_quarantine() -> None:
            if summary.refused or quarantine.version:
                valid_keys = validated.filter("fault IS NULL").selectExpr(
                    f"'{feed.name}' AS feed", "message_id"
                )
                resolved_keys = valid_keys.join(
                    quarantine.read(), QUARANTINE.key, "left_semi"
                )
                if summary.refused or not resolved_keys.isEmpty():
                    quarantine.merge(
                        build_quarantine_rows(validated, feed), resolved_keys
                    )

        if quarantine.version:
            # The quarantine may hold the only copy of a message, so delete it only after its row is committed.
            write_valid_rows()
            update_quarantine()
        else:
            run_concurrently(store.spark, write_valid_rows, update_quarantine)
    log.info("%s: %s", feed.name, summary)
    return summary


def load_feeds(
    store: Store,
    messages_by_feed: Mapping[Feed, DataFrame],
    now: datetime | None = None,
    *,
    retry_orphans: bool = False,
) -> dict[str, LoadSummary]:
    """Load feeds in dependency order, so a new loan can reference a borrower created in the same batch.

    With ``retry_orphans``, also reprocess quarantined messages that arrived before their parent record.
    """
    now = now or utc_now()
    summaries = {}
    for feed in (feed for feed in FEEDS if feed in messages_by_feed):
        messages = messages_by_feed[feed].select(feed.messages.columns)
        if retry_orphans and feed.parent:
            messages = messages.union(read_orphans(store, feed))
        summaries[feed.name] = load_feed(store, feed, messages, now)
    return summaries


def read_orphans(store: Store, feed: Feed) -> DataFrame:
    """Return the feed's messages that were quarantined for referencing an unknown borrower or loan."""
    orphans = store.read(QUARANTINE).filter(
        f"feed = '{feed.name}' AND reason = '{UNKNOWN_PARENT}'"
    )
    return orphans.select(feed.messages.columns)


def reprocess_orphans(
    store: Store, now: datetime | None = None
) -> dict[str, LoadSummary]:
    """Reprocess only the quarantined orphans. Loans load first so that their instalments can load in the same run.

    Loaded messages are removed from the quarantine; the rest remain with an updated rejection reason.
    """
    return load_feeds(
        store, {feed: read_orphans(store, feed) for feed in FEEDS if feed.parent}, now
    )


def run_daily_cycle(
    feed_source: Source,
    workspace: Workspace,
    models: BundleSource,
    now: datetime | None = None,
    *,
    retry_orphans: bool = False,
) -> tuple[dict[str, LoadSummary], PassSummary]:
    """Ingest all three feeds into the workspace's loan book, then score pending loans."""
    now, store = now or utc_now(), workspace.store
    summaries = load_feeds(
        store,
        {feed: feed_source.read(feed.messages) for feed in FEEDS},
        now,
        retry_orphans=retry_orphans,
    )
    return summaries, Scorer(store, store, models, workspace.scoring_rejects).run(now)


def validate_feeds(feed_source: Source, store: Store) -> DataFrame:
    """Validate all three feeds against the current tables and quarantine invalid messages, without loading any."""
    with Scratch(store.spark) as scratch:

        def find_rejected_messages(feed: Feed) -> DataFrame:
            return scratch.keep(
                build_quarantine_rows(
                    _validate_messages(
                        store, feed, feed_source.read(feed.messages), scratch
                    ),
                    feed,
                )
            )

        rejected_dfs = run_concurrently(
            store.spark, *(partial(find_rejected_messages, feed) for feed in FEEDS)
        )
        store.table(QUARANTINE).merge(reduce(DataFrame.union, rejected_dfs))
    return store.read(QUARANTINE)


def read_ingested_rows(store: Store, feed: Feed) -> DataFrame:
    """Return loans or instalments ingested from the feed, with their ``message_id``. Skip initial snapshot files."""
    return (
        store.table(feed.tracked).read(adopted=False).filter("message_id IS NOT NULL")
    )


def _validate_messages(
    store: Store, feed: Feed, messages: DataFrame, scratch: Scratch
) -> DataFrame:
    if feed.adds_rows_only:
        existing_rows = store.read(feed.target)
        parent_rows = store.read(feed.parent)
        return validate_messages(
            messages,
            feed,
            existing_rows,
            read_ingested_rows(store, feed),
            parent_rows,
            scratch,
        )
    return parse_messages(messages, feed).selectExpr("*", "fault IS NULL AS is_new")
