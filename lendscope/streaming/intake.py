"""Ingest streams of feed messages into the stored loan book, and score after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendscope.jobs.intake import load_feeds, read_ingested_rows
from lendscope.jobs.scoring import Scorer
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import BundleSource
from lendscope.operators.feeds import FEEDS, NEW_LOANS, Feed
from lendscope.operators.joins import materialize_unless_small
from lendscope.operators.ledger import DAEMON_SCRIPT
from lendscope.schemas import LEDGER, LOANS
from lendscope.sources.folder import StreamInput
from lendscope.sources.scratch import Scratch
from lendscope.sources.store import Store
from lendscope.streaming.retries import BookChangeTracker
from lendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    start_foreach_batch,
)


def all_loans(store: Store) -> DataFrame:
    return store.read(LOANS)


def loans_from_feed(store: Store) -> DataFrame:
    return read_ingested_rows(store, NEW_LOANS).select(LOANS.columns)


def rejected_loans(store: Store) -> DataFrame:
    return store.read(LOANS).join(store.read(LEDGER), "loan_id", "left_semi")


def start_feed_scoring(
    streams: Mapping[Feed, StreamInput],
    workspace: Workspace,
    models: BundleSource,
    scope: Callable[[Store], DataFrame] = all_loans,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Load each micro-batch of messages into the workspace's loan book, then score the pending loans in ``scope``.

    The feeds are unioned into one stream, so each table has a single writer and parent records are loaded first. With
    multiple feeds, a message that arrives before its parent is quarantined and loaded once the parent exists.

    The first batch of each run and of each day covers the full scope. Later batches are incremental: they cover only
    the loans the batch added, or whose borrower or instalments it changed.
    """
    store = workspace.store
    scorer = Scorer(store, store, models, workspace.scoring_rejects, DAEMON_SCRIPT)
    feeds = [feed for feed in FEEDS if feed in streams]
    change_tracker = BookChangeTracker(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = pace.clock()
        for feed in feeds:
            streams[feed].check()
        with Scratch(workspace.spark) as scratch:
            by_feed = {
                feed: materialize_unless_small(
                    batch_df.filter(f"feed = '{feed.name}'"), scratch
                )
                for feed in feeds
            }
            load_feeds(store, by_feed, now, retry_orphans=len(feeds) > 1)
            with change_tracker.news(now.date()) as changes:
                if not changes.is_empty:
                    scorer.run(
                        now,
                        changes.concerned(scope(store), scratch),
                        is_partial=not changes.concerns_all,
                    )

    tagged_streams = (
        streams[feed].rows.selectExpr("*", f"'{feed.name}' AS feed") for feed in feeds
    )
    messages = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    return start_foreach_batch(
        messages,
        process_batch,
        workspace.checkpoint("-".join(feed.name for feed in feeds)),
        pace,
    )
