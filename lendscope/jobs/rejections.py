"""Standalone upserts and deletes on the rejection ledger, for jobs with custom validation or scoring."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from lendscope.functions.clock import utc_now
from lendscope.operators.ledger import (
    build_ledger_upserts,
    find_ledger_loan_ids,
    deduplicate_by_loan_id,
)
from lendscope.schemas import LEDGER
from lendscope.sources.base import WritableSource
from lendscope.sources.scratch import Scratch

log = logging.getLogger(__name__)


def record_rejections(
    store: WritableSource, rejections: DataFrame, now: datetime | None = None
) -> int:
    """Upsert rejection records into the ledger, creating it if needed. Return the number of loans upserted."""
    ledger = store.table(LEDGER)
    ledger.create()
    with Scratch(store.spark) as scratch:
        upserts = scratch.keep(
            build_ledger_upserts(
                deduplicate_by_loan_id(rejections), ledger.read(), now or utc_now()
            )
        )
        if upsert_count := upserts.count():
            ledger.merge(upserts=upserts)
    log.info("Merged %s records into the ledger.", upsert_count)
    return upsert_count


def clear_rejections(store: WritableSource, loans: DataFrame) -> int:
    """Delete the ledger entries for ``loans``. Return the number of entries deleted."""
    ledger = store.table(LEDGER)
    ledger.create()
    with Scratch(store.spark) as scratch:
        delete_keys = scratch.keep(find_ledger_loan_ids(ledger.read(), loans))
        if delete_count := delete_keys.count():
            ledger.merge(deletes=delete_keys)
    log.info("Deleted %s entries from the ledger.", delete_count)
    return delete_count
