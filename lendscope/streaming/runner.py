"""Start streaming queries and restart them on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.clock import utc_now

DEFAULT_POLL_SECONDS = 10
RETRY_SECONDS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval and clock. If ``poll_seconds`` is None, it processes available input and stops."""

    poll_seconds: float | None = DEFAULT_POLL_SECONDS
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def drain_at(cls, now: datetime) -> TriggerConfig:
        """Return an ``availableNow`` trigger config with the clock fixed at ``now``."""
        return cls(poll_seconds=None, clock=lambda: now)


DEFAULT_TRIGGER = TriggerConfig()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    if trigger.poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger.poll_seconds} seconds").start()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with no rows or columns that produces a micro-batch on every trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .filter("false")
        .select()
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even if no files have arrived, without adding any rows.

    A rejected loan can become valid through a change outside the stream, such as a correction in another table.
    """
    return stream.unionByName(
        create_heartbeat_stream(stream.sparkSession), allowMissingColumns=True
    )


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], retry_seconds: float = RETRY_SECONDS
) -> None:
    """Run a streaming query until it is stopped. After a failed batch, wait and restart from the checkpoint."""
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            log.exception(
                "A batch failed; the stream resumes in %s seconds.", retry_seconds
            )
            time.sleep(retry_seconds)
        finally:
            query.stop()
