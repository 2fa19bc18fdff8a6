"""Spark execution helpers for the corpus operators: memory-bounded Arrow tasks and materialized intermediate steps."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lendscope
from lendscope.llm.arrays import sizes_to_offsets, mark_run_starts
from lendscope.llm.worker_memory import end_task
from lendscope.operators.joins import fits_broadcast, get_shuffle_partitions
from lendscope.sources.files import FileSystem
from lendscope.sources.scratch import Scratch

Columns = Sequence[np.ndarray | pa.Array | list]

# Approximate amount of text a task processes at a time, chosen so that its arrays fit in the CPU cache.
CHUNK_BYTES = 1024**2
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * CHUNK_BYTES
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
INPUT_BYTES_PER_FILE = 8 * 1024**2

_APPS_WITH_PACKAGE: set[str] = set()
_PACKAGE_UPLOAD_LOCK = Lock()
# The user's original shuffle cleanup setting for each session, with one entry per running step.
_RUNNING_STEPS: dict[SparkSession, list[str]] = {}
_STEPS_LOCK = Lock()


class StepMaterializer(Scratch):
    """Scratch folder for a multi-step job. Each step's shuffle files are released once its output is written."""

    def keep(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().keep(_limit_output_files(df))


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition small inputs to avoid writing many small files when AQE partition coalescing is disabled."""
    spark = df.sparkSession
    if all(spark.conf.get(name) == "true" for name in AQE_COALESCE_SETTINGS):
        return df
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    num_files = max(
        input_bytes // INPUT_BYTES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_files)
        if 4 * num_files < get_shuffle_partitions(spark)
        else df
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _STEPS_LOCK:
        saved_settings = _RUNNING_STEPS.setdefault(spark, [])
        saved_settings.append(
            saved_settings[0]
            if saved_settings
            else spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _STEPS_LOCK:
            original_setting = saved_settings.pop()
            if not saved_settings:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
                del _RUNNING_STEPS[spark]


class IdSet:
    """A set of document ids, stored as one bitmap per block of 64 consecutive ids.

    Ids are mostly sequential, so Spark can broadcast up to 64 times as many in this form and filter documents without
    a shuffle. Above the broadcast threshold, it falls back to a regular shuffle join.
    """

    def __init__(self, df: DataFrame, work: StepMaterializer):
        blocks = df.groupBy(F.expr("shiftright(doc_id, 6) AS id_block"))
        self._bitmaps = work.keep(
            blocks.agg(F.expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS id_bits"))
        )

    @property
    def fits_broadcast(self) -> bool:
        return fits_broadcast(self._bitmaps)

    def only(self, documents: DataFrame) -> DataFrame:
        return self._join(documents, "left_semi")

    def without(self, documents: DataFrame) -> DataFrame:
        return self._join(documents, "left_anti")

    def _join(self, documents: DataFrame, how: str) -> DataFrame:
        is_member = F.expr(
            "shiftright(doc_id, 6) = id_block AND getbit(id_bits, int(doc_id & 63)) = 1"
        )
        return documents.join(self._bitmaps, is_member, how)


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless the user has configured one."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    package_dir = Path(lendscope.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _PACKAGE_UPLOAD_LOCK:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if app_id in _APPS_WITH_PACKAGE or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{Scratch(spark).folder}/lendscope-{uuid4().hex}.zip"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(path))
        _APPS_WITH_PACKAGE.add(app_id)


def make_batch_builder(schema: StructType | str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch with ``schema``. Unsigned hashes are reinterpreted as signed."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def cast_column(column: np.ndarray | pa.Array | list, field: pa.Field) -> pa.Array:
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    return lambda columns: pa.record_batch(
        [cast_column(*pair) for pair in zip(columns, arrow_schema, strict=True)],
        schema=arrow_schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        end_task()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns. The caller must bound the group sizes."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows produced by ``iter_chunks``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, column)), schema
    )


def annotate_documents(
    documents: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the passthrough columns, and the ``schema`` columns that ``func`` computes from each text."""
    annotation_schema = StructType.fromDDL(schema)
    retained_cols = [
        "doc_id",
        *get_passthrough_columns(passthrough_cols, "doc_id", *annotation_schema.names),
    ]
    # Spark cannot pass columns with dots or backticks in their names to Python.
    safe_names = [
        "text" if name == "text" else f"carried_{i}"
        for i, name in enumerate(retained_cols)
    ]
    aliased_cols = (
        F.col(quoted(name)).alias(alias)
        for name, alias in zip(retained_cols, safe_names)
        if name != "text"
    )
    source = documents.select("text", *aliased_cols)
    output_schema = StructType(
        [*(source.schema[name] for name in safe_names), *annotation_schema]
    )
    annotated = map_chunks(
        source,
        lambda chunk: [*chunk.select(safe_names).columns, *func(chunk["text"])],
        output_schema,
    )
    return annotated.toDF(*retained_cols, *annotation_schema.names)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES``, measured on a text or numeric list column."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        sizes = (
            (pc.list_value_length if is_list else pc.binary_length)(values)
            .fill_null(0)
            .to_numpy()
        )
        starts = np.flatnonzero(
            mark_run_starts(
                sizes_to_offsets(sizes)[:-1] * (8 if is_list else 1) // CHUNK_BYTES
            )
        )
        for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, num_rows)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop null keys and keep each key's row with the largest ``order_col``. If none repeat, only keys are shuffled."""
    df = df.withColumn(key, F.col(key).cast("long")).where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_struct = F.struct(*map(quoted, df.columns))
    return (
        df.groupBy(key)
        .agg(F.max_by(row_struct, F.struct(order_col)).alias("chosen"))
        .select("chosen.*")
    )


def prepare_documents(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` and the passthrough columns, handling edge cases per the package docstring."""
    extra_cols = map(
        quoted, get_passthrough_columns(passthrough_cols, "doc_id", "text")
    )
    return deduplicate_by_key(
        df.select("doc_id", F.col("text").cast("string"), *extra_cols), "doc_id", "text"
    )


def get_passthrough_columns(names: Sequence[str], *reserved: str) -> list[str]:
    return [name for name in names if name.lower() not in reserved]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
