"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lendscope.errors import ConfigurationError
from lendscope.sources.files import FileSystem, write_parquet

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_APPLICATION_FOLDERS_LOCK = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    with _APPLICATION_FOLDERS_LOCK:
        shared_folder = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_folder)
        if cache_key not in _APPLICATION_FOLDERS:
            _APPLICATION_FOLDERS[cache_key] = FileSystem(
                spark, shared_folder
            ).new_folder_until_exit(shared_folder, "lendscope")
        return _APPLICATION_FOLDERS[cache_key]


class Scratch:
    """A temporary working folder, deleted when its ``with`` block ends or otherwise when the application exits."""

    def __init__(self, spark: SparkSession):
        application_folder = _get_application_folder(spark)
        self._spark = spark
        self._files = FileSystem(spark, application_folder)
        self.folder = self._files.new_name(application_folder, "work")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        Unlike caching, this truncates the lineage. Unlike checkpointing, it allows downstream column pruning and
        gives the optimizer accurate size statistics.
        """
        path = self._files.new_name(self.folder, "rows")
        write_parquet(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.discard(self.folder)


class NoScratch(Scratch):
    """A no-op ``Scratch`` for jobs that must not write anything. DataFrames are recomputed on each use."""

    def __init__(self) -> None:
        pass

    def keep(self, df: DataFrame) -> DataFrame:
        return df


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``Scratch.keep`` for the application's lifetime, so lazy results can depend on it."""
    return Scratch(df.sparkSession).keep(df)
