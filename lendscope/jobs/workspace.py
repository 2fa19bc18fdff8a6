"""The root directory for all job output of a deployment."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendscope.errors import NoModelError
from lendscope.model.registry import ModelRegistry
from lendscope.sources.files import FileSystem
from lendscope.sources.reports import CsvReport
from lendscope.sources.scratch import Scratch
from lendscope.sources.store import Store
from lendscope.sources.versions import VERSION_LOG_FOLDER, VersionLog

# The names under which the reports are published.
TRAINING_REJECTS = "training_rejections"
SCORING_REJECTS = "latest_scoring_rejections"
EXPORT = "scored_loans"
TRAINING_REPORT = "training_report"


def get_csv_reports(spark: SparkSession, output: str) -> dict[str, CsvReport]:
    """Return the CSV reports under ``output`` by name. This is all a reporting tool needs to locate their versions."""
    return {
        name: CsvReport(spark, f"{output}/{name}")
        for name in (TRAINING_REJECTS, SCORING_REJECTS, EXPORT)
    }


class Workspace:
    """Tables, model, reports and stream checkpoints under one ``root``. The CSV reports can go to ``output`` instead.

    The default root is shared scratch space that lasts as long as the Spark application, which suits a dry run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, output: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else Scratch(spark).folder
        self.store = Store(spark, f"{self.root}/tables")
        self.models = ModelRegistry(spark, f"{self.root}/model")
        self.output = str(output).rstrip("/") if output else f"{self.root}/reports"
        self._reports = get_csv_reports(spark, self.output)
        self.training_rejects, self.scoring_rejects, self.export = (
            self._reports.values()
        )

    def report_places(self) -> dict[str, str | None]:
        """Return the path of each report's current complete version, or None if it has none."""
        try:
            training_path = self.models.report_path()
        except NoModelError:
            training_path = None
        if training_path and not FileSystem(self.spark, training_path).exists(
            training_path
        ):
            training_path = None
        return {name: report.location() for name, report in self._reports.items()} | {
            TRAINING_REPORT: training_path
        }

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its tables so that the two stay in sync."""
        return f"{self.root}/streams/{stream_name}"

    def unused_folders(self) -> list[str]:
        """List folders that no current table, bundle or report references. Safe to delete once no job is running."""
        log_paths = FileSystem(self.spark, self.root).matching(
            f"{self.root}/{{model,tables/*}}/{VERSION_LOG_FOLDER}"
        )
        log_paths += FileSystem(self.spark, self.output).matching(
            f"{self.output}/*/{VERSION_LOG_FOLDER}"
        )
        roots = (path.removesuffix(f"/{VERSION_LOG_FOLDER}") for path in log_paths)
        return [
            folder
            for root in roots
            for folder in VersionLog(self.spark, root).unused_folders()
        ]
