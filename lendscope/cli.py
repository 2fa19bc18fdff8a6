"""Command-line interface: ``python -m lendscope <command> --help``."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendscope.domain import (
    ALL_FEATURES,
    DEFAULT_DATASET_NAME,
    DEFAULT_MODEL_VERSION,
    REASONS,
)
from lendscope.errors import ConfigurationError, LendscopeError
from lendscope.functions.clock import utc_now
from lendscope.jobs.dataset import MaterializedDataset, read_named_dataset
from lendscope.jobs.export import export_portfolio
from lendscope.jobs.inspection import audit_tables, count_tables, inspect_dataset
from lendscope.jobs.intake import reprocess_orphans, run_daily_cycle
from lendscope.jobs.retraining import (
    SHIFT_LIMIT,
    UNSEEN_SHARE_LIMIT,
    retrain_if_drifted,
)
from lendscope.jobs.scoring import Scorer
from lendscope.jobs.training import train, train_on_dataset
from lendscope.jobs.workspace import Workspace, get_csv_reports
from lendscope.model.bundle import SCORE_COLUMNS, BundleSource, score_frame
from lendscope.model.families import CHALLENGERS
from lendscope.model.registry import BundleTableReader
from lendscope.operators.feeds import FEEDS
from lendscope.operators.validation import TRAINING_COLUMNS
from lendscope.schemas import (
    BOOK_TABLES,
    EXTRACTS,
    LOANS,
    REPAYMENTS,
    SCORING_TABLES,
    TableSpec,
)
from lendscope.session import build_session
from lendscope.sources.base import Source, WritableSource
from lendscope.sources.catalog import Catalog
from lendscope.sources.database import DEFAULT_CONNECTIONS, Database
from lendscope.sources.folder import (
    DEFAULT_FILES_PER_BATCH,
    FILE_FORMATS,
    StreamInput,
    TableFolder,
)
from lendscope.sources.reports import CSV_READ_OPTIONS, CsvReport
from lendscope.streaming.daemon import start_polling, start_scoring_daemon
from lendscope.streaming.extracts import start_extract_validation
from lendscope.streaming.intake import start_feed_scoring
from lendscope.streaming.repayments import start_repayment_rollup
from lendscope.streaming.runner import (
    DEFAULT_POLL_SECONDS,
    TriggerConfig,
    run_with_restarts,
)

# Read database credentials from the environment to keep them out of the process list and shell history.
CREDENTIAL_ENV_VARS = {"user": "LENDSCOPE_DB_USER", "password": "LENDSCOPE_DB_PASSWORD"}
MAX_DISPLAY_ROWS = 100


class RunContext:
    """The Spark session, sources and workspace resolved from one invocation's CLI options."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session(options.master)
        self.now = options.now or utc_now()

    @cached_property
    def workspace(self) -> Workspace:
        if not self.options.workspace:
            raise ConfigurationError("This command needs --workspace.")
        return Workspace(self.spark, self.options.workspace, self.options.output)

    @cached_property
    def source(self) -> Source:
        return (
            self.open(self.options.source)
            if self.options.source
            else self.workspace.store
        )

    @property
    def store(self) -> WritableSource:
        """The store for scores and the rejection ledger: the source if it is a database, otherwise the workspace."""
        return (
            self.source if isinstance(self.source, Database) else self.workspace.store
        )

    @property
    def models(self) -> BundleSource:
        return (
            BundleTableReader(self.open(self.options.bundles))
            if self.options.bundles
            else self.workspace.models
        )

    @property
    def scorer(self) -> Scorer:
        return Scorer(
            self.source, self.store, self.models, self.workspace.scoring_rejects
        )

    @property
    def pace(self) -> TriggerConfig:
        poll_seconds = None if self.options.drain else self.options.poll_seconds
        return TriggerConfig(poll_seconds, lambda: self.options.now or utc_now())

    def follow(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Run a streaming query, restarting it on failure. With ``--drain``, propagate failures to the caller."""
        if self.options.drain:
            start_query().awaitTermination()
        else:
            run_with_restarts(start_query)

    def open(self, location: str) -> Source:
        table_names = dict(self.options.table)
        if location.startswith("jdbc:"):
            credentials = {
                key: os.environ[name]
                for key, name in CREDENTIAL_ENV_VARS.items()
                if name in os.environ
            }
            return Database(
                self.spark, location, credentials, table_names, self.options.connections
            )
        if location.startswith("catalog:"):
            return Catalog(self.spark, location.removeprefix("catalog:"), table_names)
        return self.folder(location)

    def folder(self, path: str) -> TableFolder:
        return TableFolder(self.spark, path, self.options.format)

    def stream(self, path: str, spec: TableSpec) -> StreamInput:
        return self.folder(path).stream(spec, self.options.files_per_batch)


def census(run: RunContext) -> None:
    """Check that the source is readable and show each table's row count."""
    _show(count_tables(run.source))


def inspect(run: RunContext) -> None:
    """Show how many loans pass training validation and why the others are rejected."""
    _show(inspect_dataset(run.source, run.now, run.options.dataset))


def audit(run: RunContext) -> None:
    """Count rows that violate primary key, foreign key, allowed-value and length constraints."""
    _show(audit_tables(run.source, run.store))


def adopt(run: RunContext) -> None:
    """Initialize the workspace tables from the source so that feeds can be loaded into them."""
    tables = BOOK_TABLES + SCORING_TABLES if run.options.with_scores else BOOK_TABLES
    run.source.verify(*tables)
    run.workspace.store.adopt(run.source, *tables)


def refresh_dataset(run: RunContext) -> None:
    """Create or refresh the materialized model dataset from the workspace's loan book."""
    run.workspace.store.verify(*BOOK_TABLES)
    MaterializedDataset(run.workspace.store, run.options.name).refresh()


def train_model(run: RunContext) -> None:
    """Train, evaluate and publish a model."""
    train_args = (
        run.workspace,
        run.options.model_version,
        run.now,
        ALL_FEATURES.without(*run.options.without),
    )
    challengers = CHALLENGERS if run.options.compare_families else None
    if run.options.dataset:
        dataset = read_named_dataset(run.source, run.options.dataset, TRAINING_COLUMNS)
        _print_json(train_on_dataset(dataset, *train_args, challengers=challengers))
    else:
        _print_json(train(run.source, *train_args, challengers=challengers))


def check_model(run: RunContext) -> None:
    """Check the loan book for feature drift against the published model, and retrain if it has drifted."""
    thresholds = (run.options.shift_limit, run.options.unseen_share_limit)
    _print_json(
        asdict(
            retrain_if_drifted(
                run.source,
                run.workspace,
                run.now,
                *thresholds,
                run.options.model_version,
            )
        )
    )


def score(run: RunContext) -> None:
    """Score every loan that has no score yet."""
    if not run.options.dataset:
        run.source.verify(*BOOK_TABLES)
    summary = replace(run.scorer, dataset=run.options.dataset).run(run.now)
    _print_json(asdict(summary))
    if summary.scored_rows:
        _show(run.scorer.preview(run.now))


def score_file(run: RunContext) -> None:
    """Score an input file with one row per loan, without modifying any table."""
    if not run.options.output:
        raise ConfigurationError("This command needs --output.")
    read_options = CSV_READ_OPTIONS if run.options.format == "csv" else {}
    input_df = run.spark.read.load(run.options.file, run.options.format, **read_options)
    result = score_frame(
        input_df, run.models.current(), run.now, run.options.date_format
    )
    report = CsvReport(run.spark, run.options.output)
    report.replace(
        result.rows.select("loan_id", "customer_id", *SCORE_COLUMNS, REASONS)
    )
    _print_json({**asdict(result.summary()), "folder": report.location()})


def export(run: RunContext) -> None:
    """Write the scored portfolio as CSV."""
    result = export_portfolio(
        run.source, run.store, run.workspace.export, run.options.dataset
    )
    _print_json({"rows_exported": result.row_count, "folder": result.folder})


def reports(run: RunContext) -> None:
    """Print the path of each report's current version, or null if it has none."""
    if run.options.output and not run.options.workspace:
        _print_json(
            {
                name: report.location()
                for name, report in get_csv_reports(
                    run.spark, run.options.output
                ).items()
            }
        )
    else:
        _print_json(run.workspace.report_places())


def daily(run: RunContext) -> None:
    """Ingest the three feeds into the workspace's loan book, then score pending loans."""
    run.workspace.store.verify(*BOOK_TABLES)
    feed_source = run.open(run.options.inbox)
    loads, summary = run_daily_cycle(
        feed_source, run.workspace, run.models, run.now, retry_orphans=True
    )
    _print_json(
        {
            **{name: asdict(load) for name, load in loads.items()},
            "scoring": asdict(summary),
        }
    )


def retry_orphans(run: RunContext) -> None:
    """Reprocess quarantined messages whose borrower or loan has since arrived."""
    run.workspace.store.verify(*BOOK_TABLES)
    _print_json(
        {
            name: asdict(load)
            for name, load in reprocess_orphans(run.workspace.store, run.now).items()
        }
    )


def daemon(run: RunContext) -> None:
    """Score continuously by streaming new loan files from a directory, or by polling any other source."""
    run.source.verify(*BOOK_TABLES)
    if isinstance(run.source, TableFolder):
        loan_stream = run.stream(run.options.source, LOANS)
        run.follow(
            lambda: start_scoring_daemon(
                loan_stream, run.scorer, run.workspace, run.pace
            )
        )
    else:
        run.follow(lambda: start_polling(run.scorer, run.workspace, run.pace))


def live(run: RunContext) -> None:
    """Stream the three feeds into the workspace's loan book and score after each micro-batch."""
    run.workspace.store.verify(*BOOK_TABLES)
    streams = {feed: run.stream(run.options.inbox, feed.messages) for feed in FEEDS}
    run.follow(
        lambda: start_feed_scoring(streams, run.workspace, run.models, pace=run.pace)
    )


def rollup(run: RunContext) -> None:
    """Update each loan's repayment aggregates as instalment files arrive."""
    repayment_stream = run.stream(run.options.inbox, REPAYMENTS)
    run.follow(
        lambda: start_repayment_rollup(repayment_stream, run.workspace, run.pace)
    )


def watch_extracts(run: RunContext) -> None:
    """Validate partner files as they arrive, and count each sender's rejection reasons."""
    extract_stream = run.stream(run.options.inbox, EXTRACTS)
    run.follow(
        lambda: start_extract_validation(extract_stream, run.workspace, run.pace)
    )


def list_unused(run: RunContext) -> None:
    """List stale workspace directories for cleanup under your retention policy. Nothing is deleted."""
    for folder in run.workspace.unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    common, source, dataset, inbox, models, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument(
        "--workspace", help="folder for the tables, model and reports that jobs write"
    )
    common.add_argument(
        "--output",
        help="folder for the CSV reports (default: reports in the workspace)",
    )
    common.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="per read or write of a database",
    )
    common.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="format of input files",
    )
    common.add_argument(
        "--table",
        action="append",
        default=[],
        nargs=2,
        metavar=("USUAL", "ACTUAL"),
        help="rename a source table",
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="time of the run in UTC (default: the clock)",
    )
    common.add_argument("--master", help="Spark master (default: that of spark-submit)")
    source.add_argument(
        "--source",
        help="folder, JDBC URL or catalog:NAMESPACE (default: the workspace's book)",
    )
    dataset.add_argument(
        "--dataset",
        help="a table or view with the model dataset (default: build it from the book)",
    )
    inbox.add_argument(
        "--inbox", required=True, help="folder in which the input arrives"
    )
    models.add_argument(
        "--bundles",
        help="folder or JDBC URL with model tables (default: the workspace's model)",
    )
    streaming.add_argument("--poll-seconds", type=float, default=DEFAULT_POLL_SECONDS)
    streaming.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
    )
    streaming.add_argument(
        "--drain", action="store_true", help="handle what has arrived, then stop"
    )

    parser = argparse.ArgumentParser(
        prog="lendscope", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[RunContext], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("census", census, source)
    add_command("inspect", inspect, source, dataset)
    add_command("audit", audit, source)
    train_parser = add_command("train", train_model, source, dataset)
    train_parser.add_argument("--model-version", default=DEFAULT_MODEL_VERSION)
    train_parser.add_argument(
        "--compare-families",
        action="store_true",
        help="publish a tree model if clearly better",
    )
    train_parser.add_argument(
        "--without",
        nargs="+",
        default=[],
        choices=ALL_FEATURES.columns,
        metavar="FEATURE",
    )
    check_parser = add_command("check-model", check_model, source)
    check_parser.add_argument("--model-version", default=DEFAULT_MODEL_VERSION)
    check_parser.add_argument(
        "--shift-limit",
        type=float,
        default=SHIFT_LIMIT,
        help="in spreads of any feature's mean",
    )
    check_parser.add_argument(
        "--unseen-share-limit",
        type=float,
        default=UNSEEN_SHARE_LIMIT,
        help="of loans with a new value",
    )
    add_command("score", score, source, dataset, models)
    score_file_parser = add_command("score-file", score_file, models)
    score_file_parser.add_argument("file")
    score_file_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="birth date pattern beside yyyy-MM-dd",
    )
    add_command("export", export, source, dataset)
    add_command("reports", reports)
    add_command("daemon", daemon, source, models, streaming)
    add_command("adopt", adopt, source).add_argument(
        "--with-scores", action="store_true", help="scores and ledger too"
    )
    add_command("daily", daily, inbox, models)
    add_command("retry-orphans", retry_orphans)
    add_command("live", live, inbox, models, streaming)
    add_command("refresh-dataset", refresh_dataset).add_argument(
        "--name", default=DEFAULT_DATASET_NAME
    )
    add_command("rollup", rollup, inbox, streaming)
    add_command("watch-extracts", watch_extracts, inbox, streaming)
    add_command("list-unused", list_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    try:
        options.action(RunContext(options))
    except LendscopeError as error:
        print(f"lendscope: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_json(result: dict) -> None:
    print(json.dumps(result, indent=2))
