"""Publish and load model bundles in a versioned folder, or read them from a pair of tables."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendscope.domain import CATEGORICAL_FEATURES, NUMERIC_FEATURES, CutPoints
from lendscope.errors import NoModelError
from lendscope.functions.text import to_sql_literals
from lendscope.model.bundle import Bundle, Model
from lendscope.model.categories import ROW_BYTES, CategoryTable
from lendscope.model.encoding import Scale
from lendscope.model.logistic import LogisticModel, NumericTerm
from lendscope.model.trees import TreeModel
from lendscope.schemas import BUNDLES, TERMS
from lendscope.sources.base import Source
from lendscope.sources.versions import VersionLog

BUNDLE_FILE = "bundle.json"
REPORT_FILE = "training_report.json"
CATEGORIES_FOLDER = "categories"
TREES_FOLDER = "trees"
_IS_NUMERIC_FEATURE = f"feature IN ({to_sql_literals(NUMERIC_FEATURES)})"


class ModelRegistry:
    """File-based registry with one current bundle. A bundle and its report are published together, atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = VersionLog(spark, str(root))

    def publish(self, bundle: Bundle, report: Mapping[str, Any] | None = None) -> str:
        """Make ``bundle`` the current version and return its folder, recorded in the report as ``model_artifact``."""
        previous = self._log.current()
        folder = self._log.new_folder()
        model = bundle.model
        metadata = {
            **bundle.details,
            "model_version": bundle.model_version,
            "risk_band_thresholds": bundle.cut_points._asdict(),
            "numeric_features": model.features.numeric,
            "categorical_features": model.categorical,
            "model": {
                **self._save(model, folder),
                "category_bytes": model.categories.size_bytes,
            },
        }
        self._log.files.create_text(
            f"{folder}/{BUNDLE_FILE}", json.dumps(metadata, indent=2)
        )
        if report is not None:
            report_json = json.dumps({"model_artifact": folder, **report}, indent=2)
            self._log.files.create_text(f"{folder}/{REPORT_FILE}", report_json)
        self._log.publish(previous, [folder])
        return folder

    def current(self) -> Bundle:
        folder = self.location()
        metadata = json.loads(self._log.files.read_text(f"{folder}/{BUNDLE_FILE}"))
        model_params = metadata.pop("model", None)
        if not model_params:
            raise NoModelError(f"The bundle at {folder} holds no model.")
        model = self._load(
            model_params, tuple(metadata["categorical_features"]), folder
        )
        cuts = metadata.get("risk_band_thresholds") or {}
        return Bundle.with_defaults(
            model,
            metadata.get("model_version"),
            [*map(cuts.get, CutPoints._fields)],
            metadata,
        )

    def location(self) -> str:
        """Return the folder of the current bundle."""
        folders = self._log.current().folders
        if not folders:
            raise NoModelError(
                f"No model has been published at {self._log.root}. Train one first."
            )
        return folders[0]

    def report_path(self) -> str:
        return f"{self.location()}/{REPORT_FILE}"

    def report(self) -> dict[str, Any]:
        return json.loads(self._log.files.read_text(self.report_path()))

    @staticmethod
    def _save(model: Model, folder: str) -> dict[str, Any]:
        """Write the model's potentially large artifacts to ``folder`` and return its remaining parameters."""
        value_col = "rate" if isinstance(model, TreeModel) else "weight"
        model.categories.rows.select("feature", "category", value_col).write.parquet(
            f"{folder}/{CATEGORIES_FOLDER}"
        )
        if isinstance(model, TreeModel):
            model.trees.save(f"{folder}/{TREES_FOLDER}")
            return {
                "base_rate": model.base_rate,
                "scales": {
                    name: scale._asdict() for name, scale in model.scales.items()
                },
            }
        return {
            "intercept": model.intercept,
            "numeric_terms": [term._asdict() for term in model.numeric],
        }

    def _load(
        self, model_params: Mapping[str, Any], categorical: tuple[str, ...], folder: str
    ) -> Model:
        is_logistic = "intercept" in model_params
        schema = f"feature string, category string, {'weight' if is_logistic else 'rate'} double"
        categories_df = self._spark.read.schema(schema).parquet(
            f"{folder}/{CATEGORIES_FOLDER}"
        )
        categories = CategoryTable(categories_df, model_params["category_bytes"])
        if is_logistic:
            numeric_terms = tuple(
                NumericTerm(**term) for term in model_params["numeric_terms"]
            )
            return LogisticModel(
                model_params["intercept"], numeric_terms, categorical, categories
            )
        scales = {
            name: Scale(**scale) for name, scale in model_params["scales"].items()
        }
        pipeline = (
            PipelineModel.read().session(self._spark).load(f"{folder}/{TREES_FOLDER}")
        )
        return TreeModel(
            pipeline, scales, categorical, categories, model_params["base_rate"]
        )


class BundleTableReader:
    """Read bundles from the ``model_bundles`` and ``model_terms`` tables, ordered by training time and then by id."""

    def __init__(self, source: Source):
        self._source = source

    def current(self) -> Bundle:
        terms = self._source.read(TERMS)
        latest = (
            self._descriptions(terms)
            .orderBy(F.desc("trained_at"), F.desc("bundle_id"))
            .first()
        )
        if latest is None:
            raise NoModelError(f"Table {BUNDLES.name} is empty.")
        return self._bundle(latest, terms)

    def with_models(self) -> dict[int, Bundle]:
        """Return all bundles that contain a model, keyed by id, oldest first."""
        terms = self._source.read(TERMS)
        bundle_rows = (
            self._descriptions(terms).filter("numeric_terms IS NOT NULL").collect()
        )
        bundle_rows.sort(key=lambda row: (row.trained_at, row.bundle_id))
        return {row.bundle_id: self._bundle(row, terms) for row in bundle_rows}

    def _descriptions(self, terms: DataFrame) -> DataFrame:
        """Return one row per bundle, with its twelve numeric terms and the estimated size of its categorical terms."""
        term_struct = f"struct({', '.join(NumericTerm._fields)})"
        terms_by_bundle = terms.groupBy("bundle_id").agg(
            F.expr(
                f"collect_list({term_struct}) FILTER (WHERE {_IS_NUMERIC_FEATURE}) AS numeric_terms"
            ),
            F.expr(f"sum({ROW_BYTES}) AS category_bytes"),
        )
        return self._source.read(BUNDLES).join(terms_by_bundle, "bundle_id", "left")

    @staticmethod
    def _bundle(row: Row, terms: DataFrame) -> Bundle:
        if row.numeric_terms is None:
            raise NoModelError(
                f"Bundle {row.bundle_id} holds no model: it has no terms."
            )
        numeric_terms = sorted(
            row.numeric_terms, key=lambda term: NUMERIC_FEATURES.index(term.feature)
        )
        # A unique constraint allows duplicate null categories. Sum their weights so that every matching term
        # contributes and each loan still gets exactly one score.
        categories_df = (
            terms.filter(f"bundle_id = {row.bundle_id} AND NOT {_IS_NUMERIC_FEATURE}")
            .groupBy("feature", "category")
            .agg(F.expr("sum(weight) AS weight"))
        )
        model = LogisticModel(
            row.intercept,
            tuple(NumericTerm(*term) for term in numeric_terms),
            CATEGORICAL_FEATURES,
            CategoryTable(categories_df, row.category_bytes),
        )
        metadata = {
            "trained_at": row.trained_at.isoformat(),
            "decision_threshold": row.decision_threshold,
        }
        return Bundle.with_defaults(
            model,
            row.model_version,
            [row[name] for name in CutPoints._fields],
            metadata,
        )
