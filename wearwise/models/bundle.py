"""Serialization of a fitted model and its run identity, with integrity checks on load.

A bundle is two small JSON files: the model, and a manifest with its hash. Loading never executes
stored code.
"""

import json
import platform
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wearwise import __version__, protocol
from wearwise.errors import IntegrityError
from wearwise.functions.digests import text_sha256
from wearwise.functions.json_text import to_canonical_json
from wearwise.functions.rates import probability_error
from wearwise.functions.sql import to_named_columns
from wearwise.models import forest, logistic, trees
from wearwise.operators.runs import (
    ARTIFACT_MANIFEST,
    MODEL,
    RUN_ID_LENGTH,
    RUN_IDENTITY,
)
from wearwise.readings import FEATURES, HEADERS, LABEL, MEASURES, SQL_TYPES, TYPE, TYPES
from wearwise.sources.storage import Location
from wearwise.sources.tables import create_local_df

Model = logistic.LogisticModel | forest.ForestModel

CLASSES = [0, 1]
SMOKE_TEST_ROWS = 5
# A valid observation at the midpoint of each measure's envelope.
SMOKE_TEST_READING = {TYPE: TYPES[0]} | {
    m.name: int(sum(m.envelope) / 2) for m in MEASURES
}
# The Python major and minor versions must match; the patch version may differ.
INTERPRETER_VERSION_PARTS = 2
_MODEL_TYPES = {
    model.kind: model for model in (logistic.LogisticModel, forest.ForestModel)
}

# All settings fixed before any data is read. Their hash is part of each run id.
CONFIGURATION = {
    "features": [HEADERS[name] for name in FEATURES],
    "target": HEADERS[LABEL],
    "cv": {
        "folds": protocol.FOLDS,
        "seed": protocol.SEED,
        "metric": "average_precision",
    },
    "candidates": {
        protocol.BASELINE: {"score": "share of failures"},
        protocol.LOGISTIC: {
            "l2_penalty": 1.0,
            "classes": "balanced",
            "max_iterations": logistic.MAX_ITERATIONS,
        },
        protocol.FOREST: {
            "trees": forest.NUM_TREES,
            "impurity": "gini",
            "classes": "balanced",
            "bin_edges": "quantiles of the fitted rows",
            "seed": protocol.SEED,
            **trees.TreeSettings()._asdict(),
        },
    },
    "threshold": {
        "goal": "highest out-of-fold F1",
        "decision_rule": protocol.DECISION_RULE,
        "tie_tolerance": protocol.TIE_TOLERANCE,
    },
}


class ScoringModel(NamedTuple):
    """A model with its run id and fixed decision threshold."""

    run_id: str
    threshold: float
    model: Model

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_no_failure`` and ``p_failure``. Invalid probabilities fail the job."""
        error_expr = probability_error("1 - risk", "risk")
        raise_expr = f"raise_error('Invalid class probabilities: ' || {error_expr})"
        validated_risk = f"if({error_expr} IS NULL, risk, {raise_expr})"
        return (
            rows.withColumn("risk", self.model.risk())
            .select(*rows.columns, *to_named_columns(p_failure=validated_risk))
            .selectExpr(*rows.columns, "1 - p_failure AS p_no_failure", "p_failure")
        )

    def probe(self, training: DataFrame) -> None:
        """Score a few training rows as a smoke test, so a broken model fails before it is used."""
        features_df = training.select(*FEATURES)
        sample_rows = [row.asDict() for row in features_df.take(SMOKE_TEST_ROWS)]
        self.score(
            create_local_df(training.sparkSession, sample_rows, features_df.schema)
        ).collect()


def versions(spark: SparkSession) -> dict[str, str]:
    """Return the versions of the software that can affect results."""
    return {
        "numpy": np.__version__,
        "python": platform.python_version(),
        "spark": spark.version,
        "wearwise": __version__,
    }


def find_version_mismatches(
    stored: Mapping[str, str], current: Mapping[str, str]
) -> list[str]:
    """Return the libraries or interpreter whose version mismatch prevents loading a model."""

    def parse_version(version_map: Mapping[str, str], key: str) -> list[str]:
        return str(version_map.get(key)).split(".")[
            : INTERPRETER_VERSION_PARTS if key == "python" else None
        ]

    return [
        key
        for key in sorted({*stored, *current})
        if parse_version(stored, key) != parse_version(current, key)
    ]


def build_run_identity(
    spark: SparkSession, training_sha256: str, fold_plan_sha256: str | None
) -> dict[str, Any]:
    """Return the metadata that identifies a run: its data, folds, configuration and software."""
    return {
        "configuration_sha256": text_sha256(to_canonical_json(CONFIGURATION)),
        "fold_plan_sha256": fold_plan_sha256,
        "schema_version": protocol.SCHEMA_VERSION,
        "training_sha256": training_sha256,
        "versions": versions(spark),
    }


def compute_run_id(identity: Mapping[str, Any]) -> str:
    return text_sha256(to_canonical_json({key: identity[key] for key in RUN_IDENTITY}))[
        :RUN_ID_LENGTH
    ]


def serialize_bundle(
    model: Model, identity: Mapping[str, Any], threshold: float
) -> dict[str, str]:
    """Return the contents of each bundle file, keyed by filename."""
    payload = {
        "kind": model.kind,
        "classes": CLASSES,
        "features": FEATURES,
        "parameters": model.parameters(),
    }
    model_json = json.dumps(payload, separators=(",", ":"), allow_nan=False)
    manifest = {
        **identity,
        "run_id": compute_run_id(identity),
        "configuration": CONFIGURATION,
        "selected_model": model.kind,
        "threshold": threshold,
        "model_filename": MODEL.name,
        "model_sha256": text_sha256(model_json),
    }
    return {MODEL.name: model_json, ARTIFACT_MANIFEST.name: to_canonical_json(manifest)}


def load_bundle(folder: Location, run_id: str | None = None) -> ScoringModel:
    """Load a model and validate its hash, identity, kind, classes, feature order and threshold.

    The current software versions must match the model's, and the model must pass a smoke test.
    """
    manifest = (folder / ARTIFACT_MANIFEST.name).read_json()
    model_json = (folder / MODEL.name).read_text()
    try:
        if mismatches := find_version_mismatches(
            dict(manifest["versions"]), versions(folder.spark)
        ):
            raise IntegrityError(
                f"The model in {folder.path} needs another {', '.join(mismatches)}."
            )
        payload = json.loads(model_json)
        checks = {
            "hash": text_sha256(model_json) == manifest["model_sha256"],
            "identity": compute_run_id(manifest)
            == manifest["run_id"]
            == (run_id or manifest["run_id"]),
            "model kind": payload["kind"] == manifest["selected_model"],
            "classes": payload["classes"] == CLASSES,
            "feature order": payload["features"] == list(FEATURES),
            "threshold": 0 <= manifest["threshold"] <= 1,
        }
        if failed := [name for name, passed in checks.items() if not passed]:
            raise IntegrityError(
                f"The model in {folder.path} has the wrong {', '.join(failed)}."
            )
        model = _MODEL_TYPES[payload["kind"]].from_parameters(payload["parameters"])
    except (LookupError, TypeError, ValueError) as error:
        raise IntegrityError(
            f"The model in {folder.path} is incomplete or malformed."
        ) from error
    scoring_model = ScoringModel(
        manifest["run_id"], float(manifest["threshold"]), model
    )
    schema = ", ".join(f"{name} {SQL_TYPES[name]}" for name in FEATURES)
    scoring_model.probe(create_local_df(folder.spark, [SMOKE_TEST_READING], schema))
    return scoring_model
