"""Persistence for model and threshold artifacts.

A model's tables are written to a new version folder, then committed by atomically replacing ``model.json``. That file
also holds the threshold released with the model, so readers always see a consistent pair.
``threshold.json`` holds an override that was tuned or set manually after the release.
"""

from __future__ import annotations

import math
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hushmark.errors import ArtifactError
from hushmark.functions.features import Features, Scaling
from hushmark.operators.classifiers import ScaledModel
from hushmark.operators.estimators import EstimatorModel
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.logistic import LogisticModel
from hushmark.operators.lookup import LookupTable, TableStats
from hushmark.operators.model import (
    Model,
    Threshold,
    probability_to_margin,
    margin_to_probability,
)
from hushmark.operators.moderation import Moderator
from hushmark.operators.weights import Weights
from hushmark.runtime import parallelism
from hushmark.sources import files
from hushmark.sources.buckets import read_bucketed, write_bucketed

MODEL_FILE = "model.json"
THRESHOLD_FILE = "threshold.json"

_MODEL_CLASSES = {
    "linear": Model,
    "logistic": LogisticModel,
    "scaled": ScaledModel,
    "estimator": EstimatorModel,
}
_ROWS_PER_BUCKET = 2**21


def save_model(model: Model, folder: str, threshold: Threshold | None = None) -> None:
    """Save a model with its text settings and optional threshold. The previous release stays live until the commit.

    If no threshold is given, the existing one is retained and is rejected at load time if tuned for another model.
    Tables too large to broadcast are bucketed so that scoring never has to shuffle them.
    """
    if threshold:
        threshold.require_fits(model)
    kind = next(
        name
        for name, model_class in _MODEL_CLASSES.items()
        if type(model) is model_class
    )
    metadata = {"model_id": model.model_id, "kind": kind, **model.describe()}
    metadata["storage"] = _write_tables(model, folder)
    _publish_model_metadata(
        model.spark, folder, metadata, threshold and _serialize_threshold(threshold)
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model using only its saved artifacts. It produces exactly the same margins as the original."""
    return _read_model(
        spark, folder, files.read_json(spark, f"{folder}/{MODEL_FILE}", "model")
    )


def save_threshold(
    spark: SparkSession, threshold: Threshold, model_folder: str
) -> None:
    """Save a threshold in the model folder, overwriting any existing one. The margin keeps full precision."""
    document = {**_serialize_threshold(threshold), "revision": uuid.uuid4().hex}
    files.write_json(spark, f"{model_folder}/{THRESHOLD_FILE}", document)


def load_threshold(spark: SparkSession, model_folder: str, model: Model) -> Threshold:
    """Load the threshold for ``model``, rejecting one that was tuned for a different model.

    A manually written file may omit the model ID and give the probability, ``operating_threshold``, without a margin.
    """
    return _read_threshold(
        spark,
        model_folder,
        _read_json_if_exists(spark, model_folder, MODEL_FILE) or {},
        model,
    )


def load_release(spark: SparkSession, folder: str) -> tuple[Model, Threshold]:
    """Load a consistent model and threshold pair, even while another job is replacing them."""
    metadata = files.read_json(spark, f"{folder}/{MODEL_FILE}", "model")
    model = _read_model(spark, folder, metadata)
    return model, _read_threshold(spark, folder, metadata, model)


def load_moderator(
    spark: SparkSession, model_folder: str, lexicon: Lexicon
) -> Moderator:
    """Build a moderator from ``lexicon`` and the saved model and threshold. Raise if they are missing or mismatched."""
    return Moderator(*load_release(spark, model_folder), lexicon)


def promote(spark: SparkSession, candidate_folder: str, serving_folder: str) -> None:
    """Promote a trained, tuned and validated candidate to serving, switching the model and threshold atomically."""
    model, threshold = load_release(spark, candidate_folder)
    save_model(model, serving_folder, threshold)


def roll_back(spark: SparkSession, folder: str) -> None:
    """Restore the previous model and its last active threshold. A second rollback undoes the first."""
    previous = files.read_json(spark, f"{folder}/{MODEL_FILE}", "model").get("previous")
    if not previous:
        raise ArtifactError(
            f"The model in {folder} replaced none that had a threshold."
        )
    _read_model(spark, folder, previous)
    _publish_model_metadata(spark, folder, previous, previous["threshold"])


def _publish_model_metadata(
    spark: SparkSession, folder: str, metadata: dict, threshold: dict | None
) -> None:
    """Swap the description. It notes which ``threshold.json`` its own threshold replaces, and what served before."""
    existing = _read_json_if_exists(spark, folder, MODEL_FILE, or_damaged=True) or {}
    override = _read_json_if_exists(spark, folder, THRESHOLD_FILE, or_damaged=True)
    active = existing and _resolve_active_threshold(existing, override)
    was_serving = active and active.get("model_id") in (None, existing["model_id"])
    release_metadata = {
        "threshold": threshold or existing.get("threshold"),
        "replaced_threshold": (
            override if threshold else existing.get("replaced_threshold")
        ),
        "previous": (
            {**existing, "threshold": active, "previous": None}
            if was_serving
            else existing.get("previous")
        ),
    }
    files.write_json(spark, f"{folder}/{MODEL_FILE}", metadata | release_metadata)


def _resolve_active_threshold(metadata: dict, override: dict | None) -> dict | None:
    return (
        metadata.get("threshold")
        if override in (None, metadata.get("replaced_threshold"))
        else override
    )


def _read_json_if_exists(
    spark: SparkSession, folder: str, name: str, or_damaged: bool = False
) -> dict | None:
    try:
        return files.read_json(spark, f"{folder}/{name}", name.removesuffix(".json"))
    except ArtifactError:
        if or_damaged or not files.exists(spark, f"{folder}/{name}"):
            return None
        raise


def _write_tables(model: Model, folder: str) -> dict:
    version = f"version-{uuid.uuid4().hex}"
    schemas = {}
    bucket_counts = {}
    lookups = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, LookupTable)
    }
    lookups["weights"] = model.weights.table
    if isinstance(model, EstimatorModel):
        model.pipeline.save(f"{folder}/{version}/pipeline")
    if (shortcuts_df := model.weights.shortcuts) is not None:
        shortcuts_df.write.parquet(f"{folder}/{version}/shortcuts")
        schemas["shortcuts"] = shortcuts_df.schema.jsonValue()
    for name, lookup in lookups.items():
        schemas[name] = lookup.rows.schema.jsonValue()
        if lookup.fits_broadcast:
            lookup.rows.write.parquet(f"{folder}/{version}/{name}")
        else:
            bucket_counts[name] = max(
                parallelism(model.spark),
                math.ceil(lookup.facts.n_rows / _ROWS_PER_BUCKET),
            )
            write_bucketed(
                lookup.rows, f"{folder}/{version}/{name}", "ngram", bucket_counts[name]
            )
    return {
        "version": version,
        "bytes": files.get_storage_usage(model.spark, f"{folder}/{version}").n_bytes,
        "tables": schemas,
        "buckets": bucket_counts,
        "total_support": {
            name: lookup.total_support for name, lookup in lookups.items()
        },
        "support_counts": {
            name: [n for n in lookup.support_counts if n]
            for name, lookup in lookups.items()
        },
    }


def _read_model(spark: SparkSession, folder: str, metadata: dict) -> Model:
    storage = metadata["storage"]
    version_path = f"{folder}/{storage['version']}"
    n_bytes = files.get_storage_usage(spark, version_path).n_bytes
    if n_bytes != storage["bytes"]:
        raise ArtifactError(
            f"The model in {folder} is incomplete: {n_bytes} of {storage['bytes']} bytes are there."
        )

    def read_table(name: str) -> DataFrame:
        schema = StructType.fromJson(storage["tables"][name])
        path = f"{version_path}/{name}"
        if n_buckets := storage.get("buckets", {}).get(name):
            return read_bucketed(spark, path, schema, "ngram", n_buckets)
        return spark.read.schema(schema).parquet(path)

    def load_lookup_table(name: str) -> LookupTable:
        support = {
            key: storage[key][name]
            for key in ("total_support", "support_counts")
            if key in storage
        }
        return LookupTable(
            read_table(name), "ngram", TableStats(**metadata[name]), **support
        )

    kwargs = {name: load_lookup_table(name) for name in storage["total_support"]}
    shortcuts_df = read_table("shortcuts") if "shortcuts" in storage["tables"] else None
    weights = Weights(
        kwargs.pop("weights"), Features.from_dict(metadata["features"]), shortcuts_df
    )
    if "pipeline" in metadata:
        kwargs["pipeline"] = PipelineModel.load(f"{version_path}/pipeline")
    if "scaling" in metadata:
        kwargs["scaling"] = Scaling(**metadata["scaling"])
    return _MODEL_CLASSES[metadata["kind"]](
        metadata["variant"], weights, metadata["bias"], metadata["alpha"], **kwargs
    )


def _serialize_threshold(threshold: Threshold) -> dict:
    return {
        "margin_threshold": threshold.margin,
        "operating_threshold": threshold.probability,
        "selection_rule": threshold.selection_rule,
        "date": threshold.locked_on.isoformat(),
        "model_id": threshold.model_id,
    }


def _read_threshold(
    spark: SparkSession, folder: str, metadata: dict, model: Model
) -> Threshold:
    config = _resolve_active_threshold(
        metadata, _read_json_if_exists(spark, folder, THRESHOLD_FILE)
    )
    if config is None:
        raise ArtifactError(
            f"No threshold found in {folder}: it was never stored, or storing it did not finish."
        )
    try:
        locked_on = date.fromisoformat(config["date"])
        threshold = Threshold(
            _get_margin_threshold(config),
            config["selection_rule"],
            config.get("model_id"),
            locked_on,
        )
    except (KeyError, ValueError) as error:
        raise ArtifactError(
            f"The threshold in {folder} has a missing or invalid entry: {error}."
        ) from error
    threshold.require_fits(model)
    return threshold


def _get_margin_threshold(config: dict) -> float:
    if "margin_threshold" not in config:
        return probability_to_margin(config["operating_threshold"])
    if not math.isclose(
        margin_to_probability(config["margin_threshold"]), config["operating_threshold"]
    ):
        raise ValueError(
            "margin_threshold and operating_threshold are not the same cut"
        )
    return config["margin_threshold"]
