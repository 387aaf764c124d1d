"""Saving and loading model artifacts.

An artifact is a folder holding the fitted ``PipelineModel`` under
``pipeline/`` and its evaluation metrics as ``metrics.json``.  The ten-key
metadata file is written beside the folder.  Loading raises a distinct error
for each way an artifact can be unusable.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from breachlens.session import path_exists, read_text, write_text


#: Written last, so that a save that broke off is not taken for an artifact.
COMPLETE = "_COMPLETE"


class ModelLoadError(RuntimeError):
    code = "load_failed"


class ModelNotFoundError(ModelLoadError):
    code = "model_not_found"


class InvalidModelFormatError(ModelLoadError):
    code = "invalid_format"


class PipelineMissingError(ModelLoadError):
    code = "pipeline_missing"


def save_model(spark: SparkSession, model: PipelineModel, metrics: dict, artifact_dir: str,
               metadata: dict | None = None) -> None:
    model.write().overwrite().save(f"{artifact_dir}/pipeline")
    write_text(spark, f"{artifact_dir}/metrics.json", json.dumps(metrics, sort_keys=True))
    if metadata is not None:
        write_text(spark, f"{artifact_dir}.metadata.json", json.dumps(metadata, sort_keys=True))
    write_text(spark, f"{artifact_dir}/{COMPLETE}", "")


def is_complete(spark: SparkSession, artifact_dir: str) -> bool:
    """Whether saving the artifact came to its end."""
    return path_exists(spark, f"{artifact_dir}/{COMPLETE}")


def load_model(spark: SparkSession, artifact_dir: str) -> tuple[PipelineModel, dict]:
    """(pipeline, metrics) of an artifact folder."""
    if not path_exists(spark, artifact_dir):
        raise ModelNotFoundError(f"no model artifact at {artifact_dir}")
    metrics = {}
    if path_exists(spark, f"{artifact_dir}/metrics.json"):
        try:
            metrics = json.loads(read_text(spark, f"{artifact_dir}/metrics.json"))
        except ValueError as error:
            raise InvalidModelFormatError(f"unreadable metrics in {artifact_dir}: {error}") from error
        if not isinstance(metrics, dict):
            raise InvalidModelFormatError(f"metrics of {artifact_dir} are not an object")
    if not path_exists(spark, f"{artifact_dir}/pipeline/metadata"):
        raise PipelineMissingError(f"artifact {artifact_dir} holds no pipeline")
    try:
        return PipelineModel.load(f"{artifact_dir}/pipeline"), metrics
    except Exception as error:
        raise InvalidModelFormatError(f"cannot load the pipeline in {artifact_dir}: {error}") from error
