"""Derived tables of one data folder, written once and shared by the jobs.

The dashboard, model and report jobs all start from the cleaned incident
table, so it is computed once, written under the session's workspace folder
and read back by every job.  A written table also cuts the lineage: losing an
executor later re-reads files instead of re-running the cleaning.  Tables are
keyed by a fingerprint of their inputs, so changed inputs get new tables.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.session import job_dir, path_exists
from breachlens.sources.tables import fingerprint, read_table, require_tables

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple[int, str], Warehouse] = {}


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        key = (id(spark), data_dir.rstrip("/"))
        with _LOCK:
            if key not in _WAREHOUSES:
                _WAREHOUSES[key] = cls(spark, data_dir)
            return _WAREHOUSES[key]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def require(self, *names: str) -> None:
        require_tables(self.spark, self.data_dir, names)

    def folder(self, *parts: str) -> str:
        return job_dir(self.spark, "derived", *parts)

    def path(self, name: str, inputs: list[str]) -> str:
        """Where output derived from the present state of the inputs lies."""
        self.require(*inputs)
        return self.folder(fingerprint(self.spark, self.data_dir, inputs), name)

    def table(self, name: str, inputs: list[str], build: Callable[[], DataFrame],
              accepted: Column | None = None) -> DataFrame:
        """Read the derived table ``name``, building and writing it first if needed.
        Rows for which ``accepted`` holds and the others go to folders of their
        own, so readers of one kind never scan the other."""
        path = self.path(name, inputs)
        if path in self._frames:
            return self._frames[path]
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            if accepted is None:
                build().write.mode("overwrite").parquet(path)
            else:
                build().withColumn("accepted", accepted).write.partitionBy("accepted").mode("overwrite").parquet(path)
        frame = self.spark.read.parquet(path)
        if accepted is not None:
            frame = frame.withColumn("accepted", F.col("accepted").cast("boolean"))
        self._frames[path] = frame
        return frame

    def memo(self, name: str, inputs: list[str], build: Callable[[], object]) -> object:
        """Keep a driver-side object (a fitted model) while its inputs and the run stay the same."""
        key = self.folder(fingerprint(self.spark, self.data_dir, inputs), name)
        if key not in self._objects:
            self._objects[key] = build()
        return self._objects[key]

    # The shared derived tables -------------------------------------------------

    def classified_incidents(self) -> DataFrame:
        from breachlens.operators.cleaning import classify_incidents
        return self.table("classified_incidents", ["incidents"], lambda: classify_incidents(self.raw("incidents")),
                          accepted=F.size("reasons") == 0)

    def cleaned_incidents(self) -> DataFrame:
        from breachlens.operators.cleaning import cleaned_from_classified
        return cleaned_from_classified(self.classified_incidents().where("accepted"))

    def quarantined_incidents(self) -> DataFrame:
        from breachlens.operators.cleaning import quarantine_from_classified
        return quarantine_from_classified(self.classified_incidents().where("NOT accepted"))

    def clustered_incidents(self) -> DataFrame:
        from breachlens.operators.profiles import clustered_incidents
        return self.table(
            "clustered_incidents", ["incidents", "profile_assignments", "risk_profiles"],
            lambda: clustered_incidents(self.cleaned_incidents(), self.raw("profile_assignments"),
                                        self.raw("risk_profiles")))

    def validated_requests(self) -> DataFrame:
        from breachlens.operators.requests import validate_requests
        from breachlens.sources.requests import parse_requests
        return self.table("validated_requests", ["prediction_requests"],
                          lambda: validate_requests(parse_requests(self.raw("prediction_requests"))),
                          accepted=F.col("accepted"))

    # The trained resolution model ------------------------------------------------

    def training_frame(self) -> DataFrame:
        from breachlens.models.resolution import training_frame
        return self.table("training_frame", ["incidents"], lambda: training_frame(self.cleaned_incidents()))

    def resolution_model(self):
        """The trained forest of this data folder: loaded from its artifact
        if one was saved in the workspace, else trained and saved."""
        def build():
            from breachlens.models import resolution
            from breachlens.models.store import is_complete, load_model, save_model
            params = resolution.ForestParams()
            key = fingerprint(self.spark, self.data_dir, ["incidents"])
            artifact = self.folder(key, "resolution_model")
            if is_complete(self.spark, artifact):
                pipeline, metrics = load_model(self.spark, artifact)
            else:
                pipeline, metrics = resolution.train(self.training_frame(), params)
                source = f"cleaned incidents of {self.data_dir}/incidents.parquet"
                save_model(self.spark, pipeline, metrics, artifact, resolution.metadata_record(metrics, params, source))
                pipeline, metrics = load_model(self.spark, artifact)
            return resolution.TrainedModel(pipeline, metrics, artifact, f"resolution_rf_{key}")
        return self.memo("resolution_model", ["incidents"], build)

    # Risk profiles fitted by clustering -------------------------------------------

    def profile_model(self):
        """Centres and standardisation of the four clustered risk profiles,
        saved as a table in the workspace."""
        from breachlens.models import clustering

        def build():
            return clustering.profile_model_table(self.spark, clustering.fit_profiles(self.cleaned_incidents()))
        return self.memo("profile_model", ["incidents"], lambda: clustering.profile_model_from_table(
            self.table("profile_centres", ["incidents"], build)))
