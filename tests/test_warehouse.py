"""Derived tables and models follow their inputs and the run."""

import os
import shutil
import uuid

import pytest
from pyspark.ml import PipelineModel

from breachlens.models.clustering import refine
from breachlens.models.store import is_complete, save_model
from breachlens.plans import jobs
from breachlens.session import RUN_KEY, read_text, write_text


def test_replaced_input_and_new_run_give_new_tables(spark, data_root, scratch):
    folder = os.path.join(scratch, "tables")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    before = jobs.clean_incidents(spark, folder).count()
    incidents = spark.read.parquet(os.path.join(data_root, "sf0.001", "incidents.parquet"))
    incidents.limit(50).toPandas().to_parquet(os.path.join(folder, "incidents.parquet"), coerce_timestamps="us")
    assert jobs.clean_incidents(spark, folder).count() <= 50 < before
    spark.conf.set(RUN_KEY, run := uuid.uuid4().hex)
    try:
        assert run in jobs.clean_incidents(spark, folder).inputFiles()[0]
    finally:
        spark.conf.unset(RUN_KEY)


def test_half_written_artifact_is_not_complete(spark, scratch):
    artifact = os.path.join(scratch, "model")
    PipelineModel([]).write().save(f"{artifact}/pipeline")
    assert not is_complete(spark, artifact)
    save_model(spark, PipelineModel([]), {"r2": 0.5}, artifact)
    assert is_complete(spark, artifact)


def test_text_goes_where_spark_reads(spark, scratch):
    write_text(spark, os.path.join(scratch, "new", "note.txt"), "é\n")
    assert read_text(spark, os.path.join(scratch, "new", "note.txt")) == "é\n"


def test_empty_cluster_gets_the_farthest_point(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0), (0.2, 0.0, 0.0), (9.0, 0.0, 0.0)], ["loss", "users", "hours"])
    centres = refine(points, [[0.0, 0.0, 0.0], [500.0, 0.0, 0.0]])
    assert sorted(round(centre[0], 6) for centre in centres) == [0.1, 9.0]
    with pytest.raises(RuntimeError, match="settle"):
        refine(points, [[0.0, 0.0, 0.0], [8.0, 0.0, 0.0]], max_passes=1)
    with pytest.raises(ValueError, match="fewer"):
        refine(points.limit(1), [[0.0, 0.0, 0.0], [8.0, 0.0, 0.0]])
