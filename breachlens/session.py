"""Spark session defaults and the shared working folder of a job.

Jobs that write tables (cleaned incidents, model artifacts, stream sinks and
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir`` or the SparkContext.  Only a local-mode session with
no such folder gets a fresh temporary one, so tests and laptops work without
configuration while a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "breachlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder)
    when the cluster names one.  A local-mode session without it gets a new
    temporary folder, which also becomes the SparkContext's checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables and checkpoints")
    path = tempfile.mkdtemp(prefix="breachlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


RUN_KEY = "spark.breachlens.run"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the workspace, e.g. ``job_dir(spark, 'models', key)``.

    Setting ``spark.breachlens.run`` gives a run its own sub-folder, so it
    builds every derived table afresh instead of reusing earlier runs' tables."""
    run = spark.conf.get(RUN_KEY, None)
    return "/".join([workspace_dir(spark), "breachlens", *([run] if run else []), *parts])


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts
    its lineage: a lost executor costs a read of files, not a second computation."""
    path = job_dir(frame.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (model metadata) to the file system that Spark
    itself uses for the path."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers that run pandas
    functions, by zipping it once per SparkContext and adding it as a Python
    file of the job.  Executors that already have it installed are unaffected."""
    import shutil

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="breachlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "breachlens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="breachlens")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
