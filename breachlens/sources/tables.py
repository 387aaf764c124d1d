"""Reading the incident tables from a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of part files).  Project tables are read with their declared schema,
so a scan reads only the columns a plan uses and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.schemas import TABLE_SCHEMAS


class MissingTableError(FileNotFoundError):
    """Raised before any work starts when a required table is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    return int(summary.getLength()), int(status.getModificationTime())


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def require_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Fail as a whole if any of the tables is missing."""
    missing = [n for n in names if _status(spark, table_path(data_dir, n)) is None]
    if missing:
        raise MissingTableError(f"missing tables in {data_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; project tables get their declared schema."""
    path = table_path(data_dir, name)
    require_tables(spark, data_dir, [name])
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def count_readable(table: DataFrame) -> int:
    """The number of rows, after every value was read; a damaged file raises."""
    values = F.bit_xor(F.xxhash64(*[F.col(name) for name in table.columns]))
    return table.agg(F.count(F.lit(1)), values).first()[0]


def read_stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every Parquet file that appears under
    ``<data_dir>/<name>.parquet`` (or the file itself) becomes input."""
    path = table_path(data_dir, name)
    require_tables(spark, data_dir, [name])
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _code_version() -> str:
    """Hash of this package's source, so derived tables are rebuilt when the code changes."""
    import os
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode() + handle.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    """Short key of the tables' location, size and modification time and of
    the code version, used to reuse tables derived from them within a workspace."""
    return _key(data_dir, [f"{name}:{_status(spark, table_path(data_dir, name))}" for name in sorted(names)])


def stream_key(spark: SparkSession, data_dir: str, names) -> str:
    """Like ``fingerprint``, but a folder stays the same input when files are
    added to it, so a stream over it resumes."""
    return _key(data_dir, [f"{name}:{_status(spark, path) if _is_file(spark, path) else 'folder'}"
                           for name in sorted(names) for path in [table_path(data_dir, name)]])


def _key(data_dir: str, tables: list[str]) -> str:
    return hashlib.sha1("|".join([CODE_VERSION, data_dir.rstrip("/"), *tables]).encode()).hexdigest()[:16]
