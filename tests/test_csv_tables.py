"""CSV tables load whole or not at all, with columns that nobody declared."""

import os

import pytest
from pyspark.sql import types as T

from breachlens.plans import jobs

DECLARED = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])


def _write(folder, name, text):
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/part.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_damaged_source_fails_the_dashboard_load(spark, small_dir, scratch):
    for name in ("incidents", "profile_assignments", "risk_profiles"):
        with open(f"{small_dir}/{name}.parquet", "rb") as source, open(f"{scratch}/{name}.parquet", "wb") as copy:
            data = bytearray(source.read())
            if name == "risk_profiles":
                data[4:200] = bytes(196)  # values destroyed, footer whole: a plain count would pass
            copy.write(data)
    with pytest.raises(Exception):
        jobs.load_dashboard_tables(spark, scratch)
    assert jobs.load_dashboard_tables(spark, small_dir).count() == 3


def test_profile_table_comes_back_whole(spark, small_dir):
    table = jobs.load_profile_table(spark, small_dir)
    assert dict(table.dtypes)["latest_year"] == "bigint" and dict(table.dtypes)["description"] == "string"
    built = {row["risk_profile_id"]: row for row in jobs.build_risk_profiles(spark, small_dir).collect()}
    clustered = jobs._wh(spark, small_dir).clustered_incidents().toPandas()
    for row in table.collect():
        own = clustered[clustered.risk_profile_id == row["risk_profile_id"]]
        assert tuple(row)[:6] == tuple(built.pop(row["risk_profile_id"]))
        assert row["latest_year"] == own.year.max()
        assert row["avg_resolution_time_hours"] == pytest.approx(own.resolution_time_hours.mean())
    assert not built
