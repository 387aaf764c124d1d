"""The combined incident history, figures as reported, spellings and published CSV files."""

import os

import pytest

from breachlens.operators.cleaning import clean_incidents
from breachlens.plans import jobs
from breachlens.plans.warehouse import Warehouse
from breachlens.schemas import INCIDENT_FIELDS, INCIDENTS


def _row(i, at, country="Chile", loss=1.0, hours=5.0, year=2020):
    return (i, country, year, "Phishing", "Banking", loss, 10, "Insider", "Zero-day", "VPN", hours, at)


def _feed(spark, *rows):
    return spark.createDataFrame(list(rows), INCIDENTS)


def test_current_valid_versions_are_the_combined_history(spark, small_dir):
    current = jobs.incident_version_history(spark, small_dir).where("status = 'valid' AND valid_to IS NULL")
    combined = jobs.combine_incident_sources(spark, small_dir).where("source = 'feed'")
    columns = [*INCIDENT_FIELDS]
    assert current.select(columns).exceptAll(combined.select(columns)).isEmpty()
    assert current.count() == combined.count()


def test_accepted_and_rejected_rows_lie_apart(spark, small_dir):
    warehouse = Warehouse.of(spark, small_dir)
    for table, source, accepted, rejected in (
            ("classified_incidents", "incidents", jobs.clean_incidents, jobs.incident_quarantine),
            ("validated_requests", "prediction_requests", jobs.build_request_features, jobs.rejected_requests)):
        for job, folder in ((accepted, "accepted=true"), (rejected, "accepted=false")):
            rows = job(spark, small_dir).count()
            path = warehouse.path(table, [source])
            assert spark.read.parquet(f"{path}/{folder}").count() == rows > 0
