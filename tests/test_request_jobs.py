"""Jobs over prediction requests and scores, on made-up tables with results worked out by hand."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from breachlens.models import resolution
from breachlens.operators.requests import record_features
from breachlens.plans import jobs
from breachlens.plans.warehouse import Warehouse
from breachlens.schemas import TABLE_SCHEMAS

RECORD = {"country": " Chile", "year": 2024, "attack_type": "Phishing", "target_industry": "Banking",
          "financial_loss_million": 3.0, "affected_users": 2000, "attack_source": "Insider",
          "vulnerability_type": "Zero-day", "defense_mechanism": "VPN"}
FIRST, SECOND = datetime(2026, 3, 1, 23, 59, 59), datetime(2026, 3, 2)
REQUESTS = [
    (1, FIRST, json.dumps(RECORD)), (1, FIRST, json.dumps(RECORD)),
    (2, SECOND, json.dumps(RECORD | {"attack_type": "Deepfake", "country": "Chile"})),
    (3, SECOND, json.dumps(RECORD | {"year": 1999, "affected_users": -1})),
    (4, SECOND, json.dumps(RECORD | {"year": 2031})),
]
SCORES = [
    (10, 7, 1, None, SECOND, 36.125), (11, 7, 1, None, SECOND, -3.0), (12, 7, 2, None, SECOND, 100.0),
    (13, 7, 3, None, SECOND, 5.0), (14, 7, 99, None, SECOND, 5.0), (15, 7, None, 1, SECOND, 5.0),
]
INCIDENTS = [
    (1, "Chile", 2020, "Phishing", "Banking", 1.0, 10, "Insider", "Zero-day", "VPN", 12.0, FIRST),
    (2, "chile ", 2020, "Phishing", "Banking", 1.0, 10, "Insider", "Zero-day", "VPN", 20.0, FIRST),
    (3, "Peru", 2020, "DDoS", "Banking", 1.0, 10, "Insider", "Zero-day", "VPN", None, FIRST),
    (4, " Chile", 2020, "Phishing", "Banking", 1.0, 10, "Insider", "Zero-day", "VPN", 14.0, FIRST),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in {"prediction_requests": REQUESTS, "score_log": SCORES, "incidents": INCIDENTS}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(table, *order):
    return [tuple(row) for row in table.orderBy(*order).collect()]


def test_served_predictions_carry_the_request(spark, tables):
    served = jobs.write_predictions(spark, tables)
    first = (1, " Chile", 2024, "Phishing", "Banking", 3.0, 2000, "Insider", "Zero-day", "VPN")
    assert _rows(served, "score_id") == [
        (10, SECOND, *first, 36.12, 1.51, "Random Forest", "hours"),
        (11, SECOND, *first, 0.0, 0.0, "Random Forest", "hours"),
        (12, SECOND, 2, "Chile", 2024, "Deepfake", *first[4:], 100.0, 4.17, "Random Forest", "hours")]
    side = Warehouse.of(spark, tables).table("unservable_live_scores", ["score_log", "prediction_requests"], None)
    assert _rows(side.select("score_id", "problem"), "score_id") == [(13, "rejected_request"), (14, "unknown_request")]


def test_accepted_requests_are_scored(spark, tables, monkeypatch):
    # a made-up model: a hundredth of the dollars lost per user
    monkeypatch.setattr(resolution, "score", lambda model, rows: rows.withColumn(
        "raw_prediction", F.col("loss_per_user_usd") / 100 - F.when(F.col("attack_type") == "Deepfake", 20).otherwise(0)))
    monkeypatch.setattr(Warehouse, "resolution_model", lambda self: resolution.TrainedModel("a model", {}, "", "m"))
    assert _rows(jobs.score_requests_batch(spark, tables), "request_id") == [
        (1, 15.0, 0.62, "Random Forest", "hours"), (2, 0.0, 0.0, "Random Forest", "hours")]
    assert _rows(jobs.rejected_requests(spark, tables).select("request_id"), "request_id") == [(3,), (4,)]
    scored = _rows(jobs.score_incidents_backfill(spark, tables), "incident_id")
    assert scored == [(key, 1000.0, 1000.0, 41.67) for key in (1, 2, 3, 4)]
    with pytest.raises(RuntimeError, match="no resolution model"):
        resolution.score_features(None, record_features(jobs.clean_incidents(spark, tables)), [])


def test_request_reports(spark, tables):
    assert _rows(jobs.request_rejection_summary(spark, tables), "field", "rule") == [
        ("affected_users", "greater_than_equal", 1), ("year", "greater_than_equal", 1), ("year", "less_than_equal", 1)]
    assert _rows(jobs.request_volume_by_day(spark, tables), "day") == [
        (date(2026, 3, 1), 1, 1, 0, 1), (date(2026, 3, 2), 3, 1, 2, 0)]
    assert _rows(jobs.unseen_request_categories(spark, tables), "request_id") == [(2, "attack_type", "Deepfake")]
    drift = {row[:2]: row[2:] for row in _rows(jobs.request_category_drift(spark, tables), "field", "value")}
    assert drift["attack_type", "Deepfake"] == (0.5, 0.0, 0.5)
    assert drift["attack_type", "Phishing"] == (0.5, 0.75, -0.25)
    assert drift["country", "Chile"] == (1.0, 0.5, 0.5)


def test_category_variants_meet(spark, tables):
    assert _rows(jobs.category_variant_report(spark, tables), "field") == [("country", "chile", 3, 3)]
