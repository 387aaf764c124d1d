"""Cleaning semantics on hand-built rows, including odd ones."""

from datetime import datetime

from breachlens.operators.cleaning import clean_incidents, duplicate_report, quarantine_report
from breachlens.schemas import INCIDENTS

NAN = float("nan")


def _row(i, ts, country="Chile", year=2020, loss=1.0, users=10, hours=5.0, attack="Phishing"):
    return (i, country, year, attack, "Banking", loss, users, "Insider", "Zero-day", "VPN", hours,
            datetime(2021, 1, 1, 0, 0, ts))


def test_versions_repeats_conflicts_and_validity(spark):
    rows = [
        _row(1, 0), _row(1, 0),                                   # exact repeat counts once
        _row(2, 0, loss=1.0), _row(2, 5, loss=2.0),               # later correction wins
        _row(3, 5, loss=1.0), _row(3, 5, loss=3.0),               # latest rows disagree
        _row(4, 0, country="  São Tomé 　"),            # stripped and NFC
        _row(5, 0, year=2014), _row(6, 0, loss=NAN), _row(7, 0, users=None),
        _row(8, 0, country=" "), _row(9, 0, hours=-1.0), _row(10, 0, hours=NAN),
        _row(11, 5, year=2031), _row(11, 1, year=2020),            # latest version invalid
        _row(12, 0, year=None, loss=float("inf"), country=None),  # several failed fields
    ]
    df = spark.createDataFrame(rows, INCIDENTS)
    cleaned, quarantine = clean_incidents(df)
    got = {r.incident_id: r for r in cleaned.collect()}
    bad = {r.incident_id: list(r.reasons) for r in quarantine.collect()}
    assert set(got) == {1, 2, 4, 9, 10}
    assert got[2].financial_loss_million == 2.0
    assert got[4].country == "São Tomé"
    assert got[9].resolution_time_hours is None and got[10].resolution_time_hours is None
    assert bad[3] == ["conflicting_versions"]
    assert bad[5] == ["year"] and bad[6] == ["financial_loss_million"] and bad[7] == ["affected_users"]
    assert bad[8] == ["country"] and bad[11] == ["year"]
    assert bad[12] == ["country", "year", "financial_loss_million"]
    assert set(got) | set(bad) == {r[0] for r in rows} and not set(got) & set(bad)
    report = {r.reason: r.incident_count for r in quarantine_report(quarantine).collect()}
    assert report["year"] == 3 and report["conflicting_versions"] == 1


def test_duplicate_report_counts_versions_with_nan_equal(spark):
    rows = [_row(1, 0, loss=NAN), _row(1, 0, loss=NAN), _row(1, 3), _row(2, 0)]
    got = {r.incident_id: r for r in duplicate_report(spark.createDataFrame(rows, INCIDENTS)).collect()}
    assert set(got) == {1}
    assert (got[1].row_count, got[1].version_count) == (3, 2)
