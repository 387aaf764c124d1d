"""Request parsing and validation, one changed field at a time."""

import json

import pytest

from breachlens.operators.requests import validate_requests
from breachlens.sources.requests import parse_requests

# A made-up valid request body.
BASE = {"country": "Chile", "year": 2024, "attack_type": "Phishing", "target_industry": "Banking",
        "financial_loss_million": 50.0, "affected_users": 100000, "attack_source": "Insider",
        "vulnerability_type": "Zero-day", "defense_mechanism": "VPN"}


def _validate(spark, bodies):
    rows = [(i, "2026-03-01 00:00:00", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) received_at", "body")
    return {r.request_id: r for r in validate_requests(parse_requests(df)).collect()}


def _with(field, value):
    body = dict(BASE)
    body[field] = value
    return json.dumps(body)


CASES = [
    ("country", "", [("country", "string_too_short")]),
    ("country", " ", []),
    ("country", "\t New Land ", []),
    ("country", 5, [("country", "string_type")]),
    ("country", None, [("country", "missing")]),
    ("year", "2020", []), ("year", " 2020 ", []), ("year", "2020.0", []), ("year", 2020.0, []),
    ("year", 2015, []), ("year", 2030, []),
    ("year", 2014, [("year", "greater_than_equal")]),
    ("year", 2031, [("year", "less_than_equal")]),
    ("year", 2020.5, [("year", "int_from_float")]),
    ("year", "2020.5", [("year", "int_parsing")]),
    ("year", "2e3", [("year", "int_parsing")]),
    ("year", [2020], [("year", "int_type")]),
    ("financial_loss_million", 0, []), ("financial_loss_million", "1.5", []),
    ("financial_loss_million", -0.01, [("financial_loss_million", "greater_than_equal")]),
    ("financial_loss_million", "nan", [("financial_loss_million", "greater_than_equal")]),
    ("financial_loss_million", "inf", [("financial_loss_million", "finite_number")]),
    ("financial_loss_million", "1d", [("financial_loss_million", "float_parsing")]),
    ("financial_loss_million", "12k", [("financial_loss_million", "float_parsing")]),
    ("affected_users", True, []),
    ("affected_users", -1, [("affected_users", "greater_than_equal")]),
    ("affected_users", "99999999999999999999", [("affected_users", "int_parsing")]),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    bodies = [_with(f, v) for f, v, _ in CASES]
    bodies += ["{bad", "", "[1, 2]", json.dumps({k: v for k, v in BASE.items() if k != "year"}),
               json.dumps({**BASE, "note": "x" * 5000})]
    return _validate(spark, bodies)


@pytest.mark.parametrize("index", range(len(CASES)))
def test_single_field_cases(outcomes, index):
    field, value, expected = CASES[index]
    row = outcomes[index]
    assert [(e.field, e.rule) for e in row.errors] == expected, (field, value)
    assert row.accepted == (not expected)


def test_whole_body_cases(outcomes):
    n = len(CASES)
    for i in (n, n + 1, n + 2):
        assert [(e.field, e.rule) for e in outcomes[i].errors] == [("body", "json_invalid")]
    assert [(e.field, e.rule) for e in outcomes[n + 3].errors] == [("year", "missing")]
    assert outcomes[n + 4].accepted


def test_coerced_values(spark):
    rows = [(0, "2026-03-01 00:00:00", _with("year", " 2020 ")), (1, "2026-03-01 00:00:00", _with("affected_users", True))]
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) received_at", "body")
    got = {r.request_id: r for r in parse_requests(df).collect()}
    assert got[0].year == 2020 and got[1].affected_users == 1


def test_several_errors_in_field_order(spark):
    body = json.dumps({**BASE, "year": 2031, "country": "", "affected_users": -5})
    row = _validate(spark, [body])[0]
    assert [(e.field, e.rule) for e in row.errors] == [
        ("country", "string_too_short"), ("year", "less_than_equal"), ("affected_users", "greater_than_equal")]


def test_repeats_are_one_request(spark):
    rows = [(7, "2026-03-01 00:00:00", _with("year", 2020))] * 3
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) received_at", "body")
    assert validate_requests(parse_requests(df)).count() == 1
