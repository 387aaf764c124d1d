"""Strict JSON parsing of request bodies and model metadata."""

import json

import pytest
from breachlens.sources.requests import parse_bodies

RECORD = {"country": "Chile", "year": 2020, "attack_type": "Phishing", "target_industry": "Bank",
          "financial_loss_million": 1.5, "affected_users": 10, "attack_source": "Insider",
          "vulnerability_type": "Weak Passwords", "defense_mechanism": "VPN"}


def parsed(spark, body):
    rows = spark.createDataFrame([(1, None, body)], "request_id long, received_at timestamp, body string")
    return parse_bodies(rows).first()


@pytest.mark.parametrize("tail", [" xyz", "{}", "}", ", 1", "]"])
def test_text_after_the_object_is_invalid(spark, tail):
    errors = parsed(spark, json.dumps(RECORD) + tail)["errors"]
    assert [tuple(error) for error in errors] == [("body", "json_invalid")]


def test_last_of_repeated_keys_wins(spark):
    row = parsed(spark, json.dumps(RECORD)[:-1] + ', "year": 2021}')
    assert (row["year"], row["errors"]) == (2021, [])


@pytest.mark.parametrize("number", ["1e20", "9223372036854775808", "9.223372036854775808e18", "1" * 45])
def test_integers_beyond_64_bits_do_not_parse(spark, number):
    row = parsed(spark, json.dumps(RECORD).replace('"affected_users": 10', f'"affected_users": {number}'))
    assert [tuple(error) for error in row["errors"]] == [("affected_users", "int_parsing")]
