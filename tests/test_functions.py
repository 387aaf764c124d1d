"""Column helpers against Python's own rounding, stripping, NFC and case folding."""

import math
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from breachlens.functions.numeric import round_half_even, served_hours
from breachlens.functions.text import WHITESPACE, canonical_key, strip_category, strip_whitespace
from pyspark.sql import functions as F


def test_whitespace_set_is_what_python_strips():
    python_ws = {c for c in map(chr, range(0x3001)) if c.isspace() or (c.strip() == "" and c != "")}
    assert set(WHITESPACE) == python_ws
    assert len(WHITESPACE) == 29


def test_rounding_edge_cases(spark):
    cases = [(-3.0, 0.0, 0.0), (float("nan"), 0.0, 0.0), (36.0, 36.0, 1.5), (2.675, 2.67, 0.11),
             (36.125, 36.12, 1.51), (3.004, 3.0, 0.13), (-0.0, 0.0, 0.0)]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw double")
    h = served_hours(F.col("raw"))
    rows = df.select(round_half_even(h, 2).alias("hours"), round_half_even(h / 24.0, 2).alias("days")).collect()
    for (raw, hours, days), row in zip(cases, rows):
        assert (row.hours, row.days) == (hours, days), raw


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_strip_and_nfc(spark):
    # Made-up category spellings: padded, tab-prefixed, decomposed and upper-cased variants.
    values = ["　 Brazil\t", " São Tomé\n", " ", "Straße", None, "ABC"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip_whitespace("v").alias("s"), strip_category("v").alias("c"),
                     canonical_key("v").alias("k")).collect()
    for v, row in zip(values, rows):
        if v is None:
            assert row.s is None and row.c is None
            continue
        assert row.s == v.strip()
        assert row.c == unicodedata.normalize("NFC", v.strip())
        assert row.k == unicodedata.normalize("NFC", v.strip()).casefold()


def test_log_features_match_math(spark):
    from breachlens.operators.requests import record_features
    rows = [("a", 2024, "b", "c", 50.0, 100000, "d", "e", "f"), ("a", 2015, "b", "c", 0.0, 0, "d", "e", "f"),
            ("a", 2030, "b", "c", 12.5, 0, "d", "e", "f"), ("a", 2020, "b", "c", 1.0, 1, "d", "e", "f")]
    schema = ("country string, year bigint, attack_type string, target_industry string, "
              "financial_loss_million double, affected_users bigint, attack_source string, "
              "vulnerability_type string, defense_mechanism string")
    got = record_features(spark.createDataFrame(rows, schema)).collect()
    for r, g in zip(rows, got):
        assert g.years_since_2015 == r[1] - 2015
        assert math.isclose(g.log_financial_loss, math.log1p(r[4]))
        assert math.isclose(g.log_affected_users, math.log1p(r[5]))
        assert g.loss_per_user_usd == (r[4] * 1_000_000 / r[5] if r[5] > 0 else 0.0)
