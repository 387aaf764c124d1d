"""Approximate figures, the stratified sample, nearest profiles and request alerts on small made-up tables."""

import json
import math
from collections import Counter

from pyspark.sql import functions as F

from breachlens.models.clustering import ProfileModel, nearest_profile
from breachlens.operators import approx


def test_few_values_are_counted_and_ranked_exactly(spark):
    rows = [(2020, f"Country {n % 40}", "DDoS", "Retail", float(n), float(n % 100) if n % 2 else None) for n in range(1000)]
    rows += [(None, "Chile", "DDoS", "Retail", 1.0, None), (2021, None, "Malware", "Banking", 7.0, 3.0)]
    table = spark.createDataFrame(rows, "year int, country string, attack_type string, target_industry string, "
                                        "financial_loss_million double, resolution_time_hours double")
    assert [tuple(r) for r in approx.approx_distinct_countries_by_year(table).collect()] == [(2020, 40)]
    losses = {r.attack_type: tuple(r)[1:] for r in approx.approx_loss_quantiles_by_attack(table).collect()}
    assert losses["Malware"] == (1, 7.0, 7.0, 7.0)
    count, *quantiles = losses["DDoS"]
    assert count == 1001 and all(abs(found - wanted) <= 2 for found, wanted in zip(quantiles, (499, 899, 989)))
    hours = {r.target_industry: tuple(r)[1:] for r in approx.approx_resolution_percentiles_by_industry(table).collect()}
    assert hours == {"Retail": (500, 49.0, 95.0), "Banking": (1, 3.0, 3.0)}


def test_sample_takes_one_in_a_hundred_of_each_attack(spark):
    table = spark.range(12_000).select(F.col("id").alias("incident_id"), F.when(F.col("id") < 10_000, "DDoS")
                                       .when(F.col("id") < 11_999, "Malware").otherwise("Rare").alias("attack_type"),
                                       F.lit("Chile").alias("country"), F.lit(2020).alias("year"),
                                       F.lit(1.0).alias("financial_loss_million"), F.lit(2.0).alias("resolution_time_hours"))
    sample = approx.stratified_incident_sample(table).collect()
    counts = Counter(row["attack_type"] for row in sample)
    assert len({row["incident_id"] for row in sample}) == len(sample)
    assert counts == {"DDoS": 100, "Malware": 20, "Rare": 1}  # rounded up
    again = approx.stratified_incident_sample(table.repartition(7)).collect()
    assert {row["incident_id"] for row in again} == {row["incident_id"] for row in sample}


def test_sampling_never_gathers_a_stratum(spark):
    table = spark.range(1000).selectExpr("id", "'DDoS' as kind")
    plan = approx.stratified_sample(table, "kind", "id")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert plan.count("HashAggregate") == 4  # a histogram by drawn buckets for each half of the sample


def test_requests_get_the_profile_nearest_by_loss_and_users(spark):
    model = ProfileModel([0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [[0.0, 0.0, 99.0], [3.0, 5.0, 0.0]])
    records = spark.createDataFrame([(1, 0.5, 2), (2, math.expm1(3), 200), (3, 0.0, 0)],
                                    "request_id long, financial_loss_million double, affected_users long")
    assert dict(nearest_profile(records, model, "request_id").collect()) == {1: 0, 2: 1, 3: 0}
