"""Approximate aggregates and sampling.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna sketches,
both merged map-side, so their memory per group is fixed however skewed the
groups are.  The stratified sample draws an exact number of incidents per
attack type without sorting a stratum: each incident gets a uniform draw from
a seeded hash of its id, a histogram of the draws finds the bucket holding
each stratum's cut-off, and only that one bucket is ranked.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_countries_by_year(incidents: DataFrame) -> DataFrame:
    rows = incidents.where(F.col("year").isNotNull() & F.col("country").isNotNull())
    return rows.groupBy("year").agg(F.approx_count_distinct("country", DISTINCT_RSD).alias("distinct_countries"))


def approx_loss_quantiles_by_attack(cleaned: DataFrame) -> DataFrame:
    q = F.percentile_approx("financial_loss_million", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = cleaned.groupBy("attack_type").agg(F.count(F.lit(1)).alias("incident_count"), q.alias("q"))
    return agg.select("attack_type", "incident_count", F.col("q")[0].alias("p50_loss"),
                      F.col("q")[1].alias("p90_loss"), F.col("q")[2].alias("p99_loss"))


def approx_resolution_percentiles_by_industry(cleaned: DataFrame) -> DataFrame:
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = (cleaned.where(F.col("resolution_time_hours").isNotNull()).groupBy("target_industry")
           .agg(F.count(F.lit(1)).alias("labelled_count"), q.alias("q")))
    return agg.select("target_industry", "labelled_count", F.col("q")[0].alias("p50_hours"),
                      F.col("q")[1].alias("p95_hours"))


def heavy_hitter_countries(incidents: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Countries with at least ``min_share`` of the rows that name a country.
    Counts are exact partial aggregates (one row per country and map task in
    the shuffle); the total is one scalar aggregate."""
    named = incidents.where(F.col("country").isNotNull()).select("country")
    total = named.count()
    counts = named.groupBy("country").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= F.lit(min_share * total))


def uniform_draw(key: str, seed: int):
    """A draw in [0, 1) from a seeded 64-bit hash of the key."""
    bits = F.xxhash64(F.lit(seed), F.col(key))
    return (F.shiftrightunsigned(bits, 11).cast("double") / float(1 << 53))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float = 0.01, seed: int = 42,
                      buckets: int = 4096) -> DataFrame:
    """Exactly ceil(fraction * n) rows of each stratum of n rows, each with equal chance."""
    bucketed = df.withColumn("_u", uniform_draw(key, seed)).withColumn(
        "_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    histogram = bucketed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    own = Window.partitionBy(stratum)
    upto = own.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.withColumn("_k", F.ceil(F.sum("_c").over(own) * F.lit(fraction)).cast("bigint")).withColumn(
        "_through", F.sum("_c").over(upto)).withColumn("_before", F.col("_through") - F.col("_c"))
    cut = cumulative.where((F.col("_before") < F.col("_k")) & (F.col("_through") >= F.col("_k"))).select(
        stratum, F.col("_b").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_take"))
    # one row per stratum goes to every task, so that a large stratum is never gathered in one
    with_cut = bucketed.join(F.broadcast(cut), stratum, "inner")
    below = with_cut.where(F.col("_b") < F.col("_cut"))
    edge = with_cut.where(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy("_u", key))
    edge_taken = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_take")).drop("_r")
    return below.unionByName(edge_taken).drop("_u", "_b", "_cut", "_take")


def stratified_incident_sample(cleaned: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    sample = stratified_sample(cleaned, "attack_type", "incident_id", fraction, seed)
    return sample.select("incident_id", "attack_type", "country", "year", "financial_loss_million",
                         "resolution_time_hours")


# Reference SQL (DuckDB, over the raw tables as views); the exact counts meet the bounds.

HEAVY_HITTER_COUNTRIES_SQL = """
SELECT country, count(*) AS estimated_rows FROM incidents WHERE country IS NOT NULL GROUP BY country
HAVING count(*) >= 0.05 * (SELECT count(*) FROM incidents WHERE country IS NOT NULL)
"""
