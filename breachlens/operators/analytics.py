"""Loss and resolution analytics over the cleaned incidents.

Grouped figures aggregate first and apply windows only to the aggregated
rows (years, countries, attack types), which are few, so no window ever
sorts incident rows.  Top-k uses Spark's per-partition top-k with a final
merge instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions.numeric import loss_per_user_usd
from breachlens.operators.cleaning import with_cleaned
from breachlens.schemas import CATEGORY_FIELDS

LOSS = "financial_loss_million"
HOURS = "resolution_time_hours"


def _sum_loss():
    return F.coalesce(F.sum(LOSS), F.lit(0.0)).alias("total_financial_loss")


def yearly_attack_cube(cleaned: DataFrame) -> DataFrame:
    """Counts and loss for every (year, attack_type), each year, each type and overall."""
    return cleaned.cube("year", "attack_type").agg(
        F.count(F.lit(1)).alias("incident_count"), _sum_loss())


def industry_loss_rollup(cleaned: DataFrame) -> DataFrame:
    """Rollup over (target_industry, attack_source) with industry subtotals and a grand total."""
    return cleaned.rollup("target_industry", "attack_source").agg(
        F.count(F.lit(1)).alias("incident_count"), _sum_loss(),
        F.avg(HOURS).alias("average_resolution_time"))


def country_loss_rank_by_year(cleaned: DataFrame, top: int = 5) -> DataFrame:
    """Countries ranked by total loss within each year; ties share a rank."""
    totals = cleaned.groupBy("year", "country").agg(_sum_loss())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_financial_loss")))
    return (totals.withColumn("loss_rank", rank.cast("int")).where(F.col("loss_rank") <= top)
            .select("year", "country", "total_financial_loss", "loss_rank"))


def top_costly_incidents(cleaned: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` incidents with the largest loss (ties by incident_id)."""
    order = [F.desc(LOSS), F.asc("incident_id")]
    best = cleaned.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "incident_id", "country", "year", "attack_type", "target_industry", LOSS, "affected_users")


def loss_per_user_by_industry(cleaned: DataFrame) -> DataFrame:
    lpu = loss_per_user_usd(LOSS, "affected_users")
    return cleaned.withColumn("lpu", lpu).groupBy("target_industry").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("affected_users") == 0).alias("zero_user_count"),
        F.avg("lpu").alias("mean_loss_per_user_usd"),
        F.max("lpu").alias("max_loss_per_user_usd"))


def resolution_by_defense(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("defense_mechanism", "attack_type").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count(HOURS).alias("labelled_count"),
        F.avg(HOURS).alias("average_resolution_time"),
        F.max(HOURS).alias("max_resolution_time"))


def yoy_loss_change(cleaned: DataFrame) -> DataFrame:
    """Total loss per (attack_type, year) against the same type's total in the year before."""
    totals = cleaned.groupBy("attack_type", "year").agg(_sum_loss())
    prev = F.lag(F.struct("year", "total_financial_loss")).over(Window.partitionBy("attack_type").orderBy("year"))
    with_prev = totals.withColumn("prev", prev).withColumn(
        "previous_year_loss",
        F.when(F.col("prev.year") == F.col("year") - 1, F.col("prev.total_financial_loss")))
    ratio = F.when(F.col("previous_year_loss") != 0,
                   F.col("total_financial_loss") / F.col("previous_year_loss") - 1)
    return with_prev.select("attack_type", "year", "total_financial_loss", "previous_year_loss",
                            ratio.alias("change_ratio"))


def cumulative_loss_by_year(cleaned: DataFrame) -> DataFrame:
    yearly = cleaned.groupBy("year").agg(_sum_loss(), F.count(F.lit(1)).alias("incidents"))
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "year", "total_financial_loss",
        F.sum("total_financial_loss").over(running).alias("cumulative_financial_loss"),
        F.sum("incidents").over(running).cast("bigint").alias("cumulative_incidents"),
    ).orderBy("year")


def median_resolution_by_attack(cleaned: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of the labelled hours per attack type.
    ``percentile`` keeps a value-to-count map per group, so its memory grows
    with distinct hour values, not rows."""
    q = F.percentile(HOURS, [0.25, 0.5, 0.75])
    agg = cleaned.where(F.col(HOURS).isNotNull()).groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("labelled_count"), q.alias("q"))
    return agg.select("attack_type", "labelled_count", F.col("q")[0].alias("p25_hours"),
                      F.col("q")[1].alias("median_hours"), F.col("q")[2].alias("p75_hours"))


def loss_share_by_source(cleaned: DataFrame) -> DataFrame:
    per = cleaned.groupBy("attack_source").agg(_sum_loss(), F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total_loss = F.sum("total_financial_loss").over(everything)
    total_n = F.sum("n").over(everything)
    return per.select(
        "attack_source", "total_financial_loss",
        F.when(total_loss != 0, F.col("total_financial_loss") / total_loss).alias("loss_share"),
        (F.col("n") / total_n).alias("incident_share"))


def incidents_by_country_year(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("incident_count"), _sum_loss(),
        F.sum(F.col("affected_users").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_affected_users"))


def affected_users_histogram(cleaned: DataFrame) -> DataFrame:
    """Incidents by order of magnitude of affected users (-1 for none)."""
    users = F.col("affected_users")
    bucket = F.when(users == 0, F.lit(-1)).otherwise(F.length(users.cast("string")) - 1)
    return cleaned.withColumn("bucket", bucket.cast("int")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("incident_count"), _sum_loss())


def resolution_histogram(cleaned: DataFrame, width_hours: float = 12.0) -> DataFrame:
    bin_start = (F.floor(F.col(HOURS) / width_hours) * width_hours).cast("double")
    return (cleaned.where(F.col(HOURS).isNotNull()).withColumn("bin_start", bin_start)
            .groupBy("attack_type", "bin_start").agg(F.count(F.lit(1)).alias("incident_count")))


def frequent_patterns(cleaned: DataFrame, percent: int = 1) -> DataFrame:
    """Combinations of category values that at least ``percent`` percent of the incidents share,
    with their lift: how much more often the values meet than if they were independent.

    A pattern is no more frequent than its rarest value.  So values that are too rare on
    their own are blanked first, at most 100 / ``percent`` values a field remain, and the
    incidents shrink to the few combinations of those before any fields are left open."""
    combined = cleaned.groupBy(*CATEGORY_FIELDS).agg(F.count(F.lit(1)).alias("incidents"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CATEGORY_FIELDS])
    total = cleaned.count()
    frequent = combined.select("incidents", F.inline(pairs)).groupBy("field", "value").agg(
        F.sum("incidents").alias("incidents")).where(F.col("incidents") * 100 >= percent * total).collect()
    shares = {field: {row["value"]: row["incidents"] / total for row in frequent if row["field"] == field}
              for field in CATEGORY_FIELDS}
    common = combined.select("incidents", *[F.when(F.col(f).isin(list(shares[f])), F.col(f)).alias(f)
                                            for f in CATEGORY_FIELDS])
    common = common.groupBy(*CATEGORY_FIELDS).agg(F.sum("incidents").alias("incidents"))
    patterns = common.cube(*CATEGORY_FIELDS).agg(
        F.sum("incidents").alias("incident_count"),
        *[F.grouping(f).alias(f"open_{f}") for f in CATEGORY_FIELDS]).where(F.col("incident_count") * 100 >= percent * total)
    for f in CATEGORY_FIELDS:
        patterns = patterns.where((F.col(f"open_{f}") == 1) | F.col(f).isNotNull())
    patterns = patterns.where(sum(F.col(f"open_{f}") for f in CATEGORY_FIELDS) < len(CATEGORY_FIELDS))
    share, alone = F.col("incident_count") / F.lit(total), F.lit(1.0)
    for f in CATEGORY_FIELDS:
        if shares[f]:
            of_value = F.create_map(*[F.lit(part) for pair in shares[f].items() for part in pair])
            alone = alone * F.when(F.col(f).isNotNull(), of_value[F.col(f)]).otherwise(1.0)
    return patterns.select(*CATEGORY_FIELDS, "incident_count", share.alias("share"), (share / alone).alias("lift"))


# Reference SQL (DuckDB, over the raw tables as views) ---------------------------------------

YEARLY_ATTACK_CUBE_SQL = with_cleaned("""
SELECT year, attack_type, count(*) AS incident_count, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
FROM cleaned GROUP BY CUBE (year, attack_type)
""")

INDUSTRY_LOSS_ROLLUP_SQL = with_cleaned("""
SELECT target_industry, attack_source, count(*) AS incident_count,
  coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss, avg(resolution_time_hours) AS average_resolution_time
FROM cleaned GROUP BY ROLLUP (target_industry, attack_source)
""")

COUNTRY_LOSS_RANK_BY_YEAR_SQL = with_cleaned("""
SELECT * FROM (
  SELECT year, country, total_financial_loss,
    CAST(rank() OVER (PARTITION BY year ORDER BY total_financial_loss DESC) AS INTEGER) AS loss_rank
  FROM (SELECT year, country, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
        FROM cleaned GROUP BY year, country))
WHERE loss_rank <= 5
""")

TOP_COSTLY_INCIDENTS_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY financial_loss_million DESC, incident_id) AS INTEGER) AS position,
  incident_id, country, year, attack_type, target_industry, financial_loss_million, affected_users
FROM cleaned ORDER BY financial_loss_million DESC, incident_id LIMIT 100
""")

LOSS_PER_USER_BY_INDUSTRY_SQL = with_cleaned("""
SELECT target_industry, count(*) AS incident_count, count(*) FILTER (WHERE affected_users = 0) AS zero_user_count,
  avg(lpu) AS mean_loss_per_user_usd, max(lpu) AS max_loss_per_user_usd
FROM (SELECT *, CASE WHEN affected_users > 0 THEN financial_loss_million * 1000000.0 / affected_users ELSE 0.0 END AS lpu
      FROM cleaned)
GROUP BY target_industry
""")

RESOLUTION_BY_DEFENSE_SQL = with_cleaned("""
SELECT defense_mechanism, attack_type, count(*) AS incident_count, count(resolution_time_hours) AS labelled_count,
  avg(resolution_time_hours) AS average_resolution_time, max(resolution_time_hours) AS max_resolution_time
FROM cleaned GROUP BY defense_mechanism, attack_type
""")

YOY_LOSS_CHANGE_SQL = with_cleaned(""", t AS (SELECT attack_type, year, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
           FROM cleaned GROUP BY attack_type, year)
SELECT t.attack_type, t.year, t.total_financial_loss, p.total_financial_loss AS previous_year_loss,
  CASE WHEN p.total_financial_loss <> 0 THEN t.total_financial_loss / p.total_financial_loss - 1 END AS change_ratio
FROM t LEFT JOIN t p ON p.attack_type = t.attack_type AND p.year = t.year - 1
""")

CUMULATIVE_LOSS_BY_YEAR_SQL = with_cleaned("""
SELECT year, total_financial_loss, sum(total_financial_loss) OVER (ORDER BY year) AS cumulative_financial_loss,
  CAST(sum(n) OVER (ORDER BY year) AS BIGINT) AS cumulative_incidents
FROM (SELECT year, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss, count(*) AS n
      FROM cleaned GROUP BY year)
ORDER BY year
""")

MEDIAN_RESOLUTION_BY_ATTACK_SQL = with_cleaned("""
SELECT attack_type, count(*) AS labelled_count, quantile_cont(resolution_time_hours, 0.25) AS p25_hours,
  quantile_cont(resolution_time_hours, 0.5) AS median_hours, quantile_cont(resolution_time_hours, 0.75) AS p75_hours
FROM cleaned WHERE resolution_time_hours IS NOT NULL GROUP BY attack_type
""")

LOSS_SHARE_BY_SOURCE_SQL = with_cleaned("""
SELECT attack_source, total_financial_loss,
  CASE WHEN sum(total_financial_loss) OVER () <> 0 THEN total_financial_loss / sum(total_financial_loss) OVER () END
    AS loss_share,
  n / sum(n) OVER () AS incident_share
FROM (SELECT attack_source, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss, count(*) AS n
      FROM cleaned GROUP BY attack_source)
""")

INCIDENTS_BY_COUNTRY_YEAR_SQL = with_cleaned("""
SELECT country, year, count(*) AS incident_count, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss,
  CAST(sum(CAST(affected_users AS HUGEINT)) AS DECIMAL(38, 0)) AS total_affected_users
FROM cleaned GROUP BY country, year
""")

AFFECTED_USERS_HISTOGRAM_SQL = with_cleaned("""
SELECT bucket, count(*) AS incident_count, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
FROM (SELECT *, CASE WHEN affected_users = 0 THEN -1 ELSE length(CAST(affected_users AS VARCHAR)) - 1 END AS bucket
      FROM cleaned)
GROUP BY bucket
""")

RESOLUTION_HISTOGRAM_SQL = with_cleaned("""
SELECT attack_type, 12.0 * floor(resolution_time_hours / 12.0) AS bin_start, count(*) AS incident_count
FROM cleaned WHERE resolution_time_hours IS NOT NULL GROUP BY ALL
""")
