"""The dashboard's figures: headline numbers, yearly series, frequency tables
and the category choices of the prediction form.

Every figure is an exact aggregate over the cleaned incidents (one row per
incident), planned as a partial aggregate before the shuffle and a final
aggregate after it, so the shuffle carries one row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.functions.numeric import format_grouped, format_plain
from breachlens.operators.cleaning import unpivot_categories, with_cleaned
from breachlens.operators.profiles import with_clustered
from breachlens.schemas import CATEGORY_FIELDS


def dashboard_kpis(clustered: DataFrame) -> DataFrame:
    """The four headline figures in one row.  The clustered table has one row
    per cleaned incident, so all four come from one aggregation of it."""
    return clustered.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.coalesce(F.sum("financial_loss_million"), F.lit(0.0)).alias("total_financial_loss"),
        F.avg("resolution_time_hours").alias("average_resolution_time"),
        F.count_distinct("risk_profile_id").alias("total_risk_profiles"),
    )


def format_dashboard_metrics(kpis: DataFrame) -> DataFrame:
    """The tile strings: ``1,234``, ``$1,234.50M``, ``12.30 Hours`` and the profile count."""
    return kpis.select(
        format_grouped("total_incidents", 0).alias("incidents_text"),
        F.concat(F.lit("$"), format_grouped("total_financial_loss", 2), F.lit("M")).alias("loss_text"),
        F.concat(F.coalesce(format_plain("average_resolution_time", 2), F.lit("nan")), F.lit(" Hours")).alias("hours_text"),
        F.col("total_risk_profiles").cast("string").alias("profiles_text"),
    )


def yearly_loss(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.coalesce(F.sum("financial_loss_million"), F.lit(0.0)).alias("total_financial_loss"))
            .orderBy("year"))


def yearly_incidents(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("incident_count")).orderBy("year"))


def attack_distribution(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where(F.col("attack_type").isNotNull()).groupBy("attack_type")
            .agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), F.asc("attack_type")))


def profile_distribution(clustered: DataFrame) -> DataFrame:
    return (clustered.where(F.col("risk_profile_name").isNotNull()).groupBy("risk_profile_name")
            .agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), F.asc("risk_profile_name")))


def category_domains(cleaned: DataFrame) -> DataFrame:
    """Distinct values of the six category fields, in one scan for all six."""
    return (unpivot_categories(cleaned, CATEGORY_FIELDS).where(F.col("value").isNotNull())
            .distinct().orderBy("field", "value"))


# Reference SQL (DuckDB, over the raw tables as views) ---------------------------------------

DASHBOARD_KPIS_SQL = with_clustered("""
SELECT count(*) AS total_incidents, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss,
  avg(resolution_time_hours) AS average_resolution_time, count(DISTINCT risk_profile_id) AS total_risk_profiles
FROM clustered
""")

FORMAT_DASHBOARD_METRICS_SQL = with_clustered("""
SELECT format('{:,}', count(*)) AS incidents_text,
  '$' || format('{:,.2f}', coalesce(sum(financial_loss_million), 0.0)) || 'M' AS loss_text,
  coalesce(format('{:.2f}', avg(resolution_time_hours)), 'nan') || ' Hours' AS hours_text,
  CAST(count(DISTINCT risk_profile_id) AS VARCHAR) AS profiles_text
FROM clustered
""")

YEARLY_LOSS_SQL = with_cleaned("""
SELECT year, coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
FROM cleaned GROUP BY year ORDER BY year
""")

YEARLY_INCIDENTS_SQL = with_cleaned("SELECT year, count(*) AS incident_count FROM cleaned GROUP BY year ORDER BY year")

ATTACK_DISTRIBUTION_SQL = with_cleaned("""
SELECT attack_type, count(*) AS incident_count FROM cleaned GROUP BY attack_type
ORDER BY incident_count DESC, attack_type
""")

PROFILE_DISTRIBUTION_SQL = with_clustered("""
SELECT risk_profile_name, count(*) AS incident_count FROM clustered WHERE risk_profile_name IS NOT NULL
GROUP BY risk_profile_name ORDER BY incident_count DESC, risk_profile_name
""")

CATEGORY_DOMAINS_SQL = with_cleaned("""
SELECT DISTINCT field, value FROM (
  UNPIVOT (SELECT country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism
           FROM cleaned)
  ON country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism
  INTO NAME field VALUE value)
ORDER BY field, value
""")
