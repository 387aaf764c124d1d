"""Risk profiles: attaching upstream assignments to incidents, profile
summaries and consistency reports over the assignments.

Assignments are reduced to one current profile per incident with a single
``max`` over ``(assigned_at, has_id, -id)``: the latest assignment time wins,
and among its rows the smallest non-null id.  Like the incident versions it
combines map-side, so re-delivered assignment rows never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CLUSTERED_COLUMNS = ["incident_id", "year", "attack_type", "financial_loss_million", "affected_users",
                     "resolution_time_hours", "risk_profile_id", "risk_profile_name"]


def current_assignments(assignments: DataFrame) -> DataFrame:
    """incident_id -> risk_profile_id of its latest assignment (smallest id on ties)."""
    pid = F.col("risk_profile_id")
    best = F.max(F.struct(F.col("assigned_at"), pid.isNotNull().alias("has_id"), (-pid).alias("neg_id")))
    return assignments.groupBy("incident_id").agg(best.alias("b")).select(
        "incident_id", F.when(F.col("b.has_id"), -F.col("b.neg_id")).cast("int").alias("risk_profile_id"))


def catalogue_names(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("risk_profile_id", "risk_profile_name")


def clustered_incidents(cleaned: DataFrame, assignments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every cleaned incident with its current profile id and the catalogue's
    name for it.  Unknown ids keep their id and get a null name."""
    with_id = cleaned.join(current_assignments(assignments), "incident_id", "left")
    return with_id.join(catalogue_names(catalogue), "risk_profile_id", "left")


def build_risk_profiles(clustered: DataFrame) -> DataFrame:
    """Size, mean loss, mean reach and most common attack type per profile id."""
    return (clustered.where(F.col("risk_profile_id").isNotNull()).groupBy("risk_profile_id").agg(
        F.max("risk_profile_name").alias("risk_profile_name"),
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("financial_loss_million").alias("avg_financial_loss_million"),
        F.avg("affected_users").alias("avg_affected_users"),
        F.mode("attack_type", deterministic=True).alias("common_attack_type"),
    ))


def published_profiles(profiles: DataFrame, clustered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The profile summary with what readers of the published table see beside it: the
    description, the latest incident year and the mean resolution hours."""
    figures = clustered.where(F.col("risk_profile_id").isNotNull()).groupBy("risk_profile_id").agg(
        F.max("year").alias("latest_year"), F.avg("resolution_time_hours").alias("avg_resolution_time_hours"))
    return profiles.join(catalogue.select("risk_profile_id", "description"), "risk_profile_id", "left").join(
        figures, "risk_profile_id")


def profile_impact(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("risk_profile_name").isNotNull()).select(
        "risk_profile_name", "avg_financial_loss_million", "avg_affected_users", "incident_count",
        "common_attack_type")


def profile_summary(catalogue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every catalogue profile, retired ones included, with its summary figures."""
    figures = profiles.drop("risk_profile_name")
    joined = catalogue.join(figures, "risk_profile_id", "left")
    return joined.select(
        "risk_profile_id", "risk_profile_name", "description",
        F.coalesce(F.col("incident_count"), F.lit(0)).cast("bigint").alias("incident_count"),
        "avg_financial_loss_million", "avg_affected_users", "common_attack_type",
    ).orderBy("risk_profile_name")


def profile_attack_mix(clustered: DataFrame) -> DataFrame:
    counts = (clustered.where(F.col("risk_profile_id").isNotNull())
              .groupBy("risk_profile_id", "attack_type").agg(F.count(F.lit(1)).alias("incident_count")))
    total = F.sum("incident_count").over(Window.partitionBy("risk_profile_id"))
    return counts.withColumn("share", F.col("incident_count") / total)


def profile_year_trend(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("year", "risk_profile_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.coalesce(F.sum("financial_loss_million"), F.lit(0.0)).alias("total_financial_loss"))


def orphan_profile_assignments(incidents: DataFrame, cleaned: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assignments whose incident never arrived, and cleaned incidents with no assignment."""
    per_incident = assignments.groupBy("incident_id").agg(F.count(F.lit(1)).alias("assignment_rows"))
    without_incident = per_incident.join(incidents.select("incident_id"), "incident_id", "left_anti").select(
        F.lit("assignment_without_incident").alias("kind"), "incident_id", "assignment_rows")
    without_assignment = cleaned.select("incident_id").join(
        assignments.select("incident_id"), "incident_id", "left_anti").select(
        F.lit("incident_without_assignment").alias("kind"), "incident_id",
        F.lit(0).cast("bigint").alias("assignment_rows"))
    return without_incident.unionByName(without_assignment)


def profile_name_conflicts(assignments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Raw assignment names per id against the catalogue name (exact comparison)."""
    counts = (assignments.where(F.col("risk_profile_id").isNotNull())
              .groupBy("risk_profile_id", F.col("risk_profile_name").alias("raw_name"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    names = catalogue.select("risk_profile_id", F.col("risk_profile_name").alias("catalogue_name"))
    joined = counts.join(names, "risk_profile_id", "left")
    return joined.select("risk_profile_id", "raw_name", "row_count", "catalogue_name",
                         F.coalesce(F.col("raw_name") == F.col("catalogue_name"), F.lit(False)).alias("matches"))


def profile_reassignment_report(assignments: DataFrame) -> DataFrame:
    """Incidents that carried at least two distinct profile ids over time."""
    pid = F.col("risk_profile_id")
    has = pid.isNotNull()
    agg = assignments.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("assignment_rows"),
        F.count_distinct(pid).alias("profile_count"),
        F.min(F.when(has, F.struct(F.col("assigned_at"), pid.alias("id")))).alias("first"),
        F.max(F.when(has, F.struct(F.col("assigned_at"), (-pid).alias("neg_id")))).alias("last"),
    )
    return agg.where(F.col("profile_count") >= 2).select(
        "incident_id", F.col("first.id").cast("int").alias("first_profile_id"),
        (-F.col("last.neg_id")).cast("int").alias("current_profile_id"), "profile_count", "assignment_rows")


# Reference SQL (DuckDB, over the raw tables as views) ---------------------------------------

CURRENT_ASSIGNMENTS_SQL = """
SELECT incident_id, min(risk_profile_id) AS risk_profile_id FROM (
  SELECT *, max(assigned_at) OVER (PARTITION BY incident_id) AS latest_at FROM profile_assignments)
WHERE assigned_at = latest_at GROUP BY incident_id
"""

CLUSTERED_SQL = f"""
SELECT c.*, a.risk_profile_id, p.risk_profile_name
FROM cleaned c
LEFT JOIN ({CURRENT_ASSIGNMENTS_SQL}) a USING (incident_id)
LEFT JOIN risk_profiles p ON p.risk_profile_id = a.risk_profile_id
"""


def with_clustered(select_sql: str) -> str:
    """Prefix a query over ``clustered`` with the cleaned and clustered CTEs."""
    from breachlens.operators.cleaning import CLEAN_INCIDENTS_SQL
    return f"WITH cleaned AS ({CLEAN_INCIDENTS_SQL}),\nclustered AS ({CLUSTERED_SQL})\n{select_sql}"


CLUSTERED_INCIDENTS_SQL = with_clustered(f"SELECT {', '.join(CLUSTERED_COLUMNS)} FROM clustered")

_PROFILES = """
SELECT p.*, m.attack_type AS common_attack_type FROM (
  SELECT risk_profile_id, max(risk_profile_name) AS risk_profile_name, count(*) AS incident_count,
    avg(financial_loss_million) AS avg_financial_loss_million, avg(affected_users) AS avg_affected_users
  FROM clustered WHERE risk_profile_id IS NOT NULL GROUP BY risk_profile_id) p
JOIN (
  SELECT risk_profile_id, attack_type,
    row_number() OVER (PARTITION BY risk_profile_id ORDER BY count(*) DESC, attack_type) AS n
  FROM clustered WHERE risk_profile_id IS NOT NULL GROUP BY risk_profile_id, attack_type) m
ON p.risk_profile_id = m.risk_profile_id AND m.n = 1
"""

BUILD_RISK_PROFILES_SQL = with_clustered(_PROFILES)

PROFILE_IMPACT_SQL = with_clustered(f"""
SELECT risk_profile_name, avg_financial_loss_million, avg_affected_users, incident_count, common_attack_type
FROM ({_PROFILES}) WHERE risk_profile_name IS NOT NULL
""")

PROFILE_SUMMARY_SQL = with_clustered(f"""
SELECT c.risk_profile_id, c.risk_profile_name, c.description, coalesce(p.incident_count, 0) AS incident_count,
  p.avg_financial_loss_million, p.avg_affected_users, p.common_attack_type
FROM risk_profiles c LEFT JOIN ({_PROFILES}) p ON p.risk_profile_id = c.risk_profile_id
ORDER BY c.risk_profile_name
""")

PROFILE_ATTACK_MIX_SQL = with_clustered("""
SELECT risk_profile_id, attack_type, count(*) AS incident_count,
  count(*) / sum(count(*)) OVER (PARTITION BY risk_profile_id) AS share
FROM clustered WHERE risk_profile_id IS NOT NULL GROUP BY risk_profile_id, attack_type
""")

PROFILE_YEAR_TREND_SQL = with_clustered("""
SELECT year, risk_profile_id, count(*) AS incident_count,
  coalesce(sum(financial_loss_million), 0.0) AS total_financial_loss
FROM clustered GROUP BY year, risk_profile_id
""")

def _orphans_sql() -> str:
    from breachlens.operators.cleaning import with_cleaned
    return with_cleaned("""
SELECT 'assignment_without_incident' AS kind, incident_id, count(*) AS assignment_rows
FROM profile_assignments WHERE incident_id NOT IN (SELECT incident_id FROM incidents) GROUP BY incident_id
UNION ALL
SELECT 'incident_without_assignment', incident_id, 0
FROM cleaned WHERE incident_id NOT IN (SELECT incident_id FROM profile_assignments)
""")


ORPHAN_PROFILE_ASSIGNMENTS_SQL = _orphans_sql()

PROFILE_NAME_CONFLICTS_SQL = """
SELECT a.risk_profile_id, a.risk_profile_name AS raw_name, count(*) AS row_count, c.risk_profile_name AS catalogue_name,
  coalesce(a.risk_profile_name = c.risk_profile_name, false) AS matches
FROM profile_assignments a LEFT JOIN risk_profiles c ON c.risk_profile_id = a.risk_profile_id
WHERE a.risk_profile_id IS NOT NULL
GROUP BY a.risk_profile_id, a.risk_profile_name, c.risk_profile_name
"""

PROFILE_REASSIGNMENT_REPORT_SQL = """
WITH t AS (
  SELECT incident_id, count(*) AS assignment_rows, count(DISTINCT risk_profile_id) AS profile_count,
    min(assigned_at) FILTER (WHERE risk_profile_id IS NOT NULL) AS first_at,
    max(assigned_at) FILTER (WHERE risk_profile_id IS NOT NULL) AS last_at
  FROM profile_assignments GROUP BY incident_id HAVING count(DISTINCT risk_profile_id) >= 2)
SELECT t.incident_id,
  (SELECT min(risk_profile_id) FROM profile_assignments a WHERE a.incident_id = t.incident_id
     AND a.assigned_at = t.first_at) AS first_profile_id,
  (SELECT min(risk_profile_id) FROM profile_assignments a WHERE a.incident_id = t.incident_id
     AND a.assigned_at = t.last_at) AS current_profile_id,
  profile_count, assignment_rows
FROM t
"""
