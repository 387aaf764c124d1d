"""Cleaning of the raw incident feed and reports on its quality.

The feed repeats incidents: exact re-deliveries and corrected versions with a
later ``reported_at``.  ``classify_incidents`` reduces it to one row per
incident_id with one aggregation keyed by incident_id.  The aggregate keeps,
per id, the greatest row among those with the latest ``reported_at``, and the
greatest and smallest digest of their values; the two differ exactly when the
latest rows disagree.  All are plain ``max``/``min`` aggregates, so Spark combines
them map-side and an incident delivered millions of times costs one row per map
task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.functions.numeric import finite_non_negative, is_finite
from breachlens.functions.text import canonical_key, strip_category, strip_whitespace
from breachlens.functions.time import utc_year
from breachlens.schemas import CATEGORY_FIELDS, INCIDENT_COLUMNS, RECORD_FIELDS

VERSION_FIELDS = [c for c in INCIDENT_COLUMNS if c not in ("incident_id", "reported_at")]
CLEAN_COLUMNS = list(INCIDENT_COLUMNS)
CONFLICTING = "conflicting_versions"
FIRST_VALID_YEAR, LAST_VALID_YEAR = 2015, 2030


def latest_versions(incidents: DataFrame, keys=("incident_id",)) -> DataFrame:
    """One row per incident_id (or per value of other ``keys``): its latest version and
    whether the rows with the latest ``reported_at`` disagree (``conflicting``)."""
    version = F.struct(*[F.col(c) for c in VERSION_FIELDS])
    # two 64-bit hashes of the values, the second over one more value in front
    digest = F.struct(F.xxhash64(*VERSION_FIELDS).alias("a"), F.xxhash64(F.lit(1), *VERSION_FIELDS).alias("b"))
    agg = incidents.groupBy(*keys).agg(
        F.max(F.struct(F.col("reported_at").alias("t"), version.alias("v"))).alias("hi"),
        F.max(F.struct(F.unix_micros("reported_at").alias("t"), digest.alias("d"))).alias("greatest"),
        F.min(F.struct((-F.unix_micros("reported_at")).alias("t"), digest.alias("d"))).alias("least"),
    )
    return agg.select(
        *keys,
        *[F.col(f"hi.v.{c}").alias(c) for c in VERSION_FIELDS],
        F.col("hi.t").alias("reported_at"),
        (F.col("greatest.d") != F.col("least.d")).alias("conflicting"),
    )


def valid_year(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & col.between(FIRST_VALID_YEAR, LAST_VALID_YEAR)


def clean_hours(c) -> Column:
    """Resolution hours as a label: null when null, NaN, infinite or negative."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(finite_non_negative(col), col)


def normalise_version(df: DataFrame) -> DataFrame:
    """Strip and NFC the categories and sanitise the label of each row."""
    return df.withColumns({c: strip_category(c) for c in CATEGORY_FIELDS}).withColumn(
        "resolution_time_hours", clean_hours("resolution_time_hours"))


def failed_fields(normalised: DataFrame | None = None) -> Column:
    """Names of the fields a normalised version fails, in record order."""
    checks = {
        "year": valid_year("year"),
        "financial_loss_million": finite_non_negative("financial_loss_million"),
        "affected_users": F.col("affected_users").isNotNull() & (F.col("affected_users") >= 0),
    }
    for c in CATEGORY_FIELDS:
        checks[c] = F.col(c).isNotNull() & (F.length(c) > 0)
    return F.array_compact(F.array(*[F.when(~checks[f], F.lit(f)) for f in RECORD_FIELDS]))


def classify_incidents(incidents: DataFrame, keys=("incident_id",)) -> DataFrame:
    """Every distinct incident_id with its normalised latest version and the
    reasons it is quarantined (empty when it is clean).  More ``keys`` split an
    incident's rows, say by month, and judge each part alone."""
    versions = normalise_version(latest_versions(incidents, keys))
    reasons = F.when(F.col("conflicting"), F.array(F.lit(CONFLICTING))).otherwise(failed_fields())
    return versions.withColumn("reasons", reasons).drop("conflicting")


def cleaned_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.size("reasons") == 0).select(*CLEAN_COLUMNS)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.size("reasons") > 0).select("incident_id", "reasons", *VERSION_FIELDS, "reported_at")


def clean_incidents(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned, quarantine): one current valid normalised row per incident,
    and the incidents that conflict or fail a field, with the failed fields."""
    classified = classify_incidents(incidents)
    return cleaned_from_classified(classified), quarantine_from_classified(classified)


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Quarantined incidents per reason; an incident counts once per reason."""
    return (quarantine.select("incident_id", F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count_distinct("incident_id").alias("incident_count")))


def duplicate_report(incidents: DataFrame) -> DataFrame:
    """Incidents delivered more than once, with row and distinct-version counts.

    The first aggregation groups identical rows (map-side, so copies collapse
    before the shuffle); the second groups by incident_id."""
    per_version = incidents.groupBy(*INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return (per_version.groupBy("incident_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    ).where(F.col("row_count") > 1)
        .select("incident_id", "row_count", "version_count", "first_reported_at", "last_reported_at"))


def late_report(incidents: DataFrame) -> DataFrame:
    """Per incident year, rows delivered and rows that came after the end of the following year."""
    late = utc_year("reported_at") >= F.col("year") + 2
    return (incidents.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_count"),
        F.max("reported_at").alias("max_reported_at"),
    ).select("year", "row_count", "late_count", "max_reported_at"))


def quality_profile(incidents: DataFrame) -> DataFrame:
    """Per column of the raw feed: rows, SQL nulls and invalid non-null values.
    One scan computes every count; the result is unpivoted to one row per column."""
    invalid = {c: F.length(strip_whitespace(c)) == 0 for c in CATEGORY_FIELDS}
    invalid["year"] = ~F.col("year").between(FIRST_VALID_YEAR, LAST_VALID_YEAR)
    invalid["financial_loss_million"] = ~is_finite("financial_loss_million") | (F.col("financial_loss_million") < 0)
    invalid["affected_users"] = F.col("affected_users") < 0
    invalid["resolution_time_hours"] = ~is_finite("resolution_time_hours") | (F.col("resolution_time_hours") < 0)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in INCIDENT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        rule = invalid.get(c)
        aggs.append((F.count_if(F.col(c).isNotNull() & rule) if rule is not None else F.lit(0).cast("bigint")).alias(f"i__{c}"))
    totals = incidents.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"), F.col(f"i__{c}").alias("invalid_count"))
        for c in INCIDENT_COLUMNS])
    return totals.select("row_count", F.inline(rows)).select(
        "column_name", "row_count", F.col("null_count").cast("bigint"), F.col("invalid_count").cast("bigint"))


def unpivot_categories(df: DataFrame, fields=CATEGORY_FIELDS, value_name: str = "value") -> DataFrame:
    """(field, value) pairs of the category columns, one row per row and field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias(value_name)) for f in fields])
    return df.select(F.inline(pairs))


def category_variant_report(incidents: DataFrame) -> DataFrame:
    """Category values that differ only in case, outer whitespace or Unicode
    form.  Distinct raw values are counted first, so the normalisation runs
    once per distinct value rather than once per row."""
    raw = (unpivot_categories(incidents, value_name="raw").where(F.col("raw").isNotNull())
           .groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows")))
    keyed = raw.withColumn("canonical_key", canonical_key("raw")).where(F.length("canonical_key") > 0)
    return (keyed.groupBy("field", "canonical_key").agg(
        F.count(F.lit(1)).alias("variant_count"), F.sum("rows").alias("row_count"))
        .where(F.col("variant_count") > 1)
        .select("field", "canonical_key", "variant_count", "row_count"))


# Reference SQL (DuckDB, over the raw tables as views) ---------------------------------------

def _duckdb_whitespace() -> str:
    from breachlens.functions.text import WHITESPACE_CODE_POINTS
    return "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS) + ")"


WHITESPACE_SQL = _duckdb_whitespace()

_NORMALISED = ",\n    ".join(
    [f"nfc_normalize(trim({c}, {WHITESPACE_SQL})) AS {c}" if c in CATEGORY_FIELDS else c for c in VERSION_FIELDS[:-1]]
    + ["CASE WHEN isfinite(resolution_time_hours) AND resolution_time_hours >= 0 THEN resolution_time_hours END"
       " AS resolution_time_hours"])

# Latest distinct versions per incident, normalised, with the failed fields.
CLASSIFIED_INCIDENTS_SQL = f"""
WITH ranked AS (
  SELECT *, max(reported_at) OVER (PARTITION BY incident_id) AS latest_at FROM incidents
), latest AS (
  SELECT DISTINCT {", ".join(INCIDENT_COLUMNS)} FROM ranked WHERE reported_at = latest_at
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY incident_id) AS versions FROM latest
), normalised AS (
  SELECT incident_id,
    {_NORMALISED},
    reported_at, versions
  FROM counted
)
SELECT * EXCLUDE (versions, fails),
  CASE WHEN versions > 1 THEN ['conflicting_versions'] ELSE fails END AS reasons
FROM (
  SELECT *, list_filter([
    CASE WHEN country IS NULL OR length(country) = 0 THEN 'country' END,
    CASE WHEN year IS NULL OR year NOT BETWEEN 2015 AND 2030 THEN 'year' END,
    CASE WHEN attack_type IS NULL OR length(attack_type) = 0 THEN 'attack_type' END,
    CASE WHEN target_industry IS NULL OR length(target_industry) = 0 THEN 'target_industry' END,
    CASE WHEN financial_loss_million IS NULL OR NOT isfinite(financial_loss_million)
      OR financial_loss_million < 0 THEN 'financial_loss_million' END,
    CASE WHEN affected_users IS NULL OR affected_users < 0 THEN 'affected_users' END,
    CASE WHEN attack_source IS NULL OR length(attack_source) = 0 THEN 'attack_source' END,
    CASE WHEN vulnerability_type IS NULL OR length(vulnerability_type) = 0 THEN 'vulnerability_type' END,
    CASE WHEN defense_mechanism IS NULL OR length(defense_mechanism) = 0 THEN 'defense_mechanism' END
  ], lambda x: x IS NOT NULL) AS fails
  FROM normalised
)
"""

CLEAN_INCIDENTS_SQL = f"""
SELECT {", ".join(CLEAN_COLUMNS)} FROM ({CLASSIFIED_INCIDENTS_SQL}) WHERE len(reasons) = 0
"""


def with_cleaned(select_sql: str) -> str:
    """Prefix a query over ``cleaned`` with the cleaned-incident CTE."""
    joiner = "" if select_sql.lstrip().startswith(",") else "\n"
    return f"WITH cleaned AS ({CLEAN_INCIDENTS_SQL}){joiner}{select_sql}"


INCIDENT_QUARANTINE_REPORT_SQL = f"""
SELECT reason, count(DISTINCT incident_id) AS incident_count
FROM (SELECT incident_id, unnest(reasons) AS reason FROM ({CLASSIFIED_INCIDENTS_SQL}))
GROUP BY reason
"""

DUPLICATE_INCIDENT_REPORT_SQL = f"""
SELECT incident_id, sum(n)::BIGINT AS row_count, count(*) AS version_count,
  min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM (SELECT {", ".join(INCIDENT_COLUMNS)}, count(*) AS n FROM incidents GROUP BY ALL)
GROUP BY incident_id HAVING sum(n) > 1
"""

LATE_INCIDENT_REPORT_SQL = """
SELECT year, count(*) AS row_count,
  count(*) FILTER (WHERE reported_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) AS late_count,
  max(reported_at) AS max_reported_at
FROM incidents WHERE year IS NOT NULL GROUP BY year
"""

INCIDENT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
  {rule} AS invalid_count FROM incidents""" for c, rule in [
        (c, f"count(*) FILTER (WHERE length(trim({c}, {WHITESPACE_SQL})) = 0)") if c in CATEGORY_FIELDS else
        (c, "count(*) FILTER (WHERE year NOT BETWEEN 2015 AND 2030)") if c == "year" else
        (c, f"count(*) FILTER (WHERE NOT isfinite({c}) OR {c} < 0)") if c in ("financial_loss_million",
                                                                              "resolution_time_hours") else
        (c, "count(*) FILTER (WHERE affected_users < 0)") if c == "affected_users" else
        (c, "0") for c in INCIDENT_COLUMNS]])
