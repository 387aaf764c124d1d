"""Field lists and declared schemas of the incident tables and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six free-text category fields of an incident, in table order.
CATEGORY_FIELDS = [
    "country",
    "attack_type",
    "target_industry",
    "attack_source",
    "vulnerability_type",
    "defense_mechanism",
]

# The nine fields of an incident record that a prediction request carries, in table order.
RECORD_FIELDS = [
    "country",
    "year",
    "attack_type",
    "target_industry",
    "financial_loss_million",
    "affected_users",
    "attack_source",
    "vulnerability_type",
    "defense_mechanism",
]

# The eleven incident fields of an export file, in table order.
INCIDENT_FIELDS = ["incident_id", *RECORD_FIELDS, "resolution_time_hours"]

# All twelve columns of the raw incident feed.
INCIDENT_COLUMNS = [*INCIDENT_FIELDS, "reported_at"]

# The four numeric model inputs derived from year, loss and users.
NUMERIC_FEATURES = ["years_since_2015", "log_financial_loss", "log_affected_users", "loss_per_user_usd"]

# Model inputs in the order the scoring service builds them.
FEATURE_COLUMNS = [*CATEGORY_FIELDS, *NUMERIC_FEATURES]

LABEL = "resolution_time_hours"

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("attack_type", T.StringType()),
    T.StructField("target_industry", T.StringType()),
    T.StructField("financial_loss_million", T.DoubleType()),
    T.StructField("affected_users", T.LongType()),
    T.StructField("attack_source", T.StringType()),
    T.StructField("vulnerability_type", T.StringType()),
    T.StructField("defense_mechanism", T.StringType()),
    T.StructField("resolution_time_hours", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])

PREDICTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("incident_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("raw_prediction", T.DoubleType()),
])

INCIDENT_EXPORTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("export_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PROFILE_ASSIGNMENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("risk_profile_id", T.IntegerType()),
    T.StructField("risk_profile_name", T.StringType()),
    T.StructField("assigned_at", T.TimestampType()),
])

RISK_PROFILES = T.StructType([
    T.StructField("risk_profile_id", T.IntegerType()),
    T.StructField("risk_profile_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("artifact_status", T.StringType()),
    T.StructField("artifact_metrics", T.StringType()),
    T.StructField("metadata_file", T.StringType()),
])

TABLE_SCHEMAS = {
    "incidents": INCIDENTS,
    "incident_corrections": INCIDENTS,
    "prediction_requests": PREDICTION_REQUESTS,
    "score_log": SCORE_LOG,
    "incident_exports": INCIDENT_EXPORTS,
    "profile_assignments": PROFILE_ASSIGNMENTS,
    "risk_profiles": RISK_PROFILES,
    "model_registry": MODEL_REGISTRY,
}

ERROR = T.StructType([T.StructField("field", T.StringType()), T.StructField("rule", T.StringType())])
ERRORS = T.ArrayType(ERROR)
