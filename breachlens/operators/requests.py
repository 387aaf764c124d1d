"""Validation of prediction requests, their model features and request reports.

Validation is a narrow projection: every request is checked on its own row,
so accepting or rejecting one request never depends on another and the plan
has no shuffle beyond the de-duplication of re-delivered requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions.numeric import log1p_feature, loss_per_user_usd
from breachlens.functions.text import strip_whitespace
from breachlens.functions.time import utc_day
from breachlens.operators.cleaning import unpivot_categories
from breachlens.schemas import CATEGORY_FIELDS, RECORD_FIELDS

INF = float("inf")


def _validation_rule(field: str):
    c = F.col(field)
    if field in CATEGORY_FIELDS:
        return F.when(F.length(c) < 1, F.lit("string_too_short"))
    if field == "year":
        return F.when(c < 2015, F.lit("greater_than_equal")).when(c > 2030, F.lit("less_than_equal"))
    if field == "financial_loss_million":
        return (F.when(F.isnan(c) | (c < 0), F.lit("greater_than_equal"))
                .when(c == F.lit(INF), F.lit("finite_number")))
    return F.when(c < 0, F.lit("greater_than_equal"))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Parsed requests with ``accepted`` and all errors: coercion errors, then
    the field constraints of the fields that coerced, in record order."""
    order = F.array(*[F.lit(f) for f in ["body", *RECORD_FIELDS]])
    checks = F.array_compact(F.array(*[
        F.when(_validation_rule(f).isNotNull(),
               F.struct(F.lit(f).alias("field"), _validation_rule(f).alias("rule"))) for f in RECORD_FIELDS]))
    keyed = F.transform(F.concat(F.col("errors"), checks),
                        lambda e: F.struct(F.array_position(order, e["field"]).alias("pos"), e["field"].alias("field"),
                                           e["rule"].alias("rule")))
    errors = F.transform(F.sort_array(keyed), lambda e: F.struct(e["field"].alias("field"), e["rule"].alias("rule")))
    return parsed.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0).select(
        "request_id", "received_at", "accepted", "errors", *RECORD_FIELDS)


def accepted_requests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("accepted")).drop("errors", "accepted")


def rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted")).select("request_id", "received_at", "errors")


def record_features(df: DataFrame, keep=()) -> DataFrame:
    """The ten model inputs of records with the nine fields: stripped
    categories (case and Unicode form kept), the year offset, the two
    log features and the loss per user in dollars."""
    return df.select(
        *keep,
        *[strip_whitespace(c).alias(c) for c in CATEGORY_FIELDS],
        (F.col("year") - 2015).cast("int").alias("years_since_2015"),
        log1p_feature("financial_loss_million").alias("log_financial_loss"),
        log1p_feature("affected_users").alias("log_affected_users"),
        loss_per_user_usd("financial_loss_million", "affected_users").alias("loss_per_user_usd"),
    )


def build_request_features(validated: DataFrame) -> DataFrame:
    return record_features(accepted_requests(validated), keep=["request_id"])


def request_rejection_summary(validated: DataFrame) -> DataFrame:
    return (rejected_requests(validated).select("request_id", F.explode("errors").alias("e"))
            .groupBy(F.col("e.field").alias("field"), F.col("e.rule").alias("rule"))
            .agg(F.count_distinct("request_id").alias("request_count")))


def request_volume_by_day(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Distinct requests per UTC day split by outcome, and the re-delivered rows."""
    per_day = validated.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("accepted")).alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"))
    raw_rows = raw.groupBy(utc_day("received_at").alias("day")).agg(F.count(F.lit(1)).alias("raw_rows"))
    return per_day.join(raw_rows, "day").select(
        "day", "request_count", "accepted_count", "rejected_count",
        (F.col("raw_rows") - F.col("request_count")).alias("redelivered_rows"))


def _category_shares(df: DataFrame, name: str) -> DataFrame:
    counts = unpivot_categories(df).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("field"))
    return counts.select("field", "value", (F.col("n") / total).alias(name))


def request_category_drift(features: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Share of each category value among accepted requests and among cleaned incidents."""
    req = _category_shares(features, "request_share")
    inc = _category_shares(cleaned, "incident_share")
    joined = req.join(inc, ["field", "value"], "full_outer").fillna(0.0, ["request_share", "incident_share"])
    return joined.select("field", "value", "request_share", "incident_share",
                         (F.col("request_share") - F.col("incident_share")).alias("share_difference"))


def unseen_request_categories(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(request_id, field, value) for stripped request values the encoder has no slot for."""
    pairs = features.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CATEGORY_FIELDS])))
    return pairs.join(vocabulary.select("field", "value"), ["field", "value"], "left_anti").select(
        "request_id", "field", "value")
