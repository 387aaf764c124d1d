"""Decoding raw prediction-request bodies into the nine typed record fields.

Bodies are parsed once into Spark's VARIANT type, and each field's JSON type
(``schema_of_variant``) picks its coercion, so a number sent as a string, a
boolean user count or ``2020.0`` as a year coerce the way a lax JSON
validator coerces them, while Spark's own casts (which turn ``5`` into
``"5"`` or accept ``"1d"`` as a double) are never applied to unchecked text.
Everything stays in the JVM.  Rules per field:

* categories: a JSON string, kept exactly, else ``string_type``;
* year and affected_users: an integer, a number with a zero fraction, a
  boolean (1 or 0), or a string that without outer whitespace is an
  integer, possibly with a zero fraction; a non-zero fraction gives
  ``int_from_float``, other strings and values beyond 64 bits
  ``int_parsing``, other JSON types ``int_type``;
* financial_loss_million: numbers, booleans and strings that are decimal
  floats (``nan`` and ``inf`` included), else ``float_parsing``;
* an absent or null field gives ``missing``; a body that is not a JSON
  object gives the single error ``(body, json_invalid)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.functions.json import accept_repeated_keys, parse_json_strictly
from breachlens.functions.text import strip_whitespace
from breachlens.schemas import CATEGORY_FIELDS, RECORD_FIELDS

INTEGER_FIELDS = ["year", "affected_users"]
TWO_63 = float(1 << 63)
FLOAT_FIELDS = ["financial_loss_million"]
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
FLOAT_TEXT = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)$"


def _error(field: str, rule: Column) -> Column:
    return F.when(rule.isNotNull(), F.struct(F.lit(field).alias("field"), rule.alias("rule")))


def _coerce_category(x: Column, t: Column, text: Column, number: Column, flag: Column) -> tuple[Column, Column]:
    value = F.when(t == "STRING", text)
    rule = F.when(x.isNull() | (t == "VOID"), F.lit("missing")).when(t != "STRING", F.lit("string_type"))
    return value, rule


def _integer_from_text(text: Column) -> Column:
    """bigint of an integer text with an optional zero fraction; null if it does not fit."""
    return F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint")


def _coerce_integer(x: Column, t: Column, text: Column, number: Column, flag: Column) -> tuple[Column, Column]:
    stripped = strip_whitespace(text)
    is_int = t.isin(*INTEGRAL_TYPES)
    is_dec = t.startswith("DECIMAL")
    is_dbl = t.isin("DOUBLE", "FLOAT")
    is_str = t == "STRING"
    is_bool = t == "BOOLEAN"
    dec_integral = text.rlike(INTEGER_TEXT)
    dbl_finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    dbl_integral = dbl_finite & (number == F.rint(number))
    str_integral = stripped.rlike(INTEGER_TEXT)
    value = (F.when(is_int, F.try_variant_get(x, "$", "bigint"))
             .when(is_dec & dec_integral, _integer_from_text(text))
             .when(is_dbl & dbl_integral, F.when((number >= -TWO_63) & (number < TWO_63), number.cast("bigint")))
             .when(is_bool, F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
             .when(is_str & str_integral, _integer_from_text(stripped)))
    rule = (F.when(x.isNull() | (t == "VOID"), F.lit("missing"))
            .when(is_int | is_bool, F.lit(None))
            .when(is_dec, F.when(~dec_integral, F.lit("int_from_float")).when(value.isNull(), F.lit("int_parsing")))
            .when(is_dbl, F.when(dbl_finite & ~dbl_integral, F.lit("int_from_float"))
                  .when(value.isNull(), F.lit("int_parsing")))
            .when(is_str, F.when(value.isNull(), F.lit("int_parsing")))
            .otherwise(F.lit("int_type")))
    return F.when(rule.isNull(), value), rule


def _coerce_float(x: Column, t: Column, raw_text: Column, number: Column, flag: Column) -> tuple[Column, Column]:
    text = strip_whitespace(raw_text)
    lowered = F.lower(F.regexp_replace(text, r"^\+", ""))
    from_text = (F.when(lowered.isin("nan", "-nan"), F.lit(float("nan")))
                 .when(lowered.isin("inf", "infinity"), F.lit(float("inf")))
                 .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
                 .otherwise(text.try_cast("double")))
    is_num = t.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    is_str = t == "STRING"
    value = (F.when(is_num, number)
             .when(t == "BOOLEAN", F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0)))
             .when(is_str & text.rlike(FLOAT_TEXT), from_text))
    rule = (F.when(x.isNull() | (t == "VOID"), F.lit("missing"))
            .when(value.isNull(), F.lit("float_parsing")))
    return F.when(rule.isNull(), value), rule


def extract_fields(df: DataFrame, parsed: str = "_v") -> DataFrame:
    """Per record field, its variant, JSON type, text, number and boolean as
    columns, so each is extracted once per row."""
    df = df.withColumns({f"_x_{f}": F.try_variant_get(F.col(parsed), f"$.{f}", "variant") for f in RECORD_FIELDS})
    return df.withColumns({
        **{f"_t_{f}": F.schema_of_variant(F.col(f"_x_{f}")) for f in RECORD_FIELDS},
        **{f"_s_{f}": F.try_variant_get(F.col(f"_x_{f}"), "$", "string") for f in RECORD_FIELDS},
        **{f"_d_{f}": F.try_variant_get(F.col(f"_x_{f}"), "$", "double") for f in RECORD_FIELDS},
        **{f"_b_{f}": F.try_variant_get(F.col(f"_x_{f}"), "$", "boolean") for f in RECORD_FIELDS},
    })


def coerce_fields() -> dict[str, tuple[Column, Column]]:
    """Per record field, its coerced value and coercion rule (null when it
    coerced), over the columns of ``extract_fields``."""
    out = {}
    for f in RECORD_FIELDS:
        cols = [F.col(f"_{k}_{f}") for k in "xtsdb"]
        if f in CATEGORY_FIELDS:
            out[f] = _coerce_category(*cols)
        elif f in INTEGER_FIELDS:
            out[f] = _coerce_integer(*cols)
        else:
            out[f] = _coerce_float(*cols)
    return out


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id; re-deliveries repeat the whole row.  Planned as
    an aggregate, so copies of one request collapse map-side."""
    return raw.dropDuplicates(["request_id"])


def parse_requests(raw: DataFrame) -> DataFrame:
    """request_id, received_at, the nine typed fields and the coercion errors,
    one row per distinct request."""
    return parse_bodies(distinct_requests(raw))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse every row's body; no de-duplication (streams de-duplicate first)."""
    accept_repeated_keys(requests.sparkSession)
    requests = extract_fields(requests.withColumn("_v", parse_json_strictly(F.col("body"))))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    fields = coerce_fields()
    field_errors = F.array_compact(F.array(*[_error(f, fields[f][1]) for f in RECORD_FIELDS]))
    body_error = F.array(F.struct(F.lit("body").alias("field"), F.lit("json_invalid").alias("rule")))
    cols = [F.col("request_id"), F.col("received_at")]
    cols += [F.when(is_object, fields[f][0]).alias(f) for f in RECORD_FIELDS]
    cols.append(F.when(is_object, field_errors).otherwise(body_error).alias("errors"))
    return requests.select(*cols)
