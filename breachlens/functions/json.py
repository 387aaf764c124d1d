"""Strict parsing of JSON text into Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the last value of a repeated object key win, as JSON readers commonly do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strictly(text: Column) -> Column:
    """The value of a text that is one JSON value and nothing else, else null.

    Spark's parser ignores what follows the first value.  Inside brackets, text
    after the value breaks the syntax or makes a second element."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    single = listed.isNotNull() & named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single, F.try_parse_json(text))
