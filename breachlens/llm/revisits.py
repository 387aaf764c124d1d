"""Resolution of not-modified revisits in web archives.

A crawler that is told "304 Not Modified" stores a revisit record without a body.
Each revisit is joined to the latest earlier full response of the same canonical
address (an as-of join); an error page or a redirect is none.  It is resolved if
their validators agree: the ETag if both have one (weak or not), else the time of
last modification if both have one.  The result has the response's body and its headers, updated by those that a 304 may carry.

The join never sorts all captures of an address in one task.  Captures are
grouped by address and day; the last response of each day is handed on to later
days in a second, much smaller step.

``outcome`` is "resolved", "changed" (validators differ) or "missing" (no earlier
response).  Of responses at the same moment the one with the largest id counts,
and a response at the moment of the revisit counts as earlier.  Revisits without
an address or time are "missing", and responses without them, or without a status,
answer none.  Repeated rows are resolved alike.  Bodies of any length are only joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Status codes of responses with a whole body.
FULL = (200, 203)
#: Headers with which a 304 response updates the stored one.
UPDATABLE = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_address(url: Column) -> Column:
    """Host in lower case without scheme, user, "www." and default port; path
    without closing slash; query without tracking parameters; no fragment."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*(.*)$", 1), r"(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), r"/+(?=\?|$)", ""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever its spelling."""
    return F.get(F.filter(headers, lambda own: F.lower(own["name"]) == name), F.lit(0))["value"]


def validator(headers: Column, name: str) -> Column:
    """A header to compare by; weak ETags count as their strong form."""
    return F.regexp_replace(F.trim(header(headers, name)), "^W/", "")


def merged_headers(stored: Column, update: Column) -> Column:
    allowed = F.filter(F.coalesce(update, F.array()), lambda own: F.lower(own["name"]).isin(*UPDATABLE))
    names = F.transform(allowed, lambda own: F.lower(own["name"]))
    kept = F.filter(F.coalesce(stored, F.array()), lambda own: ~F.coalesce(F.array_contains(names, F.lower(own["name"])),
                                                                           F.lit(False)))
    return F.concat(kept, allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve all revisits of ``captures``: record_id, kind ("response" or
    "revisit"), url, captured_at, status, headers (name and value) and body."""
    wanted = (F.col("kind") == "revisit") | (F.col("kind") == "response") & F.col("status").isin(*FULL)
    every = captures.where(wanted).select(
        "record_id", "kind", canonical_address(F.col("url")).alias("address"), "captured_at", "headers",
        F.to_date("captured_at").alias("day"))
    placed = F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    narrow = every.where(placed)
    response = F.when(F.col("kind") == "response", F.struct(
        "captured_at", F.col("record_id").alias("response_id"), validator(F.col("headers"), "etag").alias("etag"),
        validator(F.col("headers"), "last-modified").alias("modified")))
    so_far = Window.partitionBy("address", "day").orderBy("captured_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    today = narrow.withColumn("found", F.max(response).over(so_far)).where("kind = 'revisit'")

    days = narrow.groupBy("address", "day").agg(F.max(response).alias("last"))
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("address", "day", F.max("last").over(before).alias("earlier"))
    matched = today.join(days, ["address", "day"], "left").withColumn("found", F.coalesce("found", "earlier"))

    unplaced = every.where(~placed & (F.col("kind") == "revisit"))
    matched = matched.unionByName(unplaced, allowMissingColumns=True)

    etag, modified = (validator(F.col("headers"), name) for name in ("etag", "last-modified"))
    agree = F.coalesce(etag == F.col("found.etag"), modified == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    matched = matched.select("record_id", "address", "captured_at", F.col("headers").alias("update"),
                             outcome.alias("outcome"), F.when(outcome == "resolved", F.col("found.response_id"))
                             .alias("response_id"))
    bodies = captures.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), "status", F.col("headers").alias("stored"), "body").dropDuplicates(
        ["response_id"])
    resolved = matched.where("outcome = 'resolved'").join(bodies, "response_id").select(
        "record_id", "address", "captured_at", "outcome", "response_id", "status",
        merged_headers(F.col("stored"), F.col("update")).alias("headers"), "body")
    others = matched.where("outcome != 'resolved'").select(
        "record_id", "address", "captured_at", "outcome", "response_id",
        *[F.lit(None).cast(resolved.schema[name].dataType).alias(name) for name in ("status", "headers", "body")])
    return resolved.unionByName(others)
