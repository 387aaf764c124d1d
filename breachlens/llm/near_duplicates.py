"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a 1 where over half of its word shingles' hashes
have one.  Documents are linked when their fingerprints differ in at most
``RADIUS`` bits, and a group is everything reachable over links.

Candidate search is exact.  Each bit position gets a non-zero label of
RADIUS + 1 bits; each non-zero mask of that many bits makes one table, keyed by
the fingerprint's bits whose label has odd overlap with the mask.  Up to RADIUS
differing positions have labels that some mask overlaps evenly, so the pair
shares that table's key: every pair within the radius meets in some table.

Inside a bucket no pairs are formed.  Two fingerprints within two bits of each
other have a midpoint at most one bit from both, so each fingerprint of a shared
bucket names its midpoints, and all that name the same one are linked to the
smallest of them.  This takes a fixed number of rows per fingerprint, however
large the bucket, and loses no link.

Null and empty texts have fingerprint zero, linked like any other.  Copies are
reduced to one row per fingerprint before the search.  Rows without an id take
part; a group of only such rows has a null id.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, pieces, raw_texts, written

SHINGLE = 3
RADIUS = 2
BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text over its word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = [b" ".join(run) for run in zip(*(words[start:] for start in range(shingle)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in joined), np.uint64, len(joined))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """The documents' ids, hashes of their texts and fingerprints (as signed longs)
    in ``id``, ``text_key`` and ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = np.array([fingerprint(text, shingle) for text in raw_texts(piece.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text_key"), pa.array(found.view(np.int64))], ["id", "text_key", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    return map_batches(rows, run, f"id {kind}, text_key long, bits long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that any two fingerprints within the radius agree on one."""
    labels = [position % (2 ** (radius + 1) - 1) + 1 for position in range(BITS)]
    return [sum(1 << position for position, label in enumerate(labels) if (label & chosen).bit_count() % 2)
            for chosen in range(1, 2 ** (radius + 1))]


def signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def midpoints(bits: Column, mask: int) -> Column:
    """The fingerprint and all that differ from it in one bit outside the mask."""
    flips = [0] + [1 << position for position in range(BITS) if not mask >> position & 1]
    return F.array(*[bits.bitwiseXOR(F.lit(signed(flip)).cast("long")) for flip in flips])


def links(distinct: DataFrame) -> DataFrame:
    """Links ``bits`` to ``other`` that connect all fingerprints within two bits.

    Buckets are counted first, so that only fingerprints that meet another one
    name their midpoints."""
    masks = covering_masks()
    buckets = distinct.select("bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(signed(mask)).cast("long")) for mask in masks])).alias("mask", "key"))
    shared = buckets.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meeting = buckets.join(shared.select("mask", "key"), ["mask", "key"])
    named = F.lit(None)
    for number, mask in enumerate(masks):
        named = F.when(F.col("mask") == number, midpoints(F.col("bits"), mask)).otherwise(named)
    named = meeting.select("bits", F.explode(named).alias("midpoint"))
    smallest = named.groupBy("midpoint").agg(F.min("bits").alias("other"), F.max("bits").alias("largest"))
    hubs = smallest.where("other < largest").select("midpoint", "other")
    return named.join(hubs, "midpoint").where("bits != other").select("bits", "other").distinct()


def components(edges: DataFrame, name: str = "links") -> DataFrame:
    """The smallest reachable node for each node of the edges: ``bits``, ``root``.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones and itself, are linked to the smallest of them.  The
    paths shorten geometrically.  Each round is written to the shared folder; a
    node with very many neighbours is only aggregated and joined, not gathered."""
    edges = written(edges.select(F.greatest("bits", "other").alias("a"), F.least("bits", "other").alias("b")), name)
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        edges = written(small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .union(least.select("a", F.col("root").alias("b"))).distinct(), name)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("bits"), F.col("b").alias("root"))
        state = now


def grouped(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """``id``, ``text_key`` and ``bits`` of every document, and the ``first`` of its
    group: the smallest id and, where several texts share it, the smallest hash."""
    marked = written(fingerprints(docs, key, shingle), "fingerprints")
    named = F.when(F.col("id").isNotNull(), F.struct("id", "text_key"))
    distinct = written(marked.groupBy("bits").agg(F.min(named).alias("least")), "distinct_fingerprints")
    roots = components(links(distinct))
    rooted = distinct.join(roots, "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("first"))
    owners = written(rooted.join(smallest, "root").select("bits", "first"), "groups")
    return marked.join(owners, "bits")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: its id, fingerprint in hexadecimal and group."""
    return grouped(docs, key, shingle).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """Keep one document of each group, that with the smallest id, with all its
    columns.  Of repeated rows one stays; documents without an id stay.  Different
    texts under one id are documents of their own."""
    groups = grouped(docs, key, shingle).where("id is not null")
    extra = groups.where("id != first.id or text_key != first.text_key").select("id", "text_key").distinct()
    kept = docs.join(extra, (docs[key] == extra["id"]) & (F.xxhash64(docs["text"]) == extra["text_key"]), "left_anti")
    if groups.groupBy("id", "text_key").count().where("count > 1").isEmpty():
        return kept  # no repeated rows, so the texts need no shuffle
    return kept.where(F.col(key).isNotNull()).dropDuplicates([key, "text"]).union(kept.where(F.col(key).isNull()))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
