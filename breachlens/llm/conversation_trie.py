"""The prefix trie of a table of conversations, by van Emde Boas recursion.

Conversations that begin alike share the nodes of their common turns.  Each node
tells how many conversations pass through it, how many ways they go on, and how many
words a model would be spared by reading shared turns once.

Conversations can be long, so the trie isn't built turn by turn.  Sequences are cut
at half their depth, the prefixes up to the cut get names, and the trie above the cut
and the forests below it are built in the same way, all at once.  A conversation of
n turns takes about log2(n) steps:

1. Neighbouring turns are joined to blocks of 2, 4, 8, ... turns, named by a digest of
   their halves' names.
2. From the largest blocks down, each cut prefix is named by a digest of the prefix
   before it and the block that follows.  In the end every prefix has a name, and
   equal names are equal prefixes.
3. Totals are grafted upwards.  First each node knows its own only.  Then, with tries
   of 1, 2, 4, ... levels, the totals of the forests below a trie are added up at its
   lowest nodes and handed to their ancestors within the trie.

No step gathers a conversation, or the conversations of a node, in one task.  The
digest of a node's conversation ids is taken over pieces of text that were put
together in parallel.

Turns are ordered by ``turn``, null first; equal ones by a digest of role and text, so
the order never depends on how the rows lie.  Repeated rows are turns of their own.  A
null role or text counts as an empty one.  Rows without a conversation id are left out.
Without conversations there are no nodes, and with turnless ones only, just the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, written
from breachlens.operators.ordering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids put together to a piece of text before they are digested.
PIECE_IDS = 50_000


def digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order: ``conv_id``, ``place`` (from 1), ``name`` (equal for equal turns), ``words``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    named = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = number_rows(written(named, "named_turns"), ["conv_id"], ["turn", "name"], "place", "ordered_turns")
    return placed.select("conv_id", (F.col("place") + 1).alias("place"), "name", "words")


def name_prefixes(turns: DataFrame, longest: int) -> DataFrame:
    """A name for each prefix of each conversation: ``conv_id``, ``depth``, ``prefix``."""
    blocks = [turns.select("conv_id", (F.col("place") - 1).alias("block"), "name")]
    for _ in range(longest.bit_length() - 1):
        half = F.col("block") % 2
        joined = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("first"),
            F.max(F.when(half == 1, F.col("name"))).alias("second"))
        blocks.append(written(joined.where("second is not null").select(
            "conv_id", "block", digest(F.col("first"), F.col("second")).alias("name")), "turn_blocks"))
    prefixes = turns.where("place = 1").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("prefix"))
    for level in reversed(range(len(blocks))):
        following = blocks[level].where("block % 2 = 0").select(
            "conv_id", F.shiftleft("block", level).alias("depth"), "name")
        cut = F.struct((F.col("depth") + 2 ** level).alias("depth"),
                       digest(F.col("prefix"), F.col("name")).alias("prefix"))
        prefixes = prefixes.join(following, ["conv_id", "depth"], "left").select("conv_id", F.inline(F.array_compact(
            F.array(F.struct("depth", "prefix"), F.when(F.col("name").isNotNull(), cut)))))
    return prefixes.where("depth > 0")


def graft_totals(nodes: DataFrame, prefixes: DataFrame, totals: list[str], longest: int) -> DataFrame:
    """Add up ``totals`` over each node's subtree.  ``nodes`` have ``depth``, ``prefix``,
    ``parent`` and ``conv_id``, one of the conversations through them."""
    for level in range((longest - 1).bit_length()):
        height = 2 ** level
        forests = nodes.where((F.col("depth") - 1) % (2 * height) == height)
        cuts = forests.groupBy("parent").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(t).alias(t) for t in totals])
        trie = F.shiftright(F.col("depth") - 1, level).alias("trie")
        above = prefixes.select("conv_id", trie, "prefix")
        cuts = cuts.withColumn("depth", F.col("depth") - 1).select("conv_id", trie, *totals)
        added = cuts.join(above, ["conv_id", "trie"]).groupBy("prefix").agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
        nodes = written(nodes.join(added, "prefix", "left").select(
            *[name for name in nodes.columns if name not in totals],
            *[(F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals]), "trie_totals")
    return nodes


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list]]:
    """Each prefix of sorted batches with its values of the last column, a batch at a time."""
    for batch in batches:
        keys, values = batch.column(0).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                yield keys[start], values[start:end]
                start = end


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each prefix's conversation ids in ascending order, joined by commas."""
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, ids in runs(batches):
            for start in range(0, len(ids), PIECE_IDS):
                part = ids[start:start + PIECE_IDS]
                yield pa.RecordBatch.from_pydict({"prefix": [key], "first": [part[0]], "ids": [",".join(map(str, part))]})

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for key, texts in runs(batches):
            if key != current:
                if total:
                    yield pa.RecordBatch.from_pydict({"prefix": [current], "ends_sha256": [total.hexdigest()]})
                current, total = key, hashlib.sha256()
                total.update(texts.pop(0).encode())
            for text in texts:
                total.update(b"," + text.encode())
        if total:
            yield pa.RecordBatch.from_pydict({"prefix": [current], "ends_sha256": [total.hexdigest()]})

    keys = "prefix", "conv_id"
    ordered = ends.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    texts = map_batches(ordered, join_ids, "prefix binary, first long, ids string")
    return map_batches(texts.repartition("prefix").sortWithinPartitions("prefix", "first"), take,
                       "prefix binary, ends_sha256 string")


NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over numbered ``turns`` (see ``number_turns``).

    ``conversations`` holds the ``conv_id`` of every conversation once, turnless ones
    included.  A node is told by its depth and the smallest of its conversations;
    ``n_leaves`` counts the nodes of its subtree without children, and ``saved_tokens``
    adds up, over its subtree, the words of each node's last turn for every conversation
    but one.  ``ends_sha256`` digests the ids of the conversations that end at it."""
    turns = written(turns, "placed_turns")
    longest = turns.agg(F.max("place")).first()[0] or 0
    prefixes = written(name_prefixes(turns, longest), "prefixes")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(b"").alias("prefix"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs")

    nodes = prefixes.groupBy("prefix").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    before = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    nodes = written(
        nodes.join(turns.select("conv_id", F.col("place").alias("depth"), "words"), ["conv_id", "depth"])
        .join(before, ["conv_id", "depth"], "left")
        .select("prefix", F.coalesce("parent", F.lit(b"")).alias("parent"), "depth", "conv_id", "n_convs",
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = written(own.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "trie_totals")
    totals = graft_totals(own, prefixes, ["n_leaves", "saved_tokens"], longest)

    tops = totals.where("depth = 1").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).withColumn("prefix", F.lit(b""))
    whole = root.join(tops, "prefix").withColumn("n_leaves", F.coalesce("n_leaves", F.lit(1)))
    whole = whole.withColumn("parent", F.lit(None).cast("binary"))

    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("depth"))
    ends = prefixes.join(lengths, ["conv_id", "depth"]).select("prefix", "conv_id").unionByName(
        conversations.join(lengths, "conv_id", "left_anti").select(F.lit(b"").alias("prefix"), "conv_id"))
    parents = nodes.select("prefix", "conv_id").unionByName(root.select("prefix", "conv_id")).select(
        F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (totals.unionByName(whole).join(parents, "parent", "left").join(digest_ids(ends), "prefix", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).select(*NODE_COLUMNS))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(number_turns(conversations), conversations.select(
        F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct())
