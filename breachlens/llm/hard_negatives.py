"""Hard negatives for contrastive training, by a secondary-sort shuffle.

Every row of a table of labelled vectors is scored against each anchor by the
inner product of their whole-number components.  An anchor's positives are its
best rows of the same label.  A positive's hard negatives are the best rows of
other labels that score no higher than the positive and at least ``FLOOR`` percent
of it: close enough to be hard, not so close that they are likely mislabelled.

Scores travel as (anchor, descending score, id) keys, dealt by anchor and sorted
within each partition by the shuffle.  An iterator reads them once from the top: a
positive opens a window, the rows below it fill the open windows, and a window
closes when it is full or the scores fall below its floor.  No anchor's rows are
ever gathered.

Anchors meet all rows in a grid of blocks, so no task holds more than a block of
each.  A block can say which of its rows may be among an anchor's results: its own
best positives, and for each positive of the anchor its own best rows below it.
Only those enter the shuffle, which keeps it in proportion to anchors and blocks,
whatever share of the rows a label has.  That takes two scorings, since the
positives must be known before the negatives are picked.

Rows without an id or a label, and vectors that are null or have a null, NaN or
infinite component, take no part.  Of rows with one id, one counts.  A short vector
counts as filled up with zeros.  Scores beyond the range of a long count as its ends.
Equal scores are ordered by id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, written
from breachlens.llm.vectors import all_finite, matrix, one_row_per_id
from breachlens.session import ship_package

#: Rows and anchors of a block of the grid, at most about so many.
BLOCK = 1 << 15
#: Blocks of rows that even a small table is cut into, so that all cores take part.
LEAST_BLOCKS = 24
#: Most tasks that the cells of the grid are dealt to.
TASKS = 1 << 13
#: Scores held at once while a block is searched.
CELLS = 1 << 21
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
FLOOR = 80
#: Scores stay within plus and minus this.
MOST = np.iinfo(np.int64).max


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors as longs.  Doubles are exact up
    to 2 ** 53; larger components are multiplied as Python numbers."""
    bound = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if bound < 2 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    exact = [[int(x) for x in row] for row in rows.tolist()]
    return np.array([[min(MOST, max(-MOST, sum(int(a) * b for a, b in zip(own, row)))) for row in exact]
                     for own in anchors.tolist()], np.int64).reshape(len(anchors), len(rows))


def first_of(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Those ``count`` of the places that have the highest scores, smaller ids first on ties."""
    if len(places) > count:
        least = np.partition(scores[places], len(places) - count)[len(places) - count]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def grid(rows: DataFrame, anchors: DataFrame, count: int, anchor_count: int) -> tuple[DataFrame, DataFrame]:
    """Deal rows and anchors to the cells of a grid: each block of rows meets each block of anchors."""
    across, down = max(LEAST_BLOCKS, -(-count // BLOCK)), max(1, -(-anchor_count // BLOCK))

    def block(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    tasks = min(TASKS, across * down)
    return (rows.withColumn("row_block", block("id", across)).withColumn("anchor_block", every(down))
            .repartition(tasks, "row_block", "anchor_block"),
            anchors.withColumn("anchor_block", block("anchor", down)).withColumn("row_block", every(across))
            .repartition(tasks, "row_block", "anchor_block"))


FOUND = "anchor long, negated long, kind int, id long"


def search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], width: int, scale: int, positives: int,
           negatives: int, floor: int) -> DataFrame:
    """The rows of each block that may count for an anchor: its best positives, or,
    where ``anchors`` carries the scores of known ones in ``tops``, the best
    negatives below each of them."""
    known = "tops" in anchors.columns

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (left.column(name).to_numpy() for name in ("id", "label"))
        owners, groups = (right.column(name).to_numpy() for name in ("anchor", "group"))
        vectors, queries = (np.floor(scale * matrix(column, width)) for column in (left["vector"], right["query"]))
        tops = right.column("tops").to_pylist() if known else None
        anchor, score, found = [], [], []
        step = max(1, CELLS // max(1, len(ids)))
        for start in range(0, len(owners), step):
            scores = inner_products(queries[start:start + step], vectors)
            for number, own in enumerate(scores, start):
                if known:
                    near = np.flatnonzero(own >= min(lowest(top, floor) for top in tops[number]))
                    near = near[labels[near] != groups[number]]
                    places = np.unique(np.concatenate([first_of(near[(own[near] <= top) & (own[near] >= lowest(
                        top, floor))], own, ids, negatives) for top in set(tops[number])]))
                else:
                    places = np.flatnonzero((labels == groups[number]) & (ids != owners[number]))
                    places = first_of(places, own, ids, positives)
                anchor.append(np.full(len(places), owners[number]))
                score.append(own[places])
                found.append(ids[places])
        anchor, score, found = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (anchor, score, found))
        return pa.table({"anchor": anchor, "negated": -score, "kind": np.full(len(anchor), int(known), np.int32),
                         "id": found})

    left, right = grid(rows, anchors, *sizes)
    keys = "row_block", "anchor_block"
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, FOUND)


def lowest(top: int, floor: int) -> int:
    """The least whole score of at least ``floor`` percent of a positive's score."""
    return -(-floor * top // 100)


def by_anchor(found: DataFrame) -> DataFrame:
    """The secondary-sort shuffle: dealt by anchor, then by descending score, positives first, and id."""
    return found.repartition("anchor").sortWithinPartitions("anchor", "negated", "kind", "id")


def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, score, kind and id of sorted rows, one at a time."""
    for batch in batches:
        anchor, negated, kind, found = (column.to_pylist() for column in batch.columns)
        yield from zip(anchor, (-value for value in negated), kind, found)


PAIRS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def emit(rows: Iterator[tuple[int, int, int, int]], negatives: int, floor: int) -> Iterator[tuple]:
    """Negatives for each window, from rows in secondary-sort order."""
    current, windows = None, []
    for anchor, score, kind, found in rows:
        if anchor != current:
            current, windows = anchor, []
        if kind == 0:
            windows.append([found, score, 0])
            continue
        windows = [own for own in windows if own[2] < negatives and score >= lowest(own[1], floor)]
        for own in windows:
            own[2] += 1
            yield anchor, own[0], own[2], found, own[1], score


def mine_hard_negatives(rows: DataFrame, anchors: Column | str, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, floor: int = FLOOR) -> DataFrame:
    """Hard negatives for every positive of the rows that the condition ``anchors`` holds for.

    Components are multiplied by ``scale`` and rounded down before they are scored.
    ``rank`` numbers a positive's negatives from 1."""
    spark = rows.sparkSession
    ship_package(spark)
    usable = rows.where(all_finite(vector) & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(F.expr(anchors) if isinstance(anchors, str) else anchors, F.lit(False)).alias("asks"))
    usable = written(one_row_per_id(usable, "id"), "labelled_vectors")
    count, asking, width = usable.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    asked = usable.where("asks").select(F.col("id").alias("anchor"), F.col("label").alias("group"),
                                        F.col("vector").alias("query"))
    settings = (count, asking), width or 0, scale, positives, negatives, floor
    every = usable.drop("asks")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batched_rows(first_positives(stream(batches), positives), FOUND):
            yield batch

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched_rows(emit(stream(batches), negatives, floor), PAIRS)

    known = written(map_batches(by_anchor(search(every, asked, *settings)), best, FOUND), "positives")
    tops = known.groupBy("anchor").agg(F.collect_list(-F.col("negated")).alias("tops"))
    below = search(every, asked.join(tops, "anchor"), *settings)
    return map_batches(by_anchor(known.unionByName(below)), mined, PAIRS)


def first_positives(rows: Iterator[tuple[int, int, int, int]], count: int) -> Iterator[tuple]:
    current, taken = None, 0
    for anchor, score, kind, found in rows:
        current, taken = anchor, taken + 1 if anchor == current else 1
        if taken <= count:
            yield anchor, -score, kind, found


def batched_rows(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of a schema of longs and ints."""
    kinds = {"long": pa.int64(), "int": pa.int32()}
    fields = [part.split() for part in schema.split(", ")]
    arrow = pa.schema([(name, kinds[kind]) for name, kind in fields])
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), arrow)],
                                         schema=arrow)
