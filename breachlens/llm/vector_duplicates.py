"""Near-duplicate vectors by an epsilon grid order join.

Vectors are linked when their cosine is at least ``COSINE``, and a group is
everything reachable over links.  For vectors of length one that is the same as a
distance of at most epsilon, the root of 2 - 2 * COSINE.

The space of the leading principal directions is cut into cells of epsilon.  Sorted
by cell, the vectors form a sequence in which near ones mostly lie together.  The
sequence is cut into intervals, and pairs of intervals are joined from the whole
downwards: a pair whose boxes in that space are farther apart than epsilon holds no
link and is skipped with everything in it; any other is split.  Directions at right
angles never lengthen a distance, so no link is lost.  Spark splits down to
intervals of at most ``INTERVAL`` vectors, and a task goes on with each pair of them
in the same way, down to ``LEAF``.  There, two stretches so tight that all their
vectors must be links are counted whole, which spares large groups of copies the
comparison.  The others are compared by a matrix product in single precision, and
pairs close to the limit again in double precision.

A task returns no pairs: only each vector's number of links and the smallest id that
it reaches within the task.  Where vectors spread evenly in many dimensions few
intervals can be skipped, and the work grows with the square of their number.

Null and zero vectors and those with a null, NaN or infinite component link with
nothing and form groups of their own.  Rows without an id are left out, and of rows
with one id one counts, a usable one if there is any.  A short vector counts as filled
up with zeros.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, written
from breachlens.llm.near_duplicates import components
from breachlens.llm.vectors import all_finite, matrix, one_row_per_id
from breachlens.operators.ordering import number_rows
from breachlens.session import ship_package

COSINE = 0.9
#: Leading principal directions that the grid has.
DIRECTIONS = 8
#: Vectors of an interval, at most.
INTERVAL = 1 << 15
#: Intervals that even a small table is cut into, so that all cores take part.
LEAST_INTERVALS = 12
#: Intervals, or groups of them, that make up the next larger one.
FAN = 16
#: Vectors of the smallest stretches that a task compares.
LEAF = 512
#: Most tasks that pairs of intervals are dealt to.
TASKS = 1 << 13
#: Allowance for rounding, in distances between vectors of length one.
SLACK = 1e-6


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; the largest component is divided out first, so nothing overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def doubles(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal directions of all vectors, scaled to length one, as columns.

    Each task adds up the products of its vectors' components, and the sums are added up
    for each component, so only a matrix of the vectors' width comes back."""
    def products(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            units = np.pad(unit_rows(matrix(batch.column("vector"), width)), ((0, 0), (0, 1)), constant_values=1.0)
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), doubles(total)], ["component", "sums"])

    def added(table: pa.Table) -> pa.Table:
        return pa.table({"component": table.column("component")[:1],
                         "sums": doubles(matrix(table.column("sums"), width + 1).sum(axis=0, keepdims=True))})

    schema = "component long, sums array<double>"
    rows = map_batches(vectors.select("vector"), products, schema).groupBy("component").applyInArrow(added, schema)
    total = np.array([row["sums"] for row in sorted(rows.collect())])
    means = total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(means, means))[1][:, ::-1][:, :DIRECTIONS]


def projected(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``leading``, the vectors' coordinates along the principal directions."""
    def run(batches):
        for batch in batches:
            found = unit_rows(matrix(batch.column("vector"), len(directions))) @ directions
            yield pa.RecordBatch.from_arrays([*batch.columns, doubles(found)], [*batch.schema.names, "leading"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return map_batches(vectors, run, f"id long, vector {kind}, leading array<double>")


def boxes_of(rows: DataFrame, name: str, low: str, high: str, size: int) -> DataFrame:
    """The box around each interval: its least and greatest coordinates."""
    return rows.groupBy(name).agg(F.array(*[F.min(F.col(low)[k]) for k in range(size)]).alias("low"),
                                  F.array(*[F.max(F.col(high)[k]) for k in range(size)]).alias("high"))


def near_intervals(boxes: DataFrame, count: int, size: int, epsilon: float) -> DataFrame:
    """Pairs ``left`` <= ``right`` of intervals that may hold links, split from the whole sequence downwards."""
    levels = [boxes]
    while count > 1:
        count = -(-count // FAN)
        levels.append(boxes_of(levels[-1].withColumn("interval", F.floor(F.col("interval") / FAN)),
                               "interval", "low", "high", size))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "left long, right long")
    parts = F.sequence(F.lit(0), F.lit(FAN - 1))
    for level in reversed(levels[:-1]):
        ends = [level.select(F.col("interval").alias(side), F.col("low").alias(f"{side}_low"),
                             F.col("high").alias(f"{side}_high")) for side in ("left", "right")]
        gaps = [F.greatest(F.lit(0.0), F.col("left_low")[k] - F.col("right_high")[k],
                           F.col("right_low")[k] - F.col("left_high")[k]) for k in range(size)]
        pairs = (pairs.withColumn("part", F.explode(parts))
                 .select((F.col("left") * FAN + F.col("part")).alias("left"), "right")
                 .withColumn("part", F.explode(parts))
                 .select("left", (F.col("right") * FAN + F.col("part")).alias("right")).where("left <= right")
                 .join(ends[0], "left").join(ends[1], "right")
                 .where(sum(gap * gap for gap in gaps) <= (epsilon + SLACK) ** 2).select("left", "right"))
    return pairs


class Stretches:
    """A task's part of the sequence: links are counted and joined between stretches of it."""

    def __init__(self, units: np.ndarray, leading: np.ndarray, cosine: float):
        self.units, self.single, self.leading = units, units.astype(np.float32), leading
        self.cosine, self.epsilon = cosine, np.sqrt(2 - 2 * cosine)
        self.rounding = max(1e-5, 2e-7 * units.shape[1])
        self.links = np.zeros(len(units), np.int64)
        self.roots = np.arange(len(units))
        self.shapes: dict[tuple[int, int], tuple] = {}

    def shape(self, start: int, end: int) -> tuple:
        """Box in the leading directions, and centre and radius in all of them."""
        if (start, end) not in self.shapes:
            centre = self.units[start:end].mean(axis=0)
            radius = np.sqrt(((self.units[start:end] - centre) ** 2).sum(axis=1).max())
            leading = self.leading[start:end]
            self.shapes[start, end] = leading.min(axis=0), leading.max(axis=0), centre, radius
        return self.shapes[start, end]

    def join(self, one: tuple[int, int], other: tuple[int, int]) -> None:
        """Count the links between two stretches, which are the same or apart."""
        low, high, centre, radius = self.shape(*one)
        other_low, other_high, other_centre, other_radius = self.shape(*other)
        gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
        between, spread = np.linalg.norm(centre - other_centre), radius + other_radius
        if max(np.linalg.norm(gap), between - spread) > self.epsilon + SLACK:
            return
        if between + spread < self.epsilon - SLACK:
            self.links[slice(*one)] += other[1] - other[0] - (one == other)
            if one != other:
                self.links[slice(*other)] += one[1] - one[0]
            if (one[1] - one[0]) + (other[1] - other[0]) > 2 or one != other:
                self.unite(np.r_[slice(*one), slice(*other)])
            return
        longest = max(one, other, key=lambda span: span[1] - span[0])
        if longest[1] - longest[0] <= LEAF:
            self.compare(one, other)
            return
        middle = sum(longest) // 2
        halves = (longest[0], middle), (middle, longest[1])
        if one == other:
            self.join(halves[0], halves[0])
            self.join(*halves)
            self.join(halves[1], halves[1])
        else:
            for half in halves:
                self.join(half, other if longest == one else one)

    def compare(self, one: tuple[int, int], other: tuple[int, int]) -> None:
        cosines = self.single[slice(*one)] @ self.single[slice(*other)].T
        linked = cosines >= self.cosine - self.rounding
        if one == other:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        rows, columns = np.nonzero(linked & (cosines < self.cosine + self.rounding))
        for start in range(0, len(rows), 1 << 14):
            part = slice(start, start + (1 << 14))
            exact = (self.units[one[0] + rows[part]] * self.units[other[0] + columns[part]]).sum(axis=1)
            linked[rows[part], columns[part]] = exact >= self.cosine
        self.links[slice(*one)] += linked.sum(axis=1)
        if one != other:
            self.links[slice(*other)] += linked.sum(axis=0)
        for row in np.flatnonzero(linked.any(axis=1)).tolist():
            self.unite(np.append(other[0] + np.flatnonzero(linked[row]), one[0] + row))

    def unite(self, places: np.ndarray) -> None:
        roots = self.roots[places]
        if (roots != roots[0]).any():
            self.roots[np.isin(self.roots, roots)] = roots.min()


LINKS = "id long, links long, least long"


def join_intervals(members: DataFrame, width: int, cosine: float) -> DataFrame:
    """For each pair of intervals, the links that each of their vectors has there, and the least id it reaches."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        left, right = (table.column(side)[0].as_py() for side in ("left", "right"))
        intervals, ids = table.column("interval").to_numpy(), table.column("id").to_numpy()
        stretches = Stretches(unit_rows(matrix(table.column("vector"), width)),
                              matrix(table.column("leading"), len(table.column("leading")[0])), cosine)
        cut = int((intervals == left).sum())
        stretches.join((0, cut), (0, cut) if left == right else (cut, len(ids)))
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, stretches.roots, ids)
        found = stretches.links > 0
        return pa.table({"id": ids[found], "links": stretches.links[found], "least": least[stretches.roots[found]]})

    return members.groupBy("left", "right").applyInArrow(run, LINKS)


def linked_vectors(usable: DataFrame, cosine: float) -> DataFrame:
    """``LINKS`` rows of all pairs of intervals; a vector without links has none."""
    spark = usable.sparkSession
    count, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if count < 2:
        return spark.createDataFrame([], LINKS)
    epsilon = float(np.sqrt(2 - 2 * cosine))
    directions = principal_directions(usable, width)
    size = directions.shape[1]
    length = min(INTERVAL, -(-count // LEAST_INTERVALS))
    order = [F.transform("leading", lambda x: F.floor(x / epsilon)), F.col("leading"), F.col("id")]
    placed = number_rows(projected(usable, directions), [], order, "place", "grid_order")
    placed = written(placed.withColumn("interval", F.floor(F.col("place") / length)), "intervals")
    boxes = written(boxes_of(placed, "interval", "leading", "leading", size), "boxes")
    pairs = written(near_intervals(boxes, -(-count // length), size, epsilon), "interval_pairs")
    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("left", "right"))))
    members = placed.join(sides, "interval").repartition(min(TASKS, pairs.count()), "left", "right")
    return written(join_intervals(members, width, cosine), "vector_links")


def group_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  cosine: float = COSINE) -> DataFrame:
    """One row per vector: its id, number of links, group (the smallest id in it) and whether it is kept."""
    ship_package(vectors.sparkSession)
    usable = all_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = written(one_row_per_id(vectors.select(F.col(key).cast("long").alias("id"), (~usable).alias("barred"),
                                                 F.col(vector).alias("vector")), "id"), "vectors")
    links = linked_vectors(rows.where("not barred").select("id", "vector"), cosine)
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    roots = components(links.where("id != least").select(F.col("id").alias("bits"), F.col("least").alias("other")),
                       "vector_groups").select(F.col("bits").alias("id"), "root")
    component = F.coalesce("root", "id")
    return rows.select("id").join(counts, "id", "left").join(roots, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return group_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
