"""Risk profiles by k-means over loss, reach and resolution time.

Each labelled cleaned incident is the point (ln(1 + loss), ln(1 + users),
ln(1 + hours)), standardised to mean 0 and population standard deviation 1.
MLlib's k-means (k-means|| initialisation) finds the clusters; exact Lloyd
steps, each one pass with a k-row aggregate, then run until the centres stop
moving, so every incident is at its nearest centre and every centre is the
mean of its incidents.  Profiles are numbered by ascending centre loss.
Centres and standardisation are saved as a small table for scoring new
records, which is the only state that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.time import utc_month
from breachlens.session import ship_package

COORDINATES = ["loss", "users", "hours"]
#: Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-9


@dataclass
class ProfileModel:
    means: list[float]
    stds: list[float]
    centres: list[list[float]]

    def names(self) -> list[str]:
        return [f"Profile {i}" for i in range(len(self.centres))]


def raw_coordinates(df: DataFrame, with_hours: bool = True) -> list[Column]:
    cols = [F.log1p(F.col("financial_loss_million")).alias("loss"),
            F.log1p(F.col("affected_users").cast("double")).alias("users")]
    if with_hours:
        cols.append(F.log1p(F.col("resolution_time_hours")).alias("hours"))
    return cols


def standardised_points(cleaned: DataFrame) -> tuple[DataFrame, list[float], list[float]]:
    raw = cleaned.where(F.col("resolution_time_hours").isNotNull()).select("incident_id", *raw_coordinates(cleaned))
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in COORDINATES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in COORDINATES]).collect()[0]
    means = [float(stats[f"m_{c}"]) for c in COORDINATES]
    stds = [float(stats[f"s_{c}"]) or 1.0 for c in COORDINATES]
    points = raw.select("incident_id", *[((F.col(c) - m) / s).alias(c) for c, m, s in zip(COORDINATES, means, stds)])
    return points, means, stds


def nearest(centres: list[list[float]], coords: list[str]) -> Column:
    """Index of the nearest centre (squared Euclidean); a tie goes to the smaller index."""
    candidates = []
    for k, centre in enumerate(centres):
        dist = sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(coords, centre))
        candidates.append(F.struct(dist.alias("d"), F.lit(k).alias("k")))
    return F.array_min(F.array(*candidates))["k"]


def _means(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Mean of the points nearest to each centre.  A centre without points moves
    to the point that lies farthest from its own centre."""
    rows = (points.withColumn("k", nearest(centres, COORDINATES)).groupBy("k")
            .agg(*[F.avg(c).alias(c) for c in COORDINATES], F.count(F.lit(1)).alias("n")).collect())
    found = {r["k"]: [r[c] for c in COORDINATES] for r in rows}
    empty = [k for k in range(len(centres)) if k not in found]
    if empty:
        distance = F.least(*[sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(COORDINATES, centre))
                             for centre in centres])
        farthest = points.select(*COORDINATES, distance.alias("d")).distinct().orderBy(
            F.desc("d"), *COORDINATES).limit(len(empty)).collect()
        if len(farthest) < len(empty) or farthest[-1]["d"] == 0:
            raise ValueError(f"fewer than {len(centres)} different incidents to cluster")
        found |= {k: [row[c] for c in COORDINATES] for k, row in zip(empty, farthest)}
    return [found[k] for k in range(len(centres))]


def refine(points: DataFrame, centres: list[list[float]], max_passes: int = 10_000) -> list[list[float]]:
    """Exact Lloyd steps until the centres settle; an error if they do not."""
    for _ in range(max_passes):
        updated = _means(points, centres)
        moved = max(abs(a - b) for old, new in zip(centres, updated) for a, b in zip(old, new))
        centres = updated
        if moved < SETTLED:
            return centres
    raise RuntimeError(f"risk profiles did not settle in {max_passes} passes")


def fit_profiles(cleaned: DataFrame, k: int = 4, seed: int = 42) -> ProfileModel:
    points, means, stds = standardised_points(cleaned)
    points = points.select(*COORDINATES)
    # MLlib would keep a larger copy of its own of vectors that are not persisted
    vectors = VectorAssembler(inputCols=COORDINATES, outputCol="features").transform(points).select("features").persist()
    km = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features").fit(vectors)
    vectors.unpersist()
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    points = points.persist()
    centres = refine(points, centres)
    points.unpersist()
    centres.sort(key=lambda c: c[0])
    return ProfileModel(means, stds, centres)


def assign_profiles(cleaned: DataFrame, model: ProfileModel, keep=("incident_id",)) -> DataFrame:
    points = _points_with(cleaned, model, keep)
    names = F.array(*[F.lit(n) for n in model.names()])
    k = nearest(model.centres, COORDINATES)
    return points.select(*keep, k.cast("int").alias("risk_profile_id"),
                         F.element_at(names, k + 1).alias("risk_profile_name"))


def _points_with(cleaned: DataFrame, model: ProfileModel, keep) -> DataFrame:
    raw = cleaned.where(F.col("resolution_time_hours").isNotNull()).select(*keep, *raw_coordinates(cleaned))
    return raw.select(*keep, *[((F.col(c) - m) / s).alias(c)
                               for c, m, s in zip(COORDINATES, model.means, model.stds)])


def profile_drift_by_month(cleaned: DataFrame, model: ProfileModel) -> DataFrame:
    """Each month's incidents per fitted profile, profiles without any included."""
    placed = assign_profiles(cleaned, model, keep=("reported_at",))
    profiles = range(len(model.centres))
    counts = placed.groupBy(utc_month("reported_at").alias("month")).agg(
        F.count(F.lit(1)).alias("month_incidents"),
        *[F.count_if(F.col("risk_profile_id") == k).alias(f"in_{k}") for k in profiles])
    rows = F.array(*[F.struct(F.lit(k).alias("risk_profile_id"), F.col(f"in_{k}").alias("incident_count"))
                     for k in profiles])
    return counts.select("month", "month_incidents", F.inline(rows)).select(
        "month", "risk_profile_id", "incident_count", "month_incidents",
        (F.col("incident_count") / F.col("month_incidents")).alias("share"))


def nearest_profile(records: DataFrame, model: ProfileModel, key: str) -> DataFrame:
    """Profile of records without hours: nearest centre on loss and users only."""
    coords = COORDINATES[:2]
    pts = records.select(key, *[((c - m) / s).alias(n) for c, n, m, s in
                                zip(raw_coordinates(records, with_hours=False), coords, model.means, model.stds)])
    two_d = [c[:2] for c in model.centres]
    return pts.select(key, nearest(two_d, coords).cast("int").alias("risk_profile_id"))


def profile_model_table(spark: SparkSession, model: ProfileModel) -> DataFrame:
    rows = [(i, name, *centre, *model.means, *model.stds)
            for i, (name, centre) in enumerate(zip(model.names(), model.centres))]
    cols = ["risk_profile_id", "risk_profile_name", *[f"centre_{c}" for c in COORDINATES],
            *[f"mean_{c}" for c in COORDINATES], *[f"std_{c}" for c in COORDINATES]]
    return spark.createDataFrame(rows, cols)


def profile_model_from_table(table: DataFrame) -> ProfileModel:
    rows = sorted(table.collect(), key=lambda r: r["risk_profile_id"])
    means = [rows[0][f"mean_{c}"] for c in COORDINATES]
    stds = [rows[0][f"std_{c}"] for c in COORDINATES]
    return ProfileModel(means, stds, [[r[f"centre_{c}"] for c in COORDINATES] for r in rows])


def nearest_totals(points: DataFrame, clusterings: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each clustering, a row per centre: the sums of the coordinates of the points
    nearest to it, their number and their squared distances.  One pass serves all."""
    ship_package(points.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(centres), 5)) for k, centres in clusterings.items()}
        for batch in batches:
            values = [batch.column(c).to_numpy() for c in COORDINATES]
            for k, centres in clusterings.items():
                gaps = np.stack([sum((own - at) ** 2 for own, at in zip(values, centre)) for centre in centres])
                found = gaps.argmin(axis=0)
                totals[k] += np.stack([np.bincount(found, own, len(centres)) for own in (
                    *values, np.ones(len(found)), gaps.min(axis=0))], axis=1)
        places = [(k, place) for k, own in totals.items() for place in range(len(own))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (*zip(*places), *np.concatenate(list(totals.values())).T)], names)

    figures = [*COORDINATES, "points", "squares"]
    names = ["k", "place", *figures]
    parts = points.select(*COORDINATES).mapInArrow(run, "k long, place long, " + ", ".join(f"{c} double" for c in figures))
    rows = parts.groupBy("k", "place").agg(*[F.sum(c).alias(c) for c in figures]).collect()
    found = {k: np.zeros((len(centres), 5)) for k, centres in clusterings.items()}
    for row in rows:
        found[row["k"]][row["place"]] = [row[c] for c in figures]
    return found


def settle_together(points: DataFrame, clusterings: dict[int, np.ndarray], max_passes: int = 100,
                    tolerance: float = 1e-4) -> dict[int, np.ndarray]:
    """Lloyd steps for several clusterings at once, each until its centres move no more
    than ``tolerance``.  A centre without points stays where it is."""
    moving, settled = dict(clusterings), {}
    for _ in range(max_passes):
        for k, totals in nearest_totals(points, moving).items():
            number = totals[:, 3:4]
            centres = np.where(number > 0, totals[:, :3] / np.maximum(number, 1), moving[k])
            if np.sqrt(((centres - moving[k]) ** 2).sum(axis=1)).max() <= tolerance:
                settled[k] = centres
                del moving[k]
            else:
                moving[k] = centres
        if not moving:
            break
    return settled | moving


def compare_profile_counts(cleaned: DataFrame, ks=range(2, 9), seed: int = 42) -> list[tuple[int, float, float, int]]:
    """(k, within-cluster sum of squares, silhouette, smallest cluster size) per k.
    MLlib places the first centres of each clustering; then all move in the same passes."""
    points = standardised_points(cleaned)[0].select(*COORDINATES)
    vectors = VectorAssembler(inputCols=COORDINATES, outputCol="features").transform(points).persist()
    first = {k: np.array(KMeans(k=k, seed=seed, maxIter=1, featuresCol="features").fit(vectors).clusterCenters())
             for k in ks}
    centres = settle_together(vectors, first)
    totals = nearest_totals(vectors, centres)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction")
    out = []
    for k in ks:
        predictions = vectors.select("features", nearest(centres[k].tolist(), COORDINATES).cast("double").alias("prediction"))
        _, _, _, sizes, squares = totals[k].T
        out.append((k, float(squares.sum()), float(evaluator.evaluate(predictions)), int(sizes.min())))
    vectors.unpersist()
    return out
