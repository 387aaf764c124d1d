"""How many hours each input adds to a predicted resolution time, and how much each
selected feature matters to the forest.

In each tree a record passes from the root to a leaf.  Every node on the way has its
own prediction, the mean label of the training rows that reached it.  The step from one
node to the next is credited to the feature tested there, so a prediction is the mean
of the roots' predictions plus the credits of all features, averaged over the trees.

The forest's nodes are read from the saved model.  There are at most trees times
2 ** (depth + 1) of them, whatever the number of training rows, so every task gets them all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from breachlens.models.resolution import TrainedModel, feature_name, forest_inputs, forest_reading
from breachlens.schemas import FEATURE_COLUMNS
from breachlens.session import ship_package


class Forest:
    """The nodes of all trees in one row of arrays; a leaf leads to itself."""

    def __init__(self, nodes: list, fields: np.ndarray):
        places = {(row["treeID"], row["id"]): place for place, row in enumerate(nodes)}
        self.roots = [place for place, row in enumerate(nodes) if row["id"] == 0]
        self.values = np.array([row["prediction"] for row in nodes])
        self.left, self.right = (np.array([places.get((row["treeID"], row[side]), place)
                                           for place, row in enumerate(nodes)]) for side in ("leftChild", "rightChild"))
        self.feature = np.array([max(row["featureIndex"], 0) for row in nodes])
        # a digit of a category's number is tested for being one of some, a number for being no greater
        self.grouped = np.array([row["numCategories"] > 0 for row in nodes])
        self.limit = np.array([row["limits"][0] if row["limits"] and row["numCategories"] <= 0 else 0.0 for row in nodes])
        self.members = np.array([sum(1 << int(value) for value in row["limits"]) if row["numCategories"] > 0 else 0
                                 for row in nodes], dtype=np.int64)
        self.fields = fields
        self.baseline = float(self.values[self.roots].mean())

    def credits(self, rows: np.ndarray) -> np.ndarray:
        """Hours credited to each field for rows of the model's selected features."""
        total, number = np.zeros((len(rows), len(FEATURE_COLUMNS))), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (self.left[at] != at).any():
                tested = self.feature[at]
                value, grouped = rows[number, tested], self.grouped[at]
                is_member = self.members[at] >> np.where(grouped, value, 0).astype(np.int64) & 1 == 1
                onward = np.where(np.where(grouped, is_member, value <= self.limit[at]), self.left[at], self.right[at])
                total[number, self.fields[tested]] += self.values[onward] - self.values[at]
                at = onward
        return total / len(self.roots)


def read_nodes(spark: SparkSession, trained: TrainedModel) -> list[Row]:
    nodes = spark.read.parquet(f"{trained.artifact_dir}/pipeline/stages/*_RandomForestRegressor_*/data")
    split = F.col("nodeData.split")
    return nodes.select("treeID", *[f"nodeData.{name}" for name in (
        "id", "prediction", "gain", "rawCount", "leftChild", "rightChild")],
        split["featureIndex"].alias("featureIndex"), split["numCategories"].alias("numCategories"),
        split["leftCategoriesOrThreshold"].alias("limits")).collect()


def feature_importance(spark: SparkSession, trained: TrainedModel) -> list[tuple[str, float]]:
    """Share of each selected feature in what the splits gain, each tree counting alike.
    A split that asks for several values of a category counts for them in equal parts."""
    names = [{feature_name(field, value): digit for value, digit in (values or {None: 0}).items()}
             for field, values in forest_inputs(trained.pipeline)]
    trees = defaultdict(Counter)
    for node in read_nodes(spark, trained):
        if node["leftChild"] < 0:
            continue
        asked = names[node["featureIndex"]]
        if node["numCategories"] > 0:
            left = {int(value) for value in node["limits"]}
            # values that were not selected have the digit 0, so the other side has the values asked for
            asked = [name for name, digit in asked.items() if (digit in left) != (0 in left)]
        for name in asked:
            trees[node["treeID"]][name] += node["gain"] * node["rawCount"] / len(asked)
    total = dict.fromkeys((name for own in names for name in own), 0.0)
    for gains in trees.values():
        for name, gain in gains.items():
            total[name] += gain / gains.total() / len(trees)
    return list(total.items())


def read_forest(trained: TrainedModel, frame: DataFrame) -> Forest:
    fields = [FEATURE_COLUMNS.index(field) for field, _ in forest_inputs(trained.pipeline)]
    return Forest(read_nodes(frame.sparkSession, trained), np.array(fields))


def explain_predictions(trained: TrainedModel, features: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per record and feature with the hours it adds to or takes from the prediction."""
    ship_package(features.sparkSession)
    forest = features.sparkSession.sparkContext.broadcast(read_forest(trained, features))
    encoded = forest_reading(trained.pipeline).transform(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                hours = forest.value.credits(values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(list(hours), pa.list_(pa.float64()))], ["id", "hours"])

    hours = encoded.select(F.col(key).alias("id"), vector_to_array("features").alias("features")).mapInArrow(
        run, "id long, hours array<double>")
    pairs = F.arrays_zip(F.array(*map(F.lit, FEATURE_COLUMNS)).alias("feature"), F.col("hours").alias("hours"))
    return hours.select(F.col("id").alias(key), F.inline(pairs).alias("feature", "contribution_hours"),
                        F.lit(forest.value.baseline).alias("baseline_hours"))
