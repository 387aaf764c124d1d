"""The random-forest model of incident resolution hours.

Training rows are the cleaned, labelled incidents with the ten features the
scoring path derives from a request.  The pipeline one-hot encodes the six
categories (values sorted by code point; a value never seen in training
encodes as all zeros), keeps the top 60 percent of features by F-test
against the label, and fits 80 trees of depth at most 8 over all features
at every split.  Encoder and selector are fitted on the training rows only.

The trees read the selected values of a category as a number with few digits: a value's
place among them, the most frequent first, or zero for any other value.  A split asks
whether a digit is one of some.  Thousands of columns with a single one among zeros would
say the same, but every node of every tree would have to add up each of them.

The forest gets its rows in the order of a single tree's leaves.  Its trees resemble
that one, so rows that follow each other add to the same few nodes, whose sums stay in
the processor's cache.
"""

from __future__ import annotations

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from breachlens.functions.numeric import served_hours
from breachlens.operators.cleaning import unpivot_categories
from breachlens.operators.requests import record_features
from breachlens.operators.scoring import prediction_columns
from breachlens.schemas import CATEGORY_FIELDS, LABEL, NUMERIC_FEATURES

TEST_PERCENT = 20
SPLIT_SEED = 42
#: Values of a digit of a category's number, as many as the forest has bins.
DIGIT_VALUES = 32


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 80
    max_depth: int = 8
    selection_percentile: int = 60
    seed: int = 42


def split_column(key: str = "incident_id", test_percent: int = TEST_PERCENT, seed: int = SPLIT_SEED):
    """'train' or 'test' from a hash of the key alone, so an incident always
    lands on the same side whatever the partitioning or run."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def labelled(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col(LABEL).isNotNull())


def split_train_test(cleaned: DataFrame) -> DataFrame:
    return labelled(cleaned).select("incident_id", split_column().alias("split"))


def training_frame(cleaned: DataFrame) -> DataFrame:
    """Labelled incidents with their ten features, the label and the split."""
    return record_features(labelled(cleaned), keep=["incident_id", LABEL]).withColumn("split", split_column())


def category_vocabulary(cleaned: DataFrame) -> DataFrame:
    """(field, value, slot, incident_count) of the labelled cleaned incidents;
    slots number a field's values from 0 in code-point order."""
    counts = (unpivot_categories(labelled(cleaned)).groupBy("field", "value")
              .agg(F.count(F.lit(1)).alias("incident_count")))
    slot = F.row_number().over(Window.partitionBy("field").orderBy("value")) - 1
    return counts.select("field", "value", slot.cast("int").alias("slot"), "incident_count")


class ResolutionPipeline:
    """Encoder, selector and forest, each fitted on what the one before it found."""

    def __init__(self, params: ForestParams):
        indexer = StringIndexer(inputCols=CATEGORY_FIELDS, outputCols=[f"{c}__index" for c in CATEGORY_FIELDS],
                                handleInvalid="keep", stringOrderType="alphabetAsc")
        encoder = OneHotEncoder(inputCols=[f"{c}__index" for c in CATEGORY_FIELDS],
                                outputCols=[f"{c}__onehot" for c in CATEGORY_FIELDS], dropLast=True)
        assembler = VectorAssembler(inputCols=[f"{c}__onehot" for c in CATEGORY_FIELDS] + NUMERIC_FEATURES,
                                    outputCol="candidate_features")
        self.encoding = Pipeline(stages=[indexer, encoder, assembler])
        self.percentile = params.selection_percentile
        self.forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, predictionCol="raw_prediction",
                                            numTrees=params.num_trees, maxDepth=params.max_depth,
                                            featureSubsetStrategy="all", seed=params.seed, cacheNodeIds=True)

    def fit(self, rows: DataFrame) -> PipelineModel:
        found = relevance(rows)
        # the encoder learns the values of each category, which are known by now; the rows need not be read again
        values = zip_longest(*[[value for own, value in found if own == field] for field in CATEGORY_FIELDS])
        numbers = [0.0] * len(NUMERIC_FEATURES)
        known = rows.sparkSession.createDataFrame([(*own, *numbers) for own in values], ", ".join(
            [*[f"{c} string" for c in CATEGORY_FIELDS], *[f"{c} double" for c in NUMERIC_FEATURES]]))
        encoding = self.encoding.fit(known)
        candidates = candidate_features(encoding)
        ranked = sorted(range(len(candidates)), key=lambda i: (-found[candidates[i]][0], i))
        chosen = sorted(ranked[:len(candidates) * self.percentile // 100])
        selector = VectorSlicer(inputCol="candidate_features", outputCol="selected_features", indices=chosen)
        # a digit has no more values than there are rows, also when a forest is fitted on folds of these
        base = max(2, min(DIGIT_VALUES, rows.count() // 3 + 1))
        frequent = sorted((candidates[i] for i in chosen), key=lambda own: -found[own][1])
        reading = PipelineModel(stages=numbering(frequent, base))
        read = reading.transform(rows).select("incident_id", "features", LABEL).persist()
        tree = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=self.forest.getMaxDepth()).fit(read)
        ordered = by_leaf(tree, read).persist()
        forest = self.forest.fit(ordered)
        ordered.unpersist()
        read.unpersist()
        return PipelineModel(stages=[*encoding.stages, selector, *reading.stages, forest])


def build_pipeline(params: ForestParams = ForestParams()) -> ResolutionPipeline:
    return ResolutionPipeline(params)


def by_leaf(tree: DecisionTreeRegressionModel, read: DataFrame) -> DataFrame:
    """The same rows in the same parts, each part in the order of the tree's leaves."""
    found = tree.copy().setLeafCol("leaf").setPredictionCol("").transform(read)
    return found.sortWithinPartitions("leaf", "incident_id").select(*read.columns)


def relevance(rows: DataFrame) -> dict[tuple[str, str | None], tuple[float, int]]:
    """Squared correlation with the label, by which an F-test ranks, and number of rows of
    each category value and numeric feature.  The correlation of a value's column of ones
    and zeros follows from the mean label of its rows, so no such column is read."""
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean"), F.var_pop(LABEL).alias("variance"),
                     *[F.struct(F.covar_pop(name, LABEL).alias("shared"), F.var_pop(name).alias("own")).alias(name)
                       for name in NUMERIC_FEATURES]).first()
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in CATEGORY_FIELDS])
    values = rows.select(LABEL, F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean")).collect()
    found = defaultdict(lambda: (0.0, 0))
    for own in values:
        spread_out = (1 - own["rows"] / total["rows"]) * total["rows"] * total["variance"]
        found[own["field"], own["value"]] = (
            own["rows"] * (own["mean"] - total["mean"]) ** 2 / spread_out if spread_out > 0 else 0.0, own["rows"])
    for name in NUMERIC_FEATURES:
        both = total[name]["own"] * total["variance"]
        found[name, None] = (total[name]["shared"] ** 2 / both if both > 0 else 0.0, total["rows"])
    return found


def numbering(chosen: list[tuple[str, str | None]], base: int) -> list[Transformer]:
    """Stages that number the selected values of each category from 1 in the given order, with
    0 for all others, and put the numbers' digits before the selected numeric features."""
    labels = {field: [value for own, value in chosen if own == field] for field in CATEGORY_FIELDS}
    labels = {field: values for field, values in labels.items() if values}
    places = [StringIndexerModel.from_labels(values, field, f"{field}__place", handleInvalid="keep")
              for field, values in labels.items()]
    digits = {}
    for field, values in labels.items():
        weight = 1
        while weight <= len(values):
            number = f"CAST(({field}__place + 1) % {len(values) + 1} AS BIGINT)"
            digits[f"{field}__digit{weight}"] = (f"{number} DIV {weight} % {base}", min(base, len(values) // weight + 1))
            weight *= base
    split = SQLTransformer(statement="SELECT " + ", ".join(
        ["*", *[f"{digit} AS {name}" for name, (digit, _) in digits.items()]]) + " FROM __THIS__")
    # tell the forest that digits are categories and not amounts
    # (one stage for all digits of a size, since a saved model is written and read stage by stage)
    sizes = defaultdict(list)
    for name, (_, size) in digits.items():
        sizes[size].append(name)
    marked = [StringIndexerModel.from_arrays_of_labels([[str(digit) for digit in range(size)]] * len(names), names,
                                                       [f"{name}__category" for name in names])
              for size, names in sizes.items()]
    columns = [f"{name}__category" for name in digits] + [name for name in NUMERIC_FEATURES if (name, None) in chosen]
    return [*places, split, *marked, VectorAssembler(inputCols=columns, outputCol="features")]


#: Place of the fitted selector among the stages.
SELECTOR = 3


def candidate_features(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Field and value of each encoded category slot, then the numeric features without a value."""
    slots = [(field, value) for field, values in zip(CATEGORY_FIELDS, model.stages[0].labelsArray) for value in values]
    return slots + [(name, None) for name in NUMERIC_FEATURES]


def feature_name(field: str, value: str | None) -> str:
    return field if value is None else f"{field}={value}"


def candidate_feature_names(model: PipelineModel) -> list[str]:
    """Names of the encoded features in vector order: 'field=value' per slot, then the numeric features."""
    return [feature_name(*own) for own in candidate_features(model)]


def selected_indices(model: PipelineModel) -> list[int]:
    return list(model.stages[SELECTOR].getIndices())


def forest_inputs(model: PipelineModel) -> list[tuple[str, dict[str, int]]]:
    """Field of each number that the forest reads and, if it is a digit of a category's number,
    the digit that each selected value has.  A numeric feature has no values."""
    stages = [stage for stage in model.stages[SELECTOR + 1:-2] if isinstance(stage, StringIndexerModel)]
    places = {stage.getInputCol(): stage.labels for stage in stages if not stage.isSet("inputCols")}
    digits = {output: (column, len(labels)) for stage in stages if stage.isSet("inputCols")
              for column, output, labels in zip(stage.getInputCols(), stage.getOutputCols(), stage.labelsArray)}
    base = max((size for _, size in digits.values()), default=0)
    inputs = []
    for column in model.stages[-2].getInputCols():
        if column in digits:
            field, weight = digits[column][0].split("__digit")
            inputs.append((field, {value: number // int(weight) % base for number, value in enumerate(places[field], 1)}))
        else:
            inputs.append((column, {}))
    return inputs


def forest_of(model: PipelineModel):
    return model.stages[-1]


def forest_reading(model: PipelineModel) -> PipelineModel:
    """The stages that make the forest's inputs.  Those before them encode and select the
    candidates; planning their thousands of columns would take longer than scoring."""
    return PipelineModel(stages=model.stages[SELECTOR + 1:-1])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Append ``raw_prediction``; the helper columns of the pipeline are dropped."""
    out = forest_of(model).transform(forest_reading(model).transform(features))
    return out.select(*features.columns, "raw_prediction")


def accuracy(scored: DataFrame, *more: Column) -> DataFrame:
    """Errors of the raw predictions, with ``more`` aggregates beside them."""
    e = F.col("raw_prediction") - F.col(LABEL)
    sst = F.var_pop(LABEL) * F.count(F.lit(1))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.when(sst != 0, 1 - F.sum(e * e) / sst).alias("r2"), *more)


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    metrics: dict
    artifact_dir: str
    model_id: str


def spread(frame: DataFrame) -> DataFrame:
    """Deal rows evenly to all cores.  Every level of the forest waits for the slowest
    part of the rows, and small tables would otherwise lie in very few parts.  A number of
    parts that the cores divide leaves none of them idle while the last parts are read."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(math.ceil(max(1, frame.rdd.getNumPartitions()) / cores) * cores, "incident_id")


def train(frame: DataFrame, params: ForestParams = ForestParams()) -> tuple[PipelineModel, dict]:
    """Fit on the training rows; evaluate raw predictions on the test rows."""
    train_rows = spread(frame.where(F.col("split") == "train")).persist()
    test_rows = frame.where(F.col("split") == "test")
    model = build_pipeline(params).fit(train_rows)
    result = accuracy(score(model, test_rows)).collect()[0]
    metrics = {
        "rmse": result["rmse"], "mae": result["mae"], "r2": result["r2"],
        "training_rows": train_rows.count(), "testing_rows": result["rows"],
    }
    train_rows.unpersist()
    return model, metrics


FUTURE_YEARS = ("test_year int, training_rows bigint, testing_rows bigint, rmse double, mae double, r2 double, "
                "baseline_rmse double")


def evaluate_year(frame: DataFrame, year: int, params: ForestParams = ForestParams()) -> Row:
    """Fit encoder, selector and forest on the labelled incidents before ``year`` and
    test them on those of ``year``.  The baseline predicts the mean training label."""
    own_year = F.col("years_since_2015") + 2015
    earlier = spread(frame.where(own_year < year)).persist()
    known = earlier.agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean")).first()
    scored = score(build_pipeline(params).fit(earlier), frame.where(own_year == year))
    miss = F.col(LABEL) - F.lit(known["mean"])
    result = accuracy(scored, F.sqrt(F.avg(miss * miss)).alias("baseline_rmse")).first()
    earlier.unpersist()
    return Row(test_year=year, training_rows=known["rows"], testing_rows=result["rows"], rmse=result["rmse"],
               mae=result["mae"], r2=result["r2"], baseline_rmse=result["baseline_rmse"])


def evaluate_on_future_years(frame: DataFrame, params: ForestParams = ForestParams(), parallelism: int = 4) -> list[Row]:
    """``evaluate_year`` for each year with labelled incidents but the first.  A few
    years are fitted at once, since small forests leave cores idle between levels."""
    years = sorted(row[0] + 2015 for row in frame.select("years_since_2015").distinct().collect())
    fit = inheritable_thread_target(frame.sparkSession)(lambda year: evaluate_year(frame, year, params))
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(fit, years[1:]))


def metadata_record(metrics: dict, params: ForestParams, source_data: str) -> dict:
    """The ten-key metadata published with a model."""
    return {
        "rmse": metrics["rmse"], "mae": metrics["mae"], "r2": metrics["r2"],
        "training_rows": metrics["training_rows"], "testing_rows": metrics["testing_rows"],
        "serving_model": "random forest regressor", "n_estimators": params.num_trees,
        "max_depth": params.max_depth, "feature_selection_percentile": params.selection_percentile,
        "source_data": source_data,
    }


def score_features(model: PipelineModel | None, features: DataFrame, keep: list[str]) -> DataFrame:
    """Served predictions for rows of the ten features.  Refuses to plan
    anything without a loaded model."""
    if model is None:
        raise RuntimeError("no resolution model is loaded; refusing to score")
    scored = score(model, features)
    return scored.select(*keep, "raw_prediction", *prediction_columns(F.col("raw_prediction")))


CALIBRATION_SEED = 43


def predict_ranges(model: PipelineModel, requests: DataFrame, test_rows: DataFrame, cover: float = 0.9) -> DataFrame:
    """Ranges that hold the true hours in a share ``cover`` of cases, for the requests and, as
    proof, for incidents that had no part in fitting the model or setting the ranges.

    Half of the test incidents, told by a hash of their id, set the width: the miss that a
    share ``cover`` of them stay within, counted for one more incident than there are, which
    makes the promise hold for new cases whatever the model is like."""
    def scored(rows: DataFrame, source: str, key: str, *more: str) -> DataFrame:
        return score(model, rows).select(F.lit(source).alias("source"), F.col(key).alias("id"),
                                         served_hours(F.col("raw_prediction")).alias("predicted_hours"), *more)

    tested = scored(test_rows, "incident", "incident_id", LABEL)
    sets_width = F.pmod(F.xxhash64(F.lit(CALIBRATION_SEED), F.col("id")), F.lit(2)) == 0
    misses = tested.where(sets_width).select(F.abs(F.col(LABEL) - F.col("predicted_hours")).alias("miss"))
    count = misses.count()
    level = min(1.0, math.ceil((count + 1) * cover) / max(count, 1))
    width = misses.agg(F.percentile("miss", F.lit(level))).first()[0] or 0.0
    both = scored(requests, "request", "request_id").unionByName(tested.where(~sets_width).drop(LABEL))
    return both.select("source", "id", F.greatest(F.col("predicted_hours") - width, F.lit(0.0)).alias("lower_hours"),
                       "predicted_hours", (F.col("predicted_hours") + width).alias("upper_hours"))


def select_features_table(model: PipelineModel) -> list[tuple[str, bool]]:
    chosen = set(selected_indices(model))
    return [(name, i in chosen) for i, name in enumerate(candidate_feature_names(model))]


def fold_column(num_folds: int = 3, seed: int = 7):
    return F.pmod(F.xxhash64(F.lit(seed), F.col("incident_id")), F.lit(num_folds)).cast("int")


def tune_forest_cv(model: PipelineModel, frame: DataFrame, trees=(40, 80, 120), depths=(4, 8, 12),
                   num_folds: int = 3, seed: int = 42, parallelism: int = 3) -> list[tuple[int, int, float]]:
    """Mean validation RMSE over hash-assigned folds of the training rows for
    each (trees, depth), on the trained model's encoded and selected features.
    Every setting sees the same folds.  The largest forest of a fold holds the others."""
    from breachlens.models.smaller_forests import errors_by_size
    rows = forest_reading(model).transform(frame.where(F.col("split") == "train")).select(
        "features", LABEL, fold_column(num_folds).alias("fold")).persist()
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, featureSubsetStrategy="all", seed=seed,
                                   numTrees=max(trees), maxDepth=max(depths))

    def validate(fold: int) -> dict[tuple[int, int], float]:
        fitted = forest.fit(rows.where(F.col("fold") != fold))
        return errors_by_size(fitted, rows.where(F.col("fold") == fold), LABEL, list(trees), list(depths))

    with ThreadPoolExecutor(parallelism) as pool:
        found = list(pool.map(inheritable_thread_target(rows.sparkSession)(validate), range(num_folds)))
    rows.unpersist()
    return [(number, depth, sum(own[number, depth] for own in found) / num_folds) for number in trees for depth in depths]


# Reference SQL (DuckDB, over the raw tables as views) ---------------------------------------

def _vocabulary_sql() -> str:
    from breachlens.operators.cleaning import with_cleaned
    return with_cleaned("""
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS slot,
  count AS incident_count
FROM (
  SELECT field, value, count(*) AS count FROM (
    UNPIVOT (SELECT country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism
             FROM cleaned WHERE resolution_time_hours IS NOT NULL)
    ON country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism
    INTO NAME field VALUE value)
  GROUP BY field, value)
""")


CATEGORY_VOCABULARY_SQL = _vocabulary_sql()
