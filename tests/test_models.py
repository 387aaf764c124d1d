"""Model and clustering invariants on the small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachlens.models import clustering, resolution
from breachlens.models.store import ModelNotFoundError, PipelineMissingError, load_model, save_model
from breachlens.operators.requests import build_request_features
from breachlens.plans import jobs
from breachlens.plans.warehouse import Warehouse
from breachlens.schemas import CATEGORY_FIELDS, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return Warehouse.of(spark, small_dir).resolution_model()


def test_forest_shape_and_metrics(spark, small_dir, trained):
    forest = resolution.forest_of(trained.pipeline)
    assert forest.getNumTrees == 80
    assert max(t.depth for t in forest.trees) <= 8
    meta = jobs.train_resolution_model(spark, small_dir).collect()[0]
    labelled = Warehouse.of(spark, small_dir).cleaned_incidents().where(F.col("resolution_time_hours").isNotNull())
    assert meta.training_rows + meta.testing_rows == labelled.count()
    assert meta.rmse >= meta.mae >= 0 and meta.r2 > 0
    evaluated = jobs.evaluate_model(spark, small_dir).collect()[0]
    assert evaluated.rows == meta.testing_rows
    assert math.isclose(evaluated.rmse, meta.rmse, rel_tol=1e-9)


def test_reloaded_model_scores_identically(spark, small_dir, trained, scratch):
    save_model(spark, trained.pipeline, trained.metrics, f"{scratch}/artifact")
    reloaded, metrics = load_model(spark, f"{scratch}/artifact")
    assert metrics == trained.metrics
    frame = Warehouse.of(spark, small_dir).training_frame()
    a = resolution.score(trained.pipeline, frame).select("incident_id", "raw_prediction")
    b = resolution.score(reloaded, frame).select("incident_id", F.col("raw_prediction").alias("again"))
    assert a.join(b, "incident_id").where(F.col("raw_prediction") != F.col("again")).count() == 0


def test_artifact_errors(spark, scratch):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, f"{scratch}/nothing")
    import os
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(PipelineMissingError):
        load_model(spark, f"{scratch}/empty")


def test_unseen_and_blank_categories_score(spark, trained):
    # Made-up records: one with categories never seen in training, one with blank ones.
    rows = [("Atlantis", 2024, "Teleport", "Magic", 50.0, 100000, "Wizard", "Spell", "Shield"),
            ("", 2024, "", "", 50.0, 100000, "", "", "")]
    schema = ("country string, year bigint, attack_type string, target_industry string, "
              "financial_loss_million double, affected_users bigint, attack_source string, "
              "vulnerability_type string, defense_mechanism string")
    from breachlens.operators.requests import record_features
    feats = record_features(spark.createDataFrame(rows, schema))
    out = resolution.score_features(trained.pipeline, feats, keep=[]).collect()
    assert len(out) == 2 and all(r.predicted_resolution_hours >= 0 for r in out)
    with pytest.raises(RuntimeError):
        resolution.score_features(None, feats, keep=[])


def test_importances_and_selection(spark, small_dir):
    imp = jobs.feature_importance(spark, small_dir).collect()
    sel = jobs.select_features(spark, small_dir).collect()
    chosen = {r.feature for r in sel if r.selected}
    assert {r.feature for r in imp} == chosen
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and all(r.importance >= 0 for r in imp)
    assert abs(len(chosen) - 0.6 * len(sel)) <= 1


def test_the_forest_reads_category_values_in_groups(spark, small_dir, trained):
    inputs = resolution.forest_inputs(trained.pipeline)
    chosen = {name for name, selected in resolution.select_features_table(trained.pipeline) if selected}
    read = [f"{field}={value}" for field, values in inputs for value in values] + [own for own, values in inputs if not values]
    assert sorted(read) == sorted(chosen)
    assert len(inputs) <= len(chosen) / 31 + 10  # six categories and four numbers
    assert forest_width(trained.pipeline) == len(inputs)


def test_scoring_plans_only_what_the_forest_reads(spark, small_dir, trained):
    scored = resolution.score(trained.pipeline, Warehouse.of(spark, small_dir).training_frame())
    assert "candidate_features" not in scored._jdf.queryExecution().analyzed().toString()


def test_the_forest_reads_few_numbers_however_many_values_a_category_has(spark):
    # Made-up incidents: 1,500 countries of two incidents each, whose hours follow from the country.
    rows = spark.range(3000).selectExpr(
        "id AS incident_id", "concat('Country ', id % 1500) AS country", *[f"'same' AS {c}" for c in CATEGORY_FIELDS[1:]],
        *[f"CAST(id AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES], "CAST(id % 1500 AS DOUBLE) AS resolution_time_hours")
    model = resolution.build_pipeline(resolution.ForestParams(num_trees=2, max_depth=2)).fit(rows)
    inputs = [values for field, values in resolution.forest_inputs(model) if field == "country"]
    chosen = {value for (field, value), selected in zip(resolution.candidate_features(model), (
        own[1] for own in resolution.select_features_table(model))) if field == "country" and selected}
    assert len(chosen) > 800 and len(inputs) == 2 and forest_width(model) <= 12
    numbers = {value: tuple(digits[value] for digits in inputs) for value in chosen}
    assert len(set(numbers.values())) == len(chosen) and (0, 0) not in numbers.values()
    for row in model.transform(rows.limit(200)).select("country", "features").collect():
        assert tuple(row.features.toArray()[:2]) == numbers.get(row.country, (0, 0))


def test_the_forest_gets_its_rows_leaf_by_leaf(spark, small_dir, trained, monkeypatch):
    from pyspark.ml.regression import RandomForestRegressor
    given, fit = [], RandomForestRegressor._fit

    def recorded(self, rows):
        given.extend(rows.select("incident_id", "features").withColumn("part", F.spark_partition_id()).collect())
        return fit(self, rows)

    monkeypatch.setattr(RandomForestRegressor, "_fit", recorded)
    rows = Warehouse.of(spark, small_dir).training_frame().where("split = 'train'").repartition(3)
    model = resolution.build_pipeline(resolution.ForestParams(num_trees=1, max_depth=1)).fit(rows)
    assert sorted(row.incident_id for row in given) == sorted(row.incident_id for row in rows.collect())
    split = resolution.forest_of(model).trees[0]
    sides = [(row.part, split.predict(row.features)) for row in given]
    # a tree of one split has two leaves, so the side changes at most once in each part, but for
    # the rows that the forest's own tree, grown on a random draw of them, puts elsewhere
    changes = sum(a[0] == b[0] and a[1] != b[1] for a, b in zip(sides, sides[1:]))
    assert len({part for part, _ in sides}) == 3 and changes < len(sides) / 20


def test_training_rows_fill_every_round_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts, dealt in ((1, cores), (cores, cores), (cores + 1, 2 * cores)):
        rows = spark.range(0, 1000, 1, parts).withColumnRenamed("id", "incident_id")
        assert resolution.spread(rows).rdd.getNumPartitions() == dealt


def test_features_are_chosen_as_by_an_f_test(spark, small_dir, trained):
    from pyspark.ml.feature import UnivariateFeatureSelector
    rows = Warehouse.of(spark, small_dir).training_frame().where("split = 'train'")
    encoded = trained.pipeline.transform(rows).select("candidate_features", resolution.LABEL)
    selector = UnivariateFeatureSelector(featuresCol="candidate_features", labelCol=resolution.LABEL,
                                         selectionMode="percentile").setSelectionThreshold(0.6)
    tested = selector.setFeatureType("continuous").setLabelType("continuous").fit(encoded)
    assert sorted(tested.selectedFeatures) == resolution.selected_indices(trained.pipeline)


def forest_width(pipeline):
    return resolution.forest_of(pipeline).numFeatures


def test_ranges_hold_nine_of_ten(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.predict_resolution_range(spark, folder).collect()
    assert all(0 <= r.lower_hours <= r.predicted_hours <= r.upper_hours < math.inf for r in rows)
    frame = Warehouse.of(spark, folder).training_frame().where("split = 'test'")
    labels = {r.incident_id: r.resolution_time_hours for r in frame.collect()}
    proof = [r for r in rows if r.source == "incident"]
    assert 0.3 * len(labels) < len(proof) < 0.7 * len(labels)
    held = sum(r.lower_hours <= labels[r.id] <= r.upper_hours for r in proof) / len(proof)
    assert 0.8 <= held <= 1
    assert sum(r.source == "request" for r in rows) == jobs.build_request_features(spark, folder).count()


def test_credits_add_up_to_the_prediction(spark, small_dir, trained):
    wh = Warehouse.of(spark, small_dir)
    features = build_request_features(wh.validated_requests())
    credits = jobs.explain_predictions(spark, small_dir)
    assert credits.groupBy("request_id").count().where("count != 10").isEmpty()
    sums = credits.groupBy("request_id").agg(
        (F.sum("contribution_hours") + F.first("baseline_hours")).alias("explained"))
    both = resolution.score(trained.pipeline, features).join(sums, "request_id")
    assert both.count() == features.count() > 0
    assert both.where(F.abs(F.col("explained") - F.col("raw_prediction")) > 1e-6).isEmpty()


def test_a_year_is_judged_by_earlier_years_only(spark, small_dir, monkeypatch):
    fitted = {}
    build = resolution.build_pipeline

    class Recorded:
        def __init__(self, params):
            self.pipeline = build(params)

        def fit(self, rows):
            last = rows.agg(F.max("years_since_2015")).first()[0] + 2015
            fitted[last] = self.pipeline.fit(rows)
            return fitted[last]

    monkeypatch.setattr(resolution, "build_pipeline", Recorded)
    frame = Warehouse.of(spark, small_dir).training_frame().where("years_since_2015 in (0, 1, 3)")
    # a made-up attack that first occurs in 2018, the last year here
    frame = frame.withColumn("attack_type", F.when(F.col("years_since_2015") == 3, "Voice cloning")
                             .otherwise(F.col("attack_type")))
    rows = resolution.evaluate_on_future_years(frame, resolution.ForestParams(num_trees=3, max_depth=3))
    assert [row["test_year"] for row in rows] == [2016, 2018] and sorted(fitted) == [2015, 2016]
    assert not any("Voice cloning" in name for model in fitted.values()
                   for name in resolution.candidate_feature_names(model))
    assert rows[1]["training_rows"] == rows[0]["training_rows"] + rows[0]["testing_rows"]
    labels = {year: [row[0] for row in frame.where(F.col("years_since_2015") == year - 2015)
                     .select("resolution_time_hours").collect()] for year in (2015, 2016)}
    mean = sum(labels[2015]) / len(labels[2015])
    assert math.isclose(rows[0]["baseline_rmse"], math.sqrt(
        sum((label - mean) ** 2 for label in labels[2016]) / len(labels[2016])), rel_tol=1e-9)
    assert all(row["rmse"] >= row["mae"] >= 0 for row in rows)


def test_split_depends_only_on_id(spark, small_dir):
    a = {r.incident_id: r.split for r in jobs.split_train_test(spark, small_dir).collect()}
    b = {r.incident_id: r.split for r in jobs.split_train_test(spark, small_dir).repartition(7).collect()}
    assert a == b
    assert abs(sum(v == "test" for v in a.values()) / len(a) - 0.2) < 0.05


def test_cluster_laws(spark, small_dir):
    wh = Warehouse.of(spark, small_dir)
    model = wh.profile_model()
    points = clustering._points_with(wh.cleaned_incidents(), model, ["incident_id"])
    assigned = points.withColumn("k", clustering.nearest(model.centres, clustering.COORDINATES))
    means = {r.k: r for r in assigned.groupBy("k").agg(*[F.avg(c).alias(c) for c in clustering.COORDINATES]).collect()}
    assert sorted(means) == [0, 1, 2, 3]
    for k, centre in enumerate(model.centres):
        for c, v in zip(clustering.COORDINATES, centre):
            assert abs(means[k][c] - v) < 1e-6
    assert [c[0] for c in model.centres] == sorted(c[0] for c in model.centres)
    labels = jobs.assign_risk_profiles(spark, small_dir)
    assert labels.select("risk_profile_id", "risk_profile_name").distinct().count() == 4


def test_monthly_profile_counts_add_up(spark, small_dir):
    rows = jobs.profile_drift_by_month(spark, small_dir).collect()
    months, profiles = {}, {}
    for row in rows:
        months.setdefault(row.month, []).append(row)
        profiles[row.risk_profile_id] = profiles.get(row.risk_profile_id, 0) + row.incident_count
        assert row.month.day == 1 and math.isclose(row.share, row.incident_count / row.month_incidents)
    assert all(sorted(row.risk_profile_id for row in own) == [0, 1, 2, 3] for own in months.values())
    assert all({sum(row.incident_count for row in own)} == {row.month_incidents for row in own} for own in months.values())
    sizes = jobs.assign_risk_profiles(spark, small_dir).groupBy("risk_profile_id").count().collect()
    assert {row.risk_profile_id: row["count"] for row in sizes} == profiles


def test_profile_counts_are_compared_on_the_same_points(spark):
    # Made-up incidents in three tight groups of 20, 30 and 40.
    groups = [(1.0, 1_000, 5.0)] * 20 + [(60.0, 1_000_000, 30.0)] * 30 + [(90.0, 3_000, 70.0)] * 40
    rows = [(number, loss + number % 5 / 50, users + number % 7, hours + number % 3 / 10)
            for number, (loss, users, hours) in enumerate(groups)]
    frame = spark.createDataFrame(rows, "incident_id long, financial_loss_million double, affected_users bigint, "
                                  "resolution_time_hours double")
    found = {k: own for k, *own in clustering.compare_profile_counts(frame, ks=(2, 3, 4))}
    assert max(found, key=lambda k: found[k][1]) == 3 and found[3][2] == 20
    assert found[2][0] > found[3][0] >= found[4][0] > 0


def test_clusterings_that_move_together_end_where_each_would_alone(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    # Made-up points in four uneven groups.
    points = spark.range(400).selectExpr("(id % 4) * 3 + sin(id) as loss", "(id % 2) * 5 + cos(id * 7) as users",
                                         "sin(id * 3) as hours").persist()
    vectors = VectorAssembler(inputCols=clustering.COORDINATES, outputCol="features").transform(points).persist()
    first = {k: KMeans(k=k, seed=42, maxIter=1).fit(vectors).clusterCenters() for k in (2, 4, 5)}
    together = clustering.settle_together(points, {k: np.array(own) for k, own in first.items()})
    for k in first:
        alone = KMeans(k=k, seed=42, maxIter=100).fit(vectors).clusterCenters()
        assert np.allclose(together[k], alone, atol=1e-3)


def test_forest_settings_are_compared_on_the_same_folds(spark, small_dir, trained):
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import RandomForestRegressor
    frame = Warehouse.of(spark, small_dir).training_frame()
    found = resolution.tune_forest_cv(trained.pipeline, frame, trees=(2, 5), depths=(1, 3), parallelism=2)
    assert [own[:2] for own in found] == [(2, 1), (2, 3), (5, 1), (5, 3)]
    rows = PipelineModel(stages=trained.pipeline.stages[:-1]).transform(frame.where("split = 'train'")).withColumn(
        "fold", resolution.fold_column())
    errors = []
    for fold in range(3):
        forest = RandomForestRegressor(featuresCol="features", labelCol=resolution.LABEL, featureSubsetStrategy="all",
                                       numTrees=5, maxDepth=3, seed=42).fit(rows.where(F.col("fold") != fold))
        gap = F.col("prediction") - F.col(resolution.LABEL)
        errors.append(forest.transform(rows.where(F.col("fold") == fold)).agg(F.sqrt(F.avg(gap * gap))).first()[0])
    assert math.isclose(found[3][2], sum(errors) / 3, rel_tol=1e-6)


def test_one_forest_for_each_fold_holds_the_smaller_ones(spark, small_dir, trained, monkeypatch):
    from pyspark.ml.regression import RandomForestRegressor
    fitted, fit = [], RandomForestRegressor._fit

    def recorded(self, rows):
        fitted.append((fit(self, rows), rows))
        return fitted[-1][0]

    monkeypatch.setattr(RandomForestRegressor, "_fit", recorded)
    frame = Warehouse.of(spark, small_dir).training_frame()
    found = resolution.tune_forest_cv(trained.pipeline, frame, trees=(3, 6), depths=(2, 5), parallelism=1)
    assert len(fitted) == 3
    rows = resolution.forest_reading(trained.pipeline).transform(frame.where("split = 'train'")).withColumn(
        "fold", resolution.fold_column())
    errors = []
    for fold, (_, earlier) in enumerate(fitted):
        shallow = fit(RandomForestRegressor(featuresCol="features", labelCol=resolution.LABEL, numTrees=6, maxDepth=2,
                                            featureSubsetStrategy="all", seed=42), earlier)
        gap = F.col("prediction") - F.col(resolution.LABEL)
        errors.append(shallow.transform(rows.where(F.col("fold") == fold)).agg(F.sqrt(F.avg(gap * gap))).first()[0])
    assert found[2][:2] == (6, 2) and math.isclose(found[2][2], sum(errors) / 3, rel_tol=1e-6)
