"""End-to-end jobs over a data folder.

Each job takes a SparkSession and the folder holding the incident tables
(``<data_dir>/<table>.parquet``) and returns the result as a DataFrame.
Jobs share the derived tables of ``Warehouse`` (cleaned incidents, clustered
incidents, validated requests, the trained model), which are built once per
session and data folder and written under the session's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.operators import analytics, cleaning, dashboard, history, profiles, requests, scoring
from breachlens.plans.warehouse import Warehouse
from breachlens.session import path_exists
from breachlens.sources.csv_tables import read_csv_tables, write_csv_table
from breachlens.sources.requests import parse_requests as parse_request_bodies
from breachlens.sources.tables import count_readable


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.of(spark, data_dir)


# Cleaning and feed quality -------------------------------------------------------

def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents: one current, valid, normalised row per incident.
    The cleaned table and its quarantine are written to the workspace."""
    return _wh(spark, data_dir).cleaned_incidents()


def incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents rejected by cleaning, with the failed fields."""
    return _wh(spark, data_dir).quarantined_incidents()


def incident_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_report(_wh(spark, data_dir).quarantined_incidents())


def duplicate_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_report(_wh(spark, data_dir).raw("incidents"))


def late_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_report(_wh(spark, data_dir).raw("incidents"))


def category_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.category_variant_report(_wh(spark, data_dir).raw("incidents"))


def incident_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quality_profile(_wh(spark, data_dir).raw("incidents"))


# Dashboard ---------------------------------------------------------------------------

def load_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three dashboard tables for reuse; returns each table's row count.
    Every value of every table is read first, so a missing or damaged source fails the
    load before anything is served."""
    wh = _wh(spark, data_dir)
    wh.require("incidents", "profile_assignments", "risk_profiles")
    tables = {
        "risk_profiles": wh.raw("risk_profiles"),
        "cleaned_incidents": wh.cleaned_incidents(),
        "clustered_incidents": wh.clustered_incidents(),
    }
    return spark.createDataFrame([(name, count_readable(table)) for name, table in tables.items()],
                                 "table_name string, row_count bigint")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(_wh(spark, data_dir).clustered_incidents())


def format_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.format_dashboard_metrics(dashboard_kpis(spark, data_dir))


def yearly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yearly_loss(_wh(spark, data_dir).cleaned_incidents())


def yearly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yearly_incidents(_wh(spark, data_dir).cleaned_incidents())


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.attack_distribution(_wh(spark, data_dir).cleaned_incidents())


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.profile_distribution(_wh(spark, data_dir).clustered_incidents())


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_domains(_wh(spark, data_dir).cleaned_incidents())


# Analytics -----------------------------------------------------------------------------

def _cleaned_op(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(_wh(spark, data_dir).cleaned_incidents())
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


yearly_attack_cube = _cleaned_op(analytics.yearly_attack_cube)
industry_loss_rollup = _cleaned_op(analytics.industry_loss_rollup)
country_loss_rank_by_year = _cleaned_op(analytics.country_loss_rank_by_year)
top_costly_incidents = _cleaned_op(analytics.top_costly_incidents)
loss_per_user_by_industry = _cleaned_op(analytics.loss_per_user_by_industry)
resolution_by_defense = _cleaned_op(analytics.resolution_by_defense)
yoy_loss_change = _cleaned_op(analytics.yoy_loss_change)
cumulative_loss_by_year = _cleaned_op(analytics.cumulative_loss_by_year)
median_resolution_by_attack = _cleaned_op(analytics.median_resolution_by_attack)
loss_share_by_source = _cleaned_op(analytics.loss_share_by_source)
incidents_by_country_year = _cleaned_op(analytics.incidents_by_country_year)
affected_users_histogram = _cleaned_op(analytics.affected_users_histogram)
resolution_histogram = _cleaned_op(analytics.resolution_histogram)
frequent_incident_patterns = _cleaned_op(analytics.frequent_patterns)


# Risk profiles from upstream assignments --------------------------------------------------

def clustered_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).clustered_incidents().select(*profiles.CLUSTERED_COLUMNS)


def build_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return wh.table("risk_profile_summary", ["incidents", "profile_assignments", "risk_profiles"],
                    lambda: profiles.build_risk_profiles(wh.clustered_incidents()))


def profile_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_impact(build_risk_profiles(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_summary(_wh(spark, data_dir).raw("risk_profiles"), build_risk_profiles(spark, data_dir))


def profile_attack_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_attack_mix(_wh(spark, data_dir).clustered_incidents())


def profile_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_year_trend(_wh(spark, data_dir).clustered_incidents())


def orphan_profile_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return profiles.orphan_profile_assignments(wh.raw("incidents"), wh.cleaned_incidents(),
                                               wh.raw("profile_assignments"))


def profile_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return profiles.profile_name_conflicts(wh.raw("profile_assignments"), wh.raw("risk_profiles"))


def profile_reassignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_reassignment_report(_wh(spark, data_dir).raw("profile_assignments"))


# Prediction requests ---------------------------------------------------------------------

def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_request_bodies(_wh(spark, data_dir).raw("prediction_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).validated_requests().select("request_id", "received_at", "accepted", "errors")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.rejected_requests(_wh(spark, data_dir).validated_requests())


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_rejection_summary(_wh(spark, data_dir).validated_requests())


def build_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.build_request_features(_wh(spark, data_dir).validated_requests())


def request_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return requests.request_volume_by_day(wh.raw("prediction_requests"), wh.validated_requests())


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return requests.request_category_drift(requests.build_request_features(wh.validated_requests()),
                                           wh.cleaned_incidents())


# Served predictions and the registry ----------------------------------------------------------

def finalize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.finalize_predictions(_wh(spark, data_dir).raw("score_log"))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served live predictions with the submitted request; the prediction
    table and the side output of orphaned live scores are written to the workspace."""
    wh = _wh(spark, data_dir)
    served, orphans = scoring.write_predictions(wh.raw("score_log"), wh.validated_requests())
    wh.table("unservable_live_scores", ["score_log", "prediction_requests"], lambda: orphans)
    return wh.table("served_predictions", ["score_log", "prediction_requests"], lambda: served)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return scoring.backtest_pairs(wh.raw("score_log"), wh.cleaned_incidents())


def evaluate_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.evaluate_backtest_scores(_pairs(spark, data_dir))


def backtest_residuals_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.backtest_residuals_by_attack(_pairs(spark, data_dir))


def backtest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.backtest_outliers(_pairs(spark, data_dir))


def score_log_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return scoring.score_log_orphans(wh.raw("score_log"), wh.validated_requests(), wh.classified_incidents())


def check_model_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.check_model_artifacts(_wh(spark, data_dir).raw("model_registry"))


def resolve_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.resolve_model_metadata(_wh(spark, data_dir).raw("model_registry"))


def model_usage_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return scoring.model_usage_by_status(wh.raw("model_registry"), wh.raw("score_log"))


# The resolution-time model ------------------------------------------------------------------

def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import split_train_test as split
    return split(_wh(spark, data_dir).cleaned_incidents())


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import category_vocabulary as vocabulary
    return vocabulary(_wh(spark, data_dir).cleaned_incidents())


def train_resolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (once per session and data folder), save and describe the forest."""
    import json
    from breachlens.session import read_text
    trained = _wh(spark, data_dir).resolution_model()
    meta = json.loads(read_text(spark, f"{trained.artifact_dir}.metadata.json"))
    schema = ("rmse double, mae double, r2 double, training_rows bigint, testing_rows bigint, serving_model string, "
              "n_estimators bigint, max_depth bigint, feature_selection_percentile bigint, source_data string")
    keys = ["rmse", "mae", "r2", "training_rows", "testing_rows", "serving_model", "n_estimators", "max_depth",
            "feature_selection_percentile", "source_data"]
    return spark.createDataFrame([tuple(meta[k] for k in keys)], schema)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import accuracy, score
    wh = _wh(spark, data_dir)
    trained = wh.resolution_model()
    test_rows = wh.training_frame().where(F.col("split") == "test")
    return accuracy(score(trained.pipeline, test_rows))


def evaluate_on_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models of the years before predict each year's resolution times."""
    from breachlens.models.resolution import FUTURE_YEARS, evaluate_on_future_years as evaluate
    return spark.createDataFrame(evaluate(_wh(spark, data_dir).training_frame()), FUTURE_YEARS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.explanations import feature_importance as importances
    trained = _wh(spark, data_dir).resolution_model()
    return spark.createDataFrame(importances(spark, trained), "feature string, importance double")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import select_features_table
    trained = _wh(spark, data_dir).resolution_model()
    return spark.createDataFrame(select_features_table(trained.pipeline), "feature string, selected boolean")


def tune_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import tune_forest_cv as tune
    wh = _wh(spark, data_dir)
    rows = tune(wh.resolution_model().pipeline, wh.training_frame())
    return spark.createDataFrame(rows, "n_estimators int, max_depth int, cv_rmse double")


def score_incidents_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned incident; the backtest table, tagged with the model id, is written."""
    from breachlens.models.resolution import score_features
    wh = _wh(spark, data_dir)
    trained = wh.resolution_model()
    features = requests.record_features(wh.cleaned_incidents(), keep=["incident_id"])

    def build():
        scored = score_features(trained.pipeline, features, keep=["incident_id"])
        return scored.withColumn("model_id", F.lit(trained.model_id))
    table = wh.table(f"backtest_scores_{trained.model_id}", ["incidents"], build)
    return table.select("incident_id", "raw_prediction", "predicted_resolution_hours", "predicted_resolution_days")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the prediction requests with the trained model; the
    prediction table and the rejected requests are written."""
    from breachlens.models.resolution import score_features
    wh = _wh(spark, data_dir)
    trained = wh.resolution_model()
    validated = wh.validated_requests()
    wh.table("rejected_requests", ["prediction_requests"], lambda: requests.rejected_requests(validated))
    features = requests.build_request_features(validated)
    table = wh.table(f"request_predictions_{trained.model_id}", ["prediction_requests", "incidents"],
                     lambda: score_features(trained.pipeline, features, keep=["request_id"]))
    return table.select("request_id", "predicted_resolution_hours", "predicted_resolution_days", "model", "unit")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accepted request, the hours that each input adds to the predicted resolution time."""
    from breachlens.models.explanations import explain_predictions as explain
    wh = _wh(spark, data_dir)
    return explain(wh.resolution_model(), requests.build_request_features(wh.validated_requests()))


def predict_resolution_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accepted request, hours between which nine of ten incidents are resolved."""
    from breachlens.models.resolution import predict_ranges
    wh = _wh(spark, data_dir)
    return predict_ranges(wh.resolution_model().pipeline, requests.build_request_features(wh.validated_requests()),
                          wh.training_frame().where(F.col("split") == "test"))


def find_similar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five past incidents most like each accepted request, with their true resolution times."""
    from breachlens.operators.neighbours import find_similar_incidents as find
    wh = _wh(spark, data_dir)
    return find(requests.build_request_features(wh.validated_requests()), wh.cleaned_incidents())


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.resolution import category_vocabulary as vocabulary
    wh = _wh(spark, data_dir)
    return requests.unseen_request_categories(requests.build_request_features(wh.validated_requests()),
                                              vocabulary(wh.cleaned_incidents()))


# Risk profiles by clustering ------------------------------------------------------------------

def assign_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labelled cleaned incidents into four profiles; the labelled
    table and the centres are written to the workspace."""
    from breachlens.models.clustering import assign_profiles
    wh = _wh(spark, data_dir)
    model = wh.profile_model()
    return wh.table("fitted_profile_assignments", ["incidents"],
                    lambda: assign_profiles(wh.cleaned_incidents(), model))


def choose_profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.clustering import compare_profile_counts
    rows = compare_profile_counts(_wh(spark, data_dir).cleaned_incidents())
    return spark.createDataFrame(rows, "k int, within_cluster_sse double, silhouette double, smallest_cluster int")


def nearest_profile_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.clustering import nearest_profile
    wh = _wh(spark, data_dir)
    accepted = requests.accepted_requests(wh.validated_requests())
    return nearest_profile(accepted, wh.profile_model(), "request_id")


# Approximate figures and sampling -----------------------------------------------------------

def approx_distinct_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.operators.approx import approx_distinct_countries_by_year as op
    return op(_wh(spark, data_dir).raw("incidents"))


def approx_loss_quantiles_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.operators.approx import approx_loss_quantiles_by_attack as op
    return op(_wh(spark, data_dir).cleaned_incidents())


def approx_resolution_percentiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.operators.approx import approx_resolution_percentiles_by_industry as op
    return op(_wh(spark, data_dir).cleaned_incidents())


def heavy_hitter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.operators.approx import heavy_hitter_countries as op
    return op(_wh(spark, data_dir).raw("incidents"))


def stratified_incident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.operators.approx import stratified_incident_sample as op
    return op(_wh(spark, data_dir).cleaned_incidents())


# Upstream CSV exports -------------------------------------------------------------------------

def _flagged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the export files, each with the record it belongs to."""
    from breachlens.sources.exports import flag_lines
    wh = _wh(spark, data_dir)
    return wh.table("export_lines", ["incident_exports"], lambda: flag_lines(wh.raw("incident_exports")))


def _checked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export records, typed or with their problems."""
    from breachlens.sources.exports import check_records
    return _wh(spark, data_dir).table("export_records", ["incident_exports"],
                                      lambda: check_records(_flagged_exports(spark, data_dir)),
                                      accepted=F.size("problems") == 0)


def ingest_incident_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident rows of the export files.  The checked records (typed
    rows and the quarantine of malformed ones with their raw text) are
    written to the workspace."""
    from breachlens.sources.exports import typed_rows
    return typed_rows(_checked_exports(spark, data_dir).where("accepted"))


def export_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.sources.exports import export_summary, quarantined_records, typed_rows
    checked = _checked_exports(spark, data_dir)
    return export_summary(_flagged_exports(spark, data_dir), typed_rows(checked.where("accepted")),
                          quarantined_records(checked.where("NOT accepted")))


# The incident history --------------------------------------------------------------------------

def combine_incident_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned history of the feed, hand-entered corrections and export files.
    Accepted and quarantined incidents are written to folders of their own."""
    wh = _wh(spark, data_dir)
    combined = wh.table(
        "combined_incidents", ["incidents", "incident_corrections", "incident_exports"],
        lambda: history.combine_sources(wh.raw("incidents").unionByName(wh.raw("incident_corrections")),
                                        ingest_incident_exports(spark, data_dir)),
        accepted=F.size("reasons") == 0)
    return combined.where("accepted").select(*cleaning.CLEAN_COLUMNS, "source")


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each incident of feed and corrections, and when it was current."""
    wh = _wh(spark, data_dir)
    return history.version_history(wh.raw("incidents").unionByName(wh.raw("incident_corrections")))


def kpis_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.kpis_as_reported(_wh(spark, data_dir).raw("incidents"))


def unify_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    spellings = wh.table("preferred_spellings", ["incidents"],
                         lambda: history.preferred_spellings(wh.cleaned_incidents()))
    return history.unify_spellings(wh.cleaned_incidents(), spellings)


def profile_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from breachlens.models.clustering import profile_drift_by_month as drift
    wh = _wh(spark, data_dir)
    return drift(wh.cleaned_incidents(), wh.profile_model())


def publish_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's three tables as CSV files and load them back by
    path; returns the clustered incidents as loaded."""
    wh = _wh(spark, data_dir)
    tables = {
        "cleaned_incidents": wh.cleaned_incidents(),
        "clustered_incidents": wh.clustered_incidents().select(
            *cleaning.CLEAN_COLUMNS, "risk_profile_id", "risk_profile_name"),
        "cluster_profiles": build_risk_profiles(spark, data_dir),
    }
    folder = wh.path("dashboard_csv", ["incidents", "profile_assignments", "risk_profiles"])
    for name, table in tables.items():
        if not path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            write_csv_table(table, f"{folder}/{name}")
    return read_csv_tables(spark, folder, {name: t.schema for name, t in tables.items()})["clustered_incidents"]


def load_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile table with a few columns more than its readers declare, and
    load it back whole."""
    wh = _wh(spark, data_dir)
    profiles_built = build_risk_profiles(spark, data_dir)
    folder = wh.path("profile_csv", ["incidents", "profile_assignments", "risk_profiles"])
    if not path_exists(spark, f"{folder}/cluster_profiles/_SUCCESS"):
        write_csv_table(profiles.published_profiles(profiles_built, wh.clustered_incidents(), wh.raw("risk_profiles")),
                        f"{folder}/cluster_profiles")
    return read_csv_tables(spark, folder, {"cluster_profiles": profiles_built.schema})["cluster_profiles"]


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tables and model from the combined incident history and publish them as one release."""
    from breachlens.plans import releases
    wh = _wh(spark, data_dir)
    folder = wh.path("releases", ["incidents", "incident_corrections", "incident_exports"])
    releases.publish(spark, folder, combine_incident_sources(spark, data_dir),
                     f"combined incident history of {wh.data_dir}")
    return releases.release_summary(spark, releases.latest_release(spark, folder))
