import pytest

from surplus_spark.operators import metrics as M
from surplus_spark.plans import metric_jobs as jobs
from tests.helpers import assert_matches_sql

G = ["model_name", "model_version", "dataset"]
SQL_JOBS = [
    ("regression_metrics", jobs.regression_metrics, jobs.REGRESSION_METRICS_SQL, G),
    ("mape", jobs.mape, jobs.MAPE_SQL, G),
    ("hit_rates", jobs.hit_rates, jobs.HIT_RATES_SQL, G),
    ("segment_mae", jobs.segment_mae, jobs.SEGMENT_MAE_SQL, G),
    ("weighted_mae", jobs.weighted_mae, jobs.WEIGHTED_MAE_SQL, G),
    ("directional_accuracy", jobs.directional_accuracy, jobs.DIRECTIONAL_ACCURACY_SQL, G),
    ("fold_summary", jobs.fold_summary, jobs.FOLD_SUMMARY_SQL, ["model_name", "model_version", "metric"]),
    ("actual_vs_predicted", jobs.actual_vs_predicted, jobs.ACTUAL_VS_PREDICTED_SQL, G + ["bin"]),
    ("prediction_profile", jobs.prediction_profile, jobs.PREDICTION_PROFILE_SQL, G),
    ("prediction_checks", jobs.prediction_checks, jobs.PREDICTION_CHECKS_SQL, G),
    ("model_leaderboard", jobs.model_leaderboard, jobs.MODEL_LEADERBOARD_SQL, ["model_name"]),
    ("model_acceptance", jobs.model_acceptance, jobs.MODEL_ACCEPTANCE_SQL, ["model_name"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_JOBS, ids=[s[0] for s in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_metric_jobs_match_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, key, rtol=1e-9, atol=1e-12)


LOG = "model_name string, model_version string, dataset string, fold int, actual_ratio double, raw_prediction double"


def test_constant_labels_and_empty_groups(spark):
    rows = [("a", "v", "test", None, 0.5, 0.5), ("a", "v", "test", None, 0.5, 0.5),
            ("b", "v", "test", None, 0.5, 0.7), ("b", "v", "test", None, 0.5, 0.2),
            ("c", "v", "test", None, None, 0.3), ("c", "v", "test", None, float("nan"), 0.3)]
    scored = M.scored_view(spark.createDataFrame(rows, LOG))
    out = {r.model_name: r for r in M.regression_metrics(scored).collect()}
    assert out["a"].r2 == 1.0 and out["b"].r2 == 0.0
    assert out["c"].rows == 0 and out["c"].excluded == 2 and out["c"].r2 is None and out["c"].mae is None
    seg = {r.model_name: r for r in M.segment_mae(scored).collect()}
    assert seg["a"].aggressive_mae is None and seg["a"].conservative_mae is None
    prof = {r.model_name: r for r in M.prediction_profile(scored).collect()}
    assert prof["a"].correlation is None


def test_weighted_mae_threshold_is_computed(spark):
    rows = [("a", "v", "train", None, 0.0, 0.2), ("a", "v", "train", None, 0.0, 0.8)]
    r = M.weighted_mae(M.scored_view(spark.createDataFrame(rows, LOG))).collect()[0]
    assert r.weighted_mae == pytest.approx((0.2 * 1 + 0.8 * 2) / 2)


def test_test_rows_are_clipped(spark):
    rows = [("a", "v", "test", None, 1.0, 1.5), ("a", "v", "train", None, 1.0, 1.5)]
    out = {r.dataset: r for r in M.regression_metrics(M.scored_view(spark.createDataFrame(rows, LOG))).collect()}
    assert out["test"].mae == 0.0 and out["train"].mae == pytest.approx(0.5)
