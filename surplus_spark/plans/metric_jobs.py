"""Evaluation reports over the prediction log: per model, version and dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.operators import metrics as M
from surplus_spark.sources.tables import read_table

LOG_COLUMNS = ["model_name", "model_version", "dataset", "fold", "actual_ratio", "raw_prediction"]


def load_scored(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_view(read_table(spark, root, "prediction_log", LOG_COLUMNS))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.regression_metrics(load_scored(spark, root))


def mape(spark: SparkSession, root: str) -> DataFrame:
    return M.mape(load_scored(spark, root))


def hit_rates(spark: SparkSession, root: str) -> DataFrame:
    return M.hit_rates(load_scored(spark, root))


def segment_mae(spark: SparkSession, root: str) -> DataFrame:
    return M.segment_mae(load_scored(spark, root))


def weighted_mae(spark: SparkSession, root: str) -> DataFrame:
    return M.weighted_mae(load_scored(spark, root))


def directional_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return M.directional_accuracy(load_scored(spark, root))


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.fold_summary(load_scored(spark, root))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    return M.actual_vs_predicted(load_scored(spark, root))


def prediction_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.prediction_profile(load_scored(spark, root))


def prediction_checks(spark: SparkSession, root: str) -> DataFrame:
    return M.prediction_checks(read_table(spark, root, "prediction_log", LOG_COLUMNS))


def latest_version(spark: SparkSession, root: str) -> str:
    log = read_table(spark, root, "prediction_log", ["model_version"])
    return log.agg(F.max("model_version")).collect()[0][0]


def model_leaderboard(spark: SparkSession, root: str, model_version: str | None = None,
                      metric: str = "r2", descending: bool = True) -> DataFrame:
    """Train and test metrics per model for one release, ranked by test R2 (by default the latest release)."""
    version = model_version or latest_version(spark, root)
    scored = load_scored(spark, root).filter(F.col("model_version") == F.lit(version))
    return M.leaderboard(M.regression_metrics(scored), metric, descending)


def model_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return M.acceptance(model_leaderboard(spark, root))


# Reference SQL (DuckDB) over the tables registered as views under their names.
SCORED_SQL = """
WITH s AS (
    SELECT model_name, model_version, dataset, fold, actual_ratio AS y, raw_prediction AS raw,
           CASE WHEN dataset = 'test' AND NOT isnan(raw_prediction)
                THEN least(greatest(raw_prediction, 0.0::DOUBLE), 1.0::DOUBLE)
                ELSE raw_prediction END AS p,
           coalesce(actual_ratio IS NOT NULL AND NOT isnan(actual_ratio)
                    AND raw_prediction IS NOT NULL AND NOT isnan(raw_prediction), false) AS usable
    FROM prediction_log
)
"""

_METRICS_BODY = """
, g AS (
    SELECT model_name, model_version, dataset, avg(y) FILTER (WHERE usable) AS ybar
    FROM s GROUP BY model_name, model_version, dataset
), m AS (
    SELECT s.model_name, s.model_version, s.dataset,
           count(*) FILTER (WHERE usable) AS n,
           count(*) FILTER (WHERE NOT usable) AS x,
           sum(pow(y - p, 2)) FILTER (WHERE usable) AS sse,
           sum(pow(y - ybar, 2)) FILTER (WHERE usable) AS sst,
           avg(abs(y - p)) FILTER (WHERE usable) AS mae,
           sqrt(avg(pow(y - p, 2)) FILTER (WHERE usable)) AS rmse,
           avg(p) FILTER (WHERE usable) AS mean_prediction
    FROM s JOIN g ON s.model_name = g.model_name AND s.model_version = g.model_version AND s.dataset = g.dataset
    GROUP BY s.model_name, s.model_version, s.dataset
), metrics AS (
    SELECT model_name, model_version, dataset, n::BIGINT AS rows, x::BIGINT AS excluded,
           CASE WHEN n = 0 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
                ELSE 1.0 - sse / sst END::DOUBLE AS r2,
           mae, rmse, mean_prediction
    FROM m
)
"""

REGRESSION_METRICS_SQL = SCORED_SQL + _METRICS_BODY + "SELECT * FROM metrics"

MAPE_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       coalesce(100.0 * avg(abs((y - p) / y)) FILTER (WHERE usable AND y <> 0), 0.0)::DOUBLE AS mape
FROM s GROUP BY model_name, model_version, dataset
"""

HIT_RATES_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       avg(CASE WHEN p >= 0 AND p <= 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE usable)::DOUBLE AS valid_prediction_rate,
       avg(CASE WHEN abs(y - p) <= 0.05::DOUBLE THEN 1.0 ELSE 0.0 END) FILTER (WHERE usable)::DOUBLE
           AS accuracy_within_tolerance
FROM s GROUP BY model_name, model_version, dataset
"""

SEGMENT_MAE_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       avg(abs(y - p)) FILTER (WHERE usable AND y <= 0.3::DOUBLE) AS conservative_mae,
       avg(abs(y - p)) FILTER (WHERE usable AND y >= 0.7::DOUBLE) AS aggressive_mae
FROM s GROUP BY model_name, model_version, dataset
"""

WEIGHTED_MAE_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       (sum(CASE WHEN p >= 0.8::DOUBLE OR p <= 1.0::DOUBLE - 0.8::DOUBLE THEN 2.0 ELSE 1.0 END * abs(y - p))
            FILTER (WHERE usable) / nullif(count(*) FILTER (WHERE usable), 0))::DOUBLE AS weighted_mae
FROM s GROUP BY model_name, model_version, dataset
"""

DIRECTIONAL_ACCURACY_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       avg(CASE WHEN (p >= 0.5) = (y >= 0.5) THEN 1.0 ELSE 0.0 END) FILTER (WHERE usable)::DOUBLE
           AS directional_accuracy
FROM s GROUP BY model_name, model_version, dataset
"""

FOLD_SUMMARY_SQL = SCORED_SQL + """
, f AS (SELECT * FROM s WHERE dataset = 'train' AND fold IS NOT NULL AND usable)
, g AS (SELECT model_name, model_version, fold, avg(y) AS ybar FROM f GROUP BY ALL)
, m AS (
    SELECT f.model_name, f.model_version, f.fold, sum(pow(y - p, 2)) AS sse, sum(pow(y - ybar, 2)) AS sst,
           avg(abs(y - p)) AS mae, sqrt(avg(pow(y - p, 2))) AS rmse
    FROM f JOIN g ON f.model_name = g.model_name AND f.model_version = g.model_version AND f.fold = g.fold
    GROUP BY ALL
), per_fold AS (
    SELECT model_name, model_version, fold,
           CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1.0 - sse / sst END::DOUBLE AS r2,
           mae, rmse
    FROM m
), long AS (
    SELECT model_name, model_version, fold, 'r2' AS metric, r2 AS score FROM per_fold
    UNION ALL SELECT model_name, model_version, fold, 'mae', mae FROM per_fold
    UNION ALL SELECT model_name, model_version, fold, 'rmse', rmse FROM per_fold
)
SELECT model_name, model_version, metric, count(*)::BIGINT AS folds, avg(score) AS mean,
       stddev_pop(score) AS std, min(score) AS min, max(score) AS max
FROM long GROUP BY model_name, model_version, metric
"""

ACTUAL_VS_PREDICTED_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset, least(floor(y * 10.0), 9)::INTEGER AS bin,
       count(*)::BIGINT AS rows, avg(y) AS mean_actual, avg(p) AS mean_predicted
FROM s WHERE usable AND y >= 0 AND y <= 1
GROUP BY model_name, model_version, dataset, least(floor(y * 10.0), 9)::INTEGER
"""

PREDICTION_PROFILE_SQL = SCORED_SQL + """
SELECT model_name, model_version, dataset,
       min(p) FILTER (WHERE usable) AS min, max(p) FILTER (WHERE usable) AS max,
       avg(p) FILTER (WHERE usable) AS mean, stddev_pop(p) FILTER (WHERE usable) AS std,
       bool_and(p >= 0 AND p <= 1) FILTER (WHERE usable) AS in_bounds,
       count(DISTINCT round_even(p * 1000.0, 0)) FILTER (WHERE usable)::BIGINT AS distinct_3dp,
       CASE WHEN stddev_pop(p) FILTER (WHERE usable) = 0 OR stddev_pop(y) FILTER (WHERE usable) = 0 THEN NULL
            ELSE covar_pop(p, y) FILTER (WHERE usable)
                 / (stddev_pop(p) FILTER (WHERE usable) * stddev_pop(y) FILTER (WHERE usable)) END AS correlation
FROM s GROUP BY model_name, model_version, dataset
"""

PREDICTION_CHECKS_SQL = """
WITH r AS (
    SELECT model_name, model_version, dataset, raw_prediction AS r,
           raw_prediction IS NOT NULL AND NOT isnan(raw_prediction) AND NOT isinf(raw_prediction) AS finite
    FROM prediction_log
), c AS (
    SELECT model_name, model_version, dataset,
           coalesce(bool_or(NOT finite) FILTER (WHERE r IS NOT NULL), false) AS has_non_finite,
           avg(CASE WHEN r >= 0 AND r <= 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE finite)::DOUBLE AS in_range_share,
           count(DISTINCT round_even(r * 1000.0, 0)) FILTER (WHERE finite)::BIGINT AS distinct_3dp
    FROM r GROUP BY model_name, model_version, dataset
)
SELECT *, (NOT has_non_finite AND distinct_3dp >= 10) AS passed FROM c
"""

_LEADERBOARD_BODY = """
, latest AS (SELECT max(model_version) AS v FROM prediction_log)
, board AS (
    SELECT model_name,
           coalesce(max(r2) FILTER (WHERE dataset = 'train'), 0.0) AS train_r2,
           coalesce(max(mae) FILTER (WHERE dataset = 'train'), 0.0) AS train_mae,
           coalesce(max(rmse) FILTER (WHERE dataset = 'train'), 0.0) AS train_rmse,
           coalesce(max(r2) FILTER (WHERE dataset = 'test'), 0.0) AS test_r2,
           coalesce(max(mae) FILTER (WHERE dataset = 'test'), 0.0) AS test_mae,
           coalesce(max(rmse) FILTER (WHERE dataset = 'test'), 0.0) AS test_rmse
    FROM metrics, latest WHERE model_version = latest.v GROUP BY model_name
), ranked AS (
    SELECT *, train_r2 - test_r2 AS overfitting,
           row_number() OVER (ORDER BY test_r2 DESC, model_name ASC)::INTEGER AS rank
    FROM board
)
"""

MODEL_LEADERBOARD_SQL = SCORED_SQL + _METRICS_BODY + _LEADERBOARD_BODY + """
SELECT model_name, train_r2, train_mae, train_rmse, test_r2, test_mae, test_rmse, overfitting, rank FROM ranked
"""

MODEL_ACCEPTANCE_SQL = SCORED_SQL + _METRICS_BODY + _LEADERBOARD_BODY + """
, limited AS (
    SELECT *, CASE model_name WHEN 'linear_regression' THEN 0.15 WHEN 'random_forest' THEN 0.15
                              WHEN 'neural_network' THEN 0.30 ELSE 0.25 END::DOUBLE AS "limit"
    FROM ranked
)
SELECT model_name, "limit", (test_r2 >= 0.3 AND test_mae <= 0.3 AND overfitting <= "limit") AS passed FROM limited
"""
