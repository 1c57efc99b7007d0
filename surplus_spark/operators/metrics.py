"""Evaluation metrics over scored rows, grouped by any key columns.

A scored row has a label ``y`` and a raw model output; the compared
prediction ``p`` is the raw output on train rows and the output clipped to
[0, 1] on test rows (training metrics are taken unclipped).  Rows whose label
or raw output is null or NaN are left out and counted.  Every metric is an
aggregate expression, so a report is one ``groupBy().agg()`` with map-side
partial aggregation: a model or group holding most rows is combined in
parallel before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surplus_spark.functions.numeric import is_missing, safe_corr

GROUP = ["model_name", "model_version", "dataset"]


def scored_view(log: DataFrame) -> DataFrame:
    """Adds ``y``, ``p`` and ``usable`` to prediction-log rows."""
    raw = F.col("raw_prediction")
    clipped = F.when(F.isnan(raw), raw).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))
    return log.withColumns({
        "y": F.col("actual_ratio"),
        "p": F.when(F.col("dataset") == "test", clipped).otherwise(raw),
        "usable": ~is_missing(F.col("actual_ratio")) & ~is_missing(raw),
    })


def _u(c: Column) -> Column:
    return F.when(F.col("usable"), c)


def r2_expr() -> Column:
    sse = F.sum(_u((F.col("y") - F.col("p")) ** 2))
    n = F.count(_u(F.lit(1)))
    sst = F.var_pop(_u(F.col("y"))) * n
    return F.when(n == 0, F.lit(None).cast("double")).when(
        sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)


def regression_metrics(scored: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    err = F.col("y") - F.col("p")
    return scored.groupBy(*keys).agg(
        F.count_if(F.col("usable")).alias("rows"),
        F.count_if(~F.col("usable")).alias("excluded"),
        r2_expr().alias("r2"),
        F.avg(_u(F.abs(err))).alias("mae"),
        F.sqrt(F.avg(_u(err * err))).alias("rmse"),
        F.avg(_u(F.col("p"))).alias("mean_prediction"),
    )


def mape(scored: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    term = F.when(F.col("usable") & (y != 0), F.abs((y - p) / y))
    return scored.groupBy(*keys).agg(F.coalesce(F.lit(100.0) * F.avg(term), F.lit(0.0)).alias("mape"))


def hit_rates(scored: DataFrame, tolerance: float = 0.05, keys: list[str] = GROUP) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    return scored.groupBy(*keys).agg(
        F.avg(_u(((p >= 0) & (p <= 1)).cast("double"))).alias("valid_prediction_rate"),
        F.avg(_u((F.abs(y - p) <= F.lit(tolerance)).cast("double"))).alias("accuracy_within_tolerance"),
    )


def segment_mae(scored: DataFrame, low: float = 0.3, high: float = 0.7, keys: list[str] = GROUP) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    return scored.groupBy(*keys).agg(
        F.avg(F.when(F.col("usable") & (y <= F.lit(low)), F.abs(y - p))).alias("conservative_mae"),
        F.avg(F.when(F.col("usable") & (y >= F.lit(high)), F.abs(y - p))).alias("aggressive_mae"),
    )


def weighted_mae(scored: DataFrame, threshold: float = 0.8, keys: list[str] = GROUP) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    low = 1.0 - threshold
    w = F.when((p >= F.lit(threshold)) | (p <= F.lit(low)), F.lit(2.0)).otherwise(F.lit(1.0))
    return scored.groupBy(*keys).agg(
        F.try_divide(F.sum(_u(w * F.abs(y - p))), F.count_if(F.col("usable")).cast("double")).alias("weighted_mae"))


def directional_accuracy(scored: DataFrame, cut: float = 0.5, keys: list[str] = GROUP) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    same = ((p >= F.lit(cut)) == (y >= F.lit(cut))).cast("double")
    return scored.groupBy(*keys).agg(F.avg(_u(same)).alias("directional_accuracy"))


def fold_summary(scored: DataFrame) -> DataFrame:
    """Per model, version and metric: fold count, mean, population deviation, min and max."""
    folds = scored.filter((F.col("dataset") == "train") & F.col("fold").isNotNull() & F.col("usable"))
    per_fold = regression_metrics(folds, ["model_name", "model_version", "fold"])
    long = per_fold.select(
        "model_name", "model_version", "fold",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score"))
                            for m in ("r2", "mae", "rmse")])).alias("m"),
    ).select("model_name", "model_version", "fold", "m.metric", "m.score")
    return long.groupBy("model_name", "model_version", "metric").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("score").alias("mean"),
        F.stddev_pop("score").alias("std"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
    )


def actual_vs_predicted(scored: DataFrame, bins: int = 10, keys: list[str] = GROUP) -> DataFrame:
    y = F.col("y")
    in_range = F.col("usable") & (y >= 0) & (y <= 1)
    b = F.least(F.floor(y * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return scored.filter(in_range).groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("y").alias("mean_actual"), F.avg("p").alias("mean_predicted"))


def prediction_profile(scored: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    p = F.col("p")
    up = _u(p)
    return scored.groupBy(*keys).agg(
        F.min(up).alias("min"), F.max(up).alias("max"), F.avg(up).alias("mean"),
        F.stddev_pop(up).alias("std"),
        F.bool_and(_u((p >= 0) & (p <= 1))).alias("in_bounds"),
        F.count_distinct(_u(F.rint(p * F.lit(1000.0)))).alias("distinct_3dp"),
        safe_corr(up, _u(F.col("y"))).alias("correlation"),
    )


def prediction_checks(log: DataFrame, min_distinct: int = 10, keys: list[str] = GROUP) -> DataFrame:
    r = F.col("raw_prediction")
    present = r.isNotNull()
    finite = present & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return log.groupBy(*keys).agg(
        F.coalesce(F.bool_or(F.when(present, ~finite)), F.lit(False)).alias("has_non_finite"),
        F.avg(F.when(finite, ((r >= 0) & (r <= 1)).cast("double"))).alias("in_range_share"),
        F.count_distinct(F.when(finite, F.rint(r * F.lit(1000.0)))).alias("distinct_3dp"),
    ).withColumn("passed", ~F.col("has_non_finite") & (F.col("distinct_3dp") >= min_distinct))


def leaderboard(metrics: DataFrame, metric: str = "r2", descending: bool = True) -> DataFrame:
    """One row per model from per-(model, dataset) metrics, ranked on the test metric.

    The input holds at most a few rows per model, so the final ranking window
    runs over a handful of rows.
    """
    wide = metrics.groupBy("model_name").agg(*[
        F.coalesce(F.max(F.when(F.col("dataset") == ds, F.col(m))), F.lit(0.0)).alias(f"{ds}_{m}")
        for ds in ("train", "test") for m in ("r2", "mae", "rmse")
    ]).withColumn("overfitting", F.col("train_r2") - F.col("test_r2"))
    order = F.col(f"test_{metric}").desc() if descending else F.col(f"test_{metric}").asc()
    ranked = wide.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("model_name").asc())))
    return ranked.select("model_name", "train_r2", "train_mae", "train_rmse", "test_r2", "test_mae", "test_rmse",
                         "overfitting", F.col("rank").cast("int").alias("rank"))


# Overfitting limits of the acceptance gate per model, and for any other model.
OVERFIT_LIMITS = {"linear_regression": 0.15, "random_forest": 0.15, "neural_network": 0.30}
OTHER_OVERFIT_LIMIT = 0.25


def acceptance(board: DataFrame, min_r2: float = 0.3, max_mae: float = 0.3) -> DataFrame:
    limit = F.lit(OTHER_OVERFIT_LIMIT)
    for name, value in OVERFIT_LIMITS.items():
        limit = F.when(F.col("model_name") == name, F.lit(value)).otherwise(limit)
    return board.withColumn("limit", limit).select(
        "model_name", "limit",
        ((F.col("test_r2") >= F.lit(min_r2)) & (F.col("test_mae") <= F.lit(max_mae))
         & (F.col("overfitting") <= F.col("limit"))).alias("passed"),
    )
