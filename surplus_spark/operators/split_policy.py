"""A split policy learned from households' best splits.

Being a little off the best split costs one household nothing and another a fortune,
so the model is fitted and judged by the worth that a split loses, not by its distance
from the label.  A forest is fitted on the planning features with every household
weighted by what is at stake: the loss of the worse of the two extreme splits, relative
to the household's money.  Its prediction is a share between 0 and 1.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.functions.numeric import is_finite
from surplus_spark.operators import portfolio
from surplus_spark.operators import projection as P
from surplus_spark.operators.models import assembler

FEATURES = portfolio.SCENARIO_FEATURE_COLUMNS
FOREST = dict(numTrees=30, maxDepth=12, minInstancesPerNode=2, featureSubsetStrategy="all", seed=42, maxMemoryInMB=64)
# Stands for the infinite ratios of households without assets or debts, above every real ratio.
NO_LIMIT = 1e12


def policy_examples(book: DataFrame, n_grid: int = 101, partitions: int | None = None) -> DataFrame:
    """One row per household: the planning features, ``label`` (the best split) with ``best_worth``, the
    baseline's split and worth, ``stake``, and the balances and rates that further splits are tried on."""
    b = portfolio.with_features(book).withColumn("horizon_years", F.col("horizon_years_d"))
    b = b.withColumns({"baseline_split": portfolio.policy_threshold_col(), "_none": F.lit(0.0), "_all": F.lit(1.0)})
    keep = ("household_id", *FEATURES, "baseline_split", "_none", "_all")
    best = portfolio.with_best_split(b, n_grid, partitions, keep)
    tried = P.add_worths(best, {"baseline_worth": "baseline_split", "_w0": "_none", "_w1": "_all"})
    lost = F.col("best_worth") - F.least("_w0", "_w1")
    stake = lost / (F.abs("best_worth") + F.col("total_debt") + F.lit(1.0))
    return tried.withColumnRenamed("best_split", "label").withColumn("stake", F.when(is_finite(stake), stake).otherwise(0.0)).drop(
        "_none", "_all", "_w0", "_w1")


def bounded(feature: str) -> Column:
    """A feature as the model sees it: infinite ratios become a large number, and what is no number 0."""
    value = F.col(feature).cast("double")
    return F.when(is_finite(value), value).when(value == float("inf"), NO_LIMIT).otherwise(0.0)


def _vectors(rows: DataFrame) -> DataFrame:
    seen = rows.withColumns({f"_x_{c}": bounded(c) for c in FEATURES})
    return assembler([f"_x_{c}" for c in FEATURES]).transform(seen).drop(*[f"_x_{c}" for c in FEATURES])


def fit_policy(train: DataFrame, **settings) -> RandomForestRegressionModel:
    """A forest that predicts ``label``, with rows weighted by ``stake``."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", weightCol="stake", predictionCol="learned_split",
                                   **{**FOREST, **settings})
    rows = _vectors(train.where(F.col("stake") > 0)).select("features", "label", "stake")
    return forest.fit(rows)


def with_learned_split(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``learned_split``, clipped to [0, 1], and ``learned_worth``, the final worth at it."""
    scored = model.transform(_vectors(rows)).drop("features")
    scored = scored.withColumn("learned_split", F.least(F.greatest("learned_split", F.lit(0.0)), F.lit(1.0)))
    return P.add_worths(scored, {"learned_worth": "learned_split"})


def policy_report(scored: DataFrame) -> DataFrame:
    """Households, mean share of the best worth reached and mean worth lost, for the learned and the baseline policy."""
    best = F.col("best_worth")
    policies = F.array(*[F.struct(F.lit(name).alias("policy"), F.col(f"{name}_worth").alias("worth")) for name in ("learned", "baseline")])
    return scored.select("best_worth", F.inline(policies)).groupBy("policy").agg(
        F.count("*").alias("households"), F.avg(portfolio.reached_share(F.col("worth"), best)).alias("efficiency"),
        F.avg(best - F.col("worth")).alias("mean_regret"))
