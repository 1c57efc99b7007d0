"""Feature jobs: derived features, bands, flags, the seeded split, scaling,
the model-ready data set, and its stores (fitted state, split store, CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.functions.ranking import exact_share_split
from surplus_spark.operators import features as feat
from surplus_spark.operators import preprocessing as prep
from surplus_spark.operators.training import TRAINING_COLUMNS
from surplus_spark.plans.allocation_jobs import LABELLED_ROWS_SQL, load_training_table, training_table
from surplus_spark.session import new_work_dir
from surplus_spark.sources import files

TEST_SHARE = 0.2
SPLIT_SEED = 42


def stable_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table as written Parquet, so each pass of fitting reads just its own columns."""
    return training_table(spark, root)


def with_split(table: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    return exact_share_split(table, "row_id", seed, test_share)


def debt_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.add_debt_features(load_training_table(spark, root)).select("row_id", *feat.DEBT_FEATURES)


def market_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.add_market_features(load_training_table(spark, root)).select("row_id", *feat.MARKET_FEATURES)


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.add_risk_features(load_training_table(spark, root)).select("row_id", *feat.RISK_FEATURES)


def age_group(spark: SparkSession, root: str) -> DataFrame:
    return load_training_table(spark, root).select("row_id", feat.age_group_col(F.col("age")).alias("age_group"))


def _income_group(spark: SparkSession, root: str, approximate: bool) -> DataFrame:
    table = stable_training_table(spark, root)
    model = prep.IncomeBander(approximate=approximate).fit(table)
    return model.transform(table).select("row_id", "income_group")


def income_group(spark: SparkSession, root: str) -> DataFrame:
    return _income_group(spark, root, approximate=False)


def income_group_approx(spark: SparkSession, root: str) -> DataFrame:
    return _income_group(spark, root, approximate=True)


def market_condition(spark: SparkSession, root: str) -> DataFrame:
    m = feat.add_market_features(load_training_table(spark, root))
    return m.select("row_id", feat.market_condition_col(F.col("market_attractiveness")).alias("market_condition"))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    table = stable_training_table(spark, root)
    stages = prep.Pipeline(stages=[prep.FeatureDeriver(), prep.IncomeBander(), prep.FlagEncoder()]).fit(table)
    return stages.transform(table).select("row_id", *feat.FLAG_COLUMNS)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return with_split(stable_training_table(spark, root)).select("row_id", "split")


def prepare_for_wide_rows(spark: SparkSession) -> None:
    """Settings for rows of forty features.

    The JVM doesn't compile methods longer than 8,000 bytes, so Spark is told not to put a whole
    stage into a longer one.  Both splits are written side by side, without sorting the rows first.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")


def fit_dataset(table: DataFrame, approximate: bool = False):
    """``(state, dataset)``: the preprocessing fitted on a training table, and its model-ready rows."""
    prepare_for_wide_rows(table.sparkSession)
    table = with_split(table)
    state = prep.preprocessing_pipeline(approximate).fit(table)
    return state, prep.model_columns(state.transform(table))


def fit_ml_dataset(spark: SparkSession, root: str, approximate: bool = False):
    return fit_dataset(stable_training_table(spark, root), approximate)


def ml_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows: split, 33 robust-scaled features, 7 flags and the target."""
    return stored_ml_dataset(spark, root)[1]


def stored_ml_dataset(spark: SparkSession, root: str, out_dir: str | None = None):
    return store_dataset(spark, stable_training_table(spark, root), out_dir)


def store_dataset(spark: SparkSession, table: DataFrame, out_dir: str | None = None):
    """``(state, data)``: the data set written by split, with its fitted state beside it, and read back."""
    out_dir = out_dir or new_work_dir(spark, "ml-dataset")
    state, data = fit_dataset(table)
    data.write.partitionBy("split").parquet(f"{out_dir}/data")
    prep.save_state(state, f"{out_dir}/state")
    return state, spark.read.parquet(f"{out_dir}/data").select(*data.columns)


def configured_dataset(spark: SparkSession, root: str, exclusions: tuple[str, ...] = prep.RULE_STEPS, **groups: bool) -> DataFrame:
    """The model-ready data set with chosen features; by default without those the labelling rule goes through."""
    return store_configured_dataset(spark, stable_training_table(spark, root), prep.choose_features(exclusions, **groups))[1]


def store_configured_dataset(spark: SparkSession, table: DataFrame, features: list[str], out_dir: str | None = None):
    """``(state, data)``: as :func:`store_dataset`, for ``features`` alone.  The state ends by choosing them,
    so rows that it transforms later get the same columns.  What is left out changes no other value."""
    out_dir = out_dir or new_work_dir(spark, "configured-dataset")
    prepare_for_wide_rows(spark)
    split = with_split(table)
    fitted = prep.preprocessing_pipeline().fit(split)
    state = prep.PipelineModel(stages=[*fitted.stages, prep.FeatureChooser(features=features)])
    data = state.transform(split)
    data.write.partitionBy("split").parquet(f"{out_dir}/data")
    prep.save_state(state, f"{out_dir}/state")
    return state, spark.read.parquet(f"{out_dir}/data").select(*data.columns)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    return ml_dataset(spark, root).drop("split", prep.TARGET)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    data = ml_dataset(spark, root)
    model = prep.PopulationStandardScaler(inputCols=prep.MODEL_FEATURES).fit(data)
    return model.transform(data).select("row_id", *[F.col(c).cast("double").alias(c) for c in prep.MODEL_FEATURES])


def preprocessing_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and reload the preprocessing, then apply it to training rows.

    The reloaded state does no refitting: each row's features equal what the
    data set built with the saved cut points and scaling statistics.
    """
    state, _ = fit_ml_dataset(spark, root)
    path = new_work_dir(spark, "preprocessing-state")
    prep.save_state(state, path)
    reloaded = prep.load_state(path)
    rows = load_training_table(spark, root).drop(prep.TARGET)
    return prep.model_columns(reloaded.transform(rows), keep_split=False, keep_target=False)


def split_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the data set partitioned by split, then read both splits back."""
    path = new_work_dir(spark, "split-store")
    files.write_split_store(ml_dataset(spark, root), path)
    train = files.read_split(spark, path, "train")
    test = files.read_split(spark, path, "test")
    return train.unionByName(test)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the training table as CSV with a header and read it back with the declared schema."""
    path = new_work_dir(spark, "training-csv")
    files.write_csv(load_training_table(spark, root), path)
    return files.read_training_csv(spark, path).select(*TRAINING_COLUMNS)


# Reference SQL (DuckDB) over the tables registered as views under their names.
DEBT_FEATURES_SQL = LABELLED_ROWS_SQL + """
, f AS (
    SELECT row_id, cc_debt + mortgage_debt AS total_debt, 12.0::DOUBLE * monthly_income AS annual_income,
           cc_debt, cc_rate, mortgage_debt, mortgage_rate, monthly_income
    FROM labelled
), g AS (
    SELECT *, CASE WHEN total_debt = 0 THEN 0.0::DOUBLE
                   WHEN total_debt <> 0 THEN (cc_debt * cc_rate + mortgage_debt * mortgage_rate) / total_debt
              END AS weighted_debt_rate,
           0.02::DOUBLE * total_debt AS estimated_monthly_payment
    FROM f
)
SELECT row_id, total_debt, annual_income,
       CASE WHEN annual_income <> 0 THEN total_debt / annual_income
            WHEN total_debt > 0 THEN 'Infinity'::DOUBLE WHEN total_debt < 0 THEN '-Infinity'::DOUBLE
            ELSE 0.0::DOUBLE END AS debt_to_income_ratio,
       weighted_debt_rate,
       (CASE WHEN weighted_debt_rate > 0.15::DOUBLE AND NOT isnan(weighted_debt_rate) THEN 2
             WHEN weighted_debt_rate > 0.08::DOUBLE AND NOT isnan(weighted_debt_rate) THEN 1 ELSE 0 END)::INTEGER
           AS debt_urgency,
       estimated_monthly_payment,
       CASE WHEN monthly_income <> 0 THEN estimated_monthly_payment / monthly_income
            WHEN estimated_monthly_payment > 0 THEN 'Infinity'::DOUBLE
            WHEN estimated_monthly_payment < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS debt_service_ratio
FROM g
"""

MARKET_FEATURES_SQL = LABELLED_ROWS_SQL + """
SELECT row_id,
       ((CASE WHEN sp500_pe > 20 THEN -1 WHEN sp500_pe < 12 THEN 1 ELSE 0 END)
        + (CASE WHEN vix > 30 THEN -1 WHEN vix < 15 THEN 1 ELSE 0 END))::INTEGER AS market_attractiveness,
       0.1::DOUBLE - treasury_yield AS risk_premium,
       (CASE WHEN vix < 15 THEN 1 ELSE 0 END)::INTEGER AS volatility_low,
       (CASE WHEN vix > 30 THEN 1 ELSE 0 END)::INTEGER AS volatility_high
FROM labelled
"""

RISK_FEATURES_SQL = LABELLED_ROWS_SQL + """
, r AS (
    SELECT row_id, age, monthly_income, monthly_discretionary,
           greatest(65 - age, 0)::DOUBLE AS years_to_retirement,
           monthly_income - monthly_discretionary AS expenses,
           CASE WHEN monthly_income <> 0 THEN monthly_discretionary / monthly_income
                WHEN monthly_discretionary > 0 THEN 'Infinity'::DOUBLE
                WHEN monthly_discretionary < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS discretionary_ratio
    FROM labelled
)
SELECT row_id, years_to_retirement, years_to_retirement / 40.0::DOUBLE AS risk_capacity, discretionary_ratio,
       (CASE WHEN age < 35 THEN 1 ELSE 0 END)::INTEGER AS age_high_risk_capacity,
       (CASE WHEN age >= 50 THEN 1 ELSE 0 END)::INTEGER AS age_low_risk_capacity,
       0.4::DOUBLE * discretionary_ratio + 0.6::DOUBLE * (years_to_retirement / 40.0::DOUBLE)
           AS financial_stability_score,
       6.0::DOUBLE * expenses AS emergency_fund_needed,
       CASE WHEN expenses <> 0 THEN monthly_discretionary / expenses
            WHEN monthly_discretionary > 0 THEN 'Infinity'::DOUBLE
            WHEN monthly_discretionary < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS liquidity_ratio
FROM r
"""

AGE_GROUP_SQL = LABELLED_ROWS_SQL + """
SELECT row_id,
       CASE WHEN age > 0 AND age <= 30 THEN 'young' WHEN age > 30 AND age <= 45 THEN 'middle'
            WHEN age > 45 AND age <= 55 THEN 'mature' WHEN age > 55 AND age <= 100 THEN 'senior' END AS age_group
FROM labelled
"""

INCOME_GROUP_SQL = LABELLED_ROWS_SQL + """
, cuts AS (
    SELECT quantile_cont(12.0::DOUBLE * monthly_income, 0.33) AS q1,
           quantile_cont(12.0::DOUBLE * monthly_income, 0.67) AS q2
    FROM labelled
)
SELECT row_id,
       CASE WHEN x > 0 AND x <= q1 THEN 'low' WHEN x > 0 AND x > q1 AND x <= q2 THEN 'medium'
            WHEN x > 0 AND x > q2 THEN 'high' END AS income_group
FROM (SELECT row_id, 12.0::DOUBLE * monthly_income AS x FROM labelled), cuts
"""

MARKET_CONDITION_SQL = LABELLED_ROWS_SQL + """
, m AS (
    SELECT row_id, (CASE WHEN sp500_pe > 20 THEN -1 WHEN sp500_pe < 12 THEN 1 ELSE 0 END)
                   + (CASE WHEN vix > 30 THEN -1 WHEN vix < 15 THEN 1 ELSE 0 END) AS a
    FROM labelled
)
SELECT row_id, CASE WHEN a > 0 THEN 'favorable' WHEN a < 0 THEN 'unfavorable' ELSE 'neutral' END
    AS market_condition
FROM m
"""

CSV_ROUNDTRIP_SQL = LABELLED_ROWS_SQL + """
SELECT row_id, sp500_pe, treasury_yield, vix, age, monthly_income, cc_debt, cc_rate, mortgage_debt,
       mortgage_rate, monthly_discretionary, market_return, adjusted_return, highest_debt_rate, age_factor,
       recommended_investment_ratio
FROM labelled
"""
