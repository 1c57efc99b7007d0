"""Jobs over households and market readings: the labelled training table, the
rule's steps one by one, and the per-segment allocation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.operators import allocation, training
from surplus_spark.session import new_work_dir
from surplus_spark.sources.tables import read_table


def load_training_rows(spark: SparkSession, root: str) -> DataFrame:
    households = read_table(spark, root, "households")
    markets = read_table(spark, root, "market_conditions", ["market_id", *training.MARKET_INPUTS])
    return training.training_rows(households, markets)


def load_training_table(spark: SparkSession, root: str) -> DataFrame:
    rows = load_training_rows(spark, root)
    return rows.filter(F.col("quarantine_reason").isNull()).select(*training.TRAINING_COLUMNS)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Households joined to their market reading and labelled by the rule.

    Written to a new work folder, with the households left out and the reason
    beside it, and read back from there.
    """
    households = read_table(spark, root, "households")
    markets = read_table(spark, root, "market_conditions", ["market_id", *training.MARKET_INPUTS])
    kept, _ = training.write_training_table(households, markets, new_work_dir(spark, "training-table"))
    return spark.read.parquet(kept).select(*training.TRAINING_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Households left out of the training table, with the reason."""
    households = read_table(spark, root, "households")
    markets = read_table(spark, root, "market_conditions", ["market_id", *training.MARKET_INPUTS])
    return training.quarantined_households(households, markets)


def advice_refresh(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every household's invested share under the newest market reading, next to that under its own.

    Only readings up to ``as_of`` count, if it is given.  Without any usable
    reading there is no new advice and ``new_ratio`` is null.
    """
    readings = read_table(spark, root, "market_conditions").where("sp500_pe IS NOT NULL AND vix IS NOT NULL")
    if as_of is not None:
        readings = readings.where(F.col("observed_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    newest = readings.where("observed_at IS NOT NULL").orderBy(F.desc("observed_at"), F.desc("market_id")).first()
    rows = load_training_rows(spark, root).dropna(subset=training.PROFILE_INPUTS).select(
        F.col("row_id").alias("household_id"), *training.PROFILE_INPUTS,
        F.when(F.col("quarantine_reason").isNull(), F.col("recommended_investment_ratio")).alias("old_ratio"))
    now = {c: F.lit(newest[c] if newest else None).cast("double") for c in training.MARKET_INPUTS}
    advised = allocation.with_rule_steps(rows.withColumns(now))
    new = F.col("recommended_investment_ratio") if newest else F.lit(None).cast("double")
    change = F.col("new_ratio") - F.col("old_ratio")
    return advised.withColumn("new_ratio", new).select(
        "household_id", F.lit(newest["market_id"] if newest else None).cast("long").alias("market_id"), "old_ratio", "new_ratio",
        change.alias("change"), (change * F.col("monthly_discretionary")).alias("money_change"))


def _steps(spark: SparkSession, root: str) -> DataFrame:
    rows = load_training_rows(spark, root)
    return rows.filter(F.col("quarantine_reason").isNull())


def market_return(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", "market_return")


def adjusted_return(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", "adjusted_return")


def base_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", "highest_debt_rate", "base_ratio")


def market_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", "market_ratio")


def personal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", "age_factor", "recommended_investment_ratio")


def rule_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).select("row_id", *allocation.STRATEGY_COLUMNS)


def segment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: households, mean invested share, and monthly money invested.

    The segment comes along from the same household scan as the training
    inputs, so no second join to households is needed.
    """
    return allocation.segment_allocation(_steps(spark, root))


# Reference SQL (DuckDB) over the tables registered as views under their names.
LABELLED_ROWS_SQL = """
WITH readings AS (
    SELECT market_id, any_value(sp500_pe) AS sp500_pe, any_value(treasury_yield) AS treasury_yield,
           any_value(vix) AS vix
    FROM market_conditions GROUP BY market_id
), inputs AS (
    SELECT h.household_id AS row_id, lower(trim(h.segment)) AS segment,
           r.sp500_pe, r.treasury_yield, r.vix, h.age, h.monthly_income, h.cc_debt, h.cc_rate,
           h.mortgage_debt, h.mortgage_rate, h.monthly_discretionary
    FROM households h JOIN readings r ON h.market_id = r.market_id
    WHERE h.age IS NOT NULL AND h.monthly_income IS NOT NULL AND h.cc_debt IS NOT NULL
      AND h.cc_rate IS NOT NULL AND h.mortgage_debt IS NOT NULL AND h.mortgage_rate IS NOT NULL
      AND h.monthly_discretionary IS NOT NULL AND r.sp500_pe IS NOT NULL
      AND r.treasury_yield IS NOT NULL AND r.vix IS NOT NULL
), s1 AS (
    SELECT *,
           CASE WHEN sp500_pe > 20 THEN 0.1::DOUBLE - 0.02::DOUBLE
                WHEN sp500_pe < 12 THEN 0.1::DOUBLE + 0.02::DOUBLE
                ELSE 0.1::DOUBLE END AS market_return,
           greatest(cc_rate, mortgage_rate) AS highest_debt_rate,
           (cc_debt = 0 AND mortgage_debt = 0) AS debt_free,
           greatest(0.6::DOUBLE, (65.0::DOUBLE - age) / 40.0::DOUBLE) AS age_factor,
           CASE WHEN vix > 30 THEN (CASE WHEN sp500_pe > 20 THEN 0.85::DOUBLE
                                         WHEN sp500_pe < 12 THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END) * 0.9::DOUBLE
                ELSE (CASE WHEN sp500_pe > 20 THEN 0.85::DOUBLE
                           WHEN sp500_pe < 12 THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END) END AS market_factor
    FROM inputs
), s2 AS (
    SELECT *,
           CASE WHEN vix > 30 THEN (treasury_yield + (market_return - treasury_yield) * 0.8::DOUBLE) * 0.9::DOUBLE
                ELSE treasury_yield + (market_return - treasury_yield) * 0.8::DOUBLE END AS adjusted_return
    FROM s1
), s3 AS (
    SELECT *,
           CASE WHEN debt_free THEN 1.0::DOUBLE
                WHEN highest_debt_rate > 0.2::DOUBLE THEN 0.1::DOUBLE
                WHEN highest_debt_rate > 0.12::DOUBLE THEN
                     CASE WHEN adjusted_return > highest_debt_rate + 0.02::DOUBLE THEN 0.3::DOUBLE ELSE 0.1::DOUBLE END
                WHEN highest_debt_rate > 0.06::DOUBLE THEN
                     CASE WHEN adjusted_return > highest_debt_rate + 0.02::DOUBLE THEN 0.6::DOUBLE ELSE 0.3::DOUBLE END
                ELSE 0.8::DOUBLE END AS base_ratio
    FROM s2
), s4 AS (
    SELECT *,
           CASE WHEN debt_free THEN base_ratio * (1.0::DOUBLE + (market_factor - 1.0::DOUBLE) * 0.5::DOUBLE)
                ELSE base_ratio * market_factor END AS market_ratio
    FROM s3
), labelled AS (
    SELECT *,
           greatest(0.0::DOUBLE, least(1.0::DOUBLE,
               CASE WHEN monthly_income > 100000 THEN least(1.0::DOUBLE, market_ratio * age_factor * 1.15::DOUBLE)
                    ELSE market_ratio * age_factor END)) AS recommended_investment_ratio
    FROM s4
)
"""

TRAINING_TABLE_SQL = LABELLED_ROWS_SQL + """
SELECT row_id, sp500_pe, treasury_yield, vix, age, monthly_income, cc_debt, cc_rate, mortgage_debt,
       mortgage_rate, monthly_discretionary, market_return, adjusted_return, highest_debt_rate, age_factor,
       recommended_investment_ratio
FROM labelled
"""

MARKET_RETURN_SQL = LABELLED_ROWS_SQL + "SELECT row_id, market_return FROM labelled"
ADJUSTED_RETURN_SQL = LABELLED_ROWS_SQL + "SELECT row_id, adjusted_return FROM labelled"
BASE_ALLOCATION_SQL = LABELLED_ROWS_SQL + "SELECT row_id, highest_debt_rate, base_ratio FROM labelled"
MARKET_ADJUSTMENT_SQL = LABELLED_ROWS_SQL + "SELECT row_id, market_ratio FROM labelled"
PERSONAL_ADJUSTMENT_SQL = LABELLED_ROWS_SQL + (
    "SELECT row_id, age_factor, recommended_investment_ratio FROM labelled")
RULE_ALLOCATION_SQL = LABELLED_ROWS_SQL + (
    "SELECT row_id, market_return, adjusted_return, highest_debt_rate, age_factor, "
    "recommended_investment_ratio FROM labelled")
SEGMENT_ALLOCATION_SQL = LABELLED_ROWS_SQL + """
SELECT segment, count(*)::BIGINT AS households, avg(recommended_investment_ratio) AS mean_ratio,
       sum(monthly_discretionary * recommended_investment_ratio) AS invested
FROM labelled GROUP BY segment
"""
