"""Scenario book: one planning scenario per household.

A scenario is a household's current debts as an array (ascending by
``debt_id``, which later breaks ties between equal rates), its investments
with defaults for missing fields, its horizon and its monthly surplus.
Households that break a range rule go to a rejects table with every reason.

The debts of a household are gathered with one ``groupBy(household_id)``;
the portfolio side joins on the same key, so the book costs one shuffle per
input.  A household's debts have to sit in one row because each year's
payments depend on all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEBT_STRUCT = "struct<debt_id:bigint,amount:double,apr:double>"
BOOK_COLUMNS = [
    "household_id", "debts", "equity_value", "property_value", "equity_return_rate",
    "property_growth_rate", "horizon_years", "monthly_extra",
]


@dataclass(frozen=True)
class ScenarioDefaults:
    # Values used when a portfolio field is missing.
    equity_value: float = 0.0
    property_value: float = 0.0
    equity_return_rate: float = 0.08
    property_growth_rate: float = 0.02
    horizon_years: int = 10
    monthly_extra: float = 0.0
    # Accepted ranges, bounds inclusive.
    min_rate: float = -0.5
    max_rate: float = 1.0
    min_horizon: int = 1
    max_horizon: int = 60


DEFAULTS = ScenarioDefaults()


def debts_by_household(current_debts: DataFrame) -> DataFrame:
    return current_debts.groupBy("household_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("debt_id").cast("bigint").alias("debt_id"),
            F.col("amount").cast("double").alias("amount"),
            F.col("apr").cast("double").alias("apr"),
        ))).alias("debts")
    )


def _out_of(c: Column, lo, hi) -> Column:
    return (c < F.lit(lo)) | (c > F.lit(hi))


def scenario_rows(portfolios: DataFrame, current_debts: DataFrame,
                  defaults: ScenarioDefaults = DEFAULTS) -> DataFrame:
    """Every portfolio household with its scenario and a ``reasons`` array (empty when valid)."""
    d = defaults
    grouped = debts_by_household(current_debts)
    rows = portfolios.select(
        "household_id",
        F.coalesce(F.col("equity_value"), F.lit(d.equity_value)).alias("equity_value"),
        F.coalesce(F.col("property_value"), F.lit(d.property_value)).alias("property_value"),
        F.coalesce(F.col("equity_return_rate"), F.lit(d.equity_return_rate)).alias("equity_return_rate"),
        F.coalesce(F.col("property_growth_rate"), F.lit(d.property_growth_rate)).alias("property_growth_rate"),
        F.coalesce(F.col("horizon_years").cast("int"), F.lit(d.horizon_years)).alias("horizon_years"),
        F.coalesce(F.col("monthly_extra"), F.lit(d.monthly_extra)).alias("monthly_extra"),
    ).join(grouped, on="household_id", how="left")
    rows = rows.withColumn("debts", F.coalesce(F.col("debts"), F.array().cast(f"array<{DEBT_STRUCT}>")))
    debts = F.col("debts")
    reasons = F.array_compact(F.array(
        F.when(F.exists(debts, lambda x: x["amount"].isNull() | x["apr"].isNull()), F.lit("missing_debt_field")),
        F.when(F.exists(debts, lambda x: x["amount"] < 0) | (F.col("equity_value") < 0)
               | (F.col("property_value") < 0) | (F.col("monthly_extra") < 0), F.lit("negative_amount")),
        F.when(F.exists(debts, lambda x: _out_of(x["apr"], d.min_rate, d.max_rate))
               | _out_of(F.col("equity_return_rate"), d.min_rate, d.max_rate)
               | _out_of(F.col("property_growth_rate"), d.min_rate, d.max_rate), F.lit("rate_out_of_range")),
        F.when(_out_of(F.col("horizon_years"), d.min_horizon, d.max_horizon), F.lit("horizon_invalid")),
    ))
    return rows.withColumn("reasons", reasons)


def scenario_book(portfolios: DataFrame, current_debts: DataFrame,
                  defaults: ScenarioDefaults = DEFAULTS) -> DataFrame:
    rows = scenario_rows(portfolios, current_debts, defaults)
    return rows.filter(F.size("reasons") == 0).select(*BOOK_COLUMNS)


def rejected_households(portfolios: DataFrame, current_debts: DataFrame,
                        defaults: ScenarioDefaults = DEFAULTS) -> DataFrame:
    rows = scenario_rows(portfolios, current_debts, defaults)
    return rows.filter(F.size("reasons") > 0).select("household_id", "reasons")
