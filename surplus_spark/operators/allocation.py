"""The share of its monthly surplus that a household should invest, by a fixed rule.

The rule weighs what the market promises against what the household's debts
cost.  A market is dear above a price/earnings ratio of 20, cheap below 12, and
volatile above a VIX of 30.  The treasury yield enters in percent, as stored,
next to fractional returns.  All steps are one projection without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGY_COLUMNS = ["market_return", "adjusted_return", "highest_debt_rate", "age_factor", "recommended_investment_ratio"]


def with_rule_steps(inputs: DataFrame) -> DataFrame:
    """``inputs`` with the strategy columns and the shares before them, ``base_ratio`` and ``market_ratio``."""
    c = F.col
    dear, cheap, volatile = c("sp500_pe") > 20, c("sp500_pe") < 12, c("vix") > 30
    debt_free = (c("cc_debt") == 0) & (c("mortgage_debt") == 0)

    premium = (c("market_return") - c("treasury_yield")) * 0.8
    returns = inputs.withColumn("market_return", F.when(dear, 0.08).when(cheap, 0.12).otherwise(0.1)).withColumn(
        "adjusted_return", (c("treasury_yield") + premium) * F.when(volatile, 0.9).otherwise(1.0))

    # Investing has to beat the dearest debt by two points to get more than the lower share.
    rate = c("highest_debt_rate")
    pays = c("adjusted_return") > rate + 0.02
    shares = returns.withColumn("highest_debt_rate", F.greatest("cc_rate", "mortgage_rate")).withColumn(
        "base_ratio",
        F.when(debt_free, 1.0).when(rate > 0.2, 0.1).when(rate > 0.12, F.when(pays, 0.3).otherwise(0.1))
        .when(rate > 0.06, F.when(pays, 0.6).otherwise(0.3)).otherwise(0.8))

    # The market moves the share of a debt-free household half as much.
    market = F.when(dear, 0.85).when(cheap, 1.15).otherwise(1.0) * F.when(volatile, 0.9).otherwise(1.0)
    moved = shares.withColumn("market_ratio", c("base_ratio") * F.when(debt_free, (market + 1) / 2).otherwise(market))

    income = F.when(c("monthly_income") > 100_000, 1.15).otherwise(1.0)
    personal = moved.withColumn("age_factor", F.greatest(F.lit(0.6), (65 - c("age")) / 40.0))
    share = c("market_ratio") * c("age_factor") * income
    return personal.withColumn("recommended_investment_ratio", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def rule_allocation(inputs: DataFrame) -> DataFrame:
    """The five strategy columns per ``row_id`` of profile-and-market inputs."""
    return with_rule_steps(inputs).select("row_id", *STRATEGY_COLUMNS)


def segment_allocation(training_with_segment: DataFrame) -> DataFrame:
    """Per customer segment: households, mean invested share and money invested per month.

    The segment label is trimmed and lower-cased; a null segment is its own group.
    Partial aggregation collapses each segment on the map side, so a hot
    segment costs no more than a cold one in the shuffle.
    """
    seg = F.lower(F.trim(F.col("segment")))
    return (
        training_with_segment
        .groupBy(seg.alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("households"),
            F.avg("recommended_investment_ratio").alias("mean_ratio"),
            F.sum(F.col("monthly_discretionary") * F.col("recommended_investment_ratio")).alias("invested"),
        )
    )
