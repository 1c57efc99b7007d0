"""Training table: each household profile joined to its market reading and labelled.

Market readings are re-delivered as exact copies, so they are first reduced to
one row per ``market_id`` (a partial aggregate: copies collapse on the map
side).  The reading table has a fixed size; Spark's size-checked broadcast
(``autoBroadcastJoinThreshold`` and adaptive execution) turns the join into a
broadcast hash join, so the large household side is never shuffled and a
market reading shared by many households causes no skew.

Households with a missing input or no usable reading are kept in a quarantine
table with the reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surplus_spark.operators.allocation import STRATEGY_COLUMNS, with_rule_steps

PROFILE_INPUTS = [
    "age", "monthly_income", "cc_debt", "cc_rate", "mortgage_debt", "mortgage_rate", "monthly_discretionary",
]
MARKET_INPUTS = ["sp500_pe", "treasury_yield", "vix"]

RAW_COLUMNS = [
    "sp500_pe", "treasury_yield", "vix", "age", "monthly_income", "cc_debt", "cc_rate",
    "mortgage_debt", "mortgage_rate", "monthly_discretionary",
]
TRAINING_COLUMNS = ["row_id"] + RAW_COLUMNS + STRATEGY_COLUMNS


def distinct_readings(markets: DataFrame) -> DataFrame:
    """One row per market reading; re-delivered copies are identical."""
    return markets.groupBy("market_id").agg(*[F.first(c).alias(c) for c in MARKET_INPUTS])


def training_rows(households: DataFrame, markets: DataFrame) -> DataFrame:
    """Every household with its reading, rule columns, ``segment`` and a
    ``quarantine_reason`` (null for rows fit for training)."""
    readings = distinct_readings(markets).withColumn("_has_reading", F.lit(True))
    joined = households.select("household_id", "segment", "market_id", *PROFILE_INPUTS).join(
        readings, on="market_id", how="left"
    )
    missing_profile = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in PROFILE_INPUTS
    ]))
    reason = (
        F.when(F.col("market_id").isNull(), F.lit("no_market_id"))
        .when(F.col("_has_reading").isNull(), F.lit("no_market_reading"))
        .when(F.size(missing_profile) > 0, F.concat(F.lit("missing:"), F.array_join(missing_profile, ",")))
        .when(F.col("sp500_pe").isNull() | F.col("treasury_yield").isNull() | F.col("vix").isNull(),
              F.lit("incomplete_market_reading"))
    )
    labelled = with_rule_steps(
        joined.withColumn("quarantine_reason", reason).withColumnRenamed("household_id", "row_id")
    )
    return labelled.drop("_has_reading")


def training_table(households: DataFrame, markets: DataFrame) -> DataFrame:
    rows = training_rows(households, markets)
    return rows.filter(F.col("quarantine_reason").isNull()).select(*TRAINING_COLUMNS)


def quarantined_households(households: DataFrame, markets: DataFrame) -> DataFrame:
    rows = training_rows(households, markets)
    return rows.filter(F.col("quarantine_reason").isNotNull()).select(
        F.col("row_id").alias("household_id"), "market_id", "quarantine_reason"
    )


def write_training_table(households: DataFrame, markets: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the training table and the quarantine table in one pass over the data.

    Rows are written once, partitioned by ``status`` (``ok`` or ``quarantined``);
    returns the two partition paths.
    """
    rows = training_rows(households, markets).withColumn(
        "status", F.when(F.col("quarantine_reason").isNull(), "ok").otherwise("quarantined")
    )
    rows.select(*TRAINING_COLUMNS, "quarantine_reason", "status").write.partitionBy(
        "status").parquet(out_dir)
    return f"{out_dir}/status=ok", f"{out_dir}/status=quarantined"
