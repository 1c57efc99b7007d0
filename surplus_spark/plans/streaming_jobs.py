"""Streaming jobs: the debt ledger kept current from its change feed, and
advice requests answered as they arrive.  Each job runs its stream over
everything available (``availableNow``), then returns the written result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surplus_spark.session import new_work_dir
from surplus_spark.sources.tables import read_table, stream_path
from surplus_spark.streaming import ledger_stream, recommend_stream as rs

START_YEAR = 2026


def debt_ledger_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change feed into the current debt table and return the final table."""
    work = new_work_dir(spark, "ledger-stream")
    snapshot = read_table(spark, root, "debt_accounts")
    query = ledger_stream.run_ledger_stream(spark, snapshot, stream_path(root, "debt_changes"),
                                            f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return ledger_stream.current_debts(spark, f"{work}/table")


def recommend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream advice requests, answer each once, and return the response table."""
    work = new_work_dir(spark, "recommend-stream")
    query = rs.run_recommend_stream(spark, stream_path(root, "advice_requests"), f"{work}/out",
                                    f"{work}/checkpoint", start_year=START_YEAR)
    query.awaitTermination()
    return rs.read_responses(spark, f"{work}/out")
