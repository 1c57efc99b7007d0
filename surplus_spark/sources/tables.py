"""Readers for the household-finance tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select
only the columns a job needs, so the scan's ``ReadSchema`` stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "market_conditions": ["market_id", "observed_at", "sp500_pe", "treasury_yield", "vix", "source"],
    "households": [
        "household_id", "age", "monthly_income", "monthly_discretionary", "cc_debt", "cc_rate",
        "mortgage_debt", "mortgage_rate", "segment", "market_id", "updated_at",
    ],
    "portfolios": [
        "household_id", "equity_value", "property_value", "equity_return_rate",
        "property_growth_rate", "horizon_years", "monthly_extra", "updated_at",
    ],
    "debt_accounts": ["debt_id", "household_id", "debt_type", "amount", "apr", "opened_at"],
    "debt_changes": ["change_id", "debt_id", "household_id", "op", "amount", "apr", "changed_at"],
    "advice_requests": ["request_id", "received_at", "sent_at", "household_id", "channel", "payload"],
    "served_responses": ["response_id", "request_id", "served_at", "release", "status", "ratio"],
    "prediction_log": [
        "prediction_id", "household_id", "model_name", "model_version", "dataset", "fold",
        "actual_ratio", "raw_prediction", "scored_at",
    ],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def stream_path(root: str, name: str) -> str:
    """A path a file stream source can watch for a table.

    File stream sources watch a folder or a glob pattern; a table stored as a
    single file (or a folder of files) is matched by a one-character class.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
