"""Response documents as JSON lines, in the service's response shape.

Each line is one response: ``request_id``, ``allocation {ratio, to_debt,
to_investing}``, ``projections {years, assets_pos, debt_neg, net_worth}`` and
``explain``.  The reader declares that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "request_id bigint, allocation struct<ratio:double,to_debt:double,to_investing:double>, "
    "projections struct<years:array<int>,assets_pos:array<double>,debt_neg:array<double>,"
    "net_worth:array<double>>, explain array<string>"
)


def write_responses(responses: DataFrame, path: str) -> None:
    docs = responses.select(
        "request_id",
        F.struct("ratio", "to_debt", "to_investing").alias("allocation"),
        F.struct("years", "assets_pos", "debt_neg", "net_worth").alias("projections"),
        "explain",
    )
    docs.write.mode("overwrite").json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).option("mode", "FAILFAST").json(path)


def read_response_bodies(spark: SparkSession, path: str) -> DataFrame:
    """``(request_id, body)``: each document without its key, as a JSON object string."""
    docs = read_responses(spark, path)
    return docs.select("request_id", F.to_json(F.struct("allocation", "projections", "explain")).alias("body"))
