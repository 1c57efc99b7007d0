"""File sinks and their readers: CSV exports and split-partitioned stores.

Readers always declare the schema (no inference pass) and fail on a missing
path rather than returning an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from surplus_spark.operators.training import TRAINING_COLUMNS

TRAINING_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [StructField(c, IntegerType() if c == "age" else DoubleType()) for c in TRAINING_COLUMNS[1:]]
)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line each and no index column.

    Doubles are written in Spark's shortest round-trip form, so reading them
    back gives the same values bit for bit.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRAINING_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def write_split_store(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Store rows partitioned by their split; the target stays on its feature row."""
    df.write.mode("overwrite").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, split: str, split_col: str = "split") -> DataFrame:
    """Rows of one split; partition pruning reads only that split's folder."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != split_col]
    return df.filter(F.col(split_col) == F.lit(split)).select(cols[0], split_col, *cols[1:])
