"""Seeded, partition-independent ordering of rows by a hash of their key.

``randomSplit`` and ``rand(seed)`` depend on how rows are partitioned, so a
re-run on differently laid-out files gives another split.  Here each row's
place depends only on ``xxhash64(seed, key)`` (ties broken by the key), and
exact sizes come from bucket counts instead of a global sort:

* rows are bucketed by the top bits of the hash, which keeps hash order;
* one aggregate counts rows per bucket (a few thousand numbers to the driver);
* the bucket holding a boundary is the only one ranked row by row.

The number of buckets grows with the row count, so no task ever ranks more
than about ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def key_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _bucket_bits(n: int, rows_per_bucket: int) -> int:
    return int(min(20, max(4, math.ceil(math.log2(max(n, 1) / rows_per_bucket + 1)))))


def _with_buckets(df: DataFrame, key: str, seed: int, bits: int) -> DataFrame:
    h = key_hash(key, seed)
    return df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits))


def _cumulative(df: DataFrame) -> list[tuple[int, int]]:
    counts = sorted((r["_bucket"], r["count"]) for r in df.groupBy("_bucket").count().collect())
    return counts


def exact_share_split(df: DataFrame, key: str, seed: int, share: float, label_in: str = "test",
                      label_out: str = "train", column: str = "split", rows_per_bucket: int = 100000) -> DataFrame:
    """Label exactly ``ceil(share * n)`` rows ``label_in``, chosen by key hash, the rest ``label_out``."""
    n = df.count()
    k = math.ceil(share * n - 1e-9)
    bits = _bucket_bits(n, rows_per_bucket)
    b = _with_buckets(df, key, seed, bits)
    if k <= 0:
        return df.withColumn(column, F.lit(label_out))
    if k >= n:
        return df.withColumn(column, F.lit(label_in))
    cum = 0
    star, local_k = None, None
    for bucket, cnt in _cumulative(b):
        if cum + cnt >= k:
            star, local_k = bucket, k - cum
            break
        cum += cnt
    edge = (b.filter(F.col("_bucket") == F.lit(star)).select("_h", F.col(key).alias("_k"))
            .orderBy("_h", "_k").offset(local_k - 1).limit(1).collect()[0])
    at_or_before = (F.col("_h") < F.lit(edge["_h"])) | (
        (F.col("_h") == F.lit(edge["_h"])) & (F.col(key) <= F.lit(edge["_k"])))
    inside = (F.col("_bucket") < F.lit(star)) | ((F.col("_bucket") == F.lit(star)) & at_or_before)
    return b.withColumn(column, F.when(inside, F.lit(label_in)).otherwise(F.lit(label_out))).drop("_h", "_bucket")


def balanced_folds(df: DataFrame, key: str, seed: int, k: int, column: str = "fold",
                   rows_per_bucket: int = 100000) -> DataFrame:
    """Assign folds ``0..k-1`` in hash order, round robin, so fold sizes differ by at most one."""
    n = df.count()
    bits = _bucket_bits(n, rows_per_bucket)
    b = _with_buckets(df, key, seed, bits)
    offsets, cum = [], 0
    for bucket, cnt in _cumulative(b):
        offsets.append((bucket, cum))
        cum += cnt
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, "_bucket long, _offset long")
    ranked = b.join(F.broadcast(off), on="_bucket").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key)))
    return ranked.withColumn(column, ((F.col("_offset") + F.col("_rn") - 1) % F.lit(k)).cast("int")).drop(
        "_h", "_bucket", "_offset", "_rn")
