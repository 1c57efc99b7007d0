"""How far two groups of rows differ in the distribution of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surplus_spark.functions.numeric import is_missing
from surplus_spark.session import new_work_dir

VALUES_PER_TASK = 1_000_000


def distribution_gaps(df: DataFrame, columns: list[str], recent: Column, values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """Per column: ``input``, rows with a value and the share without one on both sides, and ``distance``.

    The sides are the baseline and the rows where ``recent`` holds.  ``distance`` is the
    largest difference, over all numbers, between the shares of each side's values up to
    that number (the two-sample Kolmogorov-Smirnov statistic); null if a side has no
    value.  Null and NaN aren't values.

    Equal values are first counted together.  The different values are then dealt to
    ranges in their order, and each range adds up its counts on top of what the ranges
    before it hold, so no task sees all values of a column.
    """
    spark = df.sparkSession
    entries = F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value")) for c in columns])
    sides = df.select(F.coalesce(recent, F.lit(False)).alias("recent"), F.inline(entries))
    value = F.when(~is_missing(F.col("value")), F.col("value") + F.lit(0.0))
    counted = sides.groupBy("input", value.alias("value")).agg(
        F.count_if(~F.col("recent")).alias("old"), F.count_if("recent").alias("new"))
    tallies, ranges = (new_work_dir(spark, name) for name in ("value-counts", "value-ranges"))
    counted.write.parquet(tallies)
    counted = spark.read.parquet(tallies)
    tasks = counted.count() // values_per_task + 1
    # The number of a range is written with its values, so that it stays what it is if a task runs again.
    counted.where("value is not null").repartitionByRange(tasks, "input", "value").withColumn(
        "range", F.spark_partition_id()).write.parquet(ranges)
    dealt = spark.read.parquet(ranges)

    before = Window.partitionBy("input").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy("input", "range").agg(F.sum("old").alias("o"), F.sum("new").alias("n"))
    carried = held.select("input", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("o", "n")])
    own = Window.partitionBy("input", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    totals = counted.groupBy("input").agg(
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(c))), F.lit(0)).alias(f"{c}_rows") for c in ("old", "new")],
        *[F.sum(c).alias(f"{c}_all") for c in ("old", "new")])
    upto = dealt.select("input", "range", F.sum("old").over(own).alias("old"), F.sum("new").over(own).alias("new"))
    placed = upto.join(carried, ["input", "range"]).join(totals, "input")
    shares = [F.try_divide(F.col(c) + F.col(f"{c[0]}_before"), F.col(f"{c}_rows")) for c in ("old", "new")]
    gaps = placed.groupBy("input").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    return totals.join(gaps, "input", "left").select(
        "input", F.col("old_rows").alias("baseline_rows"), F.col("new_rows").alias("recent_rows"),
        *[(1 - F.try_divide(f"{c}_rows", f"{c}_all")).alias(f"{name}_missing") for c, name in (("old", "baseline"), ("new", "recent"))], "distance")
