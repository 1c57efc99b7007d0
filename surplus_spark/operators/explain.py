"""Per-row explanation of a linear model: each feature's contribution.

Each row's contributions are built as an array on that row, sorted there by
size and exploded with their position as the rank, so no window (and no
shuffle by row) is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surplus_spark.operators.models import clip_prediction


def linear_contributions(rows: DataFrame, coefficients: dict[str, float], intercept: float) -> DataFrame:
    """One row per (row_id, feature): value, contribution, rank in the row, intercept, totals."""
    items = F.array(*[
        F.struct(
            F.col(f).cast("double").alias("value"),
            (F.col(f).cast("double") * F.lit(w)).alias("contribution"),
            F.lit(f).alias("feature"),
        ) for f, w in coefficients.items()
    ])
    ranked = F.array_sort(F.transform(items, lambda s: F.struct(
        (-F.abs(s["contribution"])).alias("key"), s["feature"].alias("feature"), s["value"].alias("value"),
        s["contribution"].alias("contribution"))))
    total = F.aggregate(items, F.lit(float(intercept)), lambda acc, s: acc + s["contribution"])
    out = rows.select("row_id", ranked.alias("items"), total.alias("raw_total"))
    return out.select(
        "row_id", F.posexplode("items").alias("pos", "it"), "raw_total",
    ).select(
        "row_id", F.col("it.feature").alias("feature"), F.col("it.value").alias("value"),
        F.col("it.contribution").alias("contribution"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.lit(float(intercept)).alias("intercept"), "raw_total",
        clip_prediction(F.col("raw_total")).alias("prediction"),
    )
