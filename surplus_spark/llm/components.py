"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smaller node at the end of its links of ``a`` and ``b``.

    Each round hangs the larger neighbours of every node, and then its smaller
    ones, under the smallest of them, until the links form stars.  A round halves
    long chains at least, and its links are checkpointed to the shared folder, so
    a lost executor costs one round.  Nodes that are the smallest of their component
    don't appear.
    """
    a, b = F.col("a"), F.col("b")
    down = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = down.unionByName(down.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        hung = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        hung = hung.distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        rest = hung.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        down = rest.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return down.select(a.alias("node"), b.alias("component"))
        seen = state
