import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surplus_spark.functions.distributions import distribution_gaps


def plain_gap(old, new):
    if not old or not new:
        return None
    return max(abs(np.mean(np.array(old) <= v) - np.mean(np.array(new) <= v)) for v in {*old, *new})


@pytest.mark.parametrize("per_task", [7, 1_000_000])
def test_distribution_gaps(spark, per_task):
    pick = random.Random(8)
    nan = float("nan")
    rows = [(pick.random() < 0.4, pick.choice([None, nan, 0.0, -0.0, *range(9)]), pick.gauss(0, 1), None, 1.0 if i % 7 else float("inf")) for i in range(300)]
    table = spark.createDataFrame([(r[0], *[None if v is None else float(v) for v in r[1:]]) for r in rows], "new boolean, a double, b double, c double, d double")
    found = {r.input: r for r in distribution_gaps(table, ["a", "b", "c", "d"], F.col("new"), per_task).collect()}
    for i, name in enumerate("abcd", 1):
        sides = [[r[i] for r in rows if r[0] == side] for side in (False, True)]
        kept = [[v for v in side if v is not None and v == v] for side in sides]
        row = found[name]
        assert (row.baseline_rows, row.recent_rows) == tuple(map(len, kept))
        assert (row.baseline_missing, row.recent_missing) == pytest.approx([1 - len(k) / len(s) for k, s in zip(kept, sides)])
        assert row.distance == pytest.approx(plain_gap(*kept))


def test_distribution_gaps_without_a_side(spark):
    table = spark.createDataFrame([(1.0,), (2.0,)], "a double")
    row = distribution_gaps(table, ["a"], F.lit(False)).first()
    assert (row.baseline_rows, row.recent_rows, row.baseline_missing, row.recent_missing, row.distance) == (2, 0, 0.0, None, None)
    assert distribution_gaps(table.limit(0), ["a"], F.lit(False)).count() == 0
