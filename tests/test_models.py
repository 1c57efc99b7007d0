import numpy as np
import pytest
from surplus_spark.operators.explain import linear_contributions


def frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    y = 0.3 + 0.5 * a - 0.2 * b + rng.normal(scale=0.01, size=n)
    rows = [(i, float(a[i]), float(12 * a[i]), float(b[i]), float(y[i])) for i in range(n)]
    rows.append((n, float("inf"), 1.0, 1.0, 0.5))
    return spark.createDataFrame(rows, "row_id long, a double, a12 double, b double, label double"), a, b, y


def test_contributions_rank_and_totals(spark):
    rows = spark.createDataFrame([(1, 2.0, -3.0), (2, 0.0, 0.0)], "row_id long, a double, b double")
    out = linear_contributions(rows, {"a": 0.5, "b": 0.25}, 0.1).collect()
    r1 = sorted([r for r in out if r.row_id == 1], key=lambda r: r.rank)
    assert [r.feature for r in r1] == ["a", "b"] and r1[1].contribution == -0.75
    assert r1[0].raw_total == pytest.approx(0.1 + 1.0 - 0.75) and r1[0].prediction == pytest.approx(0.35)
    r2 = sorted([r for r in out if r.row_id == 2], key=lambda r: r.rank)
    assert [r.feature for r in r2] == ["a", "b"]
