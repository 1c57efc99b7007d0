"""The learned split policy, payoff dates and the grid search's kernel."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from surplus_spark.operators import portfolio, projection
from surplus_spark.plans import portfolio_jobs
from surplus_spark.session import target_partitions

BOOK = ("household_id long, debts array<struct<debt_id:bigint,amount:double,apr:double>>, equity_value double, property_value double, "
        "equity_return_rate double, property_growth_rate double, horizon_years int, monthly_extra double")


def test_learned_policy_loses_little(spark, sf01):
    path = portfolio_jobs.write_learned_policy(spark, sf01)
    rows, report = spark.read.parquet(f"{path}/households").toPandas(), spark.read.parquet(f"{path}/report").toPandas().set_index("policy")
    book = portfolio_jobs.load_book(spark, sf01)
    assert len(rows) == rows.household_id.nunique() == book.count()
    test = rows[rows.dataset == "test"]
    assert len(test) == math.ceil(0.2 * len(rows)) == report.households["learned"]
    assert rows.learned_split.between(0, 1).all() and rows.learned_worth.notna().all()
    lost, baseline = (test.best_worth - test.learned_worth).mean(), (test.best_worth - test.baseline_worth).mean()
    assert lost <= baseline / 2 and report.efficiency["learned"] >= 0.9
    assert report.mean_regret["learned"] == pytest.approx(lost) and report.mean_regret["baseline"] == pytest.approx(baseline)
    assert RandomForestRegressionModel.load(f"{path}/model").getNumTrees > 0


def payoff(balances, aprs, years, budget):
    """Plain yearly payments, for debts from the highest rate down."""
    year = [0 if b == 0 else None for b in balances]
    interest = [0.0] * len(balances)
    for y in range(1, years + 1):
        left = budget
        for i, rate in enumerate(aprs):
            added = balances[i] * max(rate, -1.0)
            interest[i] += added
            paid = min(balances[i] + added, left)
            balances[i], left = balances[i] + added - paid, left - paid
            if balances[i] == 0 and year[i] is None:
                year[i] = y
    return [(None if y is None else 2026 + y, b, i) for y, b, i in zip(year, balances, interest)]


def test_payoff_dates(spark, sf001):
    debts = [(1, 12000.0, 0.199)]
    other = [(5, 100.0, 0.05), (6, 0.0, 0.3), (7, 90000.0, 0.2), (8, 400.0, -0.5), (9, 10.0, 0.2)]
    rows = [(1, debts, 0.0, 0.0, 0.05, 0.0, 10, 1000.0), (2, other, 0.0, 0.0, 0.05, 0.0, 3, 200.0), (3, [], 0.0, 0.0, 0.05, 0.0, 3, 200.0),
            (4, [(20, 5.0, 0.1)], 0.0, 0.0, 0.05, 0.0, 2, 0.0)]
    found = {r.debt_id: (r.payoff_year, r.final_balance, r.total_interest) for r in portfolio.debt_payoffs(spark.createDataFrame(rows, BOOK)).collect()}
    assert found[1] == (2028, 0.0, pytest.approx(3340.812))
    order = sorted(other, key=lambda d: (-d[2], d[0]))
    expected = payoff([d[1] for d in order], [d[2] for d in order], 3, 200.0 * 0.8 * 12)
    for (debt, *_), values in zip(order, expected):
        assert found[debt] == (values[0], pytest.approx(values[1]), pytest.approx(values[2]))
    assert found[20][0] is None and len(found) == 7
    every = portfolio_jobs.debt_payoff_dates(spark, sf001)
    book = portfolio_jobs.load_book(spark, sf001)
    assert every.count() == book.select(F.explode("debts")).count()
    owed = portfolio.net_worth_schedule(book, portfolio.policy_threshold_col(), keep=("horizon_years",)).where("year_offset = horizon_years")
    left = every.groupBy("household_id").agg(F.sum("final_balance").alias("left"))
    gap = owed.join(left, "household_id").agg(F.max(F.abs(F.col("left") - F.col("debt_pos")))).first()[0]
    assert gap < 1e-3


def test_shocked_rates_by_hand(spark):
    """With 12 a year against a debt of 100 at 10%, one year on: a rate of 15% after the shock."""
    row = [(1, [(1, 100.0, 0.10)], 0.0, 0.0, 0.12, 0.0, 1, 1.0)]
    found = {r.shock: r for r in portfolio.rate_sensitivity(spark.createDataFrame(row, BOOK), (0.0, 0.05), 2).collect()}
    # Interest comes before the payment, so a debt payment earns nothing in its year and investing wins at both rates.
    assert found[0.0].best_split == 1.0 and found[0.0].best_worth == pytest.approx(12 * 1.12 - 110)
    assert found[0.05].best_worth == pytest.approx(12 * 1.12 - 115) and found[0.05].delta_worth == pytest.approx(-5)
    two = [(1, [(1, 100.0, 0.10)], 0.0, 0.0, 0.12, 0.0, 2, 1.0)]
    found = {r.shock: r for r in portfolio.rate_sensitivity(spark.createDataFrame(two, BOOK), (0.0, 0.2), 2).collect()}
    invest, pay = (12 * 1.12 + 12) * 1.12, lambda r: -((100 * (1 + r) - 12) * (1 + r) - 12)
    assert found[0.0].best_worth == pytest.approx(max(invest - 100 * 1.1 ** 2, pay(0.1)))
    assert found[0.2].best_worth == pytest.approx(max(invest - 100 * 1.3 ** 2, pay(0.3)))


def test_first_best_skips_what_is_no_number():
    nan, low = float("nan"), float("-inf")
    rows = np.array([[1, 3, 3], [nan, 2, 1], [nan, nan, nan], [nan, low, low], [low, nan, 5]])
    assert projection.first_best(rows).tolist() == [1, 1, 0, 1, 2]


def test_partitions_follow_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert target_partitions(spark, 10) == 2 * cores and target_partitions(spark, 10**9) == 50_000
