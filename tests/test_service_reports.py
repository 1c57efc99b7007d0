"""Reports over the service's requests and answers, refreshed advice and the net-worth trend."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from surplus_spark.operators import portfolio
from surplus_spark.plans import allocation_jobs, portfolio_jobs
from surplus_spark.sources.tables import read_table


def test_refreshed_advice_keeps_households_with_the_newest_reading(spark, sf01):
    rows = allocation_jobs.advice_refresh(spark, sf01).collect()
    own = {r.household_id: r.market_id for r in read_table(spark, sf01, "households", ["household_id", "market_id"]).collect()}
    assert len({r.market_id for r in rows}) == 1
    assert all(r.change == 0 for r in rows if own[r.household_id] == r.market_id and r.old_ratio is not None)
    assert all(0 <= r.new_ratio <= 1 for r in rows) and any(r.change for r in rows)
    assert all(r.new_ratio is None for r in allocation_jobs.advice_refresh(spark, sf01, as_of="1900-01-01").collect())


def test_net_worth_trend_adds_up(spark, sf001):
    book = portfolio_jobs.load_book(spark, sf001)
    rows = portfolio_jobs.household_net_worth_trend(spark, sf001).collect()
    assert sum(r.households for r in rows if r.year_offset == 0) == book.count()
    assert all(r.mean_net_worth == pytest.approx(r.mean_assets - r.mean_debt, rel=1e-9, abs=1e-6) for r in rows)
    years = portfolio.net_worth_schedule(book, portfolio.policy_threshold_col())
    total = years.agg(F.sum("net_worth")).first()[0]
    assert sum(r.mean_net_worth * r.households for r in rows) == pytest.approx(total, rel=1e-9)
