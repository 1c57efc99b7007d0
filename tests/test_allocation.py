import pytest
from pyspark.sql import Row

from surplus_spark.operators import allocation
from surplus_spark.plans import allocation_jobs as jobs
from tests.helpers import assert_matches_sql

RULE_JOBS = [
    ("training_table", jobs.training_table, jobs.TRAINING_TABLE_SQL, ["row_id"]),
    ("market_return", jobs.market_return, jobs.MARKET_RETURN_SQL, ["row_id"]),
    ("adjusted_return", jobs.adjusted_return, jobs.ADJUSTED_RETURN_SQL, ["row_id"]),
    ("base_allocation", jobs.base_allocation, jobs.BASE_ALLOCATION_SQL, ["row_id"]),
    ("market_adjustment", jobs.market_adjustment, jobs.MARKET_ADJUSTMENT_SQL, ["row_id"]),
    ("personal_adjustment", jobs.personal_adjustment, jobs.PERSONAL_ADJUSTMENT_SQL, ["row_id"]),
    ("rule_allocation", jobs.rule_allocation, jobs.RULE_ALLOCATION_SQL, ["row_id"]),
    ("segment_allocation", jobs.segment_allocation, jobs.SEGMENT_ALLOCATION_SQL, ["segment"]),
]


@pytest.mark.parametrize("name,job,sql,key", RULE_JOBS, ids=[r[0] for r in RULE_JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rule_jobs_match_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, key)


# Hand-derived cases of the rule: P/E, yield, VIX, age, income, card rate,
# mortgage rate, expected adjusted return, expected ratio.  A zero rate means
# a zero balance; any other rate has a positive balance.
CASES = [
    (16, 2, 20, 22, 5000, 0, 0, 0.48, 1.0),
    (25, 2, 35, 25, 5000, 0, 0, 0.4176, 0.8825),
    (16, 2, 20, 45, 5000, 0.22, 0, 0.48, 0.06),
    (20, 2, 30, 25, 100000, 0.20, 0, 0.48, 0.3),
    (16, 0.5, 20, 25, 5000, 0.18, 0, 0.18, 0.1),
    (10, 2, 20, 25, 150000, 0, 0.065, 0.496, 0.7935),
    (25, 0.02, 20, 25, 5000, 0, 0.07, 0.068, 0.255),
    (12, 2, 20, 35, 5000, 0, 0.06, 0.48, 0.6),
]


def test_rule_hand_cases(spark):
    rows = [
        Row(row_id=i, sp500_pe=float(pe), treasury_yield=float(y), vix=float(v), age=a,
            monthly_income=float(inc), cc_debt=1000.0 if cc else 0.0, cc_rate=float(cc),
            mortgage_debt=50000.0 if mr else 0.0, mortgage_rate=float(mr), monthly_discretionary=100.0)
        for i, (pe, y, v, a, inc, cc, mr, _, _) in enumerate(CASES)
    ]
    out = {r.row_id: r for r in allocation.rule_allocation(spark.createDataFrame(rows)).collect()}
    for i, case in enumerate(CASES):
        assert out[i].adjusted_return == pytest.approx(case[7], abs=1e-12)
        assert out[i].recommended_investment_ratio == pytest.approx(case[8], abs=1e-12)
