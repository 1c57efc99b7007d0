"""Hand-computed portfolio cases: projection, waterfall, best split, policies."""

import pytest
from pyspark.sql import functions as F

from surplus_spark.operators import portfolio

BOOK_DDL = (
    "household_id bigint, debts array<struct<debt_id:bigint,amount:double,apr:double>>, equity_value double, "
    "property_value double, equity_return_rate double, property_growth_rate double, horizon_years int, "
    "monthly_extra double"
)

# name: (debts as (amount, apr), equity, property, equity rate, property rate, years, monthly, best split, best worth)
CASES = {
    "one_year": ([(1000, 0.10)], 0, 0, 0.08, 0, 1, 120, 1.00, 455.20),
    "priority": ([(1000, 0.20), (1000, 0.05)], 0, 0, 0, 0, 1, 100, 0.00, -1050.00),
    "property": ([(0, 0)], 0, 100000, 0, 0.02, 2, 0, 0.00, 104040.00),
    "dear_debt": ([(50000, 0.40)], 0, 0, 0, 0, 5, 500, 0.00, -203238.40),
    "falling_market": ([(30000, 0.05)], 0, 0, -0.05, 0, 3, 300, 0.00, -23379.75),
    "book_1": ([], 0, 0, 0.08, 0.02, 5, 1000, 1.00, 76031.15),
    "book_2": ([(6000, 0.30), (2000, 0.15)], 0, 0, 0, 0, 5, 500, 0.51, 15300.00),
    "book_3": ([(4000, 0.08)], 5000, 100000, 0.07, 0.02, 10, 1000, 1.00, 300502.69),
    "book_4": ([(3000, 0.04)], 0, 0, 0.09, 0.02, 20, 800, 1.00, 528766.12),
    "real_1": ([(5000, 0.25)], 0, 0, 0.07, 0.02, 5, 500, 0.69, 25474.62),
    "real_2": ([(10000, 0.03)], 0, 0, 0.08, 0.02, 10, 1000, 1.00, 174306.69),
    "real_3": ([(8000, 0.06)], 0, 0, 0.065, 0.02, 15, 800, 1.00, 228066.03),
    "request": ([(12000, 0.199)], 15000, 300000, 0.08, 0.02, 10, 1000, 0.76, 540769.05),
}
IDS = {name: i + 1 for i, name in enumerate(CASES)}


def book_of(spark, names):
    rows = []
    for name in names:
        debts, eq, pr, re, rp, h, m, _, _ = CASES[name]
        rows.append((IDS[name], [(IDS[name] * 100 + j, float(a), float(r)) for j, (a, r) in enumerate(debts)],
                     float(eq), float(pr), float(re), float(rp), h, float(m)))
    return spark.createDataFrame(rows, BOOK_DDL)


def test_best_split_cases(spark):
    out = {r.household_id: r for r in portfolio.optimal_split(book_of(spark, CASES)).collect()}
    for name, case in CASES.items():
        r = out[IDS[name]]
        assert r.best_split == pytest.approx(case[7], abs=1e-12), name
        assert r.best_worth == pytest.approx(case[8], abs=0.006), name


def test_schedule_one_year(spark):
    book = book_of(spark, ["one_year"])
    at0 = {r.year_offset: r for r in portfolio.net_worth_schedule(book, s=0.0).collect()}
    assert at0[1].debt_pos == pytest.approx(0.0) and at0[1].assets_pos == 0 and at0[1].net_worth == pytest.approx(0)
    at1 = {r.year_offset: r for r in portfolio.net_worth_schedule(book, s=1.0, start_year=2030).collect()}
    assert at1[1].debt_pos == pytest.approx(1100) and at1[1].assets_pos == pytest.approx(1555.2)
    assert at1[1].net_worth == pytest.approx(455.2) and at1[1].year == 2031 and at1[0].year == 2030
    assert at1[1].debt_neg == pytest.approx(-1100)


def test_schedule_property_growth(spark):
    rows = portfolio.net_worth_schedule(book_of(spark, ["property"]), s=0.0).orderBy("year_offset").collect()
    assert [r.assets_pos for r in rows] == pytest.approx([100000, 102000, 104040])


def test_waterfall_priority(spark):
    rows = {r.debt_id: r for r in portfolio.payment_waterfall(book_of(spark, ["priority"]), s=0.0).collect()}
    first, second = IDS["priority"] * 100, IDS["priority"] * 100 + 1
    assert rows[first].balance_after == pytest.approx(0.0) and rows[first].paid == pytest.approx(1200)
    assert rows[second].balance_after == pytest.approx(1050.0) and rows[second].paid == 0


def test_waterfall_agrees_with_first_projection_year(spark):
    book = book_of(spark, list(CASES))
    wf = portfolio.payment_waterfall(book, s=0.3).groupBy("household_id").agg(
        F.sum(F.greatest("balance_after", F.lit(0.0))).alias("debt"))
    sched = portfolio.net_worth_schedule(book, s=0.3).filter("year_offset = 1").select("household_id", "debt_pos")
    for r in wf.join(sched, "household_id").collect():
        assert r.debt == pytest.approx(r.debt_pos, abs=1e-6)


def test_rollup_case(spark):
    rows = [(1, [(1, 1000.0, 0.20), (2, 3000.0, 0.10), (3, 6000.0, 0.10)], 0.0, 0.0, 0.08, 0.02, 10, 100.0)]
    r = portfolio.debt_rollup(spark.createDataFrame(rows, BOOK_DDL)).collect()[0]
    assert (r.total_debt, r.max_apr, r.num_debts) == (10000, 0.20, 3.0)
    assert r.weighted_apr == pytest.approx(0.11) and r.top_apr_share == pytest.approx(0.1)


def test_scenario_features_infinities(spark):
    rows = [(1, [], 0.0, 0.0, 0.08, 0.02, 10, 100.0), (2, [(5, 0.0, 0.0)], 10.0, 0.0, 0.08, 0.02, 10, 100.0)]
    out = {r.household_id: r for r in portfolio.scenario_features(spark.createDataFrame(rows, BOOK_DDL)).collect()}
    assert out[1].debt_to_assets == float("inf") and out[1].surplus_to_debt == float("inf")
    assert out[2].surplus_to_debt == float("inf") and out[2].num_debts == 0


@pytest.mark.parametrize("policy,names,expected", [
    ("optimal", ["book_1", "book_2", "book_3", "book_4"], 1.0),
    ("policy_threshold", ["book_1", "book_2", "book_3", "book_4"], 0.5981),
    ("policy_margin", ["book_1", "book_2", "book_3", "book_4"], 0.7102),
    ("policy_spread", ["real_1", "real_2", "real_3"], 0.6820),
])
def test_policy_efficiency(spark, policy, names, expected):
    out = {r.policy: r for r in portfolio.policy_efficiency(book_of(spark, names)).collect()}
    assert out[policy].efficiency == pytest.approx(expected, abs=5e-5)
    assert out[policy].households == len(names)


def test_longer_horizon_invests_no_less(spark):
    rows = [(1, [(1, 4000.0, 0.06)], 0.0, 0.0, 0.06, 0.0, 1, 500.0),
            (2, [(2, 4000.0, 0.06)], 0.0, 0.0, 0.06, 0.0, 10, 500.0)]
    out = {r.household_id: r.best_split for r in portfolio.optimal_split(
        spark.createDataFrame(rows, BOOK_DDL), n_grid=51).collect()}
    assert out[2] >= out[1]


def test_sensitivity_zero_shock_matches_optimal(spark):
    book = book_of(spark, list(CASES))
    best = {r.household_id: r for r in portfolio.optimal_split(book).collect()}
    for r in portfolio.rate_sensitivity(book).collect():
        if r.shock == 0.0:
            assert r.best_split == best[r.household_id].best_split and r.delta_worth == 0


def test_surplus_allocation_sums(spark):
    out = portfolio.surplus_allocation(book_of(spark, list(CASES))).collect()
    for r in out:
        m = CASES[[n for n, i in IDS.items() if i == r.household_id][0]][6]
        assert r.to_investing + r.to_debt == pytest.approx(m, abs=1e-9)


SQL_JOBS = [
    ("debt_ledger_merge", "DEBT_LEDGER_MERGE_SQL", ["debt_id"]),
    ("debt_rollup", "DEBT_ROLLUP_SQL", ["household_id"]),
    ("scenario_features", "SCENARIO_FEATURES_SQL", ["household_id"]),
    ("policy_threshold", "POLICY_THRESHOLD_SQL", ["household_id"]),
    ("policy_margin", "POLICY_MARGIN_SQL", ["household_id"]),
    ("policy_spread", "POLICY_SPREAD_SQL", ["household_id"]),
    ("surplus_allocation", "SURPLUS_ALLOCATION_SQL", ["household_id"]),
    ("payment_waterfall", "PAYMENT_WATERFALL_SQL", ["debt_id"]),
]


@pytest.mark.parametrize("name,sql,key", SQL_JOBS, ids=[s[0] for s in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_portfolio_jobs_match_sql(spark, request, which, name, sql, key):
    from surplus_spark.plans import portfolio_jobs
    from tests.helpers import assert_matches_sql
    root = request.getfixturevalue(which)
    job = getattr(portfolio_jobs, name)
    assert_matches_sql(job(spark, root), root, getattr(portfolio_jobs, sql), key, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("name,sql,key", [
    ("net_worth_schedule", "NET_WORTH_SCHEDULE_SQL", ["household_id", "year_offset"]),
    ("optimal_split", "OPTIMAL_SPLIT_SQL", ["household_id"]),
], ids=["net_worth_schedule", "optimal_split"])
def test_projection_matches_recursive_sql(spark, sf001, name, sql, key):
    from surplus_spark.plans import portfolio_jobs
    from tests.helpers import assert_matches_sql
    job = getattr(portfolio_jobs, name)
    assert_matches_sql(job(spark, sf001), sf001, getattr(portfolio_jobs, sql), key, rtol=1e-9, atol=1e-6)


def _fold_worths(book, n_grid):
    """Grid worths from the Spark fold, one ``final_net_worth`` per share."""
    from surplus_spark.operators import projection as P
    b = portfolio._sorted(book)
    return b.select("household_id", F.transform(P.split_grid(n_grid), lambda s: portfolio._worth(s)).alias("w"))


def _same(a, b):
    return len(a) == len(b) and all(x == y or (x != x and y != y) for x, y in zip(a, b))


@pytest.mark.parametrize("n_grid", [101, 7])
def test_batch_grid_equals_fold_on_edge_rows(spark, n_grid):
    nan = float("nan")
    # Made-up households for the edge cases: NaN rates and amounts, a zero horizon,
    # negative balances, equal rates, a long debt list, no debts.
    rows = [
        (1, [(1, 1000.0, 0.1), (2, 500.0, 0.1), (3, -20.0, 0.3)], 0.0, 0.0, 0.08, 0.02, 5, 300.0),
        (2, [(1, 1000.0, nan)], 10.0, 0.0, 0.05, 0.0, 3, 100.0),
        (3, [(1, nan, 0.2)], 0.0, 0.0, 0.05, 0.0, 3, 100.0),
        (4, [], 1000.0, 5.0, nan, 0.01, 4, 50.0),
        (5, [(1, 100.0, 0.05)], 0.0, 0.0, 0.05, 0.0, 0, 100.0),
        (6, [(j, 100.0 * j, 0.01 * (j % 7)) for j in range(40)], 0.0, 0.0, 0.06, 0.02, 30, 900.0),
        (7, [(1, 1e6, -2.0)], -50.0, -10.0, -0.5, -0.5, 60, 0.0),
    ]
    book = spark.createDataFrame(rows, BOOK_DDL)
    want = {r.household_id: r.w for r in _fold_worths(book, n_grid).collect()}
    got = {r.household_id: r._worths for r in portfolio.with_grid_worths(book, n_grid, 3).collect()}
    assert want.keys() == got.keys()
    for k in want:
        assert _same(want[k], got[k]), k


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_grid_equals_fold_on_books(spark, data_dir, which):
    import os
    from surplus_spark.plans.portfolio_jobs import load_book
    book = load_book(spark, os.path.join(data_dir, which)).checkpoint()
    want = _fold_worths(book, 101).withColumnRenamed("w", "want")
    got = portfolio.with_grid_worths(book, 101, 8).select("household_id", "_worths")
    pairs = want.join(got, "household_id", "full").collect()
    assert pairs and all(r.want is not None and r._worths is not None for r in pairs)
    assert all(_same(r.want, r._worths) for r in pairs)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_scenario_book_matches_sql(spark, request, which):
    from surplus_spark.plans import portfolio_jobs
    from tests.helpers import duckdb_frame
    root = request.getfixturevalue(which)

    def as_tuple(r, debts):
        return (r["household_id"], tuple((d["debt_id"], d["amount"], d["apr"]) for d in debts),
                *[r[c] for c in ("equity_value", "property_value", "equity_return_rate",
                                 "property_growth_rate", "horizon_years", "monthly_extra")])

    got = sorted(as_tuple(r, r.debts) for r in portfolio_jobs.scenario_book(spark, root).collect())
    ref = duckdb_frame(root, portfolio_jobs.SCENARIO_BOOK_SQL)
    want = sorted(as_tuple(r, list(r["debts"])) for r in ref.to_dict("records"))
    assert len(got) == len(want) and got == want


def test_labeled_scenarios_agree_with_best_split_and_features(spark, sf001):
    from surplus_spark.plans import portfolio_jobs
    labeled = {r.household_id: r for r in portfolio_jobs.labeled_scenarios(spark, sf001).collect()}
    best = {r.household_id: r.best_split for r in portfolio_jobs.optimal_split(spark, sf001).collect()}
    feats = {r.household_id: r for r in portfolio_jobs.scenario_features(spark, sf001).collect()}
    assert labeled.keys() == best.keys() == feats.keys()
    for k, r in labeled.items():
        assert r.label == best[k]
        for c in portfolio.SCENARIO_FEATURE_COLUMNS:
            assert r[c] == pytest.approx(feats[k][c], nan_ok=True), (k, c)


def test_batch_grid_chunks_cover_every_row():
    import numpy as np
    from surplus_spark.operators import projection as P
    sizes = np.array([0, 3, 3, 60, 0, 3, 60, 1] * 50)
    seen = []
    for n, rows in P._chunks(sizes, 101):
        assert (sizes[rows] == n).all() and len(rows) * max(n, 1) * 101 <= max(P.CHUNK_ELEMENTS, max(n, 1) * 101)
        seen.extend(rows.tolist())
    assert sorted(seen) == list(range(len(sizes)))
