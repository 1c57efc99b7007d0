"""Jobs over the household book: the current debt ledger, the scenario book,
and every portfolio analytic computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.functions.ranking import exact_share_split
from surplus_spark.operators import change_audit, ledger, portfolio, scenarios, split_policy
from surplus_spark.session import new_work_dir, target_partitions
from surplus_spark.sources.tables import read_table


def load_current_debts(spark: SparkSession, root: str) -> DataFrame:
    snapshot = read_table(spark, root, "debt_accounts")
    changes = read_table(spark, root, "debt_changes")
    return ledger.merge_ledger(snapshot, changes)


def load_book(spark: SparkSession, root: str) -> DataFrame:
    portfolios = read_table(spark, root, "portfolios")
    return scenarios.scenario_book(portfolios, load_current_debts(spark, root))


def book_partitions(spark: SparkSession, root: str) -> int:
    """Tasks for a grid search over the book; the row count comes from the files' footers."""
    return target_partitions(spark, read_table(spark, root, "portfolios").count())


def debt_ledger_merge(spark: SparkSession, root: str) -> DataFrame:
    """The debt snapshot with the whole change feed applied, written and read back."""
    return spark.read.parquet(write_debt_ledger(spark, root))


def write_debt_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    """Write the current debt table; returns its path."""
    out_dir = out_dir or new_work_dir(spark, "current-debts")
    load_current_debts(spark, root).write.parquet(out_dir)
    return out_dir


def scenario_book(spark: SparkSession, root: str) -> DataFrame:
    """One valid planning scenario per portfolio household; the others are written with their reasons."""
    return spark.read.parquet(write_scenario_book(spark, root)[0])


def write_scenario_book(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the scenario table and the rejected households with their reasons."""
    out_dir = out_dir or new_work_dir(spark, "scenario-book")
    portfolios = read_table(spark, root, "portfolios")
    rows = scenarios.scenario_rows(portfolios, load_current_debts(spark, root))
    rows.write.parquet(f"{out_dir}/all")
    stored = spark.read.parquet(f"{out_dir}/all")
    stored.filter(F.size("reasons") == 0).select(*scenarios.BOOK_COLUMNS).write.parquet(
        f"{out_dir}/book")
    stored.filter(F.size("reasons") > 0).select("household_id", "reasons").write.parquet(
        f"{out_dir}/rejects")
    return f"{out_dir}/book", f"{out_dir}/rejects"


def debt_rollup(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.debt_rollup(load_book(spark, root))


def scenario_features(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.scenario_features(load_book(spark, root))


def payment_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.payment_waterfall(load_book(spark, root), s=0.5)


def net_worth_schedule(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.net_worth_schedule(load_book(spark, root), s=0.5, start_year=2026)


def household_net_worth_trend(spark: SparkSession, root: str) -> DataFrame:
    """Projected net worth by year, per customer segment and horizon band."""
    label = F.lower(F.trim("segment"))
    segments = read_table(spark, root, "households", ["household_id", "segment"]).groupBy("household_id").agg(
        F.max(label).alias("segment"))
    return portfolio.net_worth_trend(load_book(spark, root), segments)


def split_sweep(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.split_sweep(load_book(spark, root), 101, book_partitions(spark, root))


def optimal_split(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.optimal_split(load_book(spark, root), 101, book_partitions(spark, root))


def labeled_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Scenario features with the best split, written and read back."""
    return spark.read.parquet(write_labeled_scenarios(spark, root))


def write_labeled_scenarios(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    out_dir = out_dir or new_work_dir(spark, "labeled-scenarios")
    book = load_book(spark, root)
    portfolio.labeled_scenarios(book, 101, book_partitions(spark, root)).write.parquet(out_dir)
    return out_dir


def policy_threshold(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.policy_split(load_book(spark, root), "policy_threshold")


def policy_margin(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.policy_split(load_book(spark, root), "policy_margin")


def policy_spread(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.policy_split(load_book(spark, root), "policy_spread")


def policy_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.policy_efficiency(load_book(spark, root), partitions=book_partitions(spark, root))


def surplus_allocation(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.surplus_allocation(load_book(spark, root))


def rate_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.rate_sensitivity(load_book(spark, root), partitions=book_partitions(spark, root))


def learned_split_policy(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every household's split by a policy learned from best splits, with the worth that it, the baseline and the best reach."""
    return spark.read.parquet(f"{write_learned_policy(spark, root, test_share, seed)}/households")


def write_learned_policy(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42, out_dir: str | None = None) -> str:
    """Fit the policy on train households and write ``model``, ``households`` and, for test households, ``report``."""
    out_dir = out_dir or new_work_dir(spark, "split-policy")
    examples = split_policy.policy_examples(load_book(spark, root), partitions=book_partitions(spark, root))
    examples.write.parquet(f"{out_dir}/examples")
    rows = exact_share_split(spark.read.parquet(f"{out_dir}/examples"), "household_id", seed, test_share, column="dataset")
    model = split_policy.fit_policy(rows.where(F.col("dataset") == "train"), seed=seed)
    model.write().save(f"{out_dir}/model")
    split_policy.with_learned_split(model, rows).select(
        "household_id", "dataset", "learned_split", "learned_worth", "baseline_worth", "best_worth").write.parquet(f"{out_dir}/households")
    scored = spark.read.parquet(f"{out_dir}/households")
    split_policy.policy_report(scored.where(F.col("dataset") == "test")).write.parquet(f"{out_dir}/report")
    return out_dir


def debt_payoff_dates(spark: SparkSession, root: str, start_year: int = 2026) -> DataFrame:
    """The year in which each debt is cleared under the household's baseline split, and the interest until then."""
    return portfolio.debt_payoffs(load_book(spark, root), start_year)


def ledger_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Changes that came after a later-dated one of the same debt, and whether leaving them out would change the ledger."""
    changes = read_table(spark, root, "debt_changes").unionByName(read_table(spark, root, "debt_backfill"))
    return change_audit.late_changes(read_table(spark, root, "debt_accounts"), changes)


# Reference SQL (DuckDB) over the tables registered as views under their names.
# The ledger is replayed with sequence numbers per debt, independently of the
# order-insensitive fold the Spark job uses.
CURRENT_DEBTS_SQL = """
WITH ch AS (
    SELECT DISTINCT change_id, debt_id, household_id, lower(trim(op)) AS op, amount, apr, changed_at
    FROM debt_changes
), r AS (
    SELECT *, row_number() OVER (PARTITION BY debt_id ORDER BY changed_at, change_id) AS seq FROM ch
), d AS (
    SELECT debt_id, max(seq) FILTER (WHERE op = 'delete') AS del_seq, max(seq) AS last_seq,
           max(household_id) AS hh
    FROM r GROUP BY debt_id
), last_change AS (
    SELECT r.debt_id, r.op AS last_op, r.changed_at AS last_at
    FROM r JOIN d ON r.debt_id = d.debt_id AND r.seq = d.last_seq
), amt AS (
    SELECT r.debt_id, arg_max(r.amount, r.seq) AS amount
    FROM r JOIN d ON r.debt_id = d.debt_id
    WHERE r.op = 'upsert' AND r.amount IS NOT NULL AND (d.del_seq IS NULL OR r.seq > d.del_seq)
    GROUP BY r.debt_id
), rate AS (
    SELECT r.debt_id, arg_max(r.apr, r.seq) AS apr
    FROM r JOIN d ON r.debt_id = d.debt_id
    WHERE r.op = 'upsert' AND r.apr IS NOT NULL AND (d.del_seq IS NULL OR r.seq > d.del_seq)
    GROUP BY r.debt_id
), fold AS (
    SELECT d.debt_id, d.hh, d.del_seq, l.last_op, l.last_at, a.amount, p.apr
    FROM d JOIN last_change l ON d.debt_id = l.debt_id
    LEFT JOIN amt a ON d.debt_id = a.debt_id LEFT JOIN rate p ON d.debt_id = p.debt_id
), current_debts AS (
    SELECT coalesce(s.debt_id, f.debt_id) AS debt_id, coalesce(s.household_id, f.hh) AS household_id,
           CASE WHEN f.del_seq IS NULL THEN s.debt_type END AS debt_type,
           CASE WHEN f.del_seq IS NULL THEN coalesce(f.amount, s.amount) ELSE f.amount END AS amount,
           CASE WHEN f.del_seq IS NULL THEN coalesce(f.apr, s.apr) ELSE f.apr END AS apr,
           CASE WHEN f.del_seq IS NULL THEN s.opened_at END AS opened_at,
           f.last_at AS last_changed_at
    FROM debt_accounts s FULL OUTER JOIN fold f ON s.debt_id = f.debt_id
    WHERE f.debt_id IS NULL OR f.last_op = 'upsert'
)
"""

DEBT_LEDGER_MERGE_SQL = CURRENT_DEBTS_SQL + "SELECT * FROM current_debts"

BOOK_SQL = CURRENT_DEBTS_SQL + """
, grouped AS (
    SELECT household_id, list({'debt_id': debt_id, 'amount': amount, 'apr': apr} ORDER BY debt_id) AS debts
    FROM current_debts GROUP BY household_id
), candidates AS (
    SELECT p.household_id, coalesce(g.debts, []) AS debts,
           coalesce(p.equity_value, 0.0) AS equity_value, coalesce(p.property_value, 0.0) AS property_value,
           coalesce(p.equity_return_rate, 0.08) AS equity_return_rate,
           coalesce(p.property_growth_rate, 0.02) AS property_growth_rate,
           coalesce(p.horizon_years, 10)::INTEGER AS horizon_years, coalesce(p.monthly_extra, 0.0) AS monthly_extra
    FROM portfolios p LEFT JOIN grouped g ON p.household_id = g.household_id
), book AS (
    SELECT * FROM candidates
    WHERE NOT (
        len(list_filter(debts, lambda x: x.amount IS NULL OR x.apr IS NULL)) > 0
        OR len(list_filter(debts, lambda x: x.amount < 0)) > 0 OR equity_value < 0 OR property_value < 0
        OR monthly_extra < 0
        OR len(list_filter(debts, lambda x: x.apr < -0.5 OR x.apr > 1)) > 0
        OR equity_return_rate < -0.5 OR equity_return_rate > 1
        OR property_growth_rate < -0.5 OR property_growth_rate > 1
        OR horizon_years < 1 OR horizon_years > 60)
), sums AS (
    SELECT *, list_sum(list_transform(debts, lambda x: x.amount)) AS t,
           list_max(list_transform(debts, lambda x: x.apr)) AS top
    FROM book
), rollup AS (
    SELECT *,
           CASE WHEN t > 0 THEN t ELSE 0.0 END AS total_debt,
           CASE WHEN t > 0 THEN top ELSE 0.0 END AS max_apr,
           CASE WHEN t > 0 THEN list_sum(list_transform(debts, lambda x: x.amount * x.apr)) / t ELSE 0.0 END
               AS weighted_apr,
           CASE WHEN t > 0 THEN coalesce(list_sum(list_transform(list_filter(debts, lambda x: x.apr = top),
               lambda x: x.amount)), 0.0) / t ELSE 0.0 END AS top_apr_share,
           CASE WHEN t > 0 THEN len(debts)::DOUBLE ELSE 0.0 END AS num_debts
    FROM sums
)
"""

SCENARIO_BOOK_SQL = BOOK_SQL + """
SELECT household_id, debts, equity_value, property_value, equity_return_rate, property_growth_rate,
       horizon_years, monthly_extra
FROM book
"""

DEBT_ROLLUP_SQL = BOOK_SQL + (
    "SELECT household_id, total_debt, max_apr, weighted_apr, top_apr_share, num_debts FROM rollup")

SCENARIO_FEATURES_SQL = BOOK_SQL + """
SELECT household_id, total_debt, max_apr, weighted_apr, top_apr_share, num_debts, monthly_extra,
       horizon_years::DOUBLE AS horizon_years, equity_value, property_value, equity_return_rate,
       property_growth_rate,
       CASE WHEN equity_value + property_value > 0
            THEN total_debt / greatest(1e-9, equity_value + property_value) ELSE 'Infinity'::DOUBLE END
           AS debt_to_assets,
       CASE WHEN total_debt > 0 THEN (monthly_extra * 12.0) / greatest(1e-9, total_debt)
            ELSE 'Infinity'::DOUBLE END AS surplus_to_debt
FROM rollup
"""

POLICY_THRESHOLD_SQL = BOOK_SQL + (
    "SELECT household_id, CASE WHEN max_apr >= 0.1 THEN 0.2 ELSE 0.6 END::DOUBLE AS split FROM rollup")

POLICY_MARGIN_SQL = BOOK_SQL + """
SELECT household_id,
       CASE WHEN len(debts) = 0 THEN 1.0
            WHEN top > equity_return_rate + 0.02 THEN 0.1
            WHEN top < equity_return_rate - 0.02 THEN 0.9 ELSE 0.5 END::DOUBLE AS split
FROM rollup
"""

POLICY_SPREAD_SQL = BOOK_SQL + """
SELECT household_id,
       CASE WHEN len(debts) = 0 THEN 1.0
            WHEN equity_return_rate - top > 0.03 THEN 0.8
            WHEN equity_return_rate - top < -0.03 THEN 0.2
            ELSE least(greatest(0.5 + 5.0 * (equity_return_rate - top) + least(horizon_years / 20.0, 0.3), 0.0), 1.0)
       END::DOUBLE AS split
FROM rollup
"""

SURPLUS_ALLOCATION_SQL = BOOK_SQL + """
, alloc AS (SELECT household_id, monthly_extra, CASE WHEN max_apr >= 0.1 THEN 0.2 ELSE 0.6 END::DOUBLE AS ratio
        FROM rollup)
SELECT household_id, ratio, round_even(monthly_extra * ratio, 10) AS to_investing,
       round_even(monthly_extra - round_even(monthly_extra * ratio, 10), 10) AS to_debt
FROM alloc
"""

# One year of the waterfall written with a running sum of the balances ahead of each debt.
PAYMENT_WATERFALL_SQL = BOOK_SQL + """
, debts AS (
    SELECT b.household_id, (monthly_extra * (1.0 - 0.5)) * 12.0 AS budget, u.d.debt_id AS debt_id,
           CASE WHEN u.d.amount > 0 THEN u.d.amount * (1.0 + greatest(u.d.apr, -1.0)) ELSE u.d.amount END AS grown,
           u.d.apr AS apr
    FROM book b, LATERAL (SELECT unnest(b.debts) AS d) u
), ahead AS (
    SELECT *, coalesce(sum(greatest(grown, 0.0)) OVER (PARTITION BY household_id ORDER BY apr DESC, debt_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS before
    FROM debts
), paid AS (
    SELECT household_id, debt_id, grown,
           CASE WHEN grown > 0 THEN greatest(0.0, least(grown, budget - before)) ELSE 0.0 END AS paid
    FROM ahead
)
SELECT household_id, debt_id, grown - paid AS balance_after, paid FROM paid
"""

# The yearly projection as a recursive CTE: one row per household (and grid
# point) per year, the waterfall written with running sums of the balances ahead.
_PROJECTION_SQL = """
, base AS (
    SELECT b.household_id, g.grid_index, g.grid_index * (1.0 / 100.0) AS s, b.horizon_years AS h,
           b.monthly_extra AS m, b.equity_return_rate AS re, b.property_growth_rate AS rp,
           b.equity_value AS eq, b.property_value AS pr,
           list_transform(list_sort(list_transform(b.debts, lambda x: {'k': -x.apr, 'id': x.debt_id,
                                                                         'amount': x.amount, 'apr': x.apr})),
                          lambda x: x.amount) AS bal,
           list_transform(list_sort(list_transform(b.debts, lambda x: {'k': -x.apr, 'id': x.debt_id,
                                                                         'amount': x.amount, 'apr': x.apr})),
                          lambda x: x.apr) AS aprs
    FROM book b, (SELECT range AS grid_index FROM range(__GRID__)) g
), sim AS (
    SELECT household_id, grid_index, s, 0 AS k, h, m, re, rp, aprs, eq, pr, bal FROM base
    UNION ALL
    SELECT household_id, grid_index, s, k + 1, h, m, re, rp, aprs,
           (eq + (m * s) * 12.0) * (1.0 + re),
           pr * (1.0 + rp),
           CASE WHEN coalesce(list_sum(list_transform(bal, lambda b: greatest(b, 0.0))), 0.0) > 0 THEN
               list_transform(
                   list_transform(bal, lambda b, i: CASE WHEN b > 0 THEN b * (1.0 + greatest(aprs[i], -1.0)) ELSE b END),
                   lambda g, i: CASE WHEN g > 0 THEN g - greatest(0.0, least(g, (m * (1.0 - s)) * 12.0 - coalesce(
                       list_sum(list_transform(
                           list_transform(bal, lambda b, j: CASE WHEN b > 0 THEN b * (1.0 + greatest(aprs[j], -1.0))
                                                          ELSE b END)[1:i - 1],
                           lambda y: greatest(y, 0.0))), 0.0)))
                   ELSE g END)
           ELSE bal END
    FROM sim WHERE k < h
), reported AS (
    SELECT household_id, grid_index, s, k, h,
           greatest(eq, 0.0) + greatest(pr, 0.0) AS assets_pos,
           coalesce(list_sum(list_transform(bal, lambda b: greatest(b, 0.0))), 0.0) AS debt_pos
    FROM sim
)
"""

RECURSIVE_BOOK_SQL = BOOK_SQL.replace("WITH ch AS", "WITH RECURSIVE ch AS", 1)

NET_WORTH_SCHEDULE_SQL = RECURSIVE_BOOK_SQL + _PROJECTION_SQL.replace("g.grid_index * (1.0 / 100.0)", "0.5").replace(
    "range(__GRID__)", "range(50, 51)") + """
SELECT household_id, k::INTEGER AS year_offset, (2026 + k)::INTEGER AS year, assets_pos, debt_pos,
       0.0 - debt_pos AS debt_neg, assets_pos - debt_pos AS net_worth
FROM reported
"""

SPLIT_SWEEP_SQL = RECURSIVE_BOOK_SQL + _PROJECTION_SQL.replace("__GRID__", "101") + """
SELECT household_id, grid_index::INTEGER AS grid_index, s AS split, assets_pos - debt_pos AS final_worth
FROM reported WHERE k = h
"""

OPTIMAL_SPLIT_SQL = RECURSIVE_BOOK_SQL + _PROJECTION_SQL.replace("__GRID__", "101") + """
, ranked AS (
    SELECT household_id, s, assets_pos - debt_pos AS w,
           row_number() OVER (PARTITION BY household_id ORDER BY assets_pos - debt_pos DESC, grid_index) AS rn
    FROM reported WHERE k = h
)
SELECT household_id, s AS best_split, w AS best_worth FROM ranked WHERE rn = 1
"""
