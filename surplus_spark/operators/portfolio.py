"""Portfolio analytics over a scenario book (one row per household).

Every operator here is a projection of the book's rows - array functions
over each household's debts and the projection folds - so none of them
shuffles, except the final per-policy average of ``policy_efficiency``, whose
partial aggregation leaves a handful of rows per partition.  Fold-heavy
operators repartition the book first: a small book may sit in one file, and
the grid search is CPU-bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.functions.numeric import clip
from surplus_spark.operators import projection as P

ROLLUP_COLUMNS = ["total_debt", "max_apr", "weighted_apr", "top_apr_share", "num_debts"]
SCENARIO_FEATURE_COLUMNS = ROLLUP_COLUMNS + [
    "monthly_extra", "horizon_years", "equity_value", "property_value", "equity_return_rate",
    "property_growth_rate", "debt_to_assets", "surplus_to_debt",
]
DEFAULT_SHOCKS = (-0.02, -0.01, 0.0, 0.01, 0.02)


def _sum(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, d: acc + f(d))


def rollup_struct(debts: Column) -> Column:
    """The five debt summary values; all 0 when the amounts sum to 0 or less."""
    total = _sum(debts, lambda d: d["amount"])
    max_apr = F.array_max(F.transform(debts, lambda d: d["apr"]))
    weighted = _sum(debts, lambda d: d["amount"] * d["apr"]) / total
    top_amt = _sum(F.filter(debts, lambda d: d["apr"] == max_apr), lambda d: d["amount"])
    ok = total > 0
    zero = F.lit(0.0)
    return F.struct(
        F.when(ok, total).otherwise(zero).alias("total_debt"),
        F.when(ok, max_apr).otherwise(zero).alias("max_apr"),
        F.when(ok, weighted).otherwise(zero).alias("weighted_apr"),
        F.when(ok, top_amt / total).otherwise(zero).alias("top_apr_share"),
        F.when(ok, F.size(debts).cast("double")).otherwise(zero).alias("num_debts"),
    )


def debt_rollup(book: DataFrame) -> DataFrame:
    return book.select("household_id", rollup_struct(F.col("debts")).alias("r")).select("household_id", "r.*")


def with_features(book: DataFrame) -> DataFrame:
    inf = F.lit(float("inf"))
    assets = F.col("equity_value") + F.col("property_value")
    with_rollup = book.withColumn("r", rollup_struct(F.col("debts")))
    return with_rollup.select(
        "*",
        *[F.col(f"r.{c}").alias(c) for c in ROLLUP_COLUMNS],
    ).drop("r").withColumns({
        "horizon_years_d": F.col("horizon_years").cast("double"),
        "debt_to_assets": F.when(assets > 0, F.col("total_debt") / F.greatest(F.lit(1e-9), assets)).otherwise(inf),
        "surplus_to_debt": F.when(
            F.col("total_debt") > 0,
            (F.col("monthly_extra") * F.lit(12.0)) / F.greatest(F.lit(1e-9), F.col("total_debt"))).otherwise(inf),
    })


def scenario_features(book: DataFrame) -> DataFrame:
    """Thirteen planning features per household."""
    f = with_features(book)
    return f.select("household_id", *[
        F.col("horizon_years_d").alias("horizon_years") if c == "horizon_years" else F.col(c)
        for c in SCENARIO_FEATURE_COLUMNS
    ])


def _sorted(book: DataFrame, tie_key: str = "debt_id") -> DataFrame:
    sorted_debts = P.avalanche_order(F.col("debts"), tie_key)
    return book.withColumn("_sorted", sorted_debts).withColumns({
        "_bal": P.balances_of(F.col("_sorted")),
        "_aprs": P.aprs_of(F.col("_sorted")),
    })


def _worth(s: Column, bal: str = "_bal", aprs: str = "_aprs") -> Column:
    return P.final_net_worth(
        F.col(bal), F.col(aprs), F.col("equity_value"), F.col("property_value"),
        F.col("equity_return_rate"), F.col("property_growth_rate"), F.col("horizon_years"),
        F.col("monthly_extra"), s)


def payment_waterfall(book: DataFrame, s: float = 0.5) -> DataFrame:
    """One year on each household's ledger: interest, then the budget from the highest rate down."""
    b = _sorted(book)
    m = F.col("monthly_extra").cast("double")
    budget = (m * (F.lit(1.0) - P.clip_split(F.lit(float(s))))) * F.lit(12.0)
    paid = P.pay_down(P.grow_balances(F.col("_bal"), F.col("_aprs")), budget)
    rows = b.select(
        "household_id",
        F.arrays_zip(
            F.transform(F.col("_sorted"), lambda d: d["debt_id"]).alias("debt_id"),
            paid["out"].alias("balance_after"),
            paid["paid"].alias("paid"),
        ).alias("z"),
    )
    return rows.select("household_id", F.inline("z")).select("household_id", "debt_id", "balance_after", "paid")


def net_worth_schedule(book: DataFrame, s: float | Column = 0.5, start_year: int = 2026, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per household and year offset 0..horizon, with the columns of ``book`` in ``keep`` at the end."""
    share = s if isinstance(s, Column) else F.lit(float(s))
    b = _sorted(book)
    sched = P.schedule(
        F.col("_bal"), F.col("_aprs"), F.col("equity_value"), F.col("property_value"),
        F.col("equity_return_rate"), F.col("property_growth_rate"), F.col("horizon_years"),
        F.col("monthly_extra"), share)
    rows = b.select("household_id", *keep, sched.alias("sc")).select(
        "household_id", *keep,
        F.posexplode(F.arrays_zip(F.col("sc.assets_pos").alias("assets_pos"),
                                  F.col("sc.debt_pos").alias("debt_pos"))).alias("year_offset", "v"),
    )
    return rows.select(
        "household_id",
        F.col("year_offset").cast("int").alias("year_offset"),
        (F.lit(start_year) + F.col("year_offset")).cast("int").alias("year"),
        F.col("v.assets_pos").alias("assets_pos"),
        F.col("v.debt_pos").alias("debt_pos"),
        (F.lit(0.0) - F.col("v.debt_pos")).alias("debt_neg"),
        (F.col("v.assets_pos") - F.col("v.debt_pos")).alias("net_worth"),
        *keep,
    )


def debt_payoffs(book: DataFrame, start_year: int = 2026, share: Column | None = None) -> DataFrame:
    """One row per debt: the year that clears it, its balance at the horizon, and the interest added until then.

    ``payoff_year`` is null for a debt that outlasts the horizon.  ``share`` is the
    invested share of the surplus, by default the baseline policy's.
    """
    b = _sorted(book)
    payoffs = P.payoffs(F.col("_bal"), F.col("_aprs"), F.col("horizon_years"), F.col("monthly_extra"),
                        policy_threshold_col() if share is None else share)
    rows = b.select("household_id", F.inline(F.arrays_zip(
        F.transform("_sorted", lambda d: d["debt_id"]).alias("debt_id"), payoffs["year"].alias("years"),
        payoffs["bal"].alias("final_balance"), payoffs["interest"].alias("total_interest"))))
    return rows.select("household_id", "debt_id", (F.lit(start_year) + F.col("years")).cast("int").alias("payoff_year"),
                       "final_balance", "total_interest")


def spread(book: DataFrame, partitions: int | None) -> DataFrame:
    """Spreads the book over ``partitions`` tasks for the CPU-bound folds.

    The key is a hash of the household id, not the id itself: the join that
    builds the book already partitions by household, so adaptive execution
    would drop a repartition on the same key and, after turning that join into
    a broadcast, read the rows in as few tasks as there were input files.
    Adaptive coalescing leaves an explicit partition count alone, which matters
    because the work here is CPU, not bytes.
    """
    return book.repartition(partitions, F.xxhash64("household_id")) if partitions else book


def with_grid_worths(book: DataFrame, n_grid: int = 101, partitions: int | None = None) -> DataFrame:
    """Adds ``_grid`` (candidate shares) and ``_worths`` (final net worth per candidate)."""
    b = _sorted(spread(book, partitions)).drop("_sorted")
    return P.add_grid_worths(b, n_grid).withColumn("_grid", P.split_grid(n_grid))


def split_sweep(book: DataFrame, n_grid: int = 101, partitions: int | None = None) -> DataFrame:
    g = with_grid_worths(book, n_grid, partitions)
    return g.select("household_id", F.posexplode(F.arrays_zip(
        F.col("_grid").alias("split"), F.col("_worths").alias("final_worth"))).alias("grid_index", "v")).select(
        "household_id", F.col("grid_index").cast("int").alias("grid_index"),
        F.col("v.split").alias("split"), F.col("v.final_worth").alias("final_worth"))


def with_best_split(book: DataFrame, n_grid: int = 101, partitions: int | None = None,
                    keep: tuple[str, ...] = ("household_id",)) -> DataFrame:
    """The columns of ``book`` in ``keep``, what a projection needs, and ``best_split`` and ``best_worth``:
    the first grid point of largest final worth."""
    b = _sorted(spread(book, partitions))
    scalars = [c for c in P.SCALARS if c not in keep]
    return P.add_best_splits(b.select(*keep, *scalars, "_bal", "_aprs"), n_grid, {"best": ("_bal", "_aprs")})


def optimal_split(book: DataFrame, n_grid: int = 101, partitions: int | None = None) -> DataFrame:
    return with_best_split(book, n_grid, partitions).select("household_id", "best_split", "best_worth")


def labeled_scenarios(book: DataFrame, n_grid: int = 101, partitions: int | None = None) -> DataFrame:
    """Scenario features labelled with the best split, computed on the same rows (no join)."""
    features = with_features(book).withColumn("horizon_years", F.col("horizon_years_d"))
    best = with_best_split(features, n_grid, partitions, ("household_id", *SCENARIO_FEATURE_COLUMNS))
    return best.select("household_id", *SCENARIO_FEATURE_COLUMNS, F.col("best_split").alias("label"))


def net_worth_trend(book: DataFrame, segments: DataFrame) -> DataFrame:
    """Projected net worth under each household's baseline split, per segment, horizon band and year.

    ``segments`` has one row per household with its ``segment``.  A household counts
    in the years that its horizon reaches.
    """
    h = F.col("horizon_years")
    band = F.when(h <= 5, "1-5").when(h <= 10, "6-10").when(h <= 20, "11-20").otherwise("21-60")
    grouped = book.join(segments, "household_id", "left").withColumn("horizon_band", band)
    years = net_worth_schedule(grouped, policy_threshold_col(), keep=("segment", "horizon_band"))
    return years.groupBy("segment", "horizon_band", "year_offset").agg(
        F.count("*").alias("households"), F.avg("assets_pos").alias("mean_assets"), F.avg("debt_pos").alias("mean_debt"),
        F.avg("net_worth").alias("mean_net_worth"), F.avg((F.col("net_worth") < 0).cast("double")).alias("negative_share"))


# ---- policies: functions of a book row returning an invested share ----

def threshold_split(max_apr: Column, threshold: float = 0.10, low: float = 0.2, high: float = 0.6) -> Column:
    """The service's baseline: ``low`` when the top rate is at least ``threshold``, else ``high``."""
    return F.when(max_apr >= F.lit(threshold), F.lit(low)).otherwise(F.lit(high))


def policy_threshold_col() -> Column:
    return threshold_split(rollup_struct(F.col("debts"))["max_apr"])


def policy_margin_col(margin: float = 0.02) -> Column:
    top = F.array_max(F.transform(F.col("debts"), lambda d: d["apr"]))
    r = F.col("equity_return_rate")
    return (
        F.when(F.size("debts") == 0, F.lit(1.0))
        .when(top > r + F.lit(margin), F.lit(0.1))
        .when(top < r - F.lit(margin), F.lit(0.9))
        .otherwise(F.lit(0.5))
    )


def policy_spread_col(band: float = 0.03) -> Column:
    top = F.array_max(F.transform(F.col("debts"), lambda d: d["apr"]))
    d = F.col("equity_return_rate") - top
    mid = F.lit(0.5) + F.lit(5.0) * d + F.least(F.col("horizon_years") / F.lit(20.0), F.lit(0.3))
    return (
        F.when(F.size("debts") == 0, F.lit(1.0))
        .when(d > F.lit(band), F.lit(0.8))
        .when(d < F.lit(-band), F.lit(0.2))
        .otherwise(clip(mid, 0.0, 1.0))
    )


POLICIES = {
    "policy_threshold": policy_threshold_col,
    "policy_margin": policy_margin_col,
    "policy_spread": policy_spread_col,
}


def policy_split(book: DataFrame, policy: str) -> DataFrame:
    return book.select("household_id", POLICIES[policy]().alias("split"))


def reached_share(worth: Column, best: Column) -> Column:
    """The share of the best final worth that a split reaches, between 0 and 1."""
    share = F.when(best != 0, worth / best).otherwise(F.lit(1.0))
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0 + 1e-9))


def policy_efficiency(book: DataFrame, policies: dict[str, Column] | None = None, n_grid: int = 101,
                      partitions: int | None = None) -> DataFrame:
    """Mean share of the best final net worth each policy reaches.

    ``policies`` maps a name to a Column over book rows giving the split; the
    three built-in policies and ``optimal`` are scored by default.  Every
    household's best split and its worth at each policy's split are computed
    on its own row; only the per-policy averages are aggregated.
    """
    if policies is None:
        policies = {name: make() for name, make in POLICIES.items()}
    names = list(policies)
    shares = {f"_w{i}": f"_s{i}" for i in range(len(names))}
    split = book.withColumns({f"_s{i}": P.clip_split(policies[n]) for i, n in enumerate(names)})
    scored = P.add_worths(with_best_split(split, n_grid, partitions, ("household_id", *shares.values())), shares)
    per_policy = [
        F.struct(F.lit(n).alias("policy"), F.col(f"_w{i}").alias("worth")) for i, n in enumerate(names)
    ] + [F.struct(F.lit("optimal").alias("policy"), F.col("best_worth").alias("worth"))]
    long = scored.select("best_worth", F.explode(F.array(*per_policy)).alias("p")).select(
        "best_worth", "p.policy", "p.worth")
    eff = reached_share(F.col("worth"), F.col("best_worth"))
    return long.groupBy("policy").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg(eff).alias("efficiency"),
        F.avg(F.col("best_worth") - F.col("worth")).alias("mean_regret"),
        F.count_if(F.col("best_worth") < 0).alias("negative_best"),
    ).select("policy", "households", "efficiency", "mean_regret", "negative_best")


def surplus_split(monthly_extra: Column, split: Column) -> Column:
    """``struct(ratio, to_investing, to_debt)``, amounts rounded half-even at 10 places."""
    ratio = F.greatest(F.lit(0.0), F.least(F.lit(1.0), split.cast("double")))
    to_inv = F.bround(monthly_extra * ratio, 10)
    return F.struct(ratio.alias("ratio"), to_inv.alias("to_investing"),
                    F.bround(monthly_extra - to_inv, 10).alias("to_debt"))


def surplus_allocation(book: DataFrame, split: Column | None = None) -> DataFrame:
    split = policy_threshold_col() if split is None else split
    return book.select("household_id", surplus_split(F.col("monthly_extra"), split).alias("a")).select(
        "household_id", "a.ratio", "a.to_investing", "a.to_debt")


def _shift_rates(shock: float):
    def shift(d):
        return F.struct(d["debt_id"].alias("debt_id"), d["amount"].alias("amount"),
                        (d["apr"] + F.lit(shock)).alias("apr"))
    return shift


def rate_sensitivity(book: DataFrame, shocks=DEFAULT_SHOCKS, n_grid: int = 101,
                     partitions: int | None = None) -> DataFrame:
    """Best split and worth when every debt rate shifts by each shock, with the
    change against the unshocked best.  The zero shock is always computed."""
    shocks = [float(x) for x in shocks]
    outs = {shock: f"_r{i}" for i, shock in enumerate(sorted({*shocks, 0.0}))}
    b = spread(book, partitions)
    arrays = []
    for shock, out in outs.items():
        shifted = P.avalanche_order(F.transform(F.col("debts"), _shift_rates(shock)))
        arrays += [P.balances_of(shifted).alias(f"{out}_bal"), P.aprs_of(shifted).alias(f"{out}_aprs")]
    b = P.add_best_splits(b.select("household_id", *P.SCALARS, *arrays), n_grid,
                          {out: (f"{out}_bal", f"{out}_aprs") for out in outs.values()})
    rows = F.array(*[F.struct(F.lit(shock).alias("shock"), F.col(f"{outs[shock]}_split").alias("best_split"),
                              F.col(f"{outs[shock]}_worth").alias("best_worth")) for shock in shocks])
    base = outs[0.0]
    return b.select("household_id", F.col(f"{base}_split").alias("_bs"), F.col(f"{base}_worth").alias("_bw"), F.explode(rows).alias("r")).select(
        "household_id", "r.shock", "r.best_split", "r.best_worth",
        (F.col("r.best_split") - F.col("_bs")).alias("delta_split"),
        (F.col("r.best_worth") - F.col("_bw")).alias("delta_worth"),
    )
