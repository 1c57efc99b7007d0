"""Yearly net-worth projection as Spark higher-order functions.

Each year's debt payments depend on last year's balances, so a projection is
a fold: ``aggregate`` over ``sequence(1, horizon)`` carrying equity, property
and the balance array, and inside each year a second ``aggregate`` over the
balances carrying the remaining payment budget (the avalanche waterfall).
Everything stays a Column expression on one household row: no join per year,
no shuffle.  The grid search, which runs the fold a hundred times per
household, has a NumPy twin evaluated in Arrow batches (end of the module).

Order of operations (kept exactly, so results are reproducible to the last bit):

* the invested contribution is ``(monthly_extra * s) * 12`` and the debt budget
  ``(monthly_extra * (1 - s)) * 12``, with ``s`` clipped to [0, 1];
* each year equity becomes ``(equity + contribution) * (1 + equity_return_rate)``
  and property ``property * (1 + property_growth_rate)``;
* if positive balances remain, each positive balance grows by
  ``1 + max(apr, -1)``, then the budget pays debts from the highest rate down
  (ties in the given debt order) with running subtraction; unused budget is lost;
* reported assets are ``max(equity, 0) + max(property, 0)``, debt is the sum of
  positive balances, and ``net_worth = assets - debt``.

Debts are sorted once, outside the fold, by rate descending then by their
tie-break key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

DOUBLE_ARRAY = "array<double>"


def clip_split(s: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), s.cast("double")))


def avalanche_order(debts: Column, tie_key: str = "debt_id") -> Column:
    """Debts sorted by ``apr`` descending, ties by ``tie_key`` ascending."""
    keyed = F.transform(debts, lambda d: F.struct(
        (-d["apr"]).alias("neg_apr"), d[tie_key].alias("tie"), d["amount"].alias("amount"), d["apr"].alias("apr"),
        d[tie_key].alias(tie_key)))
    return F.array_sort(keyed)


def balances_of(sorted_debts: Column) -> Column:
    return F.transform(sorted_debts, lambda d: d["amount"].cast("double"))


def aprs_of(sorted_debts: Column) -> Column:
    return F.transform(sorted_debts, lambda d: d["apr"].cast("double"))


def positive_total(balances: Column) -> Column:
    return F.aggregate(balances, F.lit(0.0), lambda acc, b: acc + F.greatest(b, F.lit(0.0)))


def grow_balances(balances: Column, aprs: Column) -> Column:
    return F.transform(balances, lambda b, i: F.when(
        b > 0, b * (F.lit(1.0) + F.greatest(aprs[i], F.lit(-1.0)))).otherwise(b))


def pay_down(grown: Column, budget: Column) -> Column:
    """Balances after spending ``budget`` from the first debt on; returns
    ``struct(rem, out, paid)`` with the unused budget, new balances and payments."""
    init = F.struct(
        budget.cast("double").alias("rem"),
        F.array().cast(DOUBLE_ARRAY).alias("out"),
        F.array().cast(DOUBLE_ARRAY).alias("paid"),
    )

    def step(acc, g):
        pays = (acc["rem"] > 0) & (g > 0)
        p = F.least(g, acc["rem"])
        return F.struct(
            F.when(pays, acc["rem"] - p).otherwise(acc["rem"]).alias("rem"),
            F.array_append(acc["out"], F.when(pays, g - p).otherwise(g)).alias("out"),
            F.array_append(acc["paid"], F.when(pays, p).otherwise(F.lit(0.0))).alias("paid"),
        )

    return F.aggregate(grown, init, step)


def _contributions(monthly_extra: Column, s: Column) -> tuple[Column, Column]:
    s = clip_split(s)
    m = monthly_extra.cast("double")
    return (m * s) * F.lit(12.0), (m * (F.lit(1.0) - s)) * F.lit(12.0)


def _years(horizon: Column) -> Column:
    h = horizon.cast("int")
    return F.when(h >= 1, F.sequence(F.lit(1), h)).otherwise(F.array().cast("array<int>"))


def _next_balances(bal: Column, aprs: Column, to_debt: Column) -> Column:
    return F.when(positive_total(bal) > 0, pay_down(grow_balances(bal, aprs), to_debt)["out"]).otherwise(bal)


def _assets(eq: Column, pr: Column) -> Column:
    return F.greatest(eq, F.lit(0.0)) + F.greatest(pr, F.lit(0.0))


def final_net_worth(balances: Column, aprs: Column, equity: Column, prop: Column,
                    equity_rate: Column, property_rate: Column, horizon: Column,
                    monthly_extra: Column, s: Column) -> Column:
    """Net worth at the end of the horizon for invested share ``s``.

    ``balances`` and ``aprs`` must already be in avalanche order.
    """
    to_inv, to_debt = _contributions(monthly_extra, s)
    grow_e = F.lit(1.0) + equity_rate.cast("double")
    grow_p = F.lit(1.0) + property_rate.cast("double")
    init = F.struct(equity.cast("double").alias("eq"), prop.cast("double").alias("pr"), balances.alias("bal"))

    def year(st, _y):
        return F.struct(
            ((st["eq"] + to_inv) * grow_e).alias("eq"),
            (st["pr"] * grow_p).alias("pr"),
            _next_balances(st["bal"], aprs, to_debt).alias("bal"),
        )

    return F.aggregate(_years(horizon), init, year,
                       lambda st: _assets(st["eq"], st["pr"]) - positive_total(st["bal"]))


def schedule(balances: Column, aprs: Column, equity: Column, prop: Column,
             equity_rate: Column, property_rate: Column, horizon: Column,
             monthly_extra: Column, s: Column) -> Column:
    """``struct(assets_pos, debt_pos)``: arrays of length horizon + 1, year 0 first."""
    to_inv, to_debt = _contributions(monthly_extra, s)
    grow_e = F.lit(1.0) + equity_rate.cast("double")
    grow_p = F.lit(1.0) + property_rate.cast("double")
    eq0, pr0 = equity.cast("double"), prop.cast("double")
    init = F.struct(
        eq0.alias("eq"), pr0.alias("pr"), balances.alias("bal"),
        F.array(_assets(eq0, pr0)).alias("assets"),
        F.array(positive_total(balances)).alias("debt"),
    )

    def year(st, _y):
        eq = (st["eq"] + to_inv) * grow_e
        pr = st["pr"] * grow_p
        bal = _next_balances(st["bal"], aprs, to_debt)
        return F.struct(
            eq.alias("eq"), pr.alias("pr"), bal.alias("bal"),
            F.array_append(st["assets"], _assets(eq, pr)).alias("assets"),
            F.array_append(st["debt"], positive_total(bal)).alias("debt"),
        )

    return F.aggregate(_years(horizon), init, year,
                       lambda st: F.struct(st["assets"].alias("assets_pos"), st["debt"].alias("debt_pos")))


def payoffs(balances: Column, aprs: Column, horizon: Column, monthly_extra: Column, s: Column) -> Column:
    """``struct(bal, interest, year)`` of arrays, one element per debt: the balance at the end of the
    horizon, the interest added up to then, and the first year offset with a balance of 0 (null if none)."""
    _, to_debt = _contributions(monthly_extra, s)

    def cleared(bal: Column, year: Column) -> Column:
        return F.transform(bal, lambda b: F.when(b == 0, year))

    init = F.struct(balances.alias("bal"), F.transform(balances, lambda _: F.lit(0.0)).alias("interest"),
                    cleared(balances, F.lit(0)).alias("year"))

    def step(st: Column, year: Column) -> Column:
        grown = grow_balances(st["bal"], aprs)
        added = F.zip_with(grown, st["bal"], lambda g, b: g - b)
        left = pay_down(grown, to_debt)["out"]
        return F.struct(
            left.alias("bal"), F.zip_with(st["interest"], added, lambda i, a: i + a).alias("interest"),
            F.zip_with(st["year"], cleared(left, year), lambda known, new: F.coalesce(known, new)).alias("year"))

    return F.aggregate(_years(horizon), init, step)


def split_grid(n_grid: int) -> Column:
    """Candidate shares ``i * (1 / (n_grid - 1))`` for ``i = 0..n_grid-1``, as a product."""
    step = 1.0 / (n_grid - 1) if n_grid > 1 else 0.0
    return F.transform(F.sequence(F.lit(0), F.lit(n_grid - 1)), lambda i: i.cast("double") * F.lit(step))


def argmax_first(values: Column) -> Column:
    """``struct(index, value)`` of the largest element; the earliest wins a tie
    and NaN never wins."""
    first = F.struct(F.lit(0).alias("index"), values[0].alias("value"))

    def better(acc, i):
        v = values[i]
        wins = (v > acc["value"]) & ~F.isnan(v) | (F.isnan(acc["value"]) & ~F.isnan(v))
        return F.when(wins, F.struct(i.alias("index"), v.alias("value"))).otherwise(acc)

    rest = F.when(F.size(values) > 1, F.sequence(F.lit(1), F.size(values) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(rest, first, better)


# ---- the grid search, evaluated in Arrow batches ----
#
# A grid search runs the fold above once per candidate share: 101 folds over
# up to 60 years and every debt, per household.  Spark evaluates
# higher-order functions row by row without generated code, so the search is
# evaluated here with NumPy instead, for a whole Arrow batch of households and
# every share at once.  The operations and their order are those of
# ``final_net_worth``, with Spark's ordering of NaN (above every number), so
# the results are the same to the last bit.  Spark still partitions the book;
# each task works through its own batches.


def _np_positive(x: np.ndarray) -> np.ndarray:
    """``x > 0`` as Spark compares doubles: NaN counts as larger than 0."""
    return (x > 0.0) | np.isnan(x)


def _np_positive_total(bals: list[np.ndarray], shape) -> np.ndarray:
    tot = np.zeros(shape)
    for b in bals:
        tot = tot + np.maximum(b, 0.0)
    return tot


def np_final_worths(bal: np.ndarray, aprs: np.ndarray, equity: np.ndarray, prop: np.ndarray,
                    equity_rate: np.ndarray, property_rate: np.ndarray, horizon: np.ndarray,
                    monthly_extra: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Final net worth for ``b`` households with ``n`` debts each at ``g`` shares.

    ``bal`` and ``aprs`` are ``(b, n)`` in avalanche order, the scalars ``(b,)``
    and ``shares`` ``(b, g)``; returns ``(b, g)``.
    """
    s = np.maximum(0.0, np.fmin(1.0, shares))
    m = monthly_extra[:, None]
    to_inv = (m * s) * 12.0
    to_debt = (m * (1.0 - s)) * 12.0
    grow_e = (1.0 + equity_rate)[:, None]
    grow_p = (1.0 + property_rate)[:, None]
    shape = s.shape
    eq = np.broadcast_to(equity[:, None], shape).copy()
    pr = np.broadcast_to(prop[:, None], shape).copy()
    n = bal.shape[1]
    bals = [np.broadcast_to(bal[:, j:j + 1], shape).copy() for j in range(n)]
    grow_d = [(1.0 + np.maximum(aprs[:, j], -1.0))[:, None] for j in range(n)]
    last = int(horizon.max()) if len(horizon) else 0
    for y in range(1, last + 1):
        on = (horizon >= y)[:, None]
        eq = np.where(on, (eq + to_inv) * grow_e, eq)
        pr = np.where(on, pr * grow_p, pr)
        if not n:
            continue
        owing = on & _np_positive(_np_positive_total(bals, shape))
        rem = to_debt
        for j in range(n):
            b = bals[j]
            g = np.where(_np_positive(b), b * grow_d[j], b)
            pays = _np_positive(rem) & _np_positive(g)
            p = np.fmin(g, rem)
            bals[j] = np.where(owing, np.where(pays, g - p, g), b)
            rem = np.where(pays, rem - p, rem)
    return (np.maximum(eq, 0.0) + np.maximum(pr, 0.0)) - _np_positive_total(bals, shape)


# Doubles held per balance array set while a chunk of households is evaluated
# (about 32 MB), so a batch of households with many debts is taken in pieces.
CHUNK_ELEMENTS = 4_000_000


def _chunks(sizes: np.ndarray, n_grid: int):
    """``(debt count, row positions)`` pieces: households with equal debt counts,
    at most ``CHUNK_ELEMENTS`` balance values per piece."""
    for n in np.unique(sizes):
        rows = np.flatnonzero(sizes == n)
        step = max(1, CHUNK_ELEMENTS // (max(int(n), 1) * n_grid))
        for start in range(0, len(rows), step):
            yield int(n), rows[start:start + step]


SCALARS = ["equity_value", "property_value", "equity_return_rate", "property_growth_rate", "horizon_years", "monthly_extra"]


def _grid(n_grid: int) -> np.ndarray:
    step = 1.0 / (n_grid - 1) if n_grid > 1 else 0.0
    return np.arange(n_grid, dtype=np.int64).astype(np.float64) * step


def _batch_worths(pdf: pd.DataFrame, bal: str, aprs: str, shares: np.ndarray) -> np.ndarray:
    """Final net worth of every row of a batch at its ``shares``, one column per share."""
    worths = np.empty(shares.shape)
    sizes = pdf[bal].map(len).to_numpy()
    for n, rows in _chunks(sizes, max(shares.shape[1], 1)):
        part = pdf.iloc[rows]
        b = np.array(part[bal].tolist(), dtype=np.float64).reshape(len(rows), n)
        a = np.array(part[aprs].tolist(), dtype=np.float64).reshape(len(rows), n)
        v = {c: part[c].to_numpy(dtype=np.float64) for c in SCALARS}
        worths[rows] = np_final_worths(
            b, a, v["equity_value"], v["property_value"], v["equity_return_rate"],
            v["property_growth_rate"], v["horizon_years"].astype(np.int64), v["monthly_extra"], shares[rows])
    return worths


def _nan_for_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Arrow turns a NaN coming back from pandas into null; the kernel never yields null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float("nan"))) for c in columns})


def add_grid_worths(df: DataFrame, n_grid: int, out: str = "_worths", bal: str = "_bal", aprs: str = "_aprs") -> DataFrame:
    """Adds ``out``: the final net worth at each share of ``split_grid(n_grid)`` for the balances
    ``bal`` and rates ``aprs`` (avalanche order).  ``df`` carries the book's scalar columns.
    """
    schema = StructType([*df.schema.fields, StructField(out, ArrayType(DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf[out] = list(_batch_worths(pdf, bal, aprs, np.broadcast_to(_grid(n_grid), (len(pdf), n_grid))))
            yield pdf

    return df.mapInPandas(run, schema).withColumn(
        out, F.transform(F.col(out), lambda w: F.coalesce(w, F.lit(float("nan")))))


def first_best(worths: np.ndarray) -> np.ndarray:
    """Per row the place of the largest value; the earliest wins a tie and NaN never wins."""
    best = np.where(np.isnan(worths), -np.inf, worths).argmax(axis=1)
    # Only minus infinity and NaN in a row: the first that is a number.
    lost = np.isnan(worths[np.arange(len(worths)), best])
    best[lost] = (~np.isnan(worths[lost])).argmax(axis=1)
    return best


def add_best_splits(df: DataFrame, n_grid: int, specs: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds ``<name>_split`` and ``<name>_worth`` for each name of ``specs``: the first share of the grid
    with the largest final worth, for the balances and rates in the two columns named.

    The grid's worths stay in the task; two numbers per household and name come back.
    """
    names = [f"{name}_{what}" for name in specs for what in ("split", "worth")]
    schema = StructType([*df.schema.fields, *[StructField(n, DoubleType()) for n in names]])
    grid = _grid(n_grid)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, (bal, aprs) in specs.items():
                worths = _batch_worths(pdf, bal, aprs, np.broadcast_to(grid, (len(pdf), n_grid)))
                best = first_best(worths)
                pdf[f"{name}_split"], pdf[f"{name}_worth"] = grid[best], worths[np.arange(len(pdf)), best]
            yield pdf

    return _nan_for_null(df.mapInPandas(run, schema), names)


def add_worths(df: DataFrame, shares: dict[str, str], bal: str = "_bal", aprs: str = "_aprs") -> DataFrame:
    """Adds, for each ``out: share`` of ``shares``, column ``out``: the final net worth at the share in column ``share``."""
    schema = StructType([*df.schema.fields, *[StructField(out, DoubleType()) for out in shares]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            worths = _batch_worths(pdf, bal, aprs, pdf[list(shares.values())].to_numpy(dtype=np.float64))
            for i, out in enumerate(shares):
                pdf[out] = worths[:, i]
            yield pdf

    return _nan_for_null(df.mapInPandas(run, schema), list(shares))
