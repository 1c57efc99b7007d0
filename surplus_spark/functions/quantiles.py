"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, so on a whole column the final task holds the column.  The exact
quantiles here are found by a radix selection in a few distributed passes instead:

1. every value is taken as a whole number of 64 bits in the same order; the first pass
   counts the values by their upper 16 bits, with the smallest and largest of each part;
2. the part that holds a wanted rank is cut by its next 10 bits, and so on, until a part
   holds a single value, or so few that they are listed.

No values are sorted, so equal values cost nothing, and a task holds a few counts per
wanted rank.  Three passes do for most columns, however their values are spread, and seven
for any.  Each partition counts its rows in NumPy.  Only the counts of parts reach the driver.
Quantiles interpolate linearly between order statistics at position
``p * (n - 1)``, NaN and null skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
FIRST_BITS, NEXT_BITS = 16, 10


def _valid(c):
    return c.isNotNull() & ~F.isnan(c)


def _lerp(a: float, b: float, t: float) -> float:
    if t == 0.0:
        return a
    diff = b - a
    if t >= 0.5:
        return b - diff * (1.0 - t)
    return a + diff * t


def _to_keys(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the values; both zeros give the same."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2**63 - 1))


def _to_value(key: int) -> float:
    bits = np.array([key], dtype=np.int64)
    return float((bits ^ ((bits >> 63) & np.int64(2**63 - 1))).view(np.float64)[0])


@dataclass
class Bracket:
    """The values of a column whose keys, less the last ``shift`` bits, are ``prefix``, and the wanted ranks (from 0) among them.

    The next pass cuts it by ``bits`` more bits, or lists its values if ``bits`` is 0.
    """
    column: int
    prefix: int
    shift: int
    bits: int
    below: int = 0
    ranks: list[int] = field(default_factory=list)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """``{column: {"count": n, "min": .., "max": .., "quantiles": [q for p in probs]}}``.

    Quantiles are None for a column with no values.  Up to ``accuracy`` values that
    lie close together are told apart by listing them, more by further passes.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    first = _count_parts(values, [Bracket(i, 0, 64, FIRST_BITS) for i in range(len(columns))])
    out: dict[str, dict] = {}
    found: dict[tuple[int, int], float] = {}
    brackets = []
    for i, c in enumerate(columns):
        parts = first.get(i)
        n = 0 if parts is None else int(parts["n"].sum())
        out[c] = {"count": n, "min": _to_value(parts["lo"].min()) if n else None, "max": _to_value(parts["hi"].max()) if n else None,
                  "quantiles": [None] * len(probs)}
        if n:
            ranks = sorted({edge(p * (n - 1)) for p in probs for edge in (math.floor, math.ceil)})
            brackets += _narrow(Bracket(i, 0, 64, FIRST_BITS, 0, ranks), parts, found, accuracy)
    while brackets:
        counted = _count_parts(values, brackets)
        brackets = [b for k, bracket in enumerate(brackets) for b in _narrow(bracket, counted[k], found, accuracy)]
    for i, c in enumerate(columns):
        for j, p in enumerate(probs if out[c]["count"] else []):
            pos = p * (out[c]["count"] - 1)
            out[c]["quantiles"][j] = _lerp(found[i, math.floor(pos)], found[i, math.ceil(pos)], pos - math.floor(pos))
    return out


def _count_parts(values: DataFrame, brackets: list[Bracket]) -> dict[int, pd.DataFrame]:
    """For each bracket, by its place in the list: its parts in order, with the number of values and the smallest and largest key."""
    top = np.iinfo(np.int64)

    def count(batches):
        sizes = [2**b.bits if b.bits else 0 for b in brackets]
        n = [np.zeros(size, np.int64) for size in sizes]
        lo, hi = [np.full(size, top.max) for size in sizes], [np.full(size, top.min) for size in sizes]
        listed: dict[int, list] = {k: [] for k, b in enumerate(brackets) if not b.bits}
        for pdf in batches:
            keys = {}
            for k, b in enumerate(brackets):
                if b.column not in keys:
                    column = pdf[f"c{b.column}"].to_numpy(dtype=float)
                    keys[b.column] = _to_keys(column[~np.isnan(column)])
                own = keys[b.column]
                if b.shift < 64:
                    own = own[own >> b.shift == b.prefix]
                if not b.bits:
                    listed[k].append(own)
                elif len(own):
                    # The first cut runs from negative to positive keys.
                    part = (own >> (b.shift - b.bits)) + (2**(b.bits - 1) if b.shift == 64 else 0) & (2**b.bits - 1)
                    n[k] += np.bincount(part, minlength=sizes[k])
                    np.minimum.at(lo[k], part, own)
                    np.maximum.at(hi[k], part, own)
        for k in range(len(brackets)):
            if k in listed:
                key, times = np.unique(np.concatenate([np.empty(0, np.int64), *listed[k]]), return_counts=True)
                yield pd.DataFrame({"k": k, "part": key, "n": times, "lo": key, "hi": key})
            else:
                part = np.flatnonzero(n[k])
                yield pd.DataFrame({"k": k, "part": part, "n": n[k][part], "lo": lo[k][part], "hi": hi[k][part]})

    # A column whose ranks are all found is not read again.
    open_columns = values.select(*[f"c{i}" for i in sorted({b.column for b in brackets})])
    counted = open_columns.mapInPandas(count, "k int, part long, n long, lo long, hi long").groupBy("k", "part").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).toPandas()
    return {int(k): parts.sort_values("part") for k, parts in counted.groupby("k")}


def _narrow(bracket: Bracket, parts: pd.DataFrame, found: dict[tuple[int, int], float], accuracy: int) -> list[Bracket]:
    """The parts of a bracket that hold its ranks; a rank whose part has a single value goes to ``found``."""
    upto = bracket.below + parts["n"].to_numpy().cumsum()
    inner: dict[int, Bracket] = {}
    for rank in bracket.ranks:
        at = int(np.searchsorted(upto, rank, side="right"))
        n, lo, hi = (int(parts[c].iloc[at]) for c in ("n", "lo", "hi"))
        if lo == hi:
            found[bracket.column, rank] = _to_value(lo)
            continue
        shift = bracket.shift - bracket.bits
        inner.setdefault(at, Bracket(bracket.column, lo >> shift, shift, 0 if n <= accuracy else min(NEXT_BITS, shift),
                                     int(upto[at]) - n)).ranks.append(rank)
    return list(inner.values())


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """As :func:`exact_quantiles`, with quantiles from ``percentile_approx`` in one pass.

    Each returned quantile is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(_valid(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.percentile_approx(v, list(probs), accuracy).alias(f"a{i}")]
    stats = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        out[c] = {"count": n, "min": stats[f"lo{i}"], "max": stats[f"hi{i}"],
                  "quantiles": list(stats[f"a{i}"]) if n else [None] * len(probs)}
    return out
