"""IEEE-style arithmetic on Spark columns.

Spark runs in ANSI mode by default: ``x / 0`` raises, ``NaN > 20`` is true and
``least(1, NaN)`` is 1.  The finance formulas follow IEEE floating point
instead (``x / 0`` is an infinity, ``0 / 0`` is NaN, NaN compares false), so
every job builds its comparisons and divisions from these helpers.  They stay
plain Column expressions, so whole-stage code generation still applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")
NAN = float("nan")


def lit_double(value: float) -> Column:
    return F.lit(float(value)).cast("double")


def is_nan(c: Column) -> Column:
    """True for NaN, false for numbers, null for null."""
    return F.isnan(c)


def is_finite(c: Column) -> Column:
    """True when ``c`` is a number that is neither NaN nor infinite (null gives false).

    Spark orders NaN above infinity, so one comparison settles all cases.  ``c``
    stands in it once, which keeps the code small that Spark generates for
    conditions on many computed columns.
    """
    return F.coalesce(F.abs(c.cast("double")) < F.lit(POS_INF), F.lit(False))


def is_missing(c: Column) -> Column:
    """True for null or NaN."""
    return c.isNull() | F.coalesce(F.isnan(c), F.lit(False))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def non_finite_to_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def gt(a: Column, b) -> Column:
    """IEEE ``a > b``: false when either side is NaN."""
    b = b if isinstance(b, Column) else F.lit(b)
    return (a > b) & ~F.isnan(a) & ~F.isnan(b)


def ge(a: Column, b) -> Column:
    b = b if isinstance(b, Column) else F.lit(b)
    return (a >= b) & ~F.isnan(a) & ~F.isnan(b)


def lt(a: Column, b) -> Column:
    b = b if isinstance(b, Column) else F.lit(b)
    return (a < b) & ~F.isnan(a) & ~F.isnan(b)


def le(a: Column, b) -> Column:
    b = b if isinstance(b, Column) else F.lit(b)
    return (a <= b) & ~F.isnan(a) & ~F.isnan(b)


def ieee_div(a: Column, b: Column) -> Column:
    """``a / b`` with IEEE results on a zero divisor: +inf, -inf or NaN.

    A NaN operand gives NaN and a null operand gives null, as in pandas.
    """
    a = a.cast("double")
    b = b.cast("double")
    on_zero = (
        F.when(F.isnan(a) | (a == 0), F.lit(NAN))
        .when(a > 0, F.lit(POS_INF))
        .otherwise(F.lit(NEG_INF))
    )
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(
        b == 0, on_zero
    ).otherwise(a / b)


def nan_to_zero(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(0.0)).otherwise(c)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]`` keeping NaN as NaN and null as null."""
    return F.when(F.isnan(c), c).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is null, not an error, when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
