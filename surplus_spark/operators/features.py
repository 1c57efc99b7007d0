"""Feature engineering over training-table rows.

Derived features are plain Column expressions with IEEE division (``x / 0``
is an infinity, ``0 / 0`` is NaN) and NaN-safe comparisons, so the whole
derivation fuses into one projection.  Bands use right-closed intervals
(``(0, 30]`` etc.); flags use a fixed level list, so the output schema never
depends on which levels occur in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.functions.numeric import gt, ieee_div, lt, nan_to_zero

DEBT_FEATURES = [
    "total_debt", "annual_income", "debt_to_income_ratio", "weighted_debt_rate", "debt_urgency",
    "estimated_monthly_payment", "debt_service_ratio",
]
MARKET_FEATURES = ["market_attractiveness", "risk_premium", "volatility_low", "volatility_high"]
RISK_FEATURES = [
    "years_to_retirement", "risk_capacity", "discretionary_ratio", "age_high_risk_capacity",
    "age_low_risk_capacity", "financial_stability_score", "emergency_fund_needed", "liquidity_ratio",
]
# Band levels in order; the first level of each is dropped when flags are made.
AGE_LEVELS = ["young", "middle", "mature", "senior"]
AGE_EDGES = [0, 30, 45, 55, 100]
INCOME_LEVELS = ["low", "medium", "high"]
MARKET_LEVELS = ["favorable", "neutral", "unfavorable"]
FLAG_COLUMNS = (
    [f"age_group_{lv}" for lv in AGE_LEVELS[1:]]
    + [f"income_group_{lv}" for lv in INCOME_LEVELS[1:]]
    + [f"market_condition_{lv}" for lv in MARKET_LEVELS[1:]]
)


def debt_feature_columns(payment_rate: float = 0.02, urgent_rate: float = 0.15,
                         elevated_rate: float = 0.08) -> dict[str, Column]:
    c = F.col
    total = c("cc_debt") + c("mortgage_debt")
    annual = F.lit(12.0) * c("monthly_income")
    weighted = F.when(total == 0, F.lit(0.0)).otherwise(
        ieee_div(c("cc_debt") * c("cc_rate") + c("mortgage_debt") * c("mortgage_rate"), total))
    payment = F.lit(payment_rate) * total
    return {
        "total_debt": total,
        "annual_income": annual,
        "debt_to_income_ratio": nan_to_zero(ieee_div(total, annual)),
        "weighted_debt_rate": weighted,
        "debt_urgency": F.when(gt(weighted, urgent_rate), F.lit(2)).when(gt(weighted, elevated_rate), F.lit(1))
        .otherwise(F.lit(0)).cast("int"),
        "estimated_monthly_payment": payment,
        "debt_service_ratio": ieee_div(payment, c("monthly_income")),
    }


def market_feature_columns(pe_high: float = 20.0, pe_low: float = 12.0, vix_high: float = 30.0,
                           vix_low: float = 15.0, base_return: float = 0.10) -> dict[str, Column]:
    c = F.col
    pe_score = F.when(gt(c("sp500_pe"), pe_high), F.lit(-1)).when(lt(c("sp500_pe"), pe_low), F.lit(1)).otherwise(0)
    vix_score = F.when(gt(c("vix"), vix_high), F.lit(-1)).when(lt(c("vix"), vix_low), F.lit(1)).otherwise(0)
    return {
        "market_attractiveness": (pe_score + vix_score).cast("int"),
        "risk_premium": F.lit(base_return) - c("treasury_yield"),
        "volatility_low": lt(c("vix"), vix_low).cast("int"),
        "volatility_high": gt(c("vix"), vix_high).cast("int"),
    }


def risk_feature_columns(retirement_age: int = 65, divisor: float = 40.0, young_age: int = 35,
                         older_age: int = 50, months_of_expenses: float = 6.0) -> dict[str, Column]:
    c = F.col
    years = F.greatest(F.lit(retirement_age) - c("age"), F.lit(0)).cast("double")
    capacity = years / F.lit(divisor)
    disc_ratio = ieee_div(c("monthly_discretionary"), c("monthly_income"))
    expenses = c("monthly_income") - c("monthly_discretionary")
    return {
        "years_to_retirement": years,
        "risk_capacity": capacity,
        "discretionary_ratio": disc_ratio,
        "age_high_risk_capacity": (c("age") < young_age).cast("int"),
        "age_low_risk_capacity": (c("age") >= older_age).cast("int"),
        "financial_stability_score": F.lit(0.4) * disc_ratio + F.lit(0.6) * capacity,
        "emergency_fund_needed": F.lit(months_of_expenses) * expenses,
        "liquidity_ratio": ieee_div(c("monthly_discretionary"), expenses),
    }


def add_debt_features(df: DataFrame) -> DataFrame:
    return df.withColumns(debt_feature_columns())


def add_market_features(df: DataFrame) -> DataFrame:
    return df.withColumns(market_feature_columns())


def add_risk_features(df: DataFrame) -> DataFrame:
    return df.withColumns(risk_feature_columns())


def age_group_col(age: Column) -> Column:
    expr = None
    for level, lo, hi in zip(AGE_LEVELS, AGE_EDGES[:-1], AGE_EDGES[1:]):
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr


def income_group_col(annual_income: Column, q1: float, q2: float) -> Column:
    x = annual_income
    return (
        F.when(gt(x, 0.0) & (x <= F.lit(q1)), F.lit("low"))
        .when(gt(x, 0.0) & (x > F.lit(q1)) & (x <= F.lit(q2)), F.lit("medium"))
        .when(gt(x, q2) & gt(x, 0.0), F.lit("high"))
    )


def market_condition_col(attractiveness: Column) -> Column:
    return (F.when(attractiveness > 0, F.lit("favorable"))
            .when(attractiveness < 0, F.lit("unfavorable"))
            .otherwise(F.lit("neutral")))


def flag_columns() -> dict[str, Column]:
    out = {}
    for band, levels in (("age_group", AGE_LEVELS), ("income_group", INCOME_LEVELS),
                         ("market_condition", MARKET_LEVELS)):
        for level in levels[1:]:
            out[f"{band}_{level}"] = F.coalesce((F.col(band) == F.lit(level)).cast("int"), F.lit(0))
    return out
