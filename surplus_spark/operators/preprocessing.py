"""Fitted preprocessing as ``pyspark.ml`` stages, so it saves and reloads as a
``PipelineModel``.

* ``FeatureDeriver``   - debt, market and risk features, age band, market condition;
* ``IncomeBander``     - fits income cut points (0.33 and 0.67 quantiles of annual
  income over all rows) and bands income with them;
* ``FlagEncoder``      - seven 0/1 flags for the bands, first level dropped;
* ``RobustScaler``     - fits median and interquartile range on training rows only,
  then scales every row by ``(x - median) / iqr`` (an iqr of 0 counts as 1);
* ``PopulationStandardScaler`` - train mean and population deviation over finite
  values (0 counts as 1).

Fitting runs distributed aggregates (see ``functions.quantiles``); only the
fitted statistics are kept in the stage's params.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surplus_spark.functions.moments import column_moments
from surplus_spark.functions.quantiles import approx_quantiles, exact_quantiles
from surplus_spark.operators import features as feat
from surplus_spark.operators.allocation import STRATEGY_COLUMNS
from surplus_spark.operators.training import RAW_COLUMNS

RAW_FEATURES = RAW_COLUMNS + STRATEGY_COLUMNS[:-1]
SCALED_FEATURES = RAW_FEATURES + feat.DEBT_FEATURES + feat.MARKET_FEATURES + feat.RISK_FEATURES
MODEL_FEATURES = SCALED_FEATURES + feat.FLAG_COLUMNS
TARGET = "recommended_investment_ratio"


# Features that the labelling rule computes on its way to the target.
RULE_STEPS = ("market_return", "adjusted_return", "highest_debt_rate", "age_factor")
# Groups of features that can be left out together.
FEATURE_GROUPS = {
    "debt_service": ("estimated_monthly_payment", "debt_service_ratio"),
    "risk_premium": ("risk_premium",),
    "volatility": ("volatility_low", "volatility_high"),
    "age_risk": ("age_high_risk_capacity", "age_low_risk_capacity"),
    "stability": ("financial_stability_score",),
    "liquidity": ("emergency_fund_needed", "liquidity_ratio"),
}


def choose_features(exclusions: tuple[str, ...] = RULE_STEPS, **groups: bool) -> list[str]:
    """The model's features in their order, less ``exclusions`` and the groups that are switched off."""
    if unknown := {*exclusions} - {*MODEL_FEATURES} | {*groups} - {*FEATURE_GROUPS}:
        raise ValueError(f"no such feature or group: {', '.join(sorted(unknown))}")
    left_out = {*exclusions, *(f for group, on in groups.items() if not on for f in FEATURE_GROUPS[group])}
    return [f for f in MODEL_FEATURES if f not in left_out]


class NotFittedError(RuntimeError):
    """Raised when a stage is used or saved before it was fitted."""


class FeatureDeriver(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the 19 derived features, ``age_group`` and ``market_condition``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns(feat.debt_feature_columns())
        out = out.withColumns(feat.market_feature_columns())
        out = out.withColumns(feat.risk_feature_columns())
        return out.withColumns({
            "age_group": feat.age_group_col(F.col("age")),
            "market_condition": feat.market_condition_col(F.col("market_attractiveness")),
        })


class _HasCuts(Params):
    q1 = Param(Params._dummy(), "q1", "lower income cut point", TypeConverters.toFloat)
    q2 = Param(Params._dummy(), "q2", "upper income cut point", TypeConverters.toFloat)


class IncomeBander(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    lowerProb = Param(Params._dummy(), "lowerProb", "quantile of the lower cut", TypeConverters.toFloat)
    upperProb = Param(Params._dummy(), "upperProb", "quantile of the upper cut", TypeConverters.toFloat)
    approximate = Param(Params._dummy(), "approximate", "use approximate quantiles", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, lowerProb: float = 0.33, upperProb: float = 0.67, approximate: bool = False):
        super().__init__()
        self._setDefault(lowerProb=0.33, upperProb=0.67, approximate=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IncomeBanderModel":
        probs = [self.getOrDefault(self.lowerProb), self.getOrDefault(self.upperProb)]
        incomes = df.select((F.lit(12.0) * F.col("monthly_income")).alias("annual_income"))
        how = approx_quantiles if self.getOrDefault(self.approximate) else exact_quantiles
        q = how(incomes, ["annual_income"], probs)["annual_income"]["quantiles"]
        return IncomeBanderModel(q1=q[0], q2=q[1])


class IncomeBanderModel(Model, _HasCuts, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, q1: float | None = None, q2: float | None = None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        if not (self.isDefined(self.q1) and self.isDefined(self.q2)):
            raise NotFittedError("income cut points are not fitted")
        annual = F.lit(12.0) * F.col("monthly_income")
        return df.withColumn("income_group", feat.income_group_col(
            annual, self.getOrDefault(self.q1), self.getOrDefault(self.q2)))


class FlagEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Seven 0/1 flags from the three bands; a null band gives zeros."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(feat.flag_columns())


class FeatureChooser(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the chosen features of a model-ready row, in their order, with its id, split and target if it has them."""

    features = Param(Params._dummy(), "features", "features to keep", TypeConverters.toListString)

    @keyword_only
    def __init__(self, features: list[str] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        every = model_columns(df, "split" in df.columns, TARGET in df.columns)
        chosen = self.getOrDefault(self.features)
        return every.select(*[c for c in every.columns if c in chosen or c not in MODEL_FEATURES])


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    splitCol = Param(Params._dummy(), "splitCol", "column naming each row's split", TypeConverters.toString)
    fitSplit = Param(Params._dummy(), "fitSplit", "split whose rows fit the statistics", TypeConverters.toString)


class RobustScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    approximate = Param(Params._dummy(), "approximate", "use approximate quantiles", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, splitCol: str = "split", fitSplit: str = "train",
                 approximate: bool = False):
        super().__init__()
        self._setDefault(splitCol="split", fitSplit="train", approximate=False)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "RobustScalerModel":
        cols = self.getOrDefault(self.inputCols)
        rows = df.filter(F.col(self.getOrDefault(self.splitCol)) == F.lit(self.getOrDefault(self.fitSplit)))
        how = approx_quantiles if self.getOrDefault(self.approximate) else exact_quantiles
        stats = how(rows.select(*cols), cols, [0.25, 0.5, 0.75])
        medians, iqrs = [], []
        for c in cols:
            q25, q50, q75 = stats[c]["quantiles"]
            iqr = (q75 - q25) if q25 is not None else None
            medians.append(float("nan") if q50 is None else q50)
            iqrs.append(1.0 if iqr is None or iqr == 0 else iqr)
        return RobustScalerModel(inputCols=cols, centers=medians, scales=iqrs)


class _FittedScale(Params):
    centers = Param(Params._dummy(), "centers", "value subtracted per column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "divisor per column", TypeConverters.toListFloat)


class RobustScalerModel(Model, _ScalerParams, _FittedScale, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, centers: list[float] | None = None,
                 scales: list[float] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        if not (self.isDefined(self.centers) and self.isDefined(self.scales)):
            raise NotFittedError("scaler is not fitted")
        cols = self.getOrDefault(self.inputCols)
        centers, scales = self.getOrDefault(self.centers), self.getOrDefault(self.scales)
        return df.withColumns({
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, centers, scales)
        })


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, splitCol: str = "split", fitSplit: str = "train"):
        super().__init__()
        self._setDefault(splitCol="split", fitSplit="train")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "RobustScalerModel":
        cols = self.getOrDefault(self.inputCols)
        rows = df.filter(F.col(self.getOrDefault(self.splitCol)) == F.lit(self.getOrDefault(self.fitSplit)))
        n, means, deviations = column_moments(rows, cols)
        sds = [1.0 if not count or sd == 0 else sd for count, sd in zip(n, deviations.tolist())]
        return RobustScalerModel(inputCols=cols, centers=means.tolist(), scales=sds)


def preprocessing_pipeline(approximate: bool = False) -> Pipeline:
    return Pipeline(stages=[
        FeatureDeriver(),
        IncomeBander(approximate=approximate),
        FlagEncoder(),
        RobustScaler(inputCols=SCALED_FEATURES, approximate=approximate),
    ])


def model_columns(df: DataFrame, keep_split: bool = True, keep_target: bool = True) -> DataFrame:
    cols = ["row_id"] + (["split"] if keep_split else [])
    cols += [F.col(c).cast("double").alias(c) for c in SCALED_FEATURES]
    cols += [F.col(c).cast("int").alias(c) for c in feat.FLAG_COLUMNS]
    if keep_target:
        cols.append(TARGET)
    return df.select(*cols)


def save_state(state, path: str) -> None:
    """Save a fitted preprocessing state; an unfitted pipeline cannot be saved."""
    if not isinstance(state, PipelineModel):
        raise NotFittedError("only a fitted preprocessing state can be saved")
    state.write().overwrite().save(path)


def load_state(path: str) -> PipelineModel:
    return PipelineModel.load(path)
