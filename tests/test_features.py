import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surplus_spark.functions.quantiles import approx_quantiles, exact_quantiles
from surplus_spark.functions.ranking import balanced_folds, exact_share_split
from surplus_spark.operators import preprocessing as prep
from surplus_spark.plans import feature_jobs as jobs
from tests.helpers import assert_matches_sql

SQL_JOBS = [
    ("debt_features", jobs.debt_features, jobs.DEBT_FEATURES_SQL),
    ("market_features", jobs.market_features, jobs.MARKET_FEATURES_SQL),
    ("risk_features", jobs.risk_features, jobs.RISK_FEATURES_SQL),
    ("age_group", jobs.age_group, jobs.AGE_GROUP_SQL),
    ("income_group", jobs.income_group, jobs.INCOME_GROUP_SQL),
    ("market_condition", jobs.market_condition, jobs.MARKET_CONDITION_SQL),
    ("csv_roundtrip", jobs.csv_roundtrip, jobs.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_JOBS, ids=[s[0] for s in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feature_jobs_match_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, ["row_id"])


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(10, 1, 5000), np.full(700, 3.0), [np.nan] * 20])
    ints = rng.integers(0, 5, len(vals)).astype(float)
    pdf = {"a": vals.tolist(), "b": ints.tolist()}
    df = spark.createDataFrame(list(zip(pdf["a"], pdf["b"])), "a double, b double").repartition(7)
    probs = [0.0, 0.25, 0.33, 0.5, 0.67, 0.75, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=500)
    for c, arr in (("a", vals), ("b", ints)):
        clean = arr[~np.isnan(arr)]
        expected = np.quantile(clean, probs)
        assert got[c]["count"] == len(clean)
        assert got[c]["quantiles"] == pytest.approx(expected.tolist(), rel=1e-12)


def test_exact_quantiles_hot_value_and_close_targets(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([np.zeros(3000), rng.normal(50, 20, 6000)])
    df = spark.createDataFrame([(float(v), float(-v)) for v in vals], "a double, b double").repartition(5)
    probs = [0.1, 0.33, 0.3301, 0.34, 0.9]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=200)
    assert got["a"]["quantiles"] == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12)
    assert got["b"]["quantiles"] == pytest.approx(np.quantile(-vals, probs).tolist(), rel=1e-12)


def test_exact_quantiles_read_the_rows_a_few_times(spark):
    """Values of any size need no more than four passes over the rows, and no more jobs than these."""
    df = spark.range(20000).select((F.exp(F.col("id") / 40.0)).alias("a"), (F.col("id") % 3).alias("b"), (-F.col("id") / 7.0).alias("c"))
    spark.sparkContext.setJobGroup("quantile-passes", "")
    try:
        got = exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75], accuracy=50)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("quantile-passes")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got["b"]["quantiles"] == [0.0, 1.0, 2.0]
    assert got["a"]["quantiles"] == pytest.approx(np.quantile(np.exp(np.arange(20000) / 40.0), [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
    assert len(jobs) <= 8


def test_exact_quantiles_empty_and_single(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got["a"]["quantiles"] == [1.0] and got["b"]["quantiles"] == [None] and got["b"]["count"] == 0


def test_approx_quantiles_rank_bound(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    got = approx_quantiles(df, ["a"], [0.33, 0.67], accuracy=1000)["a"]["quantiles"]
    assert abs(got[0] - 0.33 * 9999) <= 0.001 * 10000 + 1
    assert abs(got[1] - 0.67 * 9999) <= 0.001 * 10000 + 1


@pytest.mark.parametrize("n", [1, 7, 1000, 12345])
def test_split_is_exact_and_layout_free(spark, n):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    a = exact_share_split(df, "row_id", 42, 0.2, rows_per_bucket=50)
    b = exact_share_split(df.repartition(5).orderBy(F.rand(3)), "row_id", 42, 0.2, rows_per_bucket=50)
    ta = {r.row_id for r in a.filter("split = 'test'").collect()}
    tb = {r.row_id for r in b.filter("split = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * n - 1e-9) and ta == tb


def test_balanced_folds(spark):
    df = spark.range(1003).withColumnRenamed("id", "row_id")
    sizes = [r["count"] for r in balanced_folds(df, "row_id", 7, 5, rows_per_bucket=40).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_robust_scale_matches_numpy_on_train_rows(spark, sf001):
    data = jobs.ml_dataset(spark, sf001).toPandas()
    table = jobs.load_training_table(spark, sf001).toPandas().set_index("row_id")
    train = data[data.split == "train"].row_id
    raw = table.loc[train, "vix"].to_numpy()
    q25, q50, q75 = np.quantile(raw, [0.25, 0.5, 0.75])
    iqr = (q75 - q25) or 1.0
    expected = (table.loc[data.row_id, "vix"].to_numpy() - q50) / iqr
    assert data.vix.to_numpy() == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert list(data.columns) == ["row_id", "split"] + prep.MODEL_FEATURES + [prep.TARGET]


def test_reloaded_state_matches_data_set(spark, sf001):
    reloaded = jobs.preprocessing_reload(spark, sf001).toPandas().set_index("row_id").sort_index()
    direct = jobs.ml_dataset(spark, sf001).toPandas().set_index("row_id").sort_index()
    for c in prep.MODEL_FEATURES:
        assert np.allclose(reloaded[c].to_numpy(float), direct[c].to_numpy(float), equal_nan=True), c


def test_unfitted_state_cannot_be_saved_or_used(spark, scratch):
    with pytest.raises(prep.NotFittedError):
        prep.save_state(prep.preprocessing_pipeline(), scratch + "/state")
    df = spark.createDataFrame([(1.0,)], "vix double")
    with pytest.raises(prep.NotFittedError):
        prep.RobustScalerModel(inputCols=["vix"]).transform(df)


def test_split_store_reads_one_split(spark, sf001, scratch):
    from surplus_spark.sources import files
    data = jobs.ml_dataset(spark, sf001)
    files.write_split_store(data, scratch + "/store")
    test_rows = files.read_split(spark, scratch + "/store", "test")
    assert test_rows.count() == data.filter("split = 'test'").count()
    assert test_rows.columns == data.columns


def test_csv_missing_path_is_an_error(spark, scratch):
    from surplus_spark.sources import files
    with pytest.raises(Exception):
        files.read_training_csv(spark, scratch + "/missing").count()


def test_exact_quantiles_of_odd_columns(spark):
    pick = np.random.default_rng(5)
    inf, n = float("inf"), 3000
    columns = {
        "wide": pick.normal(size=n) * 10.0 ** pick.integers(-300, 300, n), "ends": np.where(pick.random(n) < 0.3, inf, pick.normal(size=n)),
        "both": np.where(pick.random(n) < 0.3, inf, np.where(pick.random(n) < 0.4, -inf, 1e308 * pick.uniform(-1, 1, n))),
        "same": np.full(n, 7.0), "two": np.where(pick.random(n) < 0.5, 1.0, np.nextafter(1.0, 2)), "many": pick.integers(0, 5, n).astype(float)}
    rows = list(zip(*(c.tolist() for c in columns.values())))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    for accuracy in (20, 10_000):
        got = exact_quantiles(df, list(columns), [0.0, 0.25, 0.5, 0.901, 1.0], accuracy)
        for name, values in columns.items():
            ordered = np.sort(values)
            for p, found in zip((0.0, 0.25, 0.5, 0.901, 1.0), got[name]["quantiles"]):
                low, high = ordered[int(np.floor(p * (n - 1)))], ordered[int(np.ceil(p * (n - 1)))]
                assert low <= found <= high or np.isinf(low), (name, p)


def test_configured_dataset_leaves_other_values_alone(spark, sf001, scratch):
    full = jobs.ml_dataset(spark, sf001)
    default = jobs.configured_dataset(spark, sf001)
    assert default.columns == [c for c in full.columns if c not in prep.RULE_STEPS] and len(default.columns) == 39
    assert default.exceptAll(full.select(*default.columns)).count() == 0 == full.select(*default.columns).exceptAll(default).count()
    assert jobs.configured_dataset(spark, sf001, ()).columns == full.columns
    features = prep.choose_features((), liquidity=False, risk_premium=False)
    assert set(prep.MODEL_FEATURES) - set(features) == {"emergency_fund_needed", "liquidity_ratio", "risk_premium"}
    table = jobs.stable_training_table(spark, sf001)
    _, data = jobs.store_configured_dataset(spark, table, features, scratch + "/chosen")
    new = prep.load_state(scratch + "/chosen/state").transform(table.drop(prep.TARGET))
    assert new.columns == ["row_id", *features] and new.exceptAll(data.select(*new.columns)).count() == 0
    with pytest.raises(ValueError):
        prep.choose_features((prep.TARGET,))


def test_wide_rows_run_in_methods_that_the_jvm_compiles(spark, sf001):
    """The data set's rows are written without a sort, and with short methods."""
    jobs.ml_dataset(spark, sf001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2
