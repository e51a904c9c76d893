import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import model as mdl
from hourcast.plans.common import feature_table, tables
from hourcast.plans.model import training_rows, train_model_from
from hourcast.schemas import MODEL_FEATURES, MODEL_TARGET
from tests.helpers import close, ts


def test_ridge_fixture(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (1.0, 3.0)], "x double, y double")
    scaler = mdl.fit_scaler(df, ["x"])
    ridge = mdl.fit_ridge(df, scaler, target="y", alpha=1.0)
    assert scaler.scales == [1.0] and close(ridge.weights[0], 1.0) and close(ridge.intercept, 1.5)


def test_constant_feature_scale_is_one(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "x double, y double")
    assert mdl.fit_scaler(df, ["x"]).scales == [1.0]


def test_ridge_matches_numpy_on_training_rows(spark, sf001):
    rows = mdl.split_train_test(training_rows(feature_table(tables(spark, sf001))))
    train = rows.where(~F.col("is_test"))
    scaler = mdl.fit_scaler(train)
    ridge = mdl.fit_ridge(train, scaler)
    pdf = train.toPandas()
    X = pdf[MODEL_FEATURES].to_numpy(float)
    y = pdf[MODEL_TARGET].to_numpy(float)
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1
    Z = (X - mu) / sd
    Zc, yc = Z - Z.mean(0), y - y.mean()
    w = np.linalg.solve(Zc.T @ Zc + np.eye(5), Zc.T @ yc)
    b = y.mean() - Z.mean(0) @ w
    assert np.allclose(scaler.means, mu, rtol=1e-12) and np.allclose(scaler.scales, sd, rtol=1e-9)
    assert np.allclose(ridge.weights, w, rtol=1e-6, atol=1e-12) and close(ridge.intercept, b, 1e-9)


def test_split_is_a_key_hash(spark):
    df = spark.createDataFrame([("BTC", ts(0)), ("BTC", ts(1)), ("ETH", ts(0))], "crypto string, ts_utc timestamp")
    got = [r["is_test"] for r in mdl.split_train_test(df).collect()]
    import hashlib

    def py(c, t):
        h = int(hashlib.md5(f"42|{c}|{t:%Y-%m-%dT%H:%M:%S}Z".encode()).hexdigest()[:8], 16)
        return h % 100 < 20

    assert got == [py("BTC", ts(0)), py("BTC", ts(1)), py("ETH", ts(0))]


def test_training_set_needs_sixty_rows(spark):
    bars = spark.createDataFrame([("A", ts(h), 1.0 + h) for h in range(20)], "crypto string, ts_utc timestamp, price_usd double")
    from hourcast.operators.features import feature_history

    with pytest.raises(mdl.TooFewRows):
        training_rows(feature_history(bars))


def test_prepare_inputs_zero_fill_and_missing_feature(spark):
    df = spark.createDataFrame([("A", ts(0), None, float("inf"), 2.0)], "crypto string, ts_utc timestamp, a double, b double, c double")
    row = mdl.prepare_inputs(df, ["c", "a", "b"]).first()
    assert list(row.asDict()) == ["crypto", "ts_utc", "c", "a", "b"] and (row["a"], row["b"], row["c"]) == (0.0, 0.0, 2.0)
    with pytest.raises(mdl.MissingFeatures):
        mdl.prepare_inputs(df, ["a", "rsi_14"])
    assert mdl.prepare_inputs(df, None).columns == ["crypto", "ts_utc", "a", "b", "c"]


def test_score_model_formula(spark):
    df = spark.createDataFrame([("A", ts(0), 3.0, None)], "crypto string, ts_utc timestamp, x double, z double")
    model = {"model_name": "m", "target": "t", "features": ["x", "z"], "means": [1.0, 0.0], "scales": [2.0, 1.0],
             "weights": [0.5, 7.0], "intercept": 0.25}
    r = mdl.score_model(df, model).first()
    assert close(r["yhat"], 0.25 + 0.5 * (3.0 - 1.0) / 2.0) and r["model_name"] == "m" and r["yhat_type"] == "t"
    raw = dict(model, means=None, scales=None)
    assert close(mdl.score_model(df, raw).first()["yhat"], 0.25 + 0.5 * 3.0)
    nameless = spark.createDataFrame([(3.0, 1.0)], "x double, z double")
    r = mdl.score_model(nameless, raw).first()
    assert r["crypto"] == "UNKNOWN" and r["ts_utc"] is None


def test_trained_model_row(spark, sf001):
    m = train_model_from(feature_table(tables(spark, sf001)), "hourly_ridge_coldstart_v1").first()
    assert m["features"] == MODEL_FEATURES and m["target"] == MODEL_TARGET and len(m["weights"]) == 5
    assert m["test_metrics"]["n_train"] + m["test_metrics"]["n_test"] == training_rows(feature_table(tables(spark, sf001))).count()


def test_one_pass_fit_equals_two_pass_fit(spark, sf001):
    rows = mdl.split_train_test(training_rows(feature_table(tables(spark, sf001))))
    fit = mdl.fit_split(rows)
    train = rows.where(~F.col("is_test"))
    scaler = mdl.fit_scaler(train)
    ridge = mdl.fit_ridge(train, scaler)
    assert np.allclose(fit.scaler.means, scaler.means, rtol=1e-12)
    assert np.allclose(fit.scaler.scales, scaler.scales, rtol=1e-9)
    assert np.allclose(fit.ridge.weights, ridge.weights, rtol=1e-6, atol=1e-12)
    assert close(fit.ridge.intercept, ridge.intercept, 1e-9)
    assert fit.n_train == train.count() and fit.n_train + fit.n_test == fit.n_rows
