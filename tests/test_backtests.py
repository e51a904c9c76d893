"""Backtests and model comparison against plain numpy and pandas versions."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.operators import features as feat
from hourcast.operators import model as mdl
from hourcast.operators.replay import bars_as_of, newest_hours
from hourcast.plans import backtests, model
from hourcast.plans.features import feature_history, unified_features
from hourcast.schemas import MODEL_FEATURES, MODEL_TARGET
from hourcast.sources.tables import Tables
from tests.helpers import latest_features, market_rows, ts


def ridge(x, y, alpha=1.0):
    """Means, deviations and weights (intercept first) of a ridge fit on standardised columns."""
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1
    z = np.column_stack([np.ones(len(x)), (x - mean) / sd])
    penalty = alpha * np.diag([0] + [1] * x.shape[1])
    return mean, sd, np.linalg.solve(z.T @ z + penalty, z.T @ y)


def forecast(fit, x):
    mean, sd, w = fit
    return w[0] + (x - mean) / sd @ w[1:]


def hit_rate(yhat, y):
    return float((((yhat > 0) & (y > 0)) | ((yhat < 0) & (y < 0))).mean())


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    rows = feat.with_forward_label(unified_features(spark, sf001)).withColumn("is_test", mdl.test_flag()).toPandas()
    rows = rows.sort_values(["crypto", "ts_utc"])
    rows["next_ts"] = rows.groupby("crypto")["ts_utc"].shift(-1)
    return rows


def test_weekly_refits_match_direct_fits(spark, sf001, labelled):
    rows = labelled.dropna(subset=[*MODEL_FEATURES, MODEL_TARGET])
    monday = rows["ts_utc"].dt.normalize() - pd.to_timedelta(rows["ts_utc"].dt.weekday, unit="D")
    want = {}
    for week, test in rows.groupby(monday):
        train = rows[rows["next_ts"] < week]
        if len(train) >= 60:
            fit = ridge(train[MODEL_FEATURES].to_numpy(), train[MODEL_TARGET].to_numpy())
            y, yhat = test[MODEL_TARGET].to_numpy(), forecast(fit, test[MODEL_FEATURES].to_numpy())
            errors = np.abs(yhat - y).mean(), np.sqrt(((yhat - y) ** 2).mean()), hit_rate(yhat, y), np.abs(y).mean()
            want[week.to_pydatetime()] = (*errors, len(train), len(test))
    got = {r[0]: tuple(r)[1:] for r in backtests.walk_forward_backtest(spark, sf001).collect()}
    assert len(want) > 3 and got.keys() == want.keys()
    for week, values in want.items():
        assert got[week] == pytest.approx(values, rel=1e-6)


def test_walk_forward_without_enough_rows_is_empty(spark):
    from hourcast.operators.backtest import walk_forward

    columns = ", ".join(f"{c} double" for c in (*MODEL_FEATURES, MODEL_TARGET))
    rows = [(ts(h), ts(h + 1), 1.0, 0.1, 1.0, 1.0, 0.2, 0.1) for h in range(20)]
    for part in (rows, []):
        assert walk_forward(spark.createDataFrame(part, f"ts_utc timestamp, next_ts timestamp, {columns}")).count() == 0


def test_news_tone_is_judged_on_the_same_test_rows(spark, sf001, labelled):
    rows = labelled.dropna(subset=[*MODEL_FEATURES, MODEL_TARGET]).fillna({"news_tone": 0.0})
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    got = {r["model"]: r for r in backtests.sentiment_value(spark, sf001).collect()}
    for name, inputs in (("market", MODEL_FEATURES), ("market_news", [*MODEL_FEATURES, "news_tone"])):
        fit = ridge(train[inputs].to_numpy(), train[MODEL_TARGET].to_numpy())
        y, yhat = test[MODEL_TARGET].to_numpy(), forecast(fit, test[inputs].to_numpy())
        assert got[name]["mae"] == pytest.approx(np.abs(y - yhat).mean(), rel=1e-8)
        assert got[name]["r2"] == pytest.approx(1 - ((y - yhat) ** 2).mean() / y.var(), rel=1e-5, abs=1e-9)
        assert got[name]["hit_rate"] == pytest.approx(hit_rate(yhat, y))
        assert (got[name]["n_train"], got[name]["n_test"]) == (len(train), len(test))
    assert got["market"]["news_weight"] is None
    assert got["market_news"]["news_weight"] == pytest.approx(fit[2][-1], rel=1e-6)
    plain = model.regression_metrics(spark, sf001).first().asDict()
    assert {k: pytest.approx(v) for k, v in plain.items()} == {k: got["market"][k] for k in plain}


def test_stored_models_are_compared_on_all_bars(spark, sf001, labelled):
    got = {(r["model_name"], r["after_save"]): r for r in backtests.compare_models(spark, sf001).collect()}
    models = Tables(spark, sf001).model_store.collect()
    assert len(got) == 2 * len(models)
    bars = labelled.dropna(subset=[MODEL_TARGET])
    lacking = 0
    for m in models:
        missing = [f for f in m["features"] if f not in feature_history(spark, sf001).columns]
        lacking += bool(missing)
        for after in (True, False):
            row = got[m["model_name"], after]
            part = bars[(bars["ts_utc"] >= m["saved_at"]) == after]
            assert row["missing_features"] == missing
            if missing or part.empty:
                assert tuple(row)[3:] == (0, None, None, None)
                continue
            x = part[m["features"]].fillna(0.0).to_numpy().reshape(len(part), -1)
            if m["means"] is not None:
                x = (x - np.array(m["means"])) / np.array(m["scales"])
            yhat, y = m["intercept"] + x @ np.array(m["weights"], dtype=float), part[MODEL_TARGET].to_numpy()
            want = len(part), np.abs(yhat - y).mean(), np.sqrt(((yhat - y) ** 2).mean()), hit_rate(yhat, y)
            assert tuple(row)[3:] == pytest.approx(want, rel=1e-8)
    assert lacking


def plain_bars(rows, run, crypto, until):
    """The asset's bars up to an hour from the rows landed by ``run``, the plain way."""
    newest = {}
    for seq, at, asset, price in sorted(rows, key=lambda r: r[0]):
        if seq <= run and asset == crypto:
            newest[at] = price
    bars = {}
    for at in sorted(newest):
        if newest[at] is not None:
            bars[at.replace(minute=0, second=0)] = newest[at]
    return [(h, bars[h]) for h in sorted(bars) if h <= until]


@pytest.mark.parametrize("late", [0.1, 0.9])
def test_bars_as_runs_saw_them(spark, late):
    """Invented prices; some land late, some are replaced by a null price."""
    rng, rows, runs = random.Random(5), [], []
    for seq in range(0, 900, 3):
        now = dt.datetime(2025, 1, 1) + dt.timedelta(hours=seq // 6)
        back = dt.timedelta(hours=rng.randrange(140), minutes=rng.choice([0, 0, 20])) if rng.random() < late else dt.timedelta(0)
        rows.append((seq, now - back, "A", rng.choice([None, 1.0 + seq, 2.0 + seq, 3.0 + seq])))
        rows.append((seq + 1, now, "A", 5.0 + seq))
        if seq % 4 == 0:
            runs.append((seq + 1, "A", now))
    got = {}
    for r in bars_as_of(market_rows(spark, rows), spark.createDataFrame(runs, "run bigint, crypto string, ts_utc timestamp")).collect():
        got.setdefault(r["run"], []).append((r["ts_utc"], r["price_usd"]))
    assert got.keys() == {r[0] for r in runs}
    for run, crypto, until in runs:
        want = plain_bars(rows, run, crypto, until)
        bars = sorted(got[run])
        assert len(bars) >= min(25, len(want)) and bars == want[-len(bars) :]


def test_newest_hours_never_broadcast_the_history(spark, scratch):
    """The table of all priced hours takes little disk, but much memory if it is sent to every task."""
    table = [(c, i + 1, ts(0) + dt.timedelta(hours=2 * i)) for c in "AB" for i in range(40)]
    spark.createDataFrame(table, "crypto string, place int, ts_utc timestamp").write.parquet(f"{scratch}/hours")
    asked = [(1, "A", 1), (2, "A", 7), (3, "A", 8), (3, "B", 9), (4, "B", 40)]
    asking = spark.createDataFrame(asked, "run bigint, crypto string, last int")
    got = newest_hours(asking, spark.read.parquet(f"{scratch}/hours"), 8)
    found = sorted(tuple(r) for r in got.select("run", "crypto", "place", "ts_utc").collect())
    assert found == sorted((run, c, place, at) for run, asset, last in asked for c, place, at in table if c == asset and last - 8 < place <= last)
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_replayed_runs_ignore_later_landings(spark, sf001):
    """The newest run knows everything, so it gives the forecasts of the merged history."""
    from hourcast.operators import market, merge
    from hourcast.plans.features import quote_snapshot
    from hourcast.sources.models import load_model
    from hourcast.sources.payloads import decode_quotes

    t = Tables(spark, sf001)
    got = backtests.replay_forecasts(spark, sf001)
    assert got.groupBy("seq", "crypto").count().where("count > 1").count() == 0
    last = got.agg(F.max("seq")).first()[0]
    landed = t.market_rows.unionByName(decode_quotes(t.quote_payloads, t.symbols)).where(F.col("seq") <= last)
    snapshot = quote_snapshot(t.quote_payloads.where(F.col("seq") <= last), t.symbols).where("price_usd IS NOT NULL")
    rows = latest_features(market.hourly_bars(merge.upsert_market(landed)), snapshot)
    want = {r["crypto"]: (r["ts_utc"], r["yhat"]) for r in mdl.score_model(rows, load_model(t.model_store, "ridge_hourly_v1")).collect()}
    found = {r["crypto"]: (r["ts_utc"], r["yhat"]) for r in got.where(F.col("seq") == last).collect()}
    assert found.keys() == want.keys()
    for crypto, (at, yhat) in want.items():
        assert found[crypto][0] == at and found[crypto][1] == pytest.approx(yhat, rel=1e-9)
