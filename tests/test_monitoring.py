"""Models per asset, trading, feature drift and news impact against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest
import regex

from hourcast.functions import sentiment_bucket
from hourcast.operators import model as mdl
from hourcast.plans import backtests, common, model, news
from hourcast.plans.features import feature_history
from hourcast.schemas import MODEL_FEATURES, MODEL_TARGET
from hourcast.sources.tables import Tables
from tests.test_backtests import forecast, ridge


@pytest.fixture(scope="module")
def bars(spark, sf001):
    rows = feature_history(spark, sf001).toPandas().sort_values(["crypto", "ts_utc"], ignore_index=True)
    by_asset = rows.groupby("crypto")
    return rows.assign(after_1h=by_asset["return_1h"].shift(-1), after_24h=by_asset["return_24h"].shift(-24))


def same(got, want):
    return got == pytest.approx(want, rel=1e-7, abs=1e-10, nan_ok=True)


def test_models_per_asset_match_direct_fits(spark, sf001):
    rows = mdl.split_train_test(model.training_set(spark, sf001)).toPandas()
    shared = ridge(*(rows.loc[~rows["is_test"], c].to_numpy() for c in (MODEL_FEATURES, MODEL_TARGET)))
    want = {}
    for asset, part in rows.groupby("crypto"):
        train, test = part[~part["is_test"]], part[part["is_test"]]
        if len(part) >= 60:
            x, y = test[MODEL_FEATURES].to_numpy(), test[MODEL_TARGET].to_numpy()
            own = ridge(train[MODEL_FEATURES].to_numpy(), train[MODEL_TARGET].to_numpy())
            errors = [np.abs(y - yhat).mean() for yhat in (forecast(own, x), forecast(shared, x), 0)]
            want[asset] = [len(train), len(test), *errors]
    got = {r[0]: list(r)[1:] for r in backtests.asset_models(spark, sf001).collect()}
    assert want and got.keys() == want.keys() and all(same(got[k], want[k]) for k in want)


def test_trading_follows_the_forecasts_step_by_step(spark, sf001, bars):
    made = common.predictions(Tables(spark, sf001)).toPandas()
    made = made[(made["yhat_type"] == MODEL_TARGET) & made["yhat"].notna()]
    rows = made.merge(bars[["crypto", "ts_utc", "after_1h"]].dropna(), on=["crypto", "ts_utc"])
    want = {}
    for key, part in rows[rows["after_1h"] != -1].sort_values("ts_utc").groupby(["crypto", "model_name"]):
        wealth, hold, highest, fall, held, trades = 1.0, 1.0, 1.0, 0.0, False, 0
        for yhat, change in zip(part["yhat"], part["after_1h"]):
            if (yhat > 0) != held:
                held, trades, wealth = not held, trades + 1, wealth * 0.999
            wealth, hold = wealth * (1 + change if held else 1), hold * (1 + change)
            highest = max(highest, wealth)
            fall = max(fall, 1 - wealth / highest)
        want[key] = [len(part), trades, wealth - 1, hold - 1, fall]
    got = {(r[0], r[1]): list(r)[2:] for r in backtests.trading_backtest(spark, sf001).collect()}
    assert want and got.keys() == want.keys() and all(same(got[k], want[k]) for k in want)


def test_drift_is_measured_against_each_models_moments(spark, sf001, bars):
    monday = bars["ts_utc"].dt.normalize() - pd.to_timedelta(bars["ts_utc"].dt.weekday, unit="D")
    want = {}
    for m in Tables(spark, sf001).model_store.where("means IS NOT NULL AND scales IS NOT NULL").collect():
        for name, mean, scale in zip(m["features"], m["means"], m["scales"]):
            for week, part in bars.groupby(monday):
                values = part[name].replace([np.inf, -np.inf], np.nan).dropna() if name in part else pd.Series(dtype=float)
                moments = [(values.mean() - mean) / (scale or 1), values.std(ddof=0) / (scale or 1)]
                want[m["model_name"], name, week.to_pydatetime()] = [len(part), len(part) - len(values), *moments]
    got = {tuple(r)[:3]: [np.nan if v is None else v for v in tuple(r)[3:]] for r in backtests.feature_drift(spark, sf001).collect()}
    assert want and got.keys() == want.keys() and all(same(got[k], want[k]) for k in want)


def test_news_impact_counts_a_bar_once_per_news_row(spark, sf001, bars):
    stored = news.merge.dedupe_news(Tables(spark, sf001).news_log)
    stored = news.news.clean_news(stored).withColumn("bucket", sentiment_bucket("sentiment")).toPandas()
    stored = stored.dropna(subset=["ts_utc", "sentiment", "crypto"])[["crypto", "ts_utc", "bucket"]]
    stored["ts_utc"] = stored["ts_utc"].dt.floor("h")
    returns = ["return_24h", "return_1h", "after_1h", "after_24h"]
    clean = bars[["crypto", "ts_utc", *returns]].replace({c: {-1.0: np.nan} for c in returns})
    untagged = stored[stored["crypto"] == "ALL"].drop(columns="crypto")
    met = pd.concat([clean.merge(stored, on=["crypto", "ts_utc"]), clean.merge(untagged, on="ts_utc")])
    usual = clean.groupby("crypto")[["return_1h", "return_24h"]].mean()
    want = {k: [len(part), *part[returns].mean(), *usual.loc[k[0]]] for k, part in met.groupby(["crypto", "bucket"])}
    rows = backtests.news_impact(spark, sf001).collect()
    got = {(r[0], r[1]): [np.nan if v is None else v for v in tuple(r)[2:]] for r in rows}
    assert want and got.keys() == want.keys() and all(same(got[k], want[k]) for k in want)


def test_word_returns_ignore_case_punctuation_and_repeats(spark, sf001, bars):
    t = Tables(spark, sf001)
    stored = news.news.clean_news(news.merge.dedupe_news(t.news_log)).toPandas().dropna(subset=["ts_utc", "crypto", "title"])
    stored["ts_utc"] = stored["ts_utc"].dt.floor("h")
    met = stored[stored["crypto"] != "ALL"].merge(bars[["crypto", "ts_utc", "after_1h"]].dropna(), on=["crypto", "ts_utc"])
    valence, found = {r["token"]: r["valence"] for r in t.lexicon.collect()}, {}
    for title, change in zip(met["title"], met["after_1h"]):
        for word in {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", title)} if change != -1 else ():
            found.setdefault(word, []).append(change)
    want = {w: [len(r), np.mean(r), np.std(r, ddof=1) if len(r) > 1 else np.nan, valence.get(w, np.nan)] for w, r in found.items()}
    rows = backtests.check_word_list(spark, sf001).collect()
    got = {r[0]: [np.nan if v is None else v for v in tuple(r)[1:]] for r in rows}
    assert want and got.keys() == want.keys() and all(same(got[k], want[k]) for k in want)
