"""The asset overview and the forecast reports of stores with and without a forecast history."""

import os

import pytest

from hourcast.operators import market
from hourcast.plans import common, features, forecasts, news
from hourcast.sources.tables import Tables


def by_asset(df):
    return {r["crypto"]: r for r in df.collect()}


def test_overview_agrees_with_the_reports_it_sums_up(spark, sf001):
    t = Tables(spark, sf001)
    got = by_asset(forecasts.asset_overview(spark, sf001))
    snap, tone = by_asset(market.market_snapshot(common.history(t), 72)), by_asset(news.sentiment_summary(spark, sf001))
    latest, made = by_asset(features.latest_features(spark, sf001)), {}
    for r in common.predictions(t).where("ts_utc IS NOT NULL").collect():
        made.setdefault(r["crypto"], []).append(r)
    assert got.keys() == {r["crypto"] for r in common.assets(t).collect()}
    for asset, row in got.items():
        for source, columns in (
            (snap, ["last_ts", "last_price", "last_return", "recent_vol"]),
            (latest, ["ma_6", "vol_6"]),
            (tone, ["mean_sentiment", "sentiment_index", "bucket"]),
        ):
            for c in columns:
                want = source[asset][c] if asset in source else None
                assert row[c] == (pytest.approx(want, rel=1e-9) if isinstance(want, float) else want), (asset, c)
        newest = max((r["ts_utc"] for r in made.get(asset, [])), default=None)
        first = min((r for r in made.get(asset, []) if r["ts_utc"] == newest), key=lambda r: r["model_name"], default=None)
        assert (row["forecast_ts"], row["model_name"]) == (newest, first and first["model_name"])
        if row["yhat"] is not None:
            assert row["direction"] == ("UP" if row["yhat"] > 0 else "DOWN" if row["yhat"] < 0 else "FLAT")


def test_reports_of_a_new_store_use_the_latest_forecasts(spark, sf001, scratch):
    t = Tables(spark, sf001)
    os.makedirs(scratch, exist_ok=True)
    for name in ("quote_payloads", "symbols", "model_store", "news_log"):
        os.symlink(t.path(name), f"{scratch}/{name}.parquet")
    t.market_rows.withColumnRenamed("price_usd", "price").write.parquet(f"{scratch}/market_rows.parquet")
    t.forecasts.limit(0).write.parquet(f"{scratch}/forecasts.parquet")
    made = by_asset(forecasts.latest_forecasts(common.history(t), t.quote_payloads, t.symbols, t.model_store))
    record = by_asset(forecasts.track_record(spark, scratch))
    assert made and record.keys() == made.keys() and all(r["n_in_window"] == 1 for r in record.values())
    assert forecasts.evaluate_forecasts(spark, scratch).count() == sum(r["n_evaluated"] for r in record.values())
    usual, got = by_asset(forecasts.asset_overview(spark, sf001)), by_asset(forecasts.asset_overview(spark, scratch))
    for asset, row in got.items():
        assert row["last_price"] == usual[asset]["last_price"]
        assert row["yhat"] == (pytest.approx(made[asset]["yhat"], rel=1e-9) if asset in made else None)
