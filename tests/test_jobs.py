"""End-to-end jobs that write tables: replays, failures and agreement with the plain queries."""

import pytest
from pyspark.sql import functions as F

from hourcast.operators import market, merge
from hourcast.operators import model as mdl
from hourcast.plans import forecasts as fc_plans
from hourcast.plans.features import quote_snapshot
from hourcast.plans.model import predict_latest_job, seed_prediction_history
from hourcast.plans.payloads import ingest_quotes_job, seed_market_history
from hourcast.plans.store import Store
from hourcast.schemas import FORECAST_KEYS, MARKET_COLUMNS
from hourcast.sources.models import load_model
from hourcast.sources.tables import Tables
from tests.helpers import latest_features


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_quotes_replay_changes_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = Store(scratch)
    seed_market_history(t.market_rows, store)
    once = _rows(ingest_quotes_job(spark, t.quote_payloads, t.symbols, store))
    twice = _rows(ingest_quotes_job(spark, t.quote_payloads, t.symbols, store))
    assert once == twice
    from hourcast.sources.payloads import decode_quotes

    want = merge.upsert_market(t.market_rows.unionByName(decode_quotes(t.quote_payloads, t.symbols)))
    assert once == _rows(want.select(*MARKET_COLUMNS))
    log = spark.read.parquet(store.run_log)
    assert log.where("stage = 'quotes'").count() == 2 and log.where("market_history_rows IS NULL").count() == 0


def test_predict_latest_logs_failures_and_keeps_forecasts(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = Store(scratch)
    seed_prediction_history(t.forecasts, store)
    before = _rows(spark.read.parquet(store.predictions_history))
    empty = spark.createDataFrame([], "crypto string, ts_utc timestamp, price_usd double, return_1h double, ma_3 double, ma_6 double, vol_6 double")
    assert predict_latest_job(spark, empty, t.model_store, store).count() == 0
    assert _rows(spark.read.parquet(store.predictions_history)) == before
    assert spark.read.parquet(store.run_log).where("stage = 'predict' AND NOT ok").count() == 1
    bars_only = spark.createDataFrame([("BTC", None, 1.0)], "crypto string, ts_utc timestamp, price_usd double")
    with pytest.raises(mdl.MissingFeatures):
        predict_latest_job(spark, bars_only, t.model_store, store, "ridge_legacy_rsi")


def test_hourly_cycle_outranks_stored_forecasts(spark, sf001):
    t = Tables(spark, sf001)
    got = fc_plans.hourly_forecast_cycle(spark, sf001)
    keys = got.groupBy(*FORECAST_KEYS).count()
    assert keys.where("count > 1").count() == 0
    from hourcast.sources.payloads import decode_quotes

    hist = merge.upsert_market(t.market_rows.unionByName(decode_quotes(t.quote_payloads, t.symbols)))
    latest = latest_features(market.hourly_bars(hist), quote_snapshot(t.quote_payloads, t.symbols))
    fresh = mdl.score_model(latest, load_model(t.model_store, "ridge_hourly_v1"))
    joined = fresh.join(got.withColumnRenamed("yhat", "stored"), FORECAST_KEYS)
    assert joined.count() == fresh.count()
    assert joined.where(F.abs(F.col("yhat") - F.col("stored")) > 1e-12).count() == 0
    stored = merge.upsert_predictions(t.forecasts)
    assert got.count() == stored.join(fresh.select(*FORECAST_KEYS), FORECAST_KEYS, "left_anti").count() + fresh.count()


def test_stored_history_equals_the_merge(spark, sf001, scratch):
    from hourcast.plans.store import stored_history

    t = Tables(spark, sf001)
    store = Store(scratch)
    seed_market_history(t.market_rows, store)
    got = stored_history(spark, store).drop("date")
    assert _rows(got) == _rows(merge.upsert_market(t.market_rows).select(*MARKET_COLUMNS))
