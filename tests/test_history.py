"""History repair, the news archive and the evaluation of new stores."""

from pyspark.sql import functions as F

from hourcast.operators import market
from hourcast.operators.conform import resolve_price
from hourcast.plans import forecasts, market as market_plans, model, news, payloads
from hourcast.plans.features import latest_features_job
from hourcast.plans.store import Store
from hourcast.schemas import FORECASTS, INGESTED_NEWS, PAYLOAD
from hourcast.sources.tables import Tables
from tests.helpers import market_rows, ts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_missing_hours_take_the_last_landed_priced_point(spark):
    bars = spark.createDataFrame(
        [("A", ts(1), 10.0, None, None, 7)],
        "crypto string, ts_utc timestamp, price_usd double, mktcap_usd double, volume_24h_usd double, seq bigint",
    )
    points = spark.createDataFrame(
        [
            (9, 0, "A", ts(1, 5), 99.0, 1.0, 1.0),  # stored hour: stays
            (3, 4, "A", ts(2, 1), 20.0, 2.0, None),
            (3, 5, "A", ts(2, 0), 21.0, None, float("nan")),  # later position counts whole
            (8, 0, "A", ts(2, 9), None, 3.0, 3.0),  # no price
            (3, 0, "B", ts(1), 30.0, None, 4.0),  # asset without stored hours
            (9, 1, "A", None, 40.0, None, None),
        ],
        "seq bigint, pos int, crypto string, ts timestamp, price double, mktcap double, volume double",
    )
    repaired = market.fill_missing_hours(bars, points)
    assert _rows(repaired) == [
        ("A", ts(1), 10.0, None, None, 7, False),
        ("A", ts(2), 21.0, None, None, 3, True),
        ("B", ts(1), 30.0, None, 4.0, 3, True),
    ]
    assert market.fill_missing_hours(repaired.drop("filled"), points).where("filled").count() == 0


def test_repair_keeps_stored_bars(spark, sf001):
    repaired = payloads.repair_history(spark, sf001)
    assert _rows(repaired.where("NOT filled").drop("filled")) == _rows(market_plans.hourly_bars(spark, sf001))
    assert repaired.where("filled").count() > 0
    assert repaired.groupBy("crypto", "ts_utc").count().where("count > 1").count() == 0


def test_archive_keeps_every_sighting_unscored(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = Store(scratch)
    archive = news.archive_news_job(spark, t.feed_payloads, t.keyword_rules, store)
    assert archive.dtypes == spark.createDataFrame([], INGESTED_NEWS).dtypes
    once = _rows(archive)
    assert len(once) == news.parse_feeds(spark, sf001).count() and archive.where("sentiment IS NOT NULL").count() == 0
    links = archive.where("link <> ''")
    assert links.count() > links.select("link").distinct().count()
    assert _rows(archive.select("seq", "pos", "crypto")) == _rows(news.tag_asset(spark, sf001))
    assert _rows(news.archive_news_job(spark, t.feed_payloads, t.keyword_rules, store)) == once
    log = spark.read.parquet(store.run_log)
    assert log.where(f"news_seen_raw = {len(once)} AND news_kept = {len(once)} AND NOT sentiment_enabled").count() == 2


def test_new_store_is_judged_by_its_latest_forecasts(spark, sf001):
    t = Tables(spark, sf001)
    renamed = t.market_rows.withColumnRenamed("price_usd", "close").withColumn("price", F.lit(1.0))
    assert "price_usd" in resolve_price(renamed).columns
    nothing = spark.createDataFrame([], FORECASTS)
    got = forecasts.evaluate_store(renamed, nothing, t.quote_payloads, t.symbols, t.model_store)
    usual = forecasts.evaluate_store(t.market_rows, nothing, t.quote_payloads, t.symbols, t.model_store)
    assert _rows(got) == _rows(usual)
    keys = ["ts_utc", "crypto", "yhat", "yhat_type", "model_name"]
    assert _rows(got.select(keys)) == _rows(model.predict_latest(spark, sf001).select(keys))
    assert got.where("actual_1h_ahead IS NULL AND (error IS NOT NULL OR direction_hit IS NOT NULL)").count() == 0
    assert got.where("error = yhat - actual_1h_ahead").count() == got.where("actual_1h_ahead IS NOT NULL").count() > 0


def test_forecast_history_comes_before_latest_forecasts(spark, sf001):
    t = Tables(spark, sf001)
    got = forecasts.evaluate_store(t.market_rows, t.forecasts, t.quote_payloads, t.symbols, t.model_store)
    known = got.where("yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL")
    assert _rows(known) == _rows(forecasts.forecast_errors(spark, sf001))
    assert got.count() == model.upsert_predictions(spark, sf001).count()


def test_snapshot_stands_in_for_a_missing_history(spark, scratch):
    """An invented first quote for a store that has no market history yet."""
    market_rows(spark, []).write.parquet(f"{scratch}/market_rows.parquet")
    quote = [(1, "spot_api", "coin-a", ts(5, 30), '{"coin-a": {"usd": 2.5}}')]
    spark.createDataFrame(quote, PAYLOAD).write.parquet(f"{scratch}/quote_payloads.parquet")
    listed = spark.createDataFrame([("AAA", "coin-a", "Coin A")], "crypto string, provider_id string, name string")
    listed.write.parquet(f"{scratch}/symbols.parquet")
    latest = latest_features_job(spark, scratch)
    assert _rows(latest.select("crypto", "ts_utc", "price_usd", "return_1h")) == [("AAA", ts(5), 2.5, None)]
