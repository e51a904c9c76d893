"""Forecast history, evaluation, the asset overview, run health and the hourly cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions import direction_label, signal_strength
from hourcast.operators import evaluation, market, merge, reports
from hourcast.operators.conform import resolve_price
from hourcast.operators.model import score_model
from hourcast.plans.common import (
    BAR_INPUTS,
    PRICE_INPUTS,
    assets,
    bars,
    feature_table,
    history,
    joined_actuals,
    predictions,
    recent_actuals,
    recent_history,
    tables,
)
from hourcast.plans.features import latest_features_from, quote_snapshot
from hourcast.plans.store import run_store
from hourcast.schemas import FORECAST_KEYS
from hourcast.sources.models import load_model
from hourcast.sources.tables import Tables


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast with its realised next-hour return."""
    return joined_actuals(tables(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and direction hit of every forecast with a value and an outcome."""
    return evaluation.forecast_errors(joined_actuals(tables(spark, data_dir)))


def _recent(spark: SparkSession, data_dir: str, hours: int) -> DataFrame:
    t = tables(spark, data_dir)
    return recent_actuals(t, reported_forecasts(t), hours)


def latest_forecasts(
    prices: DataFrame, quote_payloads: DataFrame, symbols: DataFrame, models: DataFrame, model_name: str = "ridge_hourly_v1"
) -> DataFrame:
    """The named model's forecast for each asset of the newest quotes, from merged prices."""
    latest = latest_features_from(market.hourly_bars(prices), quote_snapshot(quote_payloads, symbols))
    return score_model(latest, load_model(models, model_name))


def reported_forecasts(t: Tables) -> DataFrame:
    """The landed forecasts, or the latest ones while there is no forecast history yet."""
    if not t.forecasts.isEmpty():
        return t.forecasts
    made = latest_forecasts(history(t, BAR_INPUTS), t.quote_payloads, t.symbols, t.model_store)
    return made.select(F.lit(0).cast("bigint").alias("seq"), *made.columns)


def evaluate_forecasts(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Evaluated forecasts in each asset's trailing window."""
    return evaluation.evaluate_forecasts(_recent(spark, data_dir, hours), None)


def evaluate_store(
    market_rows: DataFrame,
    forecasts: DataFrame,
    quote_payloads: DataFrame,
    symbols: DataFrame,
    models: DataFrame,
    model_name: str = "ridge_hourly_v1",
) -> DataFrame:
    """Every forecast of a store with its outcome and error, null where none is known yet.

    The price may have any of its usual column names. A store without a forecast
    history is judged by the latest forecasts of the named model.
    """
    prices = merge.upsert_market(resolve_price(market_rows), BAR_INPUTS)
    if forecasts.isEmpty():
        made = latest_forecasts(prices, quote_payloads, symbols, models, model_name)
    else:
        made = merge.upsert_predictions(forecasts)
    return evaluation.with_errors(evaluation.join_actuals(made, market.realized_returns(prices)))


def track_record(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Per asset hit rate, mean absolute error and counts in the trailing window."""
    return evaluation.track_record(_recent(spark, data_dir, hours), None)


def model_track_record(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Per asset and model: forecast quality in the asset's trailing window, to compare models."""
    return evaluation.track_record(_recent(spark, data_dir, hours), None, by=("crypto", "model_name"))


def recent_evaluations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest evaluated forecasts of each asset."""
    return evaluation.recent_evaluations(evaluation.evaluate_forecasts(_recent(spark, data_dir, 72), None), n)


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """UP, DOWN or FLAT for every stored forecast."""
    return evaluation.with_direction(tables(spark, data_dir).forecasts)


def signal_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast rated against the recent volatility of its bar."""
    t = tables(spark, data_dir)
    return evaluation.with_strength(predictions(t), feature_table(t))


def newest_forecast(preds: DataFrame) -> DataFrame:
    """Per asset, the forecast with the greatest time, then smallest model name and target."""
    w = Window.partitionBy("crypto").orderBy(
        F.col("ts_utc").desc_nulls_last(), F.col("model_name").asc_nulls_last(), F.col("yhat_type").asc_nulls_last()
    )
    return preds.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def asset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed asset: price, return, forecast, direction, strength, features and tone."""
    t = tables(spark, data_dir)
    listed = assets(t).select("crypto")
    snap = market.market_snapshot(recent_history(t, 72, PRICE_INPUTS), None).select(
        "crypto", "last_ts", "last_price", "last_return", "recent_vol"
    )
    fc = newest_forecast(merge.upsert_predictions(reported_forecasts(t))).select(
        "crypto", F.col("ts_utc").alias("forecast_ts"), "yhat", "model_name"
    )
    feats = latest_features_from(bars(t), quote_snapshot(t.quote_payloads, t.symbols)).select(
        "crypto", "ma_6", "vol_6"
    )
    tone = reports.sentiment_summary(t.news_log, assets(t)).select(
        "crypto", "n_scored", "mean_sentiment", "sentiment_index", "bucket"
    )
    out = listed.join(snap, "crypto", "left").join(fc, "crypto", "left").join(feats, "crypto", "left").join(
        tone, "crypto", "left"
    )
    return out.select(
        "crypto",
        "last_ts",
        "last_price",
        "last_return",
        "recent_vol",
        "forecast_ts",
        "yhat",
        "model_name",
        direction_label("yhat").alias("direction"),
        signal_strength("yhat", "recent_vol").alias("strength"),
        "ma_6",
        "vol_6",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "mean_sentiment",
        "sentiment_index",
        "bucket",
    )


def table_counts(t) -> DataFrame:
    """Row counts of the stored tables, as a lazy three-row table."""
    parts = [
        history(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("market_history").alias("name"), "row_count"),
        predictions(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("predictions_history").alias("name"), "row_count"
        ),
        t.news_log.agg(F.count_distinct("seq").alias("row_count")).select(
            F.lit("news_history").alias("name"), "row_count"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored tables and each stage's run count, last run and status."""
    t = tables(spark, data_dir)
    return reports.run_health(t.run_log, table_counts(t))


def hourly_forecast_cycle(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v1") -> DataFrame:
    """One hourly run: quotes into history, features, forecasts, merged prediction history."""
    from hourcast.plans.model import predict_latest_job, seed_prediction_history
    from hourcast.plans.payloads import ingest_quotes_job, seed_market_history
    from hourcast.sources.sinks import append_run_record, write_snapshot

    t = tables(spark, data_dir)
    store = run_store(spark, "hourly_forecast_cycle")
    seed_market_history(t.market_rows, store)
    seed_prediction_history(t.forecasts, store)
    merged = ingest_quotes_job(spark, t.quote_payloads, t.symbols, store)
    latest = latest_features_from(market.hourly_bars(merged), quote_snapshot(t.quote_payloads, t.symbols))
    write_snapshot(latest, store.features_latest)
    latest = spark.read.parquet(store.features_latest)
    append_run_record(spark, store.run_log, "features", True)
    predict_latest_job(spark, latest, t.model_store, store, model_name)
    hist = spark.read.parquet(store.predictions_history)
    return hist.select(*FORECAST_KEYS, "yhat")
