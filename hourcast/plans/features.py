"""Entry points and jobs for hourly features (shared by training and serving)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import features, market, merge
from hourcast.plans.common import bars, feature_table, tables
from hourcast.sources.payloads import decode_quotes
from hourcast.sources.sinks import write_snapshot


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar and 24-bar returns of every hourly bar."""
    return features.returns(bars(tables(spark, data_dir)))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3, 6 and 24-bar mean prices."""
    return features.moving_averages(bars(tables(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 6 and 24-bar deviation of one-bar returns."""
    return features.rolling_volatility(bars(tables(spark, data_dir)))


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of every bar of every asset."""
    return feature_table(tables(spark, data_dir))


def unified_features(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """The feature table with count and mean tone of the news in the ``hours`` up to each bar."""
    t = tables(spark, data_dir)
    return features.with_news_tone(feature_table(t), merge.dedupe_news(t.news_log), hours)


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's next-bar return, the training target."""
    return features.forward_label(feature_table(tables(spark, data_dir)))


def features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the last feature row at or before the hour of its latest-landed observation."""
    t = tables(spark, data_dir)
    return features.features_asof(bars(t), features.newest_observation_hours(t.market_rows))


def quote_snapshot(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Decoded rows of the newest quote payload that gives any rows."""
    rows = decode_quotes(payloads, symbols)
    newest = rows.agg(F.max("seq").alias("seq"))
    return rows.join(newest, "seq")


def latest_features_from(hourly: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per snapshot asset, the feature row with the greatest ts_utc not after the snapshot hour."""
    cutoffs = snapshot.select("crypto", F.col("ts_utc").alias("cutoff")).dropDuplicates(["crypto"])
    return features.features_asof(hourly, cutoffs)


def latest_features_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Serving features as of the newest quote snapshot; written to ``out_path`` when given.

    Before any market history has landed, the snapshot stands in for it.
    """
    t = tables(spark, data_dir)
    snapshot = quote_snapshot(t.quote_payloads, t.symbols)
    hourly = market.hourly_bars(snapshot) if t.market_rows.isEmpty() else bars(t)
    latest = latest_features_from(hourly, snapshot)
    if out_path is None:
        return latest
    write_snapshot(latest, out_path)
    return spark.read.parquet(out_path)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current feature row per asset, written to a fresh features-latest table and read back."""
    from hourcast.plans.store import run_store

    store = run_store(spark, "latest_features")
    return latest_features_job(spark, data_dir, store.features_latest)
