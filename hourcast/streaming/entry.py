"""Table-level entry points of the streams: each streams a landed table of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans.common import tables
from hourcast.plans.store import run_store
from hourcast.sources.models import load_model
from hourcast.streaming import final_bars, jobs


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars kept current while the market rows table streams in."""
    t = tables(spark, data_dir)
    store = run_store(spark, "stream_hourly_bars")
    return jobs.stream_hourly_bars_job(spark, t.path("market_rows"), store, store.path("_checkpoint"))


def stream_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news row emitted while the feed payloads table streams in."""
    t = tables(spark, data_dir)
    store = run_store(spark, "stream_news")
    return jobs.stream_news_job(
        spark, t.path("feed_payloads"), t.news_log, t.keyword_rules, t.lexicon, store, store.path("_checkpoint")
    )


def stream_forecasts(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v1") -> DataFrame:
    """The latest forecast per asset after the market rows table has streamed in."""
    t = tables(spark, data_dir)
    store = run_store(spark, "stream_forecasts")
    model = load_model(t.model_store, model_name)
    return jobs.stream_forecasts_job(spark, t.path("market_rows"), model, store, store.path("_checkpoint"))


def publish_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars published once a day has passed since their hour, while the market rows table streams in."""
    t = tables(spark, data_dir)
    store = run_store(spark, "publish_final_bars")
    return final_bars.publish_final_bars_job(spark, t.path("market_rows"), store, store.path("_checkpoint"))
