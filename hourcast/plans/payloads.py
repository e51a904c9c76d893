"""Jobs over landed payloads: quote ingestion and seven-day chart backfill."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol
from hourcast.operators import market, merge
from hourcast.plans.common import bars, tables
from hourcast.plans.store import Store, run_store
from hourcast.schemas import MARKET_COLUMNS
from hourcast.sources import payloads as pl
from hourcast.sources.sinks import append_run_record, replace_dated, upsert_partitioned, write_snapshot

BACKFILL_COLUMNS = [c for c in MARKET_COLUMNS if c != "seq"]


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One market row per requested and listed provider id of every usable quote payload.

    Failed fetches are counted while decoding, as the observed metrics ``quote_fetches``.
    """
    t = tables(spark, data_dir)
    return pl.decode_quotes(t.quote_payloads, t.symbols, "quote_fetches")


def decode_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per price point of every usable chart payload."""
    return pl.decode_market_chart(tables(spark, data_dir).chart_payloads)


def align_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart price points with market cap and volume matched on the exact millisecond."""
    return pl.align_chart_series(tables(spark, data_dir).chart_payloads)


def backfill_series(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Hourly backfill series with percent changes, before null-price hours are dropped."""
    series = pl.chart_hourly_series(payloads, symbols)
    return market.percent_changes(series)


def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-style 1h and 24h percent changes of the backfilled hourly series."""
    t = tables(spark, data_dir)
    return backfill_series(t.chart_payloads, t.symbols).select(
        "crypto", "ts_utc", "price_usd", "pct_change_1h", "pct_change_24h"
    )


def backfill_rows(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Backfilled market history rows (one per asset and hour with a price)."""
    rows = backfill_series(payloads, symbols).where(F.col("price_usd").isNotNull())
    return rows.select(*BACKFILL_COLUMNS)


def backfill_history_job(spark: SparkSession, payloads: DataFrame, symbols: DataFrame, store: Store) -> DataFrame:
    """Replace the market history with the backfill and write the newest row per asset as latest."""
    series = backfill_series(payloads, symbols).where(F.col("price_usd").isNotNull())
    history = replace_dated(series.select(*MARKET_COLUMNS), store.market_history)
    write_snapshot(market.latest_per_asset(history), store.market_latest)
    append_run_record(spark, store.run_log, "backfill", True, market_history_rows=history.count())
    return history


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history rebuilt from the newest usable chart of each asset (written and read back)."""
    t = tables(spark, data_dir)
    history = backfill_history_job(spark, t.chart_payloads, t.symbols, run_store(spark, "backfill"))
    return history.select(*BACKFILL_COLUMNS)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history with missing hours filled from all landed charts, written and read back."""
    t = tables(spark, data_dir)
    listed = t.symbols.select(F.col("provider_id").alias("key"), clean_symbol("crypto").alias("crypto"))
    points = pl.align_chart_series(t.chart_payloads).join(listed, "key")
    return replace_dated(market.fill_missing_hours(bars(t), points), run_store(spark, "repair_history").market_history)


def seed_market_history(observations: DataFrame, store: Store) -> DataFrame:
    """Replace the store's market history by landed observations, merged per hour and asset."""
    return replace_dated(merge.upsert_market(observations), store.market_history)


def upsert_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed quote observations merged into one history row per hour and asset, written and read back."""
    return seed_market_history(tables(spark, data_dir).market_rows, run_store(spark, "upsert_market"))


def ingest_quotes_job(spark: SparkSession, payloads: DataFrame, symbols: DataFrame, store: Store) -> DataFrame:
    """Decode quotes, overwrite the snapshot with the newest payload's rows, upsert into history.

    Only the dates the new rows touch are rewritten; replaying a batch changes nothing.
    """
    new_rows = pl.decode_quotes(payloads, symbols).withColumn("crypto", clean_symbol("crypto"))
    new_rows = new_rows.persist(StorageLevel.MEMORY_AND_DISK)
    newest = new_rows.agg(F.max("seq").alias("seq"))
    write_snapshot(new_rows.join(newest, "seq").select(*MARKET_COLUMNS), store.market_latest)
    upsert_partitioned(new_rows, store.market_history, ["ts_utc", "crypto"])
    new_rows.unpersist()
    history = spark.read.parquet(store.market_history).select(*MARKET_COLUMNS)
    failed = pl.quote_fetch_stats(payloads).agg(F.sum("failed")).first()[0] or 0
    append_run_record(
        spark,
        store.run_log,
        "quotes",
        True,
        message=f"failed fetches: {failed}",
        market_latest_rows=spark.read.parquet(store.market_latest).count(),
        market_history_rows=history.count(),
    )
    return history


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market history after merging every landed quote payload into the stored observations."""
    t = tables(spark, data_dir)
    store = run_store(spark, "ingest_quotes")
    seed_market_history(t.market_rows, store)
    return ingest_quotes_job(spark, t.quote_payloads, t.symbols, store)


def quote_fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote source: distinct landed payloads and failed fetches among them."""
    return pl.quote_fetch_stats(tables(spark, data_dir).quote_payloads)
