"""Entry points over the market tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import iso_utc_text, utc_hour
from hourcast.operators import market
from hourcast.plans.common import PRICE_INPUTS, assets, bars, history, recent_history, tables


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and canonical asset symbol of every landed market row."""
    return market.normalize_symbols(tables(spark, data_dir).market_rows)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rows usable for pricing."""
    return market.clean_prices(tables(spark, data_dir).market_rows)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last observation per asset and UTC hour."""
    return bars(tables(spark, data_dir))


def latest_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole history row of each asset."""
    return market.latest_per_asset(history(tables(spark, data_dir)))


def list_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted tradable symbols of the market history."""
    return assets(tables(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Each asset's history within ``hours`` of its newest row."""
    return recent_history(tables(spark, data_dir), hours)


def history_coverage(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Per asset coverage of the history and of the trailing window."""
    return market.history_coverage(history(tables(spark, data_dir), ["seq", "ts_utc", "crypto"]), hours)


def market_snapshot(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Per asset: last price and time, last return and recent volatility in the window."""
    return market.market_snapshot(recent_history(tables(spark, data_dir), hours, PRICE_INPUTS), None)


def realized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's return to the next row of its asset."""
    return market.realized_returns(history(tables(spark, data_dir), PRICE_INPUTS))


def utc_hour_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation times floored to the UTC hour, and ISO text of the hour and of the fetch time."""
    rows = tables(spark, data_dir).market_rows.dropDuplicates(["seq"])
    hour = utc_hour("ts_utc")
    return rows.select(
        "seq",
        hour.alias("hour_utc"),
        iso_utc_text(hour).alias("hour_text"),
        iso_utc_text(F.col("fetched_at_utc")).alias("fetched_text"),
    )
