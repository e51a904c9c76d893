"""Derived tables shared by the table-level entry points.

Each helper reads the landed tables of a data folder and returns a lazy
DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol
from hourcast.operators import evaluation, features, market, merge
from hourcast.schemas import MARKET_COLUMNS
from hourcast.session import new_run_dir, use_utc
from hourcast.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


BAR_INPUTS = ["seq", "ts_utc", "crypto", "price_usd", "mktcap_usd", "volume_24h_usd"]
PRICE_INPUTS = ["seq", "ts_utc", "crypto", "price_usd"]


def history(t: Tables, columns=None) -> DataFrame:
    """The merged market history (one row per hour and asset, latest landing wins).

    ``columns`` limits the carried columns for callers that need only some.
    """
    if columns is None:
        return merge.upsert_market(t.market_rows)
    return merge.upsert_market(t.market_rows, columns)


def bars(t: Tables) -> DataFrame:
    return market.hourly_bars(history(t, BAR_INPUTS))


def feature_table(t: Tables) -> DataFrame:
    return features.feature_history(bars(t))


def predictions(t: Tables) -> DataFrame:
    return merge.upsert_predictions(t.forecasts)


def joined_actuals(t: Tables) -> DataFrame:
    return evaluation.join_actuals(predictions(t), market.realized_returns(history(t, PRICE_INPUTS)))


def recent_history(t: Tables, hours: int, columns=MARKET_COLUMNS) -> DataFrame:
    """The trailing window of the merged history, cut before the merge.

    The merge keeps every (hour, asset) key, so each asset's newest hour is that
    of its landed rows, and older rows need not be merged.
    """
    rows = t.market_rows.select(*columns).withColumn("crypto", clean_symbol("crypto"))
    return merge.upsert_market(market.trailing_window(rows, hours), columns)


def recent_actuals(t: Tables, forecasts: DataFrame, hours: int) -> DataFrame:
    """Each asset's landed forecasts in the trailing window with their outcomes.

    Forecasts and prices are cut to the window before they are merged, both by the
    asset's newest forecast, which is looked up once.
    """
    landed = forecasts.withColumn("crypto", clean_symbol("crypto")).where("ts_utc IS NOT NULL AND crypto IS NOT NULL")
    start = (F.max("ts_utc") - F.expr(f"INTERVAL {int(hours)} HOURS")).alias("_start")
    starts = landed.groupBy("crypto").agg(start)

    def recent(rows: DataFrame) -> DataFrame:
        return rows.join(starts, "crypto").where(F.col("ts_utc") >= F.col("_start")).drop("_start")

    prices = recent(t.market_rows.select(*PRICE_INPUTS).withColumn("crypto", clean_symbol("crypto")))
    outcomes = market.realized_returns(merge.upsert_market(prices, PRICE_INPUTS), whole=False)
    return evaluation.join_actuals(merge.upsert_predictions(recent(landed).select(*forecasts.columns)), outcomes)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, for jobs that read them several times."""
    path = f"{new_run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def assets(t: Tables) -> DataFrame:
    """Listed assets. The merge keeps every (hour, asset) key, so the distinct clean
    symbols of the landed rows are those of the history; no merge is needed."""
    return market.list_assets(t.market_rows)
