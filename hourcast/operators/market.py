"""Market history operators: symbols, cleaning, bars, windows and realised returns.

Two kinds of per-asset ordering occur here. Hourly bars are bounded by the
clock (24 per asset and day), so a window partitioned by asset over bars is
cheap however large the raw data grows. Raw history is not bounded that way,
so the row-to-next-row operators split each asset's series into hourly
segments and stitch the segment edges with a small per-hour table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null, simple_return, utc_hour
from hourcast.schemas import DEFAULT_ASSETS, MARKET_COLUMNS


def normalize_symbols(rows: DataFrame) -> DataFrame:
    """seq, the stored symbol and its clean form, one row per landed row."""
    return rows.dropDuplicates(["seq"]).select(
        "seq", F.col("crypto").alias("crypto_raw"), clean_symbol("crypto").alias("crypto")
    )


def clean_prices(rows: DataFrame) -> DataFrame:
    """Rows usable for pricing: non-null time, clean symbol and real (non-NaN) price.

    Zero and negative prices stay; NaN in any double column is shown as null.
    """
    out = rows.select(
        *[
            clean_symbol(F.col(f.name)).alias(f.name)
            if f.name == "crypto"
            else (nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name))
            for f in rows.schema.fields
        ]
    )
    return out.where(F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull() & F.col("price_usd").isNotNull())


def hourly_bars(history: DataFrame) -> DataFrame:
    """Last observation per asset and UTC hour; hours without a priced row give no bar.

    Input is the merged market history, in which an asset has one row per time,
    so the greatest time of an hour names one row for all columns.
    """
    measures = ["price_usd", "mktcap_usd", "volume_24h_usd", "seq"]
    usable = history.where(
        F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull() & nan_to_null("price_usd").isNotNull()
    )
    bars = usable.groupBy("crypto", utc_hour("ts_utc").alias("hour")).agg(
        *[F.max_by(c, "ts_utc").alias(c) for c in measures]
    )
    return bars.select(
        "crypto",
        F.col("hour").alias("ts_utc"),
        "price_usd",
        nan_to_null("mktcap_usd").alias("mktcap_usd"),
        nan_to_null("volume_24h_usd").alias("volume_24h_usd"),
        "seq",
    )


def fill_missing_hours(bars: DataFrame, points: DataFrame) -> DataFrame:
    """Hourly bars, and for asset hours without one the last landed price point; ``filled`` marks these.

    ``points`` has ``seq, pos, crypto, ts, price, mktcap, volume``. Of an hour's
    priced points the one with the greatest seq, then pos, counts whole.
    """
    points = points.withColumn("price", nan_to_null("price")).where("price IS NOT NULL AND ts IS NOT NULL")
    newest = points.groupBy("crypto", utc_hour("ts").alias("ts_utc")).agg(
        F.max(F.struct("seq", "pos", "price", "mktcap", "volume")).alias("_p")
    )
    added = newest.join(bars.select("crypto", "ts_utc"), ["crypto", "ts_utc"], "left_anti").select(
        "crypto",
        "ts_utc",
        F.col("_p.price").alias("price_usd"),
        nan_to_null("_p.mktcap").alias("mktcap_usd"),
        nan_to_null("_p.volume").alias("volume_24h_usd"),
        F.col("_p.seq").alias("seq"),
        F.lit(True).alias("filled"),
    )
    return bars.withColumn("filled", F.lit(False)).unionByName(added)


def latest_per_asset(history: DataFrame) -> DataFrame:
    """The newest whole history row of each asset (greatest ts_utc, then seq)."""
    cols = history.columns
    rows = history.where(F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull())
    latest = rows.groupBy("crypto").agg(
        F.max_by(F.struct(*cols), F.struct("ts_utc", "seq")).alias("_w")
    )
    return latest.select("_w.*").select(*cols)


def list_assets(history: DataFrame) -> DataFrame:
    """Sorted distinct tradable symbols with positions from 1; a default list if none.

    The distinct symbol set is one row per asset, so the global ordering runs on a
    table that grows with the number of assets, not with the data.
    """
    spark = history.sparkSession
    symbols = (
        history.select(clean_symbol("crypto").alias("crypto"))
        .where(F.col("crypto").isNotNull() & (F.col("crypto") != "ALL"))
        .distinct()
    )
    defaults = spark.createDataFrame([(s, i) for i, s in enumerate(DEFAULT_ASSETS)], "crypto string, _o int")
    any_symbol = symbols.limit(1).count() > 0
    if not any_symbol:
        return defaults.select("crypto", (F.col("_o") + 1).alias("position"))
    w = Window.partitionBy(F.lit(0)).orderBy("crypto")
    return symbols.select("crypto", F.row_number().over(w).cast("int").alias("position"))


def _asset_newest(history: DataFrame, ts: str = "ts_utc") -> DataFrame:
    return history.groupBy("crypto").agg(F.max(ts).alias("_newest"))


def trailing_window(history: DataFrame, hours: int = 72, ts: str = "ts_utc") -> DataFrame:
    """Rows with ts >= (newest ts of the asset) - hours; inclusive, anchored on the data.

    The per-asset anchor is an aggregate joined back, so a hot asset is not
    funnelled through one window task.
    """
    if not 24 <= hours <= 336:
        raise ValueError(f"window must be between 24 and 336 hours, got {hours}")
    cols = history.columns
    rows = history.where(F.col(ts).isNotNull() & F.col("crypto").isNotNull())
    anchor = _asset_newest(rows, ts)
    joined = rows.join(anchor, "crypto")
    return joined.where(F.col(ts) >= F.col("_newest") - F.expr(f"INTERVAL {int(hours)} HOURS")).select(*cols)


def history_coverage(history: DataFrame, hours: int = 72) -> DataFrame:
    """Per asset: first/last time, hours covered, rows in total and in the window, effective hours."""
    rows = history.where(F.col("crypto").isNotNull())
    span = rows.groupBy("crypto").agg(
        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"), F.count(F.lit(1)).alias("rows_total")
    )
    in_window = (
        rows.join(span.select("crypto", "last_ts"), "crypto")
        .where(F.col("ts_utc") >= F.col("last_ts") - F.expr(f"INTERVAL {int(hours)} HOURS"))
        .groupBy("crypto")
        .agg(F.count(F.lit(1)).alias("rows_in_window"))
    )
    covered = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(3.6e9)
    out = span.join(in_window, "crypto", "left").select(
        "crypto",
        "first_ts",
        "last_ts",
        covered.cast("double").alias("hours_covered"),
        "rows_total",
        F.coalesce("rows_in_window", F.lit(0)).cast("bigint").alias("rows_in_window"),
    )
    return out.withColumn(
        "effective_hours",
        F.when(F.col("first_ts").isNull(), F.lit(hours))
        .otherwise(F.least(F.lit(hours), F.bround("hours_covered", 0).cast("int")))
        .cast("int"),
    )


def market_snapshot(history: DataFrame, hours: int | None = 72, vol_rows: int = 12, min_returns: int = 6) -> DataFrame:
    """Per asset in the trailing window: last price and time, last return, recent volatility.

    The window holds at most ``hours`` of rows per asset, so the per-asset
    ordering here is bounded by the clock. With ``hours`` None, ``history`` has
    been cut to the window already.
    """
    window = history if hours is None else trailing_window(history, hours)
    rows = window.withColumn("price_usd", nan_to_null("price_usd"))
    w = Window.partitionBy("crypto").orderBy("ts_utc")
    filled = F.last("price_usd", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    step = rows.select(
        "crypto",
        "ts_utc",
        "price_usd",
        simple_return(F.col("price_usd"), F.lag("price_usd").over(w)).alias("raw_return"),
        filled.alias("_f"),
        F.row_number().over(Window.partitionBy("crypto").orderBy(F.col("ts_utc").desc())).alias("_rn"),
    )
    step = step.withColumn("_r", simple_return(F.col("_f"), F.lag("_f").over(w)))
    recent = F.col("_rn") <= vol_rows
    agg = step.groupBy("crypto").agg(
        F.max_by(F.struct("ts_utc", "price_usd", "raw_return"), "ts_utc").alias("_last"),
        F.count("_r").alias("_n_all"),
        F.count(F.when(recent, F.col("_r"))).alias("_n_recent"),
        F.stddev_samp(F.when(recent, F.col("_r"))).alias("_sd"),
        F.count(F.lit(1)).alias("rows_in_window"),
    )
    return agg.select(
        "crypto",
        F.col("_last.ts_utc").alias("last_ts"),
        F.col("_last.price_usd").alias("last_price"),
        F.col("_last.raw_return").alias("last_return"),
        F.when((F.col("_n_all") >= min_returns) & (F.col("_n_recent") >= 2), F.col("_sd")).alias("recent_vol"),
        "rows_in_window",
    )


def next_value(
    df: DataFrame, key: str, order: str, value: str, segment: Column, out: str = "_next"
) -> DataFrame:
    """Add the ``value`` of the next row per ``key`` in ``order``, without one task per key.

    Rows are ordered within (key, segment) partitions; the last row of a segment
    takes the first value of the key's next non-empty segment, found in a
    per-segment table that has one row per key and segment.
    """
    seg = "_seg"
    rows = df.withColumn(seg, segment)
    w = Window.partitionBy(key, seg).orderBy(order)
    rows = rows.withColumn(out, F.lead(value).over(w)).withColumn("_is_last", F.lead(order).over(w).isNull())
    firsts = rows.groupBy(key, seg).agg(F.min_by(value, order).alias("_first"))
    follow = firsts.select(
        key, seg, F.lead("_first").over(Window.partitionBy(key).orderBy(seg)).alias("_follow")
    )
    rows = rows.join(follow, [key, seg], "left")
    return rows.withColumn(out, F.when(F.col("_is_last"), F.col("_follow")).otherwise(F.col(out))).drop(
        seg, "_is_last", "_follow"
    )


def realized_returns(history: DataFrame, whole: bool = True) -> DataFrame:
    """Each history row's return to the next row of its asset (no resampling).

    Unless ``history`` is the ``whole`` one, it is a trailing window, whose few rows per asset are ordered at once.
    """
    rows = history.select("crypto", "ts_utc", nan_to_null("price_usd").alias("price_usd")).where(
        F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull() & F.col("price_usd").isNotNull()
    )
    if whole:
        rows = next_value(rows, "crypto", "ts_utc", "price_usd", utc_hour("ts_utc"), out="_next_price")
    else:
        rows = rows.withColumn("_next_price", F.lead("price_usd").over(Window.partitionBy("crypto").orderBy("ts_utc")))
    return rows.select(
        "crypto", "ts_utc", "price_usd", simple_return(F.col("_next_price"), F.col("price_usd")).alias("actual_1h_ahead")
    )


def percent_changes(series: DataFrame) -> DataFrame:
    """Provider-style percent changes over an hourly series with null prices carried forward.

    ``series`` holds one row per asset and hour (crypto, ts_utc, price_usd). The
    offsets count rows, and a zero earlier price gives null.
    """
    w = Window.partitionBy("crypto").orderBy("ts_utc")
    f = series.withColumn(
        "_f", F.last(nan_to_null("price_usd"), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return f.select(
        *series.columns,
        (simple_return(F.col("_f"), F.lag("_f", 1).over(w)) * 100.0).alias("pct_change_1h"),
        (simple_return(F.col("_f"), F.lag("_f", 24).over(w)) * 100.0).alias("pct_change_24h"),
    )


__all__ = [
    "MARKET_COLUMNS",
    "clean_prices",
    "fill_missing_hours",
    "history_coverage",
    "hourly_bars",
    "latest_per_asset",
    "list_assets",
    "market_snapshot",
    "next_value",
    "normalize_symbols",
    "percent_changes",
    "realized_returns",
    "trailing_window",
]
