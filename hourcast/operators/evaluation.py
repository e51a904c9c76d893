"""Forecast evaluation: realised outcomes, errors, hits and per-asset track records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import direction_hit, direction_label, signal_strength

EVAL_COLUMNS = [
    "ts_utc",
    "crypto",
    "model_name",
    "yhat_type",
    "yhat",
    "actual_1h_ahead",
    "error",
    "direction_hit",
]


def join_actuals(predictions: DataFrame, realized: DataFrame) -> DataFrame:
    """Left join of forecasts to realised next-row returns on (ts_utc, crypto)."""
    actual = realized.select("ts_utc", "crypto", "actual_1h_ahead")
    return predictions.join(actual, ["ts_utc", "crypto"], "left").select(
        "ts_utc", "crypto", "model_name", "yhat_type", "yhat", "actual_1h_ahead"
    )


def with_errors(joined: DataFrame) -> DataFrame:
    """Add ``error``, yhat - actual, and ``direction_hit``; both null without a forecast or an outcome."""
    return joined.select(
        "ts_utc",
        "crypto",
        "model_name",
        "yhat_type",
        "yhat",
        "actual_1h_ahead",
        (F.col("yhat") - F.col("actual_1h_ahead")).alias("error"),
        direction_hit("yhat", "actual_1h_ahead").alias("direction_hit"),
    )


def forecast_errors(joined: DataFrame) -> DataFrame:
    """Errors and hits of the forecasts that have both a value and an outcome."""
    return with_errors(joined.where("yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL"))


def forecast_window(joined: DataFrame, hours: int = 72) -> DataFrame:
    """Rows with ts_utc >= (the asset's newest forecast time) - hours, evaluated or not."""
    rows = joined.where(F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull())
    anchor = rows.groupBy("crypto").agg(F.max("ts_utc").alias("_newest"))
    return (
        rows.join(anchor, "crypto")
        .where(F.col("ts_utc") >= F.col("_newest") - F.expr(f"INTERVAL {int(hours)} HOURS"))
        .drop("_newest")
    )


def evaluate_forecasts(joined: DataFrame, hours: int | None = 72) -> DataFrame:
    """Forecast, actual, error and hit of each asset's forecasts in the trailing window.

    With ``hours`` None, ``joined`` has been cut to the window already.
    """
    window = joined if hours is None else forecast_window(joined, hours)
    return forecast_errors(window).select(*EVAL_COLUMNS)


def track_record(joined: DataFrame, hours: int | None = 72, by: tuple[str, ...] = ("crypto",)) -> DataFrame:
    """Per asset (or per ``by`` group) in the window: rows, evaluated rows, hit rate and MAE.

    The window is always anchored per asset; ``by`` only changes the grouping. With ``hours``
    None, ``joined`` has been cut to the window already.
    """
    window = joined if hours is None else forecast_window(joined, hours)
    err = F.abs(F.col("yhat") - F.col("actual_1h_ahead"))
    ok = F.col("yhat").isNotNull() & F.col("actual_1h_ahead").isNotNull()
    return window.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_in_window"),
        F.count_if(ok).alias("n_evaluated"),
        F.avg(direction_hit("yhat", "actual_1h_ahead").cast("double")).alias("hit_rate"),
        F.avg(F.when(ok, err)).alias("mae"),
    )


def recent_evaluations(evaluated: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest evaluated forecasts of each asset, ranked from 1.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a hot asset sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("crypto").orderBy(
        F.col("ts_utc").desc(), F.col("model_name").asc_nulls_last(), F.col("yhat_type").asc_nulls_last()
    )
    ranked = evaluated.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def with_direction(forecasts: DataFrame) -> DataFrame:
    """seq, yhat (NaN as null) and its UP/DOWN/FLAT label."""
    from hourcast.functions import nan_to_null

    rows = forecasts.dropDuplicates(["seq"])
    return rows.select("seq", nan_to_null("yhat").alias("yhat"), direction_label("yhat").alias("direction"))


def with_strength(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Forecasts with a feature row at the same time, rated against that row's vol_6."""
    f = features.select("ts_utc", "crypto", "vol_6")
    rows = predictions.join(f, ["ts_utc", "crypto"])
    return rows.select(
        "ts_utc",
        "crypto",
        "model_name",
        "yhat_type",
        "yhat",
        "vol_6",
        signal_strength("yhat", "vol_6").alias("strength"),
    )
