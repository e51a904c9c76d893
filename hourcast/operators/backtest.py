"""Judging forecast models on history: stored models side by side, weekly refits, models per asset, and trading."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import direction_hit, finite_or_zero, nan_to_null, utc_week
from hourcast.operators import model as mdl
from hourcast.operators.merge import keep_last
from hourcast.schemas import FEATURE_COLUMNS, MODEL_FEATURES, MODEL_TARGET

INPUT_COLUMNS = [c for c in FEATURE_COLUMNS if c not in ("crypto", "ts_utc")]
WEEK = dt.timedelta(days=7)


def _errors() -> list[F.Column]:
    """MAE, RMSE and hit rate of ``yhat`` against ``actual``."""
    error = F.col("yhat") - F.col("actual")
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(direction_hit("yhat", "actual").cast("double")).alias("hit_rate"),
    ]


def compare_models(labelled: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of every stored model over labelled feature rows, before and from its saving time on.

    A model that names features the table lacks is listed with them and not
    scored. All models are scored in one pass, so the history is read once.
    """
    models = keep_last(models, ["model_name"], "saved_at")
    known = F.array(*[F.lit(c) for c in INPUT_COLUMNS])
    listed = models.select(
        "model_name",
        F.filter("features", lambda f: ~F.array_contains(known, f)).alias("missing_features"),
        F.explode(F.array(F.lit(True), F.lit(False))).alias("after_save"),
    )
    bars = labelled.where(F.col(MODEL_TARGET).isNotNull()).select(
        "ts_utc", F.col(MODEL_TARGET).alias("actual"), *[finite_or_zero(c).alias(c) for c in INPUT_COLUMNS]
    )
    forecasts = [
        F.struct(
            F.lit(m["model_name"]).alias("model_name"),
            (F.unix_micros("ts_utc") >= m["saved"]).alias("after_save"),
            mdl.score_expression(m).alias("yhat"),
        )
        for m in models.withColumn("saved", F.unix_micros("saved_at")).collect()
        if set(m["features"]) <= set(INPUT_COLUMNS)
    ]
    nothing = F.expr("cast(array() as array<struct<model_name: string, after_save: boolean, yhat: double>>)")
    scored = (
        bars.select("actual", F.inline(F.array(*forecasts) if forecasts else nothing))
        .groupBy("model_name", "after_save")
        .agg(F.count("yhat").alias("n_scored"), *_errors())
    )
    return listed.join(scored, ["model_name", "after_save"], "left").select(
        "model_name",
        "after_save",
        "missing_features",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "mae",
        "rmse",
        "hit_rate",
    )


def weekly_models(rows: DataFrame, min_rows: int = mdl.MIN_TRAINING_ROWS) -> DataFrame:
    """One ridge model per week, fitted on the rows whose target was known before the week began.

    ``rows`` are training rows with ``next_ts``, the time of the asset's next
    bar. Moments are aggregated per week in which a row becomes usable; each
    week then adds its moments to those before it, so no row is read twice and
    only one row per calendar week reaches the Spark driver.
    """
    columns = [*MODEL_FEATURES, MODEL_TARGET]
    usable_from = F.unix_date(utc_week("next_ts").cast("date")) + 7
    weeks = {
        r["day"]: mdl.read_moments(r, len(columns))
        for r in rows.groupBy(usable_from.alias("day")).agg(*mdl.moment_columns(columns)).collect()
    }
    fitted, known = [], mdl.Moments(0, np.zeros(len(columns)), np.zeros((len(columns), len(columns))))
    for day in range(min(weeks, default=0), max(weeks, default=-1) + 1, 7):
        known = known + weeks[day] if day in weeks else known
        if known.n >= min_rows:
            scaler, ridge = mdl.fit_moments(known, MODEL_FEATURES)
            fitted.append((day, known.n, scaler.means, scaler.scales, ridge.weights, ridge.intercept))
    return rows.sparkSession.createDataFrame(
        fitted, "day int, n_train bigint, means array<double>, scales array<double>, weights array<double>, intercept double"
    )


def walk_forward(rows: DataFrame, min_rows: int = mdl.MIN_TRAINING_ROWS) -> DataFrame:
    """Errors per week of a model refitted before each week; see :func:`weekly_models` for ``rows``."""
    models = weekly_models(rows, min_rows)
    yhat = F.col("intercept")
    for j, feature in enumerate(MODEL_FEATURES):
        yhat = yhat + F.col("weights")[j] * (F.col(feature) - F.col("means")[j]) / F.col("scales")[j]
    return (
        rows.withColumn("week_start", utc_week("ts_utc"))
        .withColumn("day", F.unix_date(F.col("week_start").cast("date")))
        .join(models, "day")
        .select("week_start", "n_train", yhat.alias("yhat"), F.col(MODEL_TARGET).alias("actual"))
        .groupBy("week_start", "n_train")
        .agg(*_errors(), F.avg(F.abs("actual")).alias("naive_mae"), F.count(F.lit(1)).alias("n_test"))
        .select("week_start", "mae", "rmse", "hit_rate", "naive_mae", "n_train", "n_test")
    )


def asset_models(split: DataFrame, shared: mdl.Fit, min_rows: int = mdl.MIN_TRAINING_ROWS) -> DataFrame:
    """Per asset with ``min_rows`` rows: test errors of a ridge model of its own, of the shared one and of a forecast of 0.

    ``split`` has training rows with ``is_test``. Each asset's moments are
    aggregated like those of any group, and tasks solve a small system per asset.
    The errors are null without test rows, and ``own_mae`` without training rows.
    """
    columns = [*MODEL_FEATURES, MODEL_TARGET]

    def fit(frames):
        for frame in frames:
            fitted = []
            for row in frame.to_dict("records"):
                scaler, ridge = mdl.fit_moments(mdl.read_moments(row, len(columns)), MODEL_FEATURES)
                fitted.append((row["crypto"], scaler.means, scaler.scales, ridge.weights, ridge.intercept))
            yield pd.DataFrame(fitted, columns=["crypto", "means", "scales", "weights", "intercept"])

    moments = split.where(~F.col("is_test")).groupBy("crypto").agg(*mdl.moment_columns(columns))
    own = moments.mapInPandas(
        fit, "crypto string, means array<double>, scales array<double>, weights array<double>, intercept double"
    )
    yhat = F.col("intercept")
    for j, feature in enumerate(MODEL_FEATURES):
        yhat = yhat + F.col("weights")[j] * (F.col(feature) - F.col("means")[j]) / F.col("scales")[j]

    def test_error(forecast: F.Column) -> F.Column:
        return F.avg(F.when(F.col("is_test"), F.abs(F.col(MODEL_TARGET) - forecast)))

    return (
        split.join(own, "crypto", "left")
        .groupBy("crypto")
        .agg(
            F.count_if(~F.col("is_test")).alias("n_train"),
            F.count_if("is_test").alias("n_test"),
            test_error(yhat).alias("own_mae"),
            test_error(mdl.ridge_prediction(shared.scaler, shared.ridge)).alias("shared_mae"),
            test_error(F.lit(0.0)).alias("naive_mae"),
        )
        .where(F.col("n_train") + F.col("n_test") >= min_rows)
    )


def trading_backtest(forecasts: DataFrame, labelled: DataFrame, fee: float = 0.001) -> DataFrame:
    """Per asset and model, what holding the asset whenever its forecast is above 0 would have earned.

    ``forecasts`` are merged, ``labelled`` bars have the next bar's return. Wealth
    starts at 1 with nothing held, and each change between holding and not costs
    the share ``fee``. Forecasts without an outcome drop out, and so do returns
    of -1, which come from a stored price of 0. Wealth is summed in logarithms.
    """
    returns = labelled.where(F.col(MODEL_TARGET) != -1).select("crypto", "ts_utc", F.log1p(MODEL_TARGET).alias("growth"))
    in_time = Window.partitionBy("crypto", "model_name").orderBy("ts_utc")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    held = F.col("yhat") > 0
    gained = F.when(F.col("held"), F.col("growth")).otherwise(0.0) + F.when(F.col("traded"), math.log1p(-fee)).otherwise(0.0)
    return (
        forecasts.where((F.col("yhat_type") == MODEL_TARGET) & nan_to_null("yhat").isNotNull())
        .join(returns, ["crypto", "ts_utc"])
        .select("crypto", "model_name", "ts_utc", "growth", held.alias("held"))
        .withColumn("traded", F.col("held") != F.lag("held", 1, False).over(in_time))
        .withColumn("gained", gained)
        .withColumn("wealth", F.sum("gained").over(so_far))
        .withColumn("highest", F.greatest(F.lit(0.0), F.max("wealth").over(so_far)))
        .groupBy("crypto", "model_name")
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.count_if("traded").alias("n_trades"),
            F.expm1(F.sum("gained")).alias("total_return"),
            F.expm1(F.sum("growth")).alias("hold_return"),
            F.max(F.lit(0.0) - F.expm1(F.col("wealth") - F.col("highest"))).alias("max_drawdown"),
        )
    )
