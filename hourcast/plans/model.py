"""Training, scoring and serving jobs of the pooled next-hour ridge model."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import features, merge
from hourcast.operators import model as mdl
from hourcast.plans.common import bars, feature_table, kept, tables
from hourcast.plans.features import latest_features_from, quote_snapshot
from hourcast.plans.store import Store, run_store
from hourcast.schemas import FORECAST_COLUMNS, FORECAST_KEYS, MODEL, MODEL_FEATURES, MODEL_TARGET
from hourcast.session import path_exists
from hourcast.sources.models import load_model, read_models, save_models
from hourcast.sources.sinks import append_run_record, replace_dated, upsert_partitioned, write_snapshot

COLDSTART_MODEL = "hourly_ridge_coldstart_v1"


def training_rows(feature_rows: DataFrame) -> DataFrame:
    """Complete training rows (five features and the label), computed once and stored; fails under 60 rows."""
    rows = kept(mdl.complete_rows(features.with_forward_label(feature_rows)), "training_rows")
    mdl.check_enough(rows.count())
    return rows


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(feature_table(tables(spark, data_dir)))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled training rows of all assets."""
    return _training(spark, data_dir)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 80/20 assignment of the training rows."""
    return mdl.split_train_test(_training(spark, data_dir)).select("crypto", "ts_utc", "is_test")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and population deviations of the five features on the training rows."""
    split = mdl.split_train_test(_training(spark, data_dir))
    return mdl.scaler_table(spark, mdl.fit_scaler(split.where(~F.col("is_test"))))


def _fit(split: DataFrame):
    fit = mdl.fit_split(split)
    return fit.n_train, fit.scaler, fit.ridge


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge weights on standardised features, plus the intercept row."""
    _, scaler, ridge = _fit(mdl.split_train_test(_training(spark, data_dir)))
    return mdl.ridge_table(spark, scaler, ridge)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, RMSE, R^2 and row counts of the fitted ridge model."""
    split = mdl.split_train_test(_training(spark, data_dir))
    n_train, scaler, ridge = _fit(split)
    return mdl.regression_metrics(split.where(F.col("is_test")), scaler, ridge, n_train)


def train_model_from(feature_rows: DataFrame, name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Train, evaluate and describe one pooled model as a one-row model table.

    The training set is persisted once; one aggregation fits the scaler and the
    ridge weights on its training rows, and one more scores the test rows. The
    model is never refitted on test rows.
    """
    spark = feature_rows.sparkSession
    split = mdl.split_train_test(mdl.complete_rows(features.with_forward_label(feature_rows)))
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = mdl.fit_split(split)
        mdl.check_enough(fit.n_rows)
        metrics = mdl.regression_metrics(split.where(F.col("is_test")), fit.scaler, fit.ridge, fit.n_train).first()
    finally:
        split.unpersist()
    saved_at = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    row = (
        name,
        MODEL_TARGET,
        list(MODEL_FEATURES),
        fit.scaler.means,
        fit.scaler.scales,
        fit.ridge.weights,
        fit.ridge.intercept,
        (metrics["mae"], metrics["rmse"], metrics["r2"], int(metrics["n_train"]), int(metrics["n_test"])),
        saved_at,
    )
    return spark.createDataFrame([row], MODEL)


def train_model_job(spark: SparkSession, data_dir: str, store: Store, name: str = COLDSTART_MODEL) -> DataFrame:
    model = train_model_from(feature_table(tables(spark, data_dir)), name)
    save_models(model, store.models)
    append_run_record(spark, store.run_log, "train", True, model_name=name, target=MODEL_TARGET)
    return read_models(spark, store.models)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled next-hour ridge model trained on the market history, saved and read back."""
    return train_model_job(spark, data_dir, run_store(spark, "train_model"))


def retrain_from_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history from chart payloads, then train and save the pooled model on it."""
    from hourcast.plans.payloads import backfill_history_job

    t = tables(spark, data_dir)
    store = run_store(spark, "retrain_from_backfill")
    history = backfill_history_job(spark, t.chart_payloads, t.symbols, store)
    bars = history.select("crypto", "ts_utc", "price_usd")
    model = train_model_from(features.feature_history(bars), COLDSTART_MODEL)
    save_models(model, store.models)
    append_run_record(spark, store.run_log, "train", True, model_name=COLDSTART_MODEL, target=MODEL_TARGET)
    return read_models(spark, store.models)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored models written to a model table and read back."""
    t = tables(spark, data_dir)
    store = run_store(spark, "model_table")
    save_models(t.model_store, store.models)
    return read_models(spark, store.models)


def prepare_inputs(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v2") -> DataFrame:
    """A model's input columns chosen and ordered from the feature table, missing values as 0."""
    t = tables(spark, data_dir)
    model = load_model(t.model_store, model_name)
    feats = list(model["features"]) if model["features"] is not None else None
    return mdl.prepare_inputs(feature_table(t), feats)


def score_model(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v1") -> DataFrame:
    """Forecast rows of a stored model for every feature row."""
    t = tables(spark, data_dir)
    return mdl.score_model(feature_table(t), load_model(t.model_store, model_name))


def next_seq(spark: SparkSession, store: Store) -> int:
    """A landing number just above every stored forecast, so that forecasts that land later still win."""
    if not path_exists(spark, store.predictions_history):
        return 1
    return (spark.read.parquet(store.predictions_history).agg(F.max("seq")).first()[0] or 0) + 1


def predict_latest_job(
    spark: SparkSession, latest: DataFrame, models: DataFrame, store: Store, model_name: str = "ridge_hourly_v1"
) -> DataFrame:
    """Score the latest features, overwrite predictions latest, upsert prediction history, log the run.

    Empty features record a failed run and leave stored forecasts untouched.
    """
    model = load_model(models, model_name)
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _predict(spark, latest, model, store, model_name)
    finally:
        latest.unpersist()


def _predict(spark: SparkSession, latest: DataFrame, model, store: Store, model_name: str) -> DataFrame:
    if latest.isEmpty():
        append_run_record(spark, store.run_log, "predict", False, message="no features to score",
                          model_name=model_name, target=model["target"])
        return spark.createDataFrame([], "ts_utc timestamp, crypto string, yhat double, yhat_type string, model_name string")
    scored = mdl.score_model(latest, model).select("ts_utc", "crypto", "yhat", "yhat_type", "model_name")
    write_snapshot(scored, store.predictions_latest)
    written = spark.read.parquet(store.predictions_latest)
    new_rows = written.withColumn("seq", F.lit(next_seq(spark, store)).cast("bigint")).select(*FORECAST_COLUMNS)
    upsert_partitioned(new_rows, store.predictions_history, FORECAST_KEYS, sort_within=FORECAST_KEYS)
    append_run_record(
        spark,
        store.run_log,
        "predict",
        True,
        predictions_latest_rows=written.count(),
        predictions_history_rows=spark.read.parquet(store.predictions_history).count(),
        model_name=model["model_name"],
        target=model["target"],
    )
    return written


def predict_latest(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v1") -> DataFrame:
    """Forecasts of the latest features with a stored model, logged into a fresh store."""
    t = tables(spark, data_dir)
    latest = latest_features_from(bars(t), quote_snapshot(t.quote_payloads, t.symbols))
    store = run_store(spark, "predict_latest")
    return predict_latest_job(spark, latest, t.model_store, store, model_name)


def seed_prediction_history(forecasts: DataFrame, store: Store) -> DataFrame:
    """Replace the store's prediction history by landed forecasts, merged per key and sorted by it within files."""
    merged = merge.upsert_predictions(forecasts.select(*FORECAST_COLUMNS))
    return replace_dated(merged, store.predictions_history, sort_within=FORECAST_KEYS)


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast log merged into one row per hour, asset, model and target, written and read back."""
    return seed_prediction_history(tables(spark, data_dir).forecasts, run_store(spark, "upsert_predictions"))

