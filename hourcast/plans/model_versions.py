"""Daily versions of the forecast model, each fitted on everything known by the end of its day.

A fit needs only counts, means and products of its rows, and those of single days add
up. A run therefore reads the bars of new days, and of earlier ones what former runs have
kept: a row of sums per day and the last bars of each asset.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import utc_date
from hourcast.operators import features
from hourcast.operators import model as mdl
from hourcast.plans.common import bars, tables
from hourcast.plans.store import Store, run_store
from hourcast.schemas import HOURLY_BARS, MODEL, MODEL_FEATURES, MODEL_TARGET
from hourcast.session import path_exists
from hourcast.sources.sinks import replace_dated

COLUMNS = [*MODEL_FEATURES, MODEL_TARGET]
# Six returns, the longest frame of a model feature, take seven bars.
TAIL_BARS = 7
TAIL = "crypto string, ts_utc timestamp, price_usd double, day date"
DAY_SUMS = "n_rows bigint, n bigint, means array<double>, products array<double>, day date"
VERSIONS = T.StructType([*MODEL.fields, T.StructField("day", T.DateType())])


def daily_moments(hourly: DataFrame, after: dt.date | None) -> dict[dt.date, tuple[int, mdl.Moments]]:
    """By day the number of training rows that it completed, and the moments of those that are no test rows.

    A bar's training row is complete with the asset's next bar. Days up to ``after`` are left out.
    """
    next_bar = F.lead("ts_utc").over(Window.partitionBy("crypto").orderBy("ts_utc"))
    rows = features.with_forward_label(features.feature_history(hourly)).withColumn("day", utc_date(next_bar))
    rows = mdl.split_train_test(rows.dropna(subset=[*COLUMNS, "day"]))
    if after is not None:
        rows = rows.where(F.col("day") > F.lit(after))
    sums = rows.groupBy("day").agg(F.count("*").alias("n_rows"), *mdl.moment_columns(COLUMNS, ~F.col("is_test")))
    return {r["day"]: (r["n_rows"], mdl.read_moments(r, len(COLUMNS))) for r in sums.collect()}


def _version(day: dt.date, known: mdl.Moments, n_rows: int) -> tuple:
    """A row of the model table for the model fitted on what was known by the end of ``day``."""
    scaler, ridge = mdl.fit_moments(known, MODEL_FEATURES)
    saved_at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    counts = (None, None, None, known.n, n_rows - known.n)
    fitted = (list(MODEL_FEATURES), scaler.means, scaler.scales, ridge.weights, ridge.intercept)
    return (f"hourly_ridge_{day}", MODEL_TARGET, *fitted, counts, saved_at, day)


def refresh_model_job(spark: SparkSession, store: Store, until: dt.date | None = None) -> DataFrame:
    """Add a model version for each new day of the store's hourly bars; returns the table of all versions.

    Days count as complete when they are added, and bars that land for them later change
    no version. Days by which fewer than ``MIN_TRAINING_ROWS`` rows are known get no version.
    ``until`` leaves later days to a later run. A run that broke off is repeated by the next.
    """
    sums_path, tail_path, versions_path = (store.path(f"model_{name}") for name in ("day_sums", "tail", "versions"))

    def write_days(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)

    known, n_rows, last = mdl.Moments(0, np.zeros(len(COLUMNS)), np.zeros((len(COLUMNS),) * 2)), 0, None
    if path_exists(spark, sums_path):
        for row in spark.read.schema(DAY_SUMS).parquet(sums_path).orderBy("day").collect():
            known += mdl.Moments(row["n"], np.array(row["means"]), np.array(row["products"]).reshape(known.products.shape))
            n_rows, last = n_rows + row["n_rows"], row["day"]

    new = spark.read.schema(HOURLY_BARS).parquet(store.path("hourly_bars")).where("ts_utc IS NOT NULL")
    if last is not None:
        new = new.where(F.col("date") > F.lit(last))
    if until is not None:
        new = new.where(F.col("date") <= F.lit(until))
    days = sorted(row["date"] for row in new.select("date").distinct().collect())
    if days:
        hourly = new.select("crypto", "ts_utc", "price_usd")
        if last is not None:
            tail = spark.read.schema(TAIL).parquet(tail_path).where(F.col("day") == F.lit(last))
            hourly = hourly.union(tail.drop("day"))
        moments = daily_moments(hourly, last)
        versions, sums = [], []
        for day in days:
            more, own = moments.get(day, (0, mdl.Moments(0, np.zeros(len(COLUMNS)), np.zeros((len(COLUMNS),) * 2))))
            known, n_rows = known + own, n_rows + more
            sums.append((more, own.n, own.means.tolist(), own.products.ravel().tolist(), day))
            if n_rows >= mdl.MIN_TRAINING_ROWS and known.n:
                versions.append(_version(day, known, n_rows))
        write_days(spark.createDataFrame(versions, VERSIONS), versions_path)
        newest_first = F.row_number().over(Window.partitionBy("crypto").orderBy(F.desc("ts_utc")))
        tail = hourly.withColumn("place", newest_first).where(F.col("place") <= TAIL_BARS).drop("place")
        write_days(tail.withColumn("day", F.lit(days[-1])), tail_path)
        # The next run starts after the last day of this table, so it is written last and at once.
        spark.createDataFrame(sums, DAY_SUMS).coalesce(1).write.mode("append").parquet(sums_path)
    return spark.read.schema(VERSIONS).parquet(versions_path) if path_exists(spark, versions_path) else spark.createDataFrame([], VERSIONS)


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term of each day's version of the pooled ridge model."""
    store = run_store(spark, "refresh_model")
    replace_dated(bars(tables(spark, data_dir)), store.path("hourly_bars"))
    versions = refresh_model_job(spark, store)
    nothing = F.lit(None).cast("double")
    last = {"features": F.lit("intercept"), "means": nothing, "scales": nothing, "weights": F.col("intercept")}
    terms = F.inline(F.arrays_zip(*[F.array_append(column, value) for column, value in last.items()]))
    rows = versions.select("day", F.col("test_metrics.n_train").alias("n_train"), terms.alias("term", "mean", "scale", "weight"))
    return rows.select("day", "term", "mean", "scale", "weight", "n_train")
