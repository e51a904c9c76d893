"""The newest bars of each asset, kept beside the full history for forecasts on a stream.

One row per asset holds its last bars, split by a hash of the asset. A micro-batch reads
and rewrites only the parts of the assets it touches, and of the full history only the
dates it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions import utc_date
from hourcast.operators.features import LONGEST_FRAME
from hourcast.session import path_exists, remove_own_folder
from hourcast.sources.sinks import on_dates

# Spare bars for when late null prices remove some of the newest.
KEPT_BARS = 2 * LONGEST_FRAME
PARTS = 64
STATE = "crypto string, since timestamp, bars array<struct<ts_utc: timestamp, price_usd: double>>, part int"


def _newest(bars: DataFrame, since: DataFrame) -> DataFrame:
    """The last ``KEPT_BARS`` of ``crypto, bar`` for the assets of ``since``.

    ``since`` is the time from which on the kept bars are complete, null if no bar was left out.
    """
    place = F.row_number().over(Window.partitionBy("crypto").orderBy(F.desc("bar.ts_utc")))
    kept = bars.withColumn("place", place).where(F.col("place") <= KEPT_BARS + 1).groupBy("crypto").agg(
        F.collect_list(F.when(F.col("place") <= KEPT_BARS, F.col("bar"))).alias("bars"),
        F.min(F.when(F.col("place") <= KEPT_BARS, F.col("bar.ts_utc"))).alias("oldest"),
        (F.max("place") > KEPT_BARS).alias("cut"),
    )
    return since.join(kept, "crypto", "left").select(
        "crypto",
        F.when(F.col("cut"), F.col("oldest")).otherwise(F.col("since")).alias("since"),
        F.coalesce("bars", F.array().cast("array<struct<ts_utc: timestamp, price_usd: double>>")).alias("bars"),
    )


def refresh_recent_bars(assets: DataFrame, dates: list[dt.date], fresh: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Bring the kept bars of ``assets`` up to date and return them: ``crypto, ts_utc, price_usd``.

    ``fresh`` has all bars of the touched ``dates``, which replace the kept ones of these
    dates. ``history``, all bars, is read only for assets of which late null prices have
    removed so many kept bars that features would lack some. Repeating a call changes nothing.
    """
    spark: SparkSession = assets.sparkSession
    assets = assets.select("crypto", F.pmod(F.xxhash64("crypto"), F.lit(PARTS)).cast("int").alias("part"))
    parts = [row["part"] for row in assets.select("part").distinct().collect()]
    stored = spark.createDataFrame([], STATE)
    if path_exists(spark, path):
        stored = spark.read.schema(STATE).parquet(path).where(F.col("part").isin(parts))
    known = assets.select("crypto").join(stored.drop("part"), "crypto", "left")
    since = known.select("crypto", "since")
    older = known.select("crypto", F.explode("bars").alias("bar")).withColumn("date", utc_date("bar.ts_utc")).where(~on_dates(dates))
    newer = fresh.join(since, "crypto").where("since IS NULL OR ts_utc >= since")
    bar = F.struct("ts_utc", "price_usd").alias("bar")
    state = _newest(older.select("crypto", "bar").union(newer.select("crypto", bar)), since)

    stage = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    state.write.parquet(f"{stage}/kept")
    state = spark.read.schema(state.schema).parquet(f"{stage}/kept")
    short = state.where((F.size("bars") < LONGEST_FRAME) & F.col("since").isNotNull()).select("crypto", F.lit(None).cast("timestamp").alias("since"))
    if not short.isEmpty():
        again = _newest(history.join(short, "crypto", "left_semi").select("crypto", bar), short)
        state = state.join(short, "crypto", "left_anti").union(again)
    part = F.pmod(F.xxhash64("crypto"), F.lit(PARTS)).cast("int").alias("part")
    others = stored.join(assets, "crypto", "left_anti").select(*state.columns)
    state.union(others).select("*", part).write.parquet(f"{stage}/merged")
    merged = spark.read.schema(STATE).parquet(f"{stage}/merged")
    merged.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    remove_own_folder(spark, stage)
    current = spark.read.schema(STATE).parquet(path).where(F.col("part").isin(parts)).join(assets.select("crypto"), "crypto", "left_semi")
    return current.select("crypto", F.inline("bars"))
