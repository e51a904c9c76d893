"""Hourly bars that never change once they are published.

An hour stays open for late quotes until one lands that is a given time past its end.
Whether a quote is late follows from landing numbers alone: for each hour the first
landing that closed it is known. So the result does not depend on how the stream is cut
into micro-batches, which a watermark, moved once per micro-batch, could not promise.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import market, merge
from hourcast.plans.store import Store
from hourcast.schemas import HOURLY_BARS, MARKET, MARKET_COLUMNS
from hourcast.session import path_exists
from hourcast.sources.sinks import read_dates, upsert_partitioned
from hourcast.streaming.jobs import DATED_MARKET, file_stream, run_batches

LATENESS = dt.timedelta(hours=24)
HOUR = dt.timedelta(hours=1)
EPOCH = dt.date(1970, 1, 1)
CLOSINGS = "closed_to bigint, seq bigint, batch_id bigint"
BAR_COLUMNS = ["crypto", "ts_utc", "price_usd", "mktcap_usd", "volume_24h_usd", "seq"]


def hour_number(time: Column) -> Column:
    """Whole hours since 1970 in UTC."""
    return F.floor(F.unix_seconds(time) / 3600)


def first_closings(closings: dict[int, int], hours: list[int]) -> list[int | None]:
    """For each hour the first landing that closed it, null for open hours.

    ``closings`` has, by the newest hour that a landing closes, the first such landing.
    """
    closed = sorted(closings)
    # A landing closes all hours up to its newest one.
    first = list(accumulate((closings[h] for h in reversed(closed)), min))[::-1]
    places = [bisect_left(closed, hour) for hour in hours]
    return [first[at] if at < len(closed) else None for at in places]


def _own_partition(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write what a micro-batch adds to a table; a repeated micro-batch replaces its own rows only."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def publish_batch(batch: DataFrame, batch_id: int, store: Store, lateness: dt.timedelta = LATENESS) -> None:
    """Take in one micro-batch of landed market rows and publish the bars of the hours it closes."""
    spark = batch.sparkSession
    wait = F.lit(lateness + HOUR)
    rows = batch.select(
        *MARKET_COLUMNS, hour_number(F.col("ts_utc")).alias("hour"), hour_number(F.col("ts_utc") - wait).alias("closed_to")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per hour: both tables are bounded by the clock.
        own = rows.where("closed_to IS NOT NULL").groupBy("closed_to").agg(F.min("seq").alias("seq"))
        _own_partition(own, store.path("closings"), batch_id)
        known = spark.read.schema(CLOSINGS).parquet(store.path("closings")).where(F.col("batch_id") <= batch_id)
        closings: dict[int, int] = {}
        closed_before = None
        for hour, seq, batch_of in known.collect():
            closings[hour] = min(seq, closings.get(hour, seq))
            if batch_of < batch_id:
                closed_before = hour if closed_before is None else max(hour, closed_before)
        hours = [r["hour"] for r in rows.select("hour").distinct().collect() if r["hour"] is not None]
        closed = spark.createDataFrame(list(zip(hours, first_closings(closings, hours))), "hour bigint, closed_by bigint")
        marked = rows.join(closed, "hour", "left").withColumn("late", F.coalesce(F.col("closed_by") < F.col("seq"), F.lit(False)))
        _own_partition(marked.where("late").select(*MARKET_COLUMNS).dropDuplicates(["seq"]), store.path("late_rows"), batch_id)
        timely = merge.upsert_market(marked.where("NOT late AND ts_utc IS NOT NULL").select(*MARKET_COLUMNS))
        upsert_partitioned(timely, store.path("timely_rows"), ["ts_utc", "crypto"])
    finally:
        rows.unpersist()
    closed_to = max(closings, default=None)
    if closed_to is None or closed_to == closed_before or not path_exists(spark, store.path("timely_rows")):
        return
    path = store.path("timely_rows")
    new = F.col("hour") <= F.lit(closed_to)
    if closed_before is None:
        history = spark.read.schema(DATED_MARKET).parquet(path)
    else:
        new &= F.col("hour") > F.lit(closed_before)
        dates = [EPOCH + dt.timedelta(days=day) for day in range(closed_before // 24, closed_to // 24 + 1)]
        history = read_dates(spark, path, DATED_MARKET, dates)
    history = history.withColumn("hour", hour_number(F.col("ts_utc"))).where(new)
    _own_partition(market.hourly_bars(history.select(*MARKET_COLUMNS)), store.path("final_bars"), batch_id)


def late_rows(spark: SparkSession, store: Store) -> DataFrame:
    """The market rows that landed after their hour had been closed, each once."""
    return spark.read.schema(MARKET).parquet(store.path("late_rows")).dropDuplicates(["seq"])


def publish_final_bars_job(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    lateness: dt.timedelta = LATENESS,
    max_files: int | None = None,
) -> DataFrame:
    """Publish each hour's bars once ``lateness`` has passed since its end; returns all published bars.

    Files land in the order of their rows' landing numbers. Rows for closed hours are kept
    apart, see :func:`late_rows`. Repeated deliveries and micro-batches change nothing.
    """
    stream = file_stream(spark, source, MARKET, max_files)
    run_batches(stream, lambda df, batch_id: publish_batch(df, batch_id, store, lateness), checkpoint)
    if not path_exists(spark, store.path("final_bars")):
        return spark.createDataFrame([], HOURLY_BARS).select(*BAR_COLUMNS)
    return spark.read.schema(HOURLY_BARS).parquet(store.path("final_bars")).select(*BAR_COLUMNS)
