"""Structured Streaming twins of the hourly jobs.

Each stream reads landed rows from files, and every micro-batch is merged into
stored tables with ``foreachBatch``. The merges are keyed and idempotent: a
replayed micro-batch (``foreachBatch`` is at-least-once) rewrites the same
partitions with the same rows, and a restart resumes from the checkpoint. No
watermark is used: a late row always replaces older rows of its key, as the
batch jobs do.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import clean_symbol, utc_date
from hourcast.operators import features as feat
from hourcast.operators import market, merge, news
from hourcast.operators import model as mdl
from hourcast.plans.news import INGESTED_COLUMNS, capped_entries, ingest_rows
from hourcast.plans.store import Store
from hourcast.schemas import FORECAST_COLUMNS, FORECAST_KEYS, HOURLY_BARS, INGESTED_NEWS, MARKET, MARKET_COLUMNS, PAYLOAD
from hourcast.session import path_exists
from hourcast.sources.sinks import read_dates, upsert_partitioned, write_dates
from hourcast.streaming.recent import refresh_recent_bars

LATEST_FORECASTS = T.StructType(
    [
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_type", T.StringType()),
        T.StructField("model_name", T.StringType()),
    ]
)
LINK_PARTS = 64
SEEN_LINKS = "link string, batch_id bigint, part int"
DATED_MARKET = T.StructType([*MARKET.fields, T.StructField("date", T.DateType())])


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet rows landing at ``path`` (a folder, or one file of a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand all micro-batches that are available to ``handler``, from where the checkpoint left off."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def stored_bars(spark: SparkSession, store: Store) -> DataFrame:
    """The bars kept by the streams; rows without a time only mark refreshed dates."""
    path = store.path("hourly_bars")
    if not path_exists(spark, path):
        return market.hourly_bars(spark.createDataFrame([], MARKET))
    return spark.read.schema(HOURLY_BARS).parquet(path).where(F.col("ts_utc").isNotNull()).drop("date")


def merge_market_batch(batch: DataFrame, store: Store) -> list[dt.date]:
    """Upsert one micro-batch into the market history and refresh the bars of the touched dates, which it returns.

    Each touched date also gets a row that only marks it, so that its partition is
    replaced even when a later landing has removed its last bar.
    """
    spark = batch.sparkSession
    rows = merge.upsert_market(batch.select(*MARKET_COLUMNS))
    touched = upsert_partitioned(rows, store.market_history, ["ts_utc", "crypto"])
    dates = [d for d in touched if d is not None]
    if dates:
        history = read_dates(spark, store.market_history, DATED_MARKET, dates)
        bars = market.hourly_bars(history.select(*MARKET_COLUMNS)).withColumn("date", utc_date("ts_utc"))
        marks = spark.createDataFrame([(d,) for d in dates], "date date")
        write_dates(bars.unionByName(marks, allowMissingColumns=True), store.path("hourly_bars"))
    return dates


def stream_hourly_bars_job(spark: SparkSession, source: str, store: Store, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep hourly bars current as market rows land; returns the bars after the last batch."""
    stream = file_stream(spark, source, MARKET, max_files)
    run_batches(stream, lambda df, _id: merge_market_batch(df, store), checkpoint)
    cols = ["crypto", "ts_utc", "price_usd", "mktcap_usd", "volume_24h_usd", "seq"]
    return stored_bars(spark, store).select(*cols)


def _link_part(link: str) -> Column:
    return F.pmod(F.xxhash64(link), F.lit(LINK_PARTS)).cast("int").alias("part")


def seen_links(spark: SparkSession, path: str, entries: DataFrame, stored_news: DataFrame) -> DataFrame:
    """The links seen so far among which those of ``entries`` could be, with the batch that saw them.

    Links are stored by hash, and only the parts into which the entries' links fall are
    read. The index starts from the links of ``stored_news``.
    """
    if not path_exists(spark, path):
        first = news.stored_links(stored_news).select("link", F.lit(-1).cast("bigint").alias("batch_id"), _link_part("link"))
        first.repartition("part").write.partitionBy("part").parquet(path)
    parts = [row["part"] for row in entries.where("link <> ''").select(_link_part("link")).distinct().collect()]
    return spark.read.schema(SEEN_LINKS).parquet(path).where(F.col("part").isin(parts))


def news_batch(batch: DataFrame, batch_id: int, store: Store, stored_news: DataFrame,
               rules: DataFrame, lexicon: DataFrame) -> None:
    """Emit the new rows of one micro-batch of feed documents, exactly once per link.

    Documents already processed by an earlier batch are skipped; links seen by
    this same batch id don't count as known, so a replay writes its rows again,
    once, into its own batch partition. Documents are parsed once.
    """
    spark = batch.sparkSession
    docs = batch.dropDuplicates(["seq"])
    seen_path, links_path, batch_col = store.path("news_documents"), store.path("news_links"), F.lit(batch_id).cast("bigint").alias("batch_id")
    if path_exists(spark, seen_path):
        earlier = spark.read.schema("seq long, batch_id long").parquet(seen_path).where(F.col("batch_id") != batch_id)
        docs = docs.join(earlier.select("seq"), "seq", "left_anti")
    entries = capped_entries(docs).persist(StorageLevel.MEMORY_AND_DISK)
    known = seen_links(spark, links_path, entries, stored_news).where(F.col("batch_id") != batch_id)
    fresh = news.new_links(entries, known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writer = dict(partitionOverwriteMode="dynamic")
        ingest_rows(fresh, rules, lexicon).select(*INGESTED_COLUMNS, batch_col).write.mode("overwrite").options(
            **writer
        ).partitionBy("batch_id").parquet(store.news_history)
        links = fresh.where("link <> ''").select("link", batch_col, _link_part("link"))
        links.repartition("part").write.mode("append").partitionBy("part").parquet(links_path)
        docs.select("seq", batch_col).write.mode("overwrite").options(**writer).partitionBy("batch_id").parquet(seen_path)
    finally:
        fresh.unpersist()
        entries.unpersist()


def stream_news_job(spark: SparkSession, source: str, stored_news: DataFrame, rules: DataFrame,
                    lexicon: DataFrame, store: Store, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Ingest feed documents as they land; returns every row emitted over the stream.

    ``stored_news`` is what had been stored before the stream's first batch.
    """
    stream = file_stream(spark, source, PAYLOAD, max_files)
    run_batches(stream, lambda df, bid: news_batch(df, bid, store, stored_news, rules, lexicon), checkpoint)
    if not path_exists(spark, store.news_history):
        return spark.createDataFrame([], INGESTED_NEWS)
    return spark.read.schema(INGESTED_NEWS).parquet(store.news_history)


def forecast_batch(batch: DataFrame, batch_id: int, store: Store, model) -> None:
    """Merge one micro-batch, then forecast every touched asset from the features of its newest bar.

    Features come from the newest bars of each asset, which are kept beside the history.
    """
    spark = batch.sparkSession
    dates = merge_market_batch(batch, store)
    touched = batch.select(clean_symbol("crypto").alias("crypto")).where(F.col("crypto").isNotNull()).distinct()
    bars = stored_bars(spark, store)
    fresh = read_dates(spark, store.path("hourly_bars"), HOURLY_BARS, dates).where("ts_utc IS NOT NULL") if dates else bars.limit(0)
    recent = refresh_recent_bars(touched, dates, fresh, bars, store.path("recent_bars"))
    w = Window.partitionBy("crypto").orderBy(F.col("ts_utc").desc())
    rows = feat.feature_history(recent)
    newest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    scored = mdl.score_model(newest, model).persist()
    # Touched assets without a bar get a row without a time, which replaces their old forecast.
    latest = touched.join(scored, "crypto", "left").select(*[f.name for f in LATEST_FORECASTS.fields])
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("crypto").parquet(
        store.predictions_latest
    )
    seq = F.lit(int(batch.agg(F.max("seq")).first()[0] or 0)).cast("bigint")
    upsert_partitioned(scored.withColumn("seq", seq).select(*FORECAST_COLUMNS), store.predictions_history,
                       FORECAST_KEYS, sort_within=FORECAST_KEYS)
    scored.unpersist()


def stream_forecasts_job(spark: SparkSession, source: str, model, store: Store, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Update features and forecasts as market rows land; returns the latest forecast per asset."""
    stream = file_stream(spark, source, MARKET, max_files)
    run_batches(stream, lambda df, bid: forecast_batch(df, bid, store, model), checkpoint)
    if not path_exists(spark, store.predictions_latest):
        return spark.createDataFrame([], LATEST_FORECASTS)
    latest = spark.read.schema(LATEST_FORECASTS).parquet(store.predictions_latest)
    return latest.where(F.col("ts_utc").isNotNull()).select(*[f.name for f in LATEST_FORECASTS.fields])
