"""News ingestion job and the entry points of the news report."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import nan_to_null, sentiment_bucket, sentiment_index
from hourcast.operators import merge, news, reports
from hourcast.operators.sentiment import score_sentiment as score_entries
from hourcast.plans.common import assets, tables
from hourcast.plans.store import Store, run_store
from hourcast.schemas import INGESTED_NEWS
from hourcast.sources.feeds import parse_feeds as parse_documents
from hourcast.sources.feeds import count_rejected, entries_of, parsed_documents
from hourcast.sources.sinks import append_log, append_run_record, replace_dated, write_snapshot

NEWS_CAP = 50
INGESTED_COLUMNS = [f.name for f in INGESTED_NEWS.fields]


def capped_entries(payloads: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    """Normalised entries of every document, cut to its first ``cap`` entries."""
    return news.normalize_entries(news.cap_per_source(parse_documents(payloads), cap))


def fresh_entries(payloads: DataFrame, known_links: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    """Capped, normalised entries whose link is new (empty links always pass)."""
    return news.new_links(capped_entries(payloads, cap), known_links)


def ingest_rows(entries: DataFrame, rules: DataFrame, lexicon: DataFrame | None) -> DataFrame:
    """Tag, identify and score new entries into news rows (the summary is not stored).

    Without a lexicon nothing is scored, and every score is null.
    """
    tagged = news.with_stable_id(news.tag_asset(entries, rules))
    if lexicon is None:
        rows = tagged.withColumn("sentiment", F.lit(None).cast("double"))
    else:
        rows = tagged.join(score_entries(entries, lexicon), ["seq", "pos"], "left")
    return rows.select(
        "seq",
        "pos",
        F.col("fetched_at_utc").alias("ts_utc"),
        "source",
        "crypto",
        "title",
        "link",
        "sentiment",
        "id",
    )


def ingest_news_rows(payloads: DataFrame, stored_news: DataFrame, rules: DataFrame, lexicon: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    """New, tagged, scored and identified rows of the landed feeds; known links are skipped before scoring."""
    entries = fresh_entries(payloads, news.stored_links(stored_news), cap)
    return ingest_rows(entries, rules, lexicon)


def ingest_news_job(
    spark: SparkSession,
    payloads: DataFrame,
    stored_news: DataFrame,
    rules: DataFrame,
    lexicon: DataFrame | None,
    store: Store,
    cap: int = NEWS_CAP,
    dedupe_by_link: bool = True,
) -> DataFrame:
    """Append new rows to the news history, overwrite news latest, and log seen, kept and rejected counts.

    Without ``dedupe_by_link``, entries with known and repeated links are kept too. Without a
    lexicon nothing is scored. Documents are parsed once; the capped entries and the new ones are
    persisted because the rows and the run statistics both read them.
    """
    started = time.time()
    docs = parsed_documents(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    entries = news.normalize_entries(news.cap_per_source(entries_of(docs), cap)).persist(StorageLevel.MEMORY_AND_DISK)
    fresh = news.new_links(entries, news.stored_links(stored_news)) if dedupe_by_link else entries.select("*")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = ingest_rows(fresh, rules, lexicon).select(*INGESTED_COLUMNS)
        write_snapshot(rows, store.news_latest)
        latest = spark.read.parquet(store.news_latest)
        append_log(latest, store.news_history, INGESTED_COLUMNS)
        stats = _stats(docs, entries, fresh).agg(
            F.sum("seen").alias("seen"), F.sum("kept").alias("kept"), F.count_if("rejected").alias("rejected")
        ).first()
    finally:
        for df in (fresh, entries, docs):
            df.unpersist()
    kept = int(stats["kept"] or 0)
    append_run_record(
        spark,
        store.run_log,
        "news",
        True,
        message=f"rejected documents: {stats['rejected'] or 0}",
        news_latest_rows=kept,
        news_seen_raw=int(stats["seen"] or 0),
        news_kept=kept,
        sentiment_enabled=lexicon is not None,
        elapsed_sec=time.time() - started,
    )
    return latest


def archive_news_job(
    spark: SparkSession, payloads: DataFrame, rules: DataFrame, store: Store, lexicon: DataFrame | None = None
) -> DataFrame:
    """Replace the news history with every entry of every landed feed, repeated links included; log the run."""
    started = time.time()
    entries = news.normalize_entries(parse_documents(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = ingest_rows(entries, rules, lexicon).select(*INGESTED_COLUMNS)
        archive = replace_dated(rows, store.news_history)
        seen = entries.count()
    finally:
        entries.unpersist()
    append_run_record(
        spark,
        store.run_log,
        "news",
        True,
        news_seen_raw=seen,
        news_kept=archive.count(),
        sentiment_enabled=lexicon is not None,
        elapsed_sec=time.time() - started,
    )
    return archive


def _stats(docs: DataFrame, capped: DataFrame, fresh: DataFrame) -> DataFrame:
    seen = capped.groupBy("seq").agg(F.count(F.lit(1)).alias("seen"))
    kept = fresh.groupBy("seq").agg(F.count(F.lit(1)).alias("kept"))
    return docs.select("seq", "source", "rejected").join(seen, "seq", "left").join(kept, "seq", "left").select(
        "seq",
        "source",
        "rejected",
        F.coalesce("seen", F.lit(0)).cast("bigint").alias("seen"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
    )


def ingest_stats(docs: DataFrame, stored_news: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    """Per parsed document: rejected, entries seen after the cap, entries kept as new."""
    capped = news.normalize_entries(news.cap_per_source(entries_of(docs), cap))
    return _stats(docs, capped, news.new_links(capped, news.stored_links(stored_news)))


def parse_feeds_job(payloads: DataFrame, store: Store) -> DataFrame:
    """Parse all documents once into the store's ``feed_documents`` and return them.

    ``feed_rejections`` of the store then has, per source, the documents and how many were rejected.
    """
    spark, path = payloads.sparkSession, store.path("feed_documents")
    docs = parsed_documents(payloads)
    write_snapshot(docs, path)
    docs = spark.read.schema(docs.schema).parquet(path)
    write_snapshot(count_rejected(docs), store.path("feed_rejections"))
    return docs


# ------------------------------------------------------------ entry points


def _documents(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The landed feed documents, parsed once into a fresh store."""
    return parse_feeds_job(tables(spark, data_dir).feed_payloads, run_store(spark, job))


def parse_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of every landed RSS or Atom document; rejected documents are counted beside them."""
    return entries_of(_documents(spark, data_dir, "parse_feeds"))


def cap_per_source(spark: SparkSession, data_dir: str, n: int = NEWS_CAP) -> DataFrame:
    """The first ``n`` entries of each fetched document."""
    return news.cap_per_source(parse_documents(tables(spark, data_dir).feed_payloads), n)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with white space collapsed in title, link and summary."""
    e = news.normalize_entries(parse_documents(tables(spark, data_dir).feed_payloads))
    return e.select("seq", "pos", "title", "link", "summary")


def tag_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset tag of every entry by the keyword rules."""
    e = news.normalize_entries(entries_of(_documents(spark, data_dir, "tag_asset")))
    return news.tag_asset(e, tables(spark, data_dir).keyword_rules).select("seq", "pos", "crypto")


def stable_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable hex id of every entry."""
    e = news.normalize_entries(parse_documents(tables(spark, data_dir).feed_payloads))
    return news.with_stable_id(e).select("seq", "pos", "id")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tone of every entry in [-1, 1] from the lexicon."""
    t = tables(spark, data_dir)
    e = news.normalize_entries(parse_documents(t.feed_payloads))
    return score_entries(e, t.lexicon)


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped entries whose link is new to the stored news and first in the batch."""
    entries = news.cap_per_source(entries_of(_documents(spark, data_dir, "new_links")), NEWS_CAP)
    known = news.stored_links(tables(spark, data_dir).news_log)
    return news.new_links(news.normalize_entries(entries), known).select("seq", "pos", "link", "title")


def news_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed document: rejected flag, entries seen and entries kept."""
    return ingest_stats(_documents(spark, data_dir, "news_ingest_stats"), tables(spark, data_dir).news_log)


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """New news rows of the landed feeds, written to a fresh store and read back."""
    t = tables(spark, data_dir)
    store = run_store(spark, "ingest_news")
    return ingest_news_job(spark, t.feed_payloads, t.news_log, t.keyword_rules, t.lexicon, store)


def archive_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting of every news entry, tagged but not scored, written to a fresh archive and read back."""
    t = tables(spark, data_dir)
    return archive_news_job(spark, t.feed_payloads, t.keyword_rules, run_store(spark, "archive_news"))


def dedupe_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored row of each news link; rows without a link all stay."""
    return merge.dedupe_news(tables(spark, data_dir).news_log)


def _distinct_news(spark, data_dir):
    return merge.distinct_landings(tables(spark, data_dir).news_log)


def filter_asset(spark: SparkSession, data_dir: str, asset: str = "BTC") -> DataFrame:
    """News of one asset together with the untagged ALL news."""
    return news.filter_asset(news.clean_news(_distinct_news(spark, data_dir)), asset)


def filter_nonzero_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """News rows with a non-zero score."""
    return news.filter_nonzero_sentiment(_distinct_news(spark, data_dir))


def search_news(spark: SparkSession, data_dir: str, q: str = "Bitcoin|ETF", literal: bool = False) -> DataFrame:
    """News rows whose title or source matches ``q``."""
    return news.search_news(_distinct_news(spark, data_dir), q, literal)


def news_view(spark: SparkSession, data_dir: str, asset: str | None = "BTC", nonzero_only: bool = False,
              q: str = "", literal: bool = False) -> DataFrame:
    """The deduplicated, filtered news table of the report."""
    return news.news_view(tables(spark, data_dir).news_log, asset, nonzero_only, q, literal)


def recent_news(spark: SparkSession, data_dir: str, n: int = 120) -> DataFrame:
    """The ``n`` newest rows of the default news view."""
    return reports.recent_news(news.news_view(tables(spark, data_dir).news_log), n)


def news_for_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed asset's own news plus all untagged news."""
    t = tables(spark, data_dir)
    return news.news_for_assets(t.news_log, assets(t))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed asset, the tone of its scored news and the untagged news."""
    t = tables(spark, data_dir)
    return reports.sentiment_summary(t.news_log, assets(t))


def filtered_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed asset, the tone of its default news view; unscored rows count."""
    t = tables(spark, data_dir)
    view = news.news_view(t.news_log, asset=None)
    return reports.filtered_sentiment_summary(view, assets(t))


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of news scores in 20 fixed bins on [-1, 1]."""
    view = news.news_view(tables(spark, data_dir).news_log, asset=None)
    return reports.sentiment_histogram(view)


def sentiment_bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-level tone label of every stored score."""
    rows = _distinct_news(spark, data_dir)
    return rows.select("seq", nan_to_null("sentiment").alias("sentiment"), sentiment_bucket("sentiment").alias("bucket"))


def sentiment_index_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-100 index of every stored score."""
    rows = _distinct_news(spark, data_dir)
    return rows.select(
        "seq", nan_to_null("sentiment").alias("sentiment"), sentiment_index("sentiment").alias("sentiment_index")
    )


def feed_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed source: distinct landed documents and rejected ones among them."""
    return count_rejected(parsed_documents(tables(spark, data_dir).feed_payloads))
