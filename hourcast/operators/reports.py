"""Report tables: news tone summaries, score histogram, recent news and run health.

The per-asset tone summaries combine two aggregates instead of replicating
untagged news: the asset's own tagged rows and one global aggregate of the ALL
rows, added together per asset. The result is exact, and no row is copied
once per asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null, sentiment_bucket, sentiment_index
from hourcast.operators.merge import distinct_landings

POSITIVE = 0.10
NEGATIVE = -0.10


def _tone_parts(rows: DataFrame) -> list:
    s = F.col("sentiment")
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count(s).alias("_n"),
        F.sum(s).alias("_sum"),
        F.count_if(s > POSITIVE).alias("_pos"),
        F.count_if((s >= NEGATIVE) & (s <= POSITIVE)).alias("_neu"),
        F.count_if(s < NEGATIVE).alias("_neg"),
    ]


def _combined_tone(rows: DataFrame, assets: DataFrame) -> DataFrame:
    """Per listed asset, the tone sums of its own rows plus those of the ALL rows.

    The ALL aggregate is one row; its values enter as scalar subqueries, which
    Spark evaluates once, so no join with it is needed.
    """
    parts = ["_rows", "_n", "_sum", "_pos", "_neu", "_neg"]
    own = rows.where(F.col("crypto") != "ALL").groupBy("crypto").agg(*_tone_parts(rows))
    shared = rows.where(F.col("crypto") == "ALL").agg(*_tone_parts(rows))
    joined = assets.select("crypto").join(own, "crypto", "left")
    out = []
    for p in parts:
        other = shared.select(p).scalar()
        if p == "_sum":
            total = F.when(
                F.col(p).isNotNull() | other.isNotNull(),
                F.coalesce(F.col(p), F.lit(0.0)) + F.coalesce(other, F.lit(0.0)),
            )
        else:
            total = F.coalesce(F.col(p), F.lit(0)) + F.coalesce(other, F.lit(0))
        out.append(total.alias(p))
    return joined.select("crypto", *out)


def _summary(tone: DataFrame, denominator: str, count_name: str) -> DataFrame:
    n = F.col("_n")
    mean = F.when(n > 0, F.col("_sum") / n)
    den = F.col(denominator)

    def share(c):
        return F.when(n > 0, 100.0 * F.col(c) / den)

    return tone.select(
        "crypto",
        F.col(denominator).cast("bigint").alias(count_name),
        mean.alias("mean_sentiment"),
        sentiment_index(mean).alias("sentiment_index"),
        sentiment_bucket(mean).alias("bucket"),
        share("_pos").alias("pct_positive"),
        share("_neu").alias("pct_neutral"),
        share("_neg").alias("pct_negative"),
    )


def sentiment_summary(news: DataFrame, assets: DataFrame) -> DataFrame:
    """Per listed asset, over its own and the ALL rows with a score: count, mean, index, bucket, shares."""
    rows = distinct_landings(news).select(
        clean_symbol("crypto").alias("crypto"), nan_to_null("sentiment").alias("sentiment")
    ).where(F.col("sentiment").isNotNull())
    return _summary(_combined_tone(rows, assets), "_n", "n_scored")


def filtered_sentiment_summary(view_rows: DataFrame, assets: DataFrame) -> DataFrame:
    """Tone of the filtered news view per asset; unscored rows stay in the count and denominators.

    ``view_rows`` is the deduplicated view with the asset filter off; each asset
    takes its own rows and the ALL rows, as the per-asset view would.
    """
    rows = view_rows.select("crypto", nan_to_null("sentiment").alias("sentiment"))
    return _summary(_combined_tone(rows, assets), "_rows", "n_items")


def sentiment_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of scores in ``bins`` equal bins on [-1, 1]; the last bin also holds 1.0.

    Bin edges are the doubles nearest the decimal edges, and each score is
    placed by comparing with those edges, not by floating-point division.
    """
    spark = scores.sparkSession
    width_den = bins / 2.0
    s = nan_to_null("sentiment")
    rows = scores.select(s.alias("s")).where(F.col("s").isNotNull() & (F.col("s") >= -1.0) & (F.col("s") <= 1.0))

    def lower(b):
        return (b.cast("double") - 1.0 - width_den) / width_den

    guess = F.least(F.greatest(F.floor((F.col("s") + 1.0) * width_den).cast("int") + 1, F.lit(1)), F.lit(bins))
    b = F.when(F.col("s") < lower(guess), guess - 1).when(
        (F.col("s") >= lower(guess + 1)) & (guess < bins), guess + 1
    ).otherwise(guess)
    counts = rows.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    ).orderBy("bin")


def recent_news(view_rows: DataFrame, n: int = 120) -> DataFrame:
    """The ``n`` newest rows (null times last, then seq) ranked from 1; a global top-k."""
    top = view_rows.orderBy(F.col("ts_utc").desc_nulls_last(), F.col("seq").asc()).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("ts_utc").desc_nulls_last(), F.col("seq").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def run_health(run_log: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Row counts of the stored tables and, per stage, record count, last run time and status."""
    last = run_log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max_by(F.struct("ok", "ts_utc", "updated_at_utc"), "seq").alias("_l"),
    )
    status = F.when(F.col("_l.ok"), "OK").when(~F.col("_l.ok"), "FAILED").otherwise("UPDATED")
    stages = last.select(
        F.lit("stage").alias("kind"),
        F.col("stage").alias("name"),
        F.col("row_count").cast("bigint"),
        F.coalesce(F.col("_l.updated_at_utc"), F.col("_l.ts_utc")).alias("last_run_utc"),
        status.alias("status"),
    )
    tables = table_counts.select(
        F.lit("table").alias("kind"),
        "name",
        F.col("row_count").cast("bigint"),
        F.lit(None).cast("timestamp").alias("last_run_utc"),
        F.lit(None).cast("string").alias("status"),
    )
    return tables.unionByName(stages)
