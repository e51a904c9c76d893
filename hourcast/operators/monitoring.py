"""Watching the inputs of the forecasts: drift of the features, and how returns relate to news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import sentiment_bucket, utc_hour, utc_week
from hourcast.operators.merge import dedupe_news, keep_last
from hourcast.operators.news import clean_news
from hourcast.schemas import FEATURE_COLUMNS

VALUES = [c for c in FEATURE_COLUMNS if c not in ("crypto", "ts_utc")]


def feature_drift(features: DataFrame, models: DataFrame) -> DataFrame:
    """Per model, feature and week: how far the week's values lie from the model's training data.

    ``shift`` and ``spread`` are the mean, less the model's, and the population
    deviation of the finite values, both in units of the model's scale. Models
    without means and scales are left out. A feature that the table lacks is
    reported as missing in every bar.
    """

    def finite(c: str) -> F.Column:
        return F.when(F.abs(c) < float("inf"), F.col(c))

    weeks = features.groupBy(utc_week("ts_utc").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        *[F.struct(F.count(finite(c)).alias("n"), F.avg(finite(c)).alias("mean"), F.stddev_pop(finite(c)).alias("sd")).alias(c) for c in VALUES],
    )
    # The unnamed entry stands for every feature that the table lacks.
    unknown = F.struct(F.lit("").alias("column"), F.expr("named_struct('n', 0L, 'mean', double(null), 'sd', double(null))").alias("found"))
    entries = F.array(unknown, *[F.struct(F.lit(c).alias("column"), F.col(c).alias("found")) for c in VALUES])
    weekly = weeks.select("week_start", "n_bars", F.inline(entries))

    terms = keep_last(models, ["model_name"], "saved_at").where("means IS NOT NULL AND scales IS NOT NULL").select(
        "model_name", F.inline(F.arrays_zip(F.col("features").alias("feature"), F.col("means").alias("mean"), F.col("scales").alias("scale")))
    )
    scale = F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    return (
        terms.withColumn("column", F.when(F.col("feature").isin(VALUES), F.col("feature")).otherwise(""))
        .join(weekly, "column")
        .select(
            "model_name",
            "feature",
            "week_start",
            "n_bars",
            (F.col("n_bars") - F.col("found.n")).alias("n_missing"),
            ((F.col("found.mean") - F.col("mean")) / scale).alias("shift"),
            (F.col("found.sd") / scale).alias("spread"),
        )
    )


def news_impact(features: DataFrame, news: DataFrame) -> DataFrame:
    """Per asset and tone of its news: mean returns before and after the news, beside the usual ones.

    News belong to the bar of their hour, and untagged (ALL) news to every
    asset's. They are counted per tag, hour and tone before they meet the bars,
    so the joins are bounded by the clock and not by the amount of news. Returns
    of -1 come from a stored price of 0 and do not count.
    """
    series = Window.partitionBy("crypto").orderBy("ts_utc")

    def real(value: F.Column) -> F.Column:
        return F.when(value != -1, value)

    bars = features.select(
        "crypto",
        "ts_utc",
        real(F.col("return_24h")).alias("before_24h"),
        real(F.col("return_1h")).alias("before_1h"),
        real(F.lead("return_1h").over(series)).alias("after_1h"),
        real(F.lead("return_24h", 24).over(series)).alias("after_24h"),
    )
    usual = bars.groupBy("crypto").agg(F.avg("before_1h").alias("usual_1h"), F.avg("before_24h").alias("usual_24h"))
    counts = (
        clean_news(dedupe_news(news))
        .where("ts_utc IS NOT NULL AND sentiment IS NOT NULL AND crypto IS NOT NULL")
        .groupBy("crypto", utc_hour("ts_utc").alias("ts_utc"), sentiment_bucket("sentiment").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = bars.join(counts.where("crypto <> 'ALL'"), ["crypto", "ts_utc"])
    untagged = bars.join(counts.where("crypto = 'ALL'").drop("crypto"), "ts_utc")

    def mean(c: str) -> F.Column:
        return F.try_divide(F.sum(F.col("n") * F.col(c)), F.sum(F.when(F.col(c).isNotNull(), F.col("n")))).alias(c)

    return (
        own.unionByName(untagged)
        .groupBy("crypto", "bucket")
        .agg(F.sum("n").alias("n_news"), *[mean(c) for c in ("before_24h", "before_1h", "after_1h", "after_24h")])
        .join(usual, "crypto")
    )


def word_returns(labelled: DataFrame, news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per title word: the returns in the hour after news with it, beside the word's listed valence.

    Only news of one asset count, and only with a next-bar return in ``labelled``;
    returns of -1 come from a stored price of 0 and do not count. Letter case,
    punctuation and repeats within a title do not matter.
    """
    returns = labelled.where("return_1h_ahead <> -1").select("crypto", "ts_utc", "return_1h_ahead")
    # Lower-cased after the split, since some capitals become a letter and a combining mark.
    words = F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    told = (
        clean_news(dedupe_news(news))
        .where("crypto <> 'ALL'")
        .select("crypto", utc_hour("ts_utc").alias("ts_utc"), F.array_distinct(F.transform(words, F.lower)).alias("words"))
    )
    return (
        told.join(returns, ["crypto", "ts_utc"])
        .select(F.explode("words").alias("word"), "return_1h_ahead")
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("n_news"),
            F.avg("return_1h_ahead").alias("mean_return"),
            F.stddev_samp("return_1h_ahead").alias("sd_return"),
        )
        .join(lexicon.select(F.col("token").alias("word"), "valence").dropDuplicates(["word"]), "word", "left")
    )
