"""Hourly features shared by training and serving.

All frames count bars (rows), not clock hours, reach across missing hours and
stay null until they are full. Windows are partitioned by asset over hourly
bars, whose count per asset is bounded by the clock (8,760 a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null, simple_return, utc_hour
from hourcast.schemas import FEATURE_COLUMNS


# Bars that the longest feature needs: the bar itself and the 24 before it.
LONGEST_FRAME = 25


def _by_asset(order: str = "ts_utc") -> Window:
    return Window.partitionBy("crypto").orderBy(order)


def _full_frame_mean(col: str, n: int):
    frame = _by_asset().rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def _full_frame_stddev(col: str, n: int):
    frame = _by_asset().rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.stddev_samp(col).over(frame))


def returns(bars: DataFrame) -> DataFrame:
    """return_1h and return_24h: price over the price 1 and 24 bars back, minus 1."""
    w = _by_asset()
    return bars.select(
        "crypto",
        "ts_utc",
        "price_usd",
        simple_return(F.col("price_usd"), F.lag("price_usd", 1).over(w)).alias("return_1h"),
        simple_return(F.col("price_usd"), F.lag("price_usd", 24).over(w)).alias("return_24h"),
    )


def moving_averages(bars: DataFrame) -> DataFrame:
    """Trailing 3, 6 and 24-bar mean prices, null until the frame is full."""
    return bars.select(
        "crypto",
        "ts_utc",
        "price_usd",
        *[_full_frame_mean("price_usd", n).alias(f"ma_{n}") for n in (3, 6, 24)],
    )


def rolling_volatility(bars: DataFrame) -> DataFrame:
    """Sample deviation of the last 6 and 24 one-bar returns, null unless all are present."""
    r = returns(bars)
    return r.select(
        "crypto", "ts_utc", *[_full_frame_stddev("return_1h", n).alias(f"vol_{n}") for n in (6, 24)]
    )


def feature_history(bars: DataFrame) -> DataFrame:
    """One feature row per bar: price, returns, moving averages and volatilities."""
    r = returns(bars)
    out = r.select(
        "crypto",
        "ts_utc",
        "price_usd",
        "return_1h",
        "return_24h",
        *[_full_frame_mean("price_usd", n).alias(f"ma_{n}") for n in (3, 6, 24)],
        *[_full_frame_stddev("return_1h", n).alias(f"vol_{n}") for n in (6, 24)],
    )
    return out.select(*FEATURE_COLUMNS)


def with_forward_label(features: DataFrame) -> DataFrame:
    """Add return_1h_ahead, the next bar's return_1h (null for an asset's last bar)."""
    return features.withColumn("return_1h_ahead", F.lead("return_1h").over(_by_asset()))


def forward_label(features: DataFrame) -> DataFrame:
    """The forward label of each bar beside the return it is taken from."""
    return with_forward_label(features).select("crypto", "ts_utc", "return_1h", "return_1h_ahead")


def rows_asof(features: DataFrame, cutoffs: DataFrame, cutoff_col: str = "cutoff") -> DataFrame:
    """Backward as-of join: per asset, the row with the greatest ts_utc not after its cutoff.

    ``cutoffs`` has one row per asset; the output keeps the row's own ts_utc and
    drops assets missing on either side.
    """
    cols = features.columns
    joined = features.join(cutoffs.select("crypto", cutoff_col), "crypto").where(
        F.col("ts_utc") <= F.col(cutoff_col)
    )
    picked = joined.groupBy("crypto").agg(F.max_by(F.struct(*cols), "ts_utc").alias("_w"))
    return picked.select("_w.*").select(*cols)


def features_asof(bars: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per asset, the feature row of its last bar not after its ``cutoff``.

    Features are computed over the last bars only, and ``row_number() <= n``
    lets Spark cut each input partition to them before the shuffle.
    """
    newest_first = Window.partitionBy("crypto").orderBy(F.col("ts_utc").desc())
    recent = (
        bars.select("crypto", "ts_utc", "price_usd")
        .join(cutoffs.select("crypto", "cutoff"), "crypto")
        .where("ts_utc <= cutoff")
        .withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") <= LONGEST_FRAME)
    )
    return rows_asof(feature_history(recent), cutoffs)


def newest_observation_hours(rows: DataFrame) -> DataFrame:
    """Per clean asset, the hour of its latest-landed (greatest seq) observation."""
    clean = rows.select("seq", "ts_utc", clean_symbol("crypto").alias("crypto")).where(
        F.col("ts_utc").isNotNull() & F.col("crypto").isNotNull()
    )
    return clean.groupBy("crypto").agg(utc_hour(F.max_by("ts_utc", "seq")).alias("cutoff"))


def with_news_tone(features: DataFrame, news: DataFrame, hours: int = 24) -> DataFrame:
    """Add ``n_news`` and ``news_tone``, count and mean score of the news in the ``hours`` up to each bar.

    News count for the bars of their asset, untagged (ALL) news for every bar;
    rows without a time, tag or score do not count. Scores are summed per tag
    and hour before they spread over the bars they belong to, so what is joined
    to the bars is bounded by the clock and not by the amount of news.
    """
    # The first bar that an item belongs to is the one at its own time or the next full hour.
    first_bar = utc_hour(F.col("ts_utc") + F.expr("INTERVAL '3599.999999' SECOND"))
    per_hour = (
        news.select(clean_symbol("crypto").alias("crypto"), first_bar.alias("bar"), nan_to_null("sentiment").alias("score"))
        .where("crypto IS NOT NULL AND bar IS NOT NULL AND score IS NOT NULL")
        .groupBy("crypto", "bar")
        .agg(F.count("score").alias("n"), F.sum("score").alias("total"))
    )
    last_bar = F.col("bar") + F.expr(f"INTERVAL {int(hours) - 1} HOURS")
    tone = (
        per_hour.select("crypto", "n", "total", F.explode(F.sequence("bar", last_bar, F.expr("INTERVAL 1 HOUR"))).alias("ts_utc"))
        .groupBy("crypto", "ts_utc")
        .agg(F.struct(F.sum("n").alias("n"), F.sum("total").alias("total")).alias("_tone"))
    )
    own = tone.where("crypto <> 'ALL'").withColumnRenamed("_tone", "_own")
    untagged = tone.where("crypto = 'ALL'").select("ts_utc", F.col("_tone").alias("_all"))

    def both(field: str):
        return F.coalesce(F.col(f"_own.{field}"), F.lit(0)) + F.coalesce(F.col(f"_all.{field}"), F.lit(0))

    return (
        features.join(own, ["crypto", "ts_utc"], "left")
        .join(untagged, "ts_utc", "left")
        .select(*features.columns, both("n").alias("n_news"), F.try_divide(both("total"), both("n")).alias("news_tone"))
    )
