"""Decoders of landed JSON payloads (quote snapshots and seven-day charts).

Bodies are parsed with ``from_json`` against declared schemas; a malformed body
parses to null and is counted as a failed fetch rather than repaired. Chart
series meet in a window per payload and millisecond, which needs no shuffle beyond
the one that removes repeated payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from hourcast.functions import utc_hour
from hourcast.schemas import MARKET_COLUMNS

QUOTE_BODY = "map<string, struct<usd:double, usd_market_cap:double, usd_24h_vol:double, usd_24h_change:double>>"
CHART_BODY = "struct<prices:array<array<double>>, market_caps:array<array<double>>, total_volumes:array<array<double>>>"


def _quote_map(body):
    return F.from_json(body, QUOTE_BODY)


def quote_fetch_ok(body) -> F.Column:
    """True for a usable quote body: a JSON object without a top-level status member."""
    m = _quote_map(body)
    return m.isNotNull() & ~F.map_contains_key(m, F.lit("status"))


def decode_quotes(payloads: DataFrame, symbols: DataFrame, fetches: Observation | str | None = None) -> DataFrame:
    """One market row per requested provider id that ``symbols`` lists, stamped with the fetch hour.

    A null, malformed or error body gives no rows; an id absent from the body,
    or a missing field, gives null measures. pct_change_1h is always null.
    ``fetches`` observes, in the same pass, how many payloads there were and how
    many ``failed``; a task that runs twice counts twice there.
    """
    docs = payloads.dropDuplicates(["seq"]).select(
        "seq", "source", "key", "fetched_at_utc", _quote_map("body").alias("_m")
    )
    usable = F.col("_m").isNotNull() & ~F.map_contains_key("_m", F.lit("status"))
    if fetches is not None:
        failed = F.count_if(~F.coalesce(usable, F.lit(False))).alias("failed")
        docs = docs.observe(fetches, F.count(F.lit(1)).alias("payloads"), failed)
    docs = docs.where(usable)
    ids = docs.select(
        "seq",
        "source",
        "fetched_at_utc",
        "_m",
        F.explode(F.array_distinct(F.split("key", ","))).alias("provider_id"),
    ).withColumn("provider_id", F.trim("provider_id"))
    dims = symbols.select("provider_id", F.col("crypto").alias("_sym"))
    rows = ids.join(dims, "provider_id")
    q = F.try_element_at(F.col("_m"), F.col("provider_id"))
    return rows.select(
        "seq",
        utc_hour("fetched_at_utc").alias("ts_utc"),
        F.col("_sym").alias("crypto"),
        q["usd"].alias("price_usd"),
        q["usd_market_cap"].alias("mktcap_usd"),
        q["usd_24h_vol"].alias("volume_24h_usd"),
        F.lit(None).cast("double").alias("pct_change_1h"),
        q["usd_24h_change"].alias("pct_change_24h"),
        "source",
        "fetched_at_utc",
    ).select(*MARKET_COLUMNS)


def quote_fetch_stats(payloads: DataFrame) -> DataFrame:
    """Per source: distinct payloads, failed fetches among them."""
    docs = payloads.dropDuplicates(["seq"])
    return docs.groupBy("source").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(~F.coalesce(quote_fetch_ok("body"), F.lit(False))).alias("failed"),
    )


def parse_charts(payloads: DataFrame) -> DataFrame:
    """Distinct chart payloads with their parsed body (null when unusable)."""
    return payloads.dropDuplicates(["seq"]).select(
        "seq", "source", "key", "fetched_at_utc", F.from_json("body", CHART_BODY).alias("_c")
    )


def _first(pair):
    return F.try_element_at(pair, F.lit(1))


def _second(pair):
    return F.try_element_at(pair, F.lit(2))


def _points(parsed: DataFrame, with_measures: bool, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per price pair. Measures are those of the last pair at exactly the same millisecond.

    All series of a payload are unnested side by side and meet in a window per payload and
    millisecond, so the work is in proportion to their length. Payloads are already dealt
    out by ``seq`` or ``key``, so the window needs no further shuffle.
    """
    usable = parsed.where(F.col("_c").isNotNull() & (F.size("_c.prices") > 0))
    series = ["prices", *(["market_caps", "total_volumes"] if with_measures else [])]

    def pairs(name: str):
        def pair(p, i):
            return F.struct(F.lit(name).alias("_series"), i.alias("pos"), _first(p).alias("_ms"), _second(p).alias("_value"))

        return F.transform(F.coalesce(F.col(f"_c.{name}"), F.array()), pair)

    rows = usable.select("seq", "source", "key", "fetched_at_utc", *extra, F.inline(F.concat(*map(pairs, series))))
    same_ms = Window.partitionBy("key", "seq", "_ms")
    measures = {}
    for name, series_name in {"mktcap": "market_caps", "volume": "total_volumes"}.items() if with_measures else ():
        last = F.max(F.when(F.col("_series") == series_name, F.struct("pos", "_value"))).over(same_ms)
        measures[name] = F.when(F.col("_ms").isNotNull(), last["_value"])
    points = rows.withColumns(measures).where("_series = 'prices'")
    points = points.withColumns({"ms": F.col("_ms").cast("bigint"), "price": F.col("_value")}).drop("_series", "_ms", "_value")
    return points.withColumn("ts", F.timestamp_millis("ms"))


def decode_market_chart(payloads: DataFrame) -> DataFrame:
    """One row per price pair of each usable chart payload: seq, key, pos, ms, ts, price."""
    pts = _points(parse_charts(payloads), with_measures=False)
    return pts.select("seq", "key", F.col("pos").cast("int"), "ms", "ts", "price")


def align_chart_series(payloads: DataFrame) -> DataFrame:
    """Price points with the market cap and volume of the same payload at exactly the same ms.

    When several pairs share the millisecond, the last by position is used.
    """
    pts = _points(parse_charts(payloads), with_measures=True)
    return pts.select("seq", "key", F.col("pos").cast("int"), "ms", "ts", "price", "mktcap", "volume")


def newest_usable_charts(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per provider id listed in ``symbols``: its newest payload that parses and has prices."""
    parsed = parse_charts(payloads).where(F.col("_c").isNotNull() & (F.size("_c.prices") > 0))
    ids = symbols.select(F.col("provider_id").alias("key"), "crypto")
    newest = parsed.join(ids, "key").groupBy("key").agg(
        F.max_by(F.struct("seq", "source", "fetched_at_utc", "crypto", "_c"), "seq").alias("_n")
    )
    return newest.select("key", "_n.*")


def chart_hourly_series(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Hourly series of each asset's newest usable chart: the last point by position per hour.

    Hours whose winning point has a null price are kept (they feed the
    forward-filled percent changes and are dropped afterwards). ``seq`` is the
    landing number of the payload the hour came from.
    """
    pts = _points(newest_usable_charts(payloads, symbols).withColumnRenamed("crypto", "_sym"), True, ("_sym",))
    hourly = pts.groupBy("_sym", utc_hour("ts").alias("ts_utc")).agg(
        F.max_by(F.struct("price", "mktcap", "volume", "source", "fetched_at_utc", "seq"), "pos").alias("_p")
    )
    return hourly.select(
        F.col("_p.seq").alias("seq"),
        F.col("_sym").alias("crypto"),
        "ts_utc",
        F.col("_p.price").alias("price_usd"),
        F.col("_p.mktcap").alias("mktcap_usd"),
        F.col("_p.volume").alias("volume_24h_usd"),
        F.col("_p.source").alias("source"),
        F.col("_p.fetched_at_utc").alias("fetched_at_utc"),
    )
