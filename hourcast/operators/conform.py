"""Schema conforming and alias resolution for tables that arrive in other shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import clean_symbol, nan_to_null

# Accepted column aliases of stored news, in priority order.
NEWS_TIME_ALIASES = ["timestamp_utc", "timestamp", "published", "published_at", "time", "date"]
NEWS_SOURCE_ALIASES = ["publisher", "site", "domain"]
NEWS_TITLE_ALIASES = ["headline", "name"]
NEWS_LINK_ALIASES = ["url", "href"]
# Price column candidates in priority order, and forecast aliases.
PRICE_CANDIDATES = ["close", "price_usd", "price", "close_usd"]
FORECAST_ALIASES = {"yhat": "prediction", "yhat_type": "target"}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order: present ones cast, missing ones null, extras dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def pick_first_column(df: DataFrame, candidates: list[str]) -> str | None:
    """The first candidate that the table has (a per-schema choice, not per row)."""
    for c in candidates:
        if c in df.columns:
            return c
    return None


def resolve_columns(df: DataFrame) -> DataFrame:
    """Rename forecast aliases: prediction -> yhat, target -> yhat_type, unless canonical names exist."""
    renames = {alias: canon for canon, alias in FORECAST_ALIASES.items() if canon not in df.columns and alias in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def resolve_price(df: DataFrame) -> DataFrame:
    """A market table with its price in ``price_usd``, taken from the first price column it has."""
    found = pick_first_column(df, PRICE_CANDIDATES)
    if found in (None, "price_usd"):
        return df
    return df.drop("price_usd").withColumnRenamed(found, "price_usd")


def parse_time(c) -> F.Column:
    """Timestamp from a timestamp or from ISO text with 'Z' or an offset; bad text gives null."""
    return F.try_to_timestamp(F.regexp_replace(c.cast("string"), "Z$", "+00:00"))


def standardize_news(df: DataFrame) -> DataFrame:
    """Map a news table with alias column names to seq, ts_utc, source, crypto, title, link, sentiment."""

    def resolved(canon: str, aliases: list[str]):
        if canon in df.columns:
            return canon
        return pick_first_column(df, aliases)

    types = dict(df.dtypes)
    ts = resolved("ts_utc", NEWS_TIME_ALIASES)
    if ts is None:
        ts_col = F.lit(None).cast("timestamp")
    elif types[ts] == "timestamp":
        ts_col = F.col(ts)
    else:
        ts_col = parse_time(F.col(ts))
    src = resolved("source", NEWS_SOURCE_ALIASES)
    title = resolved("title", NEWS_TITLE_ALIASES)
    link = resolved("link", NEWS_LINK_ALIASES)
    return df.select(
        (F.col("seq").cast("bigint") if "seq" in df.columns else F.lit(None).cast("bigint")).alias("seq"),
        ts_col.alias("ts_utc"),
        (F.col(src).cast("string") if src else F.lit(None).cast("string")).alias("source"),
        (clean_symbol(F.col("crypto").cast("string")) if "crypto" in df.columns else F.lit("ALL")).alias("crypto"),
        (F.col(title).cast("string") if title else F.lit("")).alias("title"),
        (F.col(link).cast("string") if link else F.lit("")).alias("link"),
        (
            nan_to_null(F.col("sentiment").cast("double")) if "sentiment" in df.columns else F.lit(None).cast("double")
        ).alias("sentiment"),
    )
