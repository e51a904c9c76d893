"""Keyed merges: keep the last (or first) landed row per key.

Landing order is the ``seq`` column, never file or partition order. The winner
is picked with ``max_by``/``min_by`` over a struct of the whole row, which Spark
aggregates partially on the map side: a hot key collapses to one row per input
partition before the shuffle, so no task ever holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import clean_symbol, nan_to_null
from hourcast.schemas import FORECAST_KEYS, MARKET_COLUMNS


# Rows of these types merge column by column, which Spark aggregates by hash instead of sorting.
# Rows that share a key and a landing number are copies, so all columns come from the same row.
FIXED_WIDTH = (T.NumericType, T.TimestampType, T.DateType, T.BooleanType)


def _pick(df: DataFrame, keys: Sequence[str], order: Column, last: bool) -> DataFrame:
    cols = df.columns
    values = [c for c in cols if c not in keys]
    if keys and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in values):
        by = F.max_by if last else F.min_by
        return df.groupBy(*keys).agg(*[by(c, order).alias(c) for c in values]).select(*cols)
    whole = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(whole, order) if last else F.min_by(whole, order)
    if not keys:
        return df.agg(pick.alias("_w")).where(F.col("_w").isNotNull()).select("_w.*")
    return df.groupBy(*keys).agg(pick.alias("_w")).select("_w.*")


def keep_last(df: DataFrame, keys: Sequence[str], order: str | Column = "seq") -> DataFrame:
    """One row per key (nulls equal): the whole row with the greatest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    return _pick(df, keys, order, last=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: str | Column = "seq") -> DataFrame:
    """One row per key (nulls equal): the whole row with the smallest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    return _pick(df, keys, order, last=False)


def distinct_landings(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Collapse exact repeats: rows with equal ``seq`` are the same landed row."""
    return df.dropDuplicates([seq])


def upsert_keep_last(
    older: DataFrame, newer: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Union by column name (missing columns are null) and keep the last row per key.

    With no keys the result is the plain union of both tables.
    """
    union = older.unionByName(newer, allowMissingColumns=True)
    if not keys:
        return union
    return keep_last(union, keys, order)


def _doubles_nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def upsert_market(rows: DataFrame, columns: Sequence[str] = MARKET_COLUMNS) -> DataFrame:
    """Market history: one row per (ts_utc, crypto), the whole row with the greatest seq.

    Symbols are cleaned first, NaN measures become null, and a later row with a
    null price replaces an earlier good one of the same hour and asset.
    ``columns`` narrows the carried row to what a caller needs (the keys and seq
    are always kept), which prunes the scan and shrinks the shuffle; the winning
    row is the same either way.
    """
    keep = [c for c in MARKET_COLUMNS if c in set(columns) | {"seq", "ts_utc", "crypto"}]
    rows = _doubles_nan_to_null(rows.select(*keep)).withColumn("crypto", clean_symbol("crypto"))
    return keep_last(rows, ["ts_utc", "crypto"]).select(*keep)


def upsert_predictions(rows: DataFrame) -> DataFrame:
    """Prediction history: one row per (ts_utc, crypto, model_name, yhat_type), latest seq wins."""
    cols = rows.columns
    rows = rows.withColumn("crypto", clean_symbol("crypto")).withColumn("yhat", nan_to_null("yhat"))
    return keep_last(rows, FORECAST_KEYS).select(*cols)


def dedupe_news(news: DataFrame) -> DataFrame:
    """First stored row (smallest seq) per non-empty link; rows without a link all stay."""
    cols = news.columns
    has_link = F.col("link").isNotNull() & (F.col("link") != "")
    linked = keep_first(news.where(has_link), ["link"])
    unlinked = distinct_landings(news.where(~has_link | F.col("link").isNull()))
    return linked.select(*cols).unionByName(unlinked.select(*cols))
