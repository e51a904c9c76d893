import datetime as dt
import math

from pyspark.sql import functions as F

from hourcast.operators import features

UTC = dt.timezone.utc


def ts(h, m=0, s=0, day=1):
    """A UTC timestamp on 2025-01-<day> at h:m:s."""
    return dt.datetime(2025, 1, day, h, m, s)


def rows_of(df, order=None):
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return out


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
        return a == b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def latest_features(bars, snapshot):
    """The feature row of each snapshot asset, looked up in the features of all bars."""
    cutoffs = snapshot.select("crypto", F.col("ts_utc").alias("cutoff")).distinct()
    return features.rows_asof(features.feature_history(bars), cutoffs)


MARKET_DDL = (
    "seq bigint, ts_utc timestamp, crypto string, price_usd double, mktcap_usd double, volume_24h_usd double, "
    "pct_change_1h double, pct_change_24h double, source string, fetched_at_utc timestamp"
)
NEWS_DDL = "seq bigint, ts_utc timestamp, source string, crypto string, title string, link string, sentiment double"


def market_rows(spark, rows):
    """Market rows from (seq, ts, crypto, price) tuples; other columns null."""
    full = [(s, t, c, p, None, None, None, None, "spot_api", t) for s, t, c, p in rows]
    return spark.createDataFrame(full, MARKET_DDL)
