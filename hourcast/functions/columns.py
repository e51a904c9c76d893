"""Scalar column helpers.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation. Times are handled through epoch seconds, which makes hour
flooring, dates and ISO text independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four ASCII separators U+001C..U+001F, which is
# what Python's str.isspace accepts (Java regex syntax).
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

_EDGE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_zero(c) -> Column:
    """Null, NaN and plus or minus infinity become 0.0."""
    c = _col(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def clean_symbol(c) -> Column:
    """Trim Unicode white space at both ends and upper-case; '' becomes null."""
    trimmed = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    return F.when(trimmed != "", F.upper(trimmed))


def normalize_text(c) -> Column:
    """Collapse white-space runs to one space and trim; null becomes ''."""
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITE_SPACE + "+", " ")
    return F.trim(collapsed)


def stable_id(link, title) -> Column:
    """Lower-case hex MD5 of link, '||' and title; null parts count as ''."""
    return F.md5(
        F.concat(F.coalesce(_col(link), F.lit("")), F.lit("||"), F.coalesce(_col(title), F.lit("")))
    )


def utc_hour(c) -> Column:
    """Start of the UTC hour of a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_week(c) -> Column:
    """Start of the week of a timestamp: Monday, 00:00 UTC."""
    secs = F.unix_seconds(_col(c))
    # The epoch began on a Thursday, four days before a Monday.
    return F.timestamp_seconds(secs - F.pmod(secs - F.lit(4 * 86400), F.lit(7 * 86400)))


def iso_utc_text(c) -> Column:
    """Render a timestamp as yyyy-MM-ddTHH:mm:ssZ in UTC, dropping fractions."""
    secs = F.unix_seconds(_col(c))
    sod = F.pmod(secs, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        utc_date(c).cast("string"),
        F.lit("T"),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
        F.lit("Z"),
    )


def simple_return(price, previous) -> Column:
    """price / previous - 1; null when either is null or previous is 0."""
    return F.try_divide(_col(price), _col(previous)) - F.lit(1.0)


def direction_label(yhat) -> Column:
    """UP above 0, DOWN below 0, FLAT at 0 or -0, null for null or NaN."""
    y = nan_to_null(yhat)
    return F.when(y > 0, "UP").when(y < 0, "DOWN").when(y == 0, "FLAT")


def signal_strength(yhat, vol) -> Column:
    """Size of a forecast against recent volatility: Low, Medium or High."""
    y = nan_to_null(yhat)
    v = nan_to_null(vol)
    r = F.abs(y) / v
    return (
        F.when(y.isNull() | v.isNull() | (v <= 0), "Low")
        .when(r < 0.25, "Low")
        .when(r < 0.75, "Medium")
        .otherwise("High")
    )


def direction_hit(yhat, actual) -> Column:
    """True if forecast and outcome are both above or both below 0; null when either is null."""
    y, a = _col(yhat), _col(actual)
    return F.when(y.isNotNull() & a.isNotNull(), ((y > 0) & (a > 0)) | ((y < 0) & (a < 0)))


def sentiment_bucket(score) -> Column:
    """Five-level tone label; the first rule that holds wins."""
    s = nan_to_null(score)
    return (
        F.when(s >= 0.20, "Positive")
        .when(s <= -0.20, "Negative")
        .when(s >= 0.05, "Slightly positive")
        .when(s <= -0.05, "Slightly negative")
        .when(s.isNotNull(), "Neutral")
    )


def sentiment_index(score) -> Column:
    """(clamp(s, -1, 1) + 1) * 50; null stays null."""
    s = nan_to_null(score)
    return F.when(s.isNotNull(), (F.greatest(F.least(s, F.lit(1.0)), F.lit(-1.0)) + 1.0) * 50.0)
