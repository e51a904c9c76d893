"""Declared schemas of the landed and stored tables.

Readers bind columns by name and cast into these types; nothing is inferred.
"""

from pyspark.sql import types as T

MARKET = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("mktcap_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("pct_change_1h", T.DoubleType()),
        T.StructField("pct_change_24h", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at_utc", T.TimestampType()),
    ]
)
MARKET_COLUMNS = [f.name for f in MARKET.fields]

# Stored bars; ``date`` is the partition. Rows without a time mark dates that have lost their last bar.
HOURLY_BARS = "crypto string, ts_utc timestamp, price_usd double, mktcap_usd double, volume_24h_usd double, seq bigint, date date"

PAYLOAD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fetched_at_utc", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

NEWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
    ]
)
NEWS_COLUMNS = [f.name for f in NEWS.fields]

INGESTED_NEWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("id", T.StringType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_type", T.StringType()),
        T.StructField("model_name", T.StringType()),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECASTS.fields]
FORECAST_KEYS = ["ts_utc", "crypto", "model_name", "yhat_type"]

PREDICTIONS = T.StructType(
    [
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("crypto", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_type", T.StringType()),
        T.StructField("model_name", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("updated_at_utc", T.TimestampType()),
        T.StructField("market_latest_rows", T.LongType()),
        T.StructField("market_history_rows", T.LongType()),
        T.StructField("predictions_latest_rows", T.LongType()),
        T.StructField("predictions_history_rows", T.LongType()),
        T.StructField("news_latest_rows", T.LongType()),
        T.StructField("news_seen_raw", T.LongType()),
        T.StructField("news_kept", T.LongType()),
        T.StructField("sentiment_enabled", T.BooleanType()),
        T.StructField("elapsed_sec", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

TEST_METRICS = T.StructType(
    [
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
    ]
)

MODEL = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("test_metrics", TEST_METRICS),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

FEATURE_COLUMNS = [
    "crypto",
    "ts_utc",
    "price_usd",
    "return_1h",
    "return_24h",
    "ma_3",
    "ma_6",
    "ma_24",
    "vol_6",
    "vol_24",
]

# The five price features of the pooled next-hour model, in model order.
MODEL_FEATURES = ["price_usd", "return_1h", "ma_3", "ma_6", "vol_6"]
MODEL_TARGET = "return_1h_ahead"

# Assets reported when the market history names none.
DEFAULT_ASSETS = ["BTC", "ETH", "BNB"]
