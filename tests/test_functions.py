import datetime as dt

from pyspark.sql import functions as F

from hourcast import functions as H
from hourcast.operators.news import tag_asset


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_symbol_trims_unicode_space_and_upper_cases(spark):
    got = _one(spark, [" btc\t", " eth\n", "bnb", "", "  ", None, "b t c"], "x string", H.clean_symbol("x"))
    assert got == ["BTC", "ETH", "BNB", None, None, None, "B T C"]


def test_normalize_text_collapses_all_white_space(spark):
    values = ["  a\t\tb  ", "x  y", "l1\nl2\x1cl3", None, "kept <b>markup</b>"]
    got = _one(spark, values, "x string", H.normalize_text("x"))
    assert got == ["a b", "x y", "l1 l2 l3", "", "kept <b>markup</b>"]


def test_stable_id_matches_known_digests(spark):
    df = spark.createDataFrame([("u", "t"), (None, "t"), ("", "t")], "link string, title string")
    got = [r[0] for r in df.select(H.stable_id("link", "title")).collect()]
    assert got == ["59f2e8ed5b8c5be6a8b7b4fe13bde962", "985cea6c628d09dbf2b48e6a83fdd419", "985cea6c628d09dbf2b48e6a83fdd419"]


def test_labels(spark):
    nan = float("nan")
    assert _one(spark, [1.0, -1.0, 0.0, -0.0, None, nan], "y double", H.direction_label("y")) == [
        "UP", "DOWN", "FLAT", "FLAT", None, None,
    ]
    assert _one(spark, [0.2, 0.05, 0.049, -0.05, -0.2, None], "s double", H.sentiment_bucket("s")) == [
        "Positive", "Slightly positive", "Neutral", "Slightly negative", "Negative", None,
    ]
    assert _one(spark, [-2.0, 0.0, 2.0, None], "s double", H.sentiment_index("s")) == [0.0, 50.0, 100.0, None]


def test_signal_strength(spark):
    df = spark.createDataFrame(
        [(0.2, 1.0), (0.25, 1.0), (0.75, 1.0), (0.75, 0.0), (None, 1.0), (0.1, None), (-0.8, 1.0)], "y double, v double"
    )
    got = [r[0] for r in df.select(H.signal_strength("y", "v")).collect()]
    assert got == ["Low", "Medium", "High", "Low", "Low", "Low", "High"]


def test_utc_hour_and_iso_text_ignore_session_zone(spark):
    t = dt.datetime(2025, 10, 26, 8, 59, 59, 999000)
    df = spark.createDataFrame([(t,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = df.select(H.iso_utc_text(H.utc_hour("t")).alias("h"), H.iso_utc_text("t").alias("f")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The DataFrame was built in UTC, so the instant is 08:59:59.999Z.
    assert row["h"] == "2025-10-26T08:00:00Z"
    assert row["f"] == "2025-10-26T08:59:59Z"


def test_tag_asset_rule_order_and_word_edges(spark):
    rules = spark.createDataFrame(
        [(1, "BTC", "bitcoin"), (1, "BTC", "btc"), (2, "ETH", "ethereum"), (2, "ETH", "eth"),
         (3, "BNB", "bnb"), (3, "BNB", "binance"), (3, "BNB", "binance coin"), (3, "BNB", "bnb chain")],
        "priority int, crypto string, keyword string",
    )
    texts = ["ETH beats Bitcoin", "Binance news", "Ethernet", "ébtc", "btc_usd", "BTC/USD", "", "bnb-chain", "binance\\Ecoin"]
    df = spark.createDataFrame([(1, i, t, "") for i, t in enumerate(texts)], "seq long, pos int, title string, summary string")
    got = {r["pos"]: r["crypto"] for r in tag_asset(df, rules).collect()}
    assert [got[i] for i in range(len(texts))] == ["BTC", "BNB", "ALL", "ALL", "ALL", "BTC", "ALL", "BNB", "BNB"]


def test_tag_asset_takes_any_number_of_rules(spark):
    rules = [(i, f"T{i}", f"coin{i} chain" if i % 2 else f"$coin{i}") for i in range(6000)] + [(9000, "NONE", None), (9001, "CUR", "$$")]
    rules = spark.createDataFrame(rules, "priority int, crypto string, keyword string")
    titles = ["Coin5999 Chain rises", "coin5999 rises", "the $coin10, and coin7 chain", "coin10", "pay $$ now"]
    df = spark.createDataFrame([(i, 0, t, "") for i, t in enumerate(titles)], "seq long, pos int, title string, summary string")
    got = {r["seq"]: r["crypto"] for r in tag_asset(df, rules).collect()}
    assert [got[i] for i in range(5)] == ["T5999", "ALL", "T7", "ALL", "CUR"]
