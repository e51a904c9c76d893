from pyspark.sql import functions as F

from hourcast.operators import merge, news, reports
from hourcast.operators.sentiment import score_texts
from hourcast.schemas import PAYLOAD
from tests.helpers import NEWS_DDL, close, rows_of, ts

ENTRY_DDL = "seq bigint, pos int, source string, fetched_at_utc timestamp, title string, link string, summary string"


def _entries(spark, links):
    return spark.createDataFrame([(1, i, "s", ts(0), f"t{i}", l, "") for i, l in enumerate(links)], ENTRY_DDL)


def test_new_links_example(spark):
    stored = spark.createDataFrame([("a",)], "link string")
    got = rows_of(news.new_links(_entries(spark, ["a", "b", "b", "", ""]), stored), ["pos"])
    assert [(r["pos"], r["link"]) for r in got] == [(1, "b"), (3, ""), (4, "")]
    rerun = news.new_links(_entries(spark, ["a", "b", "b", "", ""]), stored.unionByName(spark.createDataFrame([("b",)], "link string")))
    assert [r["link"] for r in rerun.collect()] == ["", ""]


def _news(spark, rows):
    return spark.createDataFrame(rows, NEWS_DDL)


def test_dedupe_news_keeps_first_link_and_all_unlinked(spark):
    rows = [
        (3, ts(0), "s", "BTC", "t", "L", 0.1),
        (1, ts(0), "s", "BTC", "t", "L", 0.2),
        (1, ts(0), "s", "BTC", "t", "L", 0.2),
        (2, ts(0), "s", "ALL", "t", "l", 0.3),
        (4, ts(0), "s", "ALL", "t", None, 0.4),
        (5, ts(0), "s", "ALL", "t", None, 0.5),
        (6, ts(0), "s", "ALL", "t", "", 0.6),
        (6, ts(0), "s", "ALL", "t", "", 0.6),
    ]
    got = sorted(r["seq"] for r in merge.dedupe_news(_news(spark, rows)).collect())
    assert got == [1, 2, 4, 5, 6]


def test_news_view_order_of_steps_and_filters(spark):
    nan = float("nan")
    rows = [
        (1, ts(1), "Desk", " btc ", "Bitcoin ETF flows", "L1", 0.5),
        (2, ts(2), "Desk", "ETH", "Ether", "L1", 0.9),
        (3, ts(3), "Desk", "all", "Market wrap", "L3", 0.0),
        (4, None, "ETF Daily", "ETH", "x", "L4", nan),
        (5, ts(5), None, None, None, "L5", -0.3),
    ]
    df = _news(spark, rows)
    assert sorted(r["seq"] for r in news.news_view(df).collect()) == [1, 3]
    assert sorted(r["seq"] for r in news.news_view(df, asset="eth").collect()) == [3, 4]
    assert sorted(r["seq"] for r in news.news_view(df, asset=None, nonzero_only=True).collect()) == [1, 5]
    assert sorted(r["seq"] for r in news.news_view(df, asset=None, q="etf").collect()) == [1, 4]
    assert sorted(r["seq"] for r in news.news_view(df, asset=None, q="$10", literal=True).collect()) == []
    assert [r["sentiment"] for r in news.news_view(df, asset="ETH").where("seq = 4").collect()] == [None]


def test_sentiment_summaries_match_fixture(spark):
    rows = [(i + 1, ts(0), "s", "BTC", "t", f"L{i}", s) for i, s in enumerate([0.5, 0.1, -0.5, None])]
    assets = spark.createDataFrame([("BTC",), ("ETH",)], "crypto string")
    df = _news(spark, rows)
    a4 = {r["crypto"]: r for r in reports.sentiment_summary(df, assets).collect()}
    assert a4["BTC"]["n_scored"] == 3
    assert all(close(a4["BTC"][k], 100 / 3) for k in ("pct_positive", "pct_neutral", "pct_negative"))
    assert close(a4["BTC"]["mean_sentiment"], 0.1 / 3)
    assert a4["ETH"]["n_scored"] == 0 and a4["ETH"]["mean_sentiment"] is None and a4["ETH"]["pct_positive"] is None
    a5 = {r["crypto"]: r for r in reports.filtered_sentiment_summary(news.news_view(df, asset=None), assets).collect()}
    assert a5["BTC"]["n_items"] == 4
    assert all(close(a5["BTC"][k], 25.0) for k in ("pct_positive", "pct_neutral", "pct_negative"))


def test_all_rows_count_for_every_asset(spark):
    rows = [(1, ts(0), "s", "ALL", "t", "a", 0.4), (2, ts(0), "s", "BTC", "t", "b", -0.2), (3, ts(0), "s", "XYZ", "t", "c", 0.9)]
    assets = spark.createDataFrame([("BTC",), ("ETH",)], "crypto string")
    df = _news(spark, rows)
    pairs = sorted((r["asset"], r["seq"]) for r in news.news_for_assets(df, assets).collect())
    assert pairs == [("BTC", 1), ("BTC", 2), ("ETH", 1)]
    s = {r["crypto"]: r for r in reports.sentiment_summary(df, assets).collect()}
    assert s["BTC"]["n_scored"] == 2 and close(s["BTC"]["mean_sentiment"], 0.1)
    assert s["ETH"]["n_scored"] == 1 and close(s["ETH"]["mean_sentiment"], 0.4)


def test_news_for_assets_spread_over_tasks(spark):
    """Few news rows give many result rows, so no single task may write them all."""
    df = _news(spark, [(i, ts(0), "s", "ALL", "t", "a", 0.4) for i in range(400)])
    assets = spark.createDataFrame([(f"A{i}",) for i in range(50)], "crypto string").distinct()
    by_task = news.news_for_assets(df, assets).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in by_task) == 400 * 50
    assert max(r["count"] for r in by_task) < 400 * 50 / 2


def test_histogram_edges(spark):
    scores = [-1.0, -0.95, -0.7, -0.1, 0.0, 0.1, 0.3, 0.99, 1.0, 1.5, None]
    df = spark.createDataFrame([(s,) for s in scores], "sentiment double")
    got = {r["bin"]: r for r in reports.sentiment_histogram(df).collect()}
    assert len(got) == 20 and sum(r["n"] for r in got.values()) == 9
    assert got[1]["n"] == 2 and got[1]["lower"] == -1.0 and got[4]["n"] == 1 and got[4]["lower"] == -0.7
    assert got[10]["n"] == 1 and got[11]["n"] == 1 and got[12]["n"] == 1 and got[14]["n"] == 1
    assert got[20]["n"] == 2 and got[20]["upper"] == 1.0


def test_recent_news_orders_nulls_last(spark):
    rows = [(i, ts(i % 5) if i % 7 else None, "s", "ALL", "t", f"L{i}", 0.1) for i in range(1, 200)]
    got = rows_of(reports.recent_news(_news(spark, rows), 120), ["rank"])
    assert len(got) == 120 and [r["rank"] for r in got] == list(range(1, 121))
    assert got[0]["ts_utc"] == ts(4) and got[0]["seq"] == 4


def test_tone_scorer_rules(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("gain", 0.7)], "token string, valence double")
    texts = [
        (1, "good"),
        (2, "gain"),
        (3, "not good"),
        (4, "very good"),
        (5, "GOOD news today"),
        (6, "good but bad"),
        (7, "good!!"),
        (8, "nothing here"),
        (9, ""),
    ]
    df = spark.createDataFrame(texts, "k int, t string")
    got = {r["k"]: r["sentiment"] for r in score_texts(df, ["k"], "t", lex).collect()}

    def norm(s):
        return round(s / (s * s + 15) ** 0.5, 4)

    assert got[1] == 0.4404 and got[2] == 0.1779
    assert got[3] == norm(1.9 * -0.74)
    assert got[4] == norm(1.9 + 0.293)
    assert got[5] == norm(1.9 + 0.733)
    assert got[6] == norm(1.9 * 0.5 - 2.5 * 1.5)
    assert got[7] == norm(1.9 + 2 * 0.292)
    assert got[8] == 0.0 and got[9] is None


def test_rules_are_looked_up_by_their_rarest_word(spark):
    """Made-up headlines: 'bank' is common, so a rule of two words is found by the other one."""
    titles = ["Bank of Oz up", "bank holiday", "Bank bank", "OZ bank of", "the $x! token", "x", "bank of ozone"]
    entries = spark.createDataFrame([(1, i, "s", ts(0), t, "", "") for i, t in enumerate(titles)], ENTRY_DDL)
    rules = spark.createDataFrame([(1, "OZ", "Bank of Oz"), (2, "X", "$x!"), (3, "P", "!"), (4, "B", "bank")], "priority int, crypto string, keyword string")
    words = entries.select("seq", "pos", F.explode(F.split(F.lower("title"), " ")).alias("_word"))
    index = {r["_rule"]["tag"]: r["_word"] for r in news.rules_by_rarest_word(rules, words).collect()}
    assert index == {"OZ": "oz", "X": "x", "P": "", "B": "bank"}
    got = {r["pos"]: r["crypto"] for r in news.tag_asset(entries, rules).collect()}
    assert [got[i] for i in range(len(titles))] == ["OZ", "B", "B", "B", "X", "ALL", "B"]


def test_ingestion_can_keep_repeated_links_and_do_without_a_word_list(spark, sf001, scratch):
    from hourcast.plans import news as jobs
    from hourcast.plans.store import Store
    from hourcast.sources.tables import Tables

    t, store = Tables(spark, sf001), Store(scratch)
    # The last document is made up and cut off.
    payloads = t.feed_payloads.union(spark.createDataFrame([(-1, "desk", "k", ts(0), "<rss><channel><item>")], PAYLOAD))
    got = jobs.ingest_news_job(spark, payloads, t.news_log, t.keyword_rules, None, store, dedupe_by_link=False)
    docs = jobs.parse_feeds_job(payloads, Store(f"{scratch}/parsed"))
    stats = jobs.ingest_stats(docs, t.news_log).agg(F.sum("seen"), F.count_if("rejected")).first()
    assert got.count() == stats[0] and got.where("sentiment IS NOT NULL").count() == 0
    log = spark.read.parquet(store.run_log).first()
    assert (log["sentiment_enabled"], log["news_seen_raw"], log["news_kept"]) == (False, stats[0], stats[0])
    counted = spark.read.parquet(f"{scratch}/parsed/feed_rejections")
    assert counted.agg(F.sum("rejected")).first()[0] == stats[1] > 0
    assert counted.where("source = 'desk'").first()["rejected"] == 1
    others = jobs.feed_rejections(spark, sf001).collect()
    assert sorted(counted.where("source <> 'desk'").collect()) == sorted(others)
