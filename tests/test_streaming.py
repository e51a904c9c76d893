"""Streams must end with the same tables as their batch twins, across restarts and replays."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from hourcast.operators import market, merge
from hourcast.plans.news import ingest_news_rows
from hourcast.plans.store import Store
from hourcast.schemas import INGESTED_NEWS, PAYLOAD
from hourcast.sources.tables import Tables
from hourcast.streaming import final_bars, jobs
from tests.helpers import market_rows, ts

MODEL = "ridge_hourly_v1"
BAR_COLS = ["crypto", "ts_utc", "price_usd", "mktcap_usd", "volume_24h_usd", "seq"]


def _parts(df, parts):
    """``df`` cut into ``parts`` consecutive ranges of seq (landing order)."""
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    out, lo = [], None
    for hi in [*bounds, None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        out.append(df.where(cond))
        lo = hi
    return out


def _land(part, folder):
    """Land one part as a new file of the landing folder."""
    part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_bars_equal_batch_across_restart(spark, sf001, scratch):
    rows = Tables(spark, sf001).market_rows
    landing = f"{scratch}/landing"
    parts = _parts(rows, 4)
    for p in parts[:2]:
        _land(p, landing)
    store = Store(f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    jobs.stream_hourly_bars_job(spark, landing, store, ckpt)
    # The stream stops here and restarts from its checkpoint once more files land.
    for p in parts[2:]:
        _land(p, landing)
    streamed = jobs.stream_hourly_bars_job(spark, landing, store, ckpt, max_files=1)
    batch = market.hourly_bars(merge.upsert_market(rows)).select(*BAR_COLS)
    assert _same(streamed.select(*BAR_COLS), batch)


def test_replayed_market_batch_changes_nothing(spark, sf001, scratch):
    rows = Tables(spark, sf001).market_rows.limit(2000)
    store = Store(f"{scratch}/store")
    jobs.merge_market_batch(rows, store)
    once = sorted(map(tuple, spark.read.parquet(store.market_history).collect()), key=str)
    jobs.merge_market_batch(rows, store)
    assert once == sorted(map(tuple, spark.read.parquet(store.market_history).collect()), key=str)


def test_stream_news_emits_each_link_once(spark, sf001, scratch):
    t = Tables(spark, sf001)
    payloads = t.feed_payloads
    landing = f"{scratch}/feeds"
    parts = _parts(payloads, 3)
    for p in parts:
        _land(p, landing)
    # The first documents land again later; they must not be processed twice.
    _land(payloads.orderBy("seq").limit(5), landing)
    store = Store(f"{scratch}/store")
    streamed = jobs.stream_news_job(spark, landing, t.news_log, t.keyword_rules, t.lexicon, store, f"{scratch}/ckpt", max_files=1)
    batch = ingest_news_rows(payloads, t.news_log, t.keyword_rules, t.lexicon)
    cols = ["seq", "pos", "ts_utc", "source", "crypto", "title", "link", "id"]
    assert _same(streamed.select(*cols), batch.select(*cols))
    # A replay of the last micro-batch writes its rows once more into its own partition only.
    last = spark.read.parquet(store.news_history).agg(F.max("batch_id")).first()[0]
    jobs.news_batch(parts[2], last - 1, store, t.news_log, t.keyword_rules, t.lexicon)
    assert _same(spark.read.parquet(store.news_history).select(*cols), batch.select(*cols))


def test_stream_forecasts_equal_scoring_the_last_feature_rows(spark, sf001, scratch):
    from hourcast.operators import features as feat
    from hourcast.operators import model as mdl
    from hourcast.sources.models import load_model

    t = Tables(spark, sf001)
    rows = t.market_rows
    landing = f"{scratch}/landing"
    for p in _parts(rows, 3):
        _land(p, landing)
    model = load_model(t.model_store, "ridge_hourly_v1")
    store = Store(f"{scratch}/store")
    got = jobs.stream_forecasts_job(spark, landing, model, store, f"{scratch}/ckpt", max_files=1)
    features = feat.feature_history(market.hourly_bars(merge.upsert_market(rows)))
    last = features.groupBy("crypto").agg(F.max("ts_utc").alias("ts_utc")).join(features, ["crypto", "ts_utc"])
    want = mdl.score_model(last, model).select("ts_utc", "crypto", "yhat", "yhat_type", "model_name")
    a = {r["crypto"]: r for r in got.collect()}
    b = {r["crypto"]: r for r in want.collect()}
    assert set(a) == set(b)
    for k in a:
        assert a[k]["ts_utc"] == b[k]["ts_utc"] and abs(a[k]["yhat"] - b[k]["yhat"]) <= 1e-9 * (1 + abs(b[k]["yhat"]))


def test_streams_drop_bars_and_forecasts_that_a_later_landing_removes(spark, sf001, scratch):
    from hourcast.sources.models import load_model

    model = load_model(Tables(spark, sf001).model_store, MODEL)
    store, landing = Store(f"{scratch}/store"), f"{scratch}/landing"
    _land(market_rows(spark, [(1, ts(0), "A", None)]), landing)
    assert jobs.stream_forecasts_job(spark, landing, model, store, f"{scratch}/ckpt").count() == 0
    _land(market_rows(spark, [(2, ts(0), "A", 1.0), (3, ts(0, day=2), "B", 2.0)]), landing)
    got = jobs.stream_forecasts_job(spark, landing, model, store, f"{scratch}/ckpt")
    assert sorted(r["crypto"] for r in got.collect()) == ["A", "B"]
    _land(market_rows(spark, [(4, ts(0), "A", None)]), landing)
    got = jobs.stream_forecasts_job(spark, landing, model, store, f"{scratch}/ckpt")
    assert [r["crypto"] for r in got.collect()] == ["B"]
    assert [r["crypto"] for r in jobs.stored_bars(spark, store).collect()] == ["B"]


def test_forecasts_read_only_touched_dates_and_kept_bars(spark, scratch):
    """Bars far back can't be read any more, and forecasts equal those from all bars; prices are made up."""
    from hourcast.operators import features as feat
    from hourcast.operators import model as mdl

    rng = random.Random(3)
    model = {"features": ["ma_24", "vol_24"], "weights": [1.0, 5.0], "means": None, "scales": None, "intercept": 0.0, "target": "r", "model_name": "m"}
    store = Store(f"{scratch}/store")
    rows = [(h * 3 + i, ts(h % 24, day=1 + h // 24), a, rng.uniform(1, 9)) for h in range(24 * 12) for i, a in enumerate("ABC") if a != "C" or h % 9 == 0]
    jobs.forecast_batch(market_rows(spark, rows), 0, store, model)
    for day in range(1, 9):
        for table in ("market_history", "hourly_bars"):
            with open(f"{store.path(table)}/date=2025-01-{day:02}/part-broken.parquet", "w") as file:
                file.write("not a table")
    batches = [
        [(2000 + h, ts(h % 24, day=12 + h // 24), "A", rng.uniform(1, 9)) for h in range(30)],
        [(3000 + h, ts(h, day=13), "A", None) for h in range(6)] + [(3100, ts(3, day=11), "B", 4.0)],
        [(3000 + h, ts(h, day=13), "A", None) for h in range(6)],
        [(4000, ts(1, day=9), "B", 77.0), (4001, ts(5, day=14), "C", 2.0), (4002, ts(6, day=14), "new", 1.0)],
    ]
    for number, batch in enumerate(batches, 1):
        rows += batch
        jobs.forecast_batch(market_rows(spark, batch), number, store, model)
    features = feat.feature_history(market.hourly_bars(merge.upsert_market(market_rows(spark, rows))))
    last = features.groupBy("crypto").agg(F.max("ts_utc").alias("ts_utc")).join(features, ["crypto", "ts_utc"])
    want = {r["crypto"]: (r["ts_utc"], r["yhat"]) for r in mdl.score_model(last, model).collect()}
    stored = spark.read.parquet(store.predictions_latest)
    got = {r["crypto"]: (r["ts_utc"], r["yhat"]) for r in stored.collect()}
    assert got.keys() == want.keys() == {"A", "B", "C", "NEW"}
    for crypto, (at, yhat) in want.items():
        assert got[crypto][0] == at and math.isclose(got[crypto][1], yhat, rel_tol=1e-9, abs_tol=1e-12)


def test_kept_bars_are_refilled_when_null_prices_remove_too_many(spark, scratch):
    from hourcast.streaming.recent import KEPT_BARS

    store = Store(f"{scratch}/store")
    model = {"features": ["ma_24"], "weights": [1.0], "means": None, "scales": None, "intercept": 0.0, "target": "r", "model_name": "m"}
    hours = range(24 * 5)
    jobs.forecast_batch(market_rows(spark, [(h, ts(h % 24, day=1 + h // 24), "A", float(h)) for h in hours]), 0, store, model)
    gone = hours[-KEPT_BARS + 10 :]
    jobs.forecast_batch(market_rows(spark, [(500 + h, ts(h % 24, day=1 + h // 24), "A", None) for h in gone]), 1, store, model)
    left = hours[: len(hours) - len(gone)]
    assert [r["yhat"] for r in spark.read.parquet(store.predictions_latest).collect()] == [sum(left[-24:]) / 24]


def test_a_feed_batch_reads_only_the_parts_its_links_fall_into(spark, sf001, scratch):
    """Made-up feeds; all other parts of the link index are broken before the second one lands."""
    t = Tables(spark, sf001)
    store = Store(f"{scratch}/store")

    def land(batch_id, *names):
        items = "".join(f"<item><title>{n}</title><link>http://x/{n}</link></item>" for n in names)
        feed = spark.createDataFrame([(batch_id, "desk", "k", ts(0), f"<rss><channel>{items}</channel></rss>")], PAYLOAD)
        jobs.news_batch(feed, batch_id, store, spark.createDataFrame([("http://x/old",)], "link string"), t.keyword_rules, t.lexicon)
        return sorted(r["title"] for r in spark.read.parquet(store.news_history).collect())

    assert land(1, "old", *"abcdefgh") == list("abcdefgh")
    index = spark.read.parquet(store.path("news_links"))
    part = index.where("link = 'http://x/c'").first()["part"]
    for other in {r["part"] for r in index.collect()} - {part}:
        with open(f"{store.path('news_links')}/part={other}/part-broken.parquet", "w") as file:
            file.write("not a table")
    assert land(2, "c") == list("abcdefgh")


def test_stream_of_known_news_gives_an_empty_typed_table(spark, sf001, scratch):
    t = Tables(spark, sf001)
    # A made-up feed document whose only story is stored already.
    body = "<rss><channel><item><title>Old</title><link>http://x/1</link></item></channel></rss>"
    feed = spark.createDataFrame([(1, "desk", "k", ts(0), body)], PAYLOAD)
    _land(feed, f"{scratch}/feeds")
    known = spark.createDataFrame([("http://x/1",)], "link string")
    got = jobs.stream_news_job(spark, f"{scratch}/feeds", known, t.keyword_rules, t.lexicon, Store(f"{scratch}/s"), f"{scratch}/c")
    assert got.count() == 0 and got.schema == INGESTED_NEWS


def test_a_forecast_that_lands_later_replaces_a_job_forecast(spark, sf001, scratch):
    from hourcast.plans.model import next_seq, seed_prediction_history
    from hourcast.schemas import FORECASTS

    store = Store(f"{scratch}/store")
    assert next_seq(spark, store) == 1
    row = (ts(0), "A", 0.1, "return", "m")
    for seq, yhat in ((50, 0.1), (None, 0.2), (60, 0.3)):
        seq = seq or next_seq(spark, store)
        values = {"seq": seq, "ts_utc": row[0], "crypto": "A", "yhat": yhat, "yhat_type": "return", "model_name": "m"}
        seed_prediction_history(spark.createDataFrame([tuple(values[f.name] for f in FORECASTS.fields)], FORECASTS), store)
        assert [r["yhat"] for r in spark.read.parquet(store.predictions_history).collect()] == [yhat]


def test_final_bars_do_not_depend_on_micro_batches(spark, sf001, scratch):
    rows = Tables(spark, sf001).market_rows
    landed = rows.select("seq", "ts_utc").distinct().toPandas().sort_values("seq")
    newest = landed["ts_utc"].cummax().shift()
    hour_end = landed["ts_utc"].dt.floor("h") + pd.Timedelta("1h")
    late = landed[newest.ffill() >= hour_end + pd.Timedelta("24h")]["seq"].tolist()
    assert len(late) > 20
    closed = landed["ts_utc"].max() - pd.Timedelta("25h")
    timely = rows.where(~F.col("seq").isin(late))
    want = market.hourly_bars(merge.upsert_market(timely)).where(F.col("ts_utc") <= F.lit(closed.to_pydatetime())).select(*BAR_COLS)
    for parts in (1, 4):
        landing, store = f"{scratch}/landing{parts}", Store(f"{scratch}/store{parts}")
        published = set()
        for part in _parts(rows, parts) if parts > 1 else [rows]:
            _land(part, landing)
            got = final_bars.publish_final_bars_job(spark, landing, store, f"{scratch}/ckpt{parts}", max_files=1)
            bars = set(map(tuple, got.collect()))
            assert published <= bars and len(bars) == got.count()
            published = bars
        assert published == set(map(tuple, want.collect()))
        assert sorted(r["seq"] for r in final_bars.late_rows(spark, store).collect()) == sorted(late)
    # The last micro-batch is delivered again, whole and under its own number.
    final_bars.publish_batch(part, parts - 1, store)
    assert set(map(tuple, spark.read.parquet(store.path("final_bars")).select(*BAR_COLS).collect())) == published


def test_an_hour_closes_with_the_first_row_past_its_wait(spark, scratch):
    store = Store(f"{scratch}/store")
    batches = [
        [(1, ts(0), "A", 1.0), (2, ts(23, 59, 59), "B", None), (3, ts(0, day=2), "A", 2.0), (4, None, "A", 3.0)],
        [(5, ts(0, 30), "A", 5.0), (6, ts(1, day=2), None, None), (7, ts(0, 45), "A", 7.0), (1, ts(0), "A", 1.0)],
        [(8, ts(0), "A", 8.0)],
    ]
    bars = []
    for number, batch in enumerate(batches):
        _land(market_rows(spark, batch), f"{scratch}/landing")
        got = final_bars.publish_final_bars_job(spark, f"{scratch}/landing", store, f"{scratch}/ckpt")
        bars.append([(r["crypto"], r["ts_utc"], r["price_usd"]) for r in got.collect()])
    assert bars == [[], [("A", ts(0), 5.0)], [("A", ts(0), 5.0)]]
    assert sorted(r["seq"] for r in final_bars.late_rows(spark, store).collect()) == [7, 8]
