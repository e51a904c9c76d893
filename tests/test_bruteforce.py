"""Queries without reference SQL, checked against plain-Python versions over the real tables."""

import datetime as dt
import json
import math

import pandas as pd

from hourcast.operators import market, merge
from hourcast.plans.payloads import backfill_series
from hourcast.sources.tables import Tables


def _clean(s):
    if s is None:
        return None
    s = s.strip().upper()
    return s or None


def _nan(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _pct(a, b):
    if a is None or b is None or b == 0:
        return None
    return 100.0 * (a / b - 1)


def test_backfill_series_matches_python(spark, sf001):
    t = Tables(spark, sf001)
    symbols = {r["provider_id"]: r["crypto"] for r in t.symbols.collect()}
    best = {}
    for r in t.chart_payloads.toPandas().itertuples():
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("prices"), list) or not doc["prices"]:
            continue
        if r.key in symbols and (r.key not in best or r.seq > best[r.key][0]):
            best[r.key] = (r.seq, doc)
    want = {}
    for key, (seq, doc) in best.items():
        hours = {}
        for pos, pair in enumerate(doc["prices"]):
            ms = int(pair[0])
            hours[ms // 3_600_000] = (pos, pair[1] if len(pair) > 1 else None)
        ordered = sorted(hours)
        filled, last = [], None
        for h in ordered:
            p = hours[h][1]
            last = p if p is not None else last
            filled.append(last)
        for i, h in enumerate(ordered):
            p1 = _pct(filled[i], filled[i - 1]) if i >= 1 else None
            p24 = _pct(filled[i], filled[i - 24]) if i >= 24 else None
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(hours=h)
            want[(symbols[key], ts)] = (hours[h][1], p1, p24)
    got = {
        (r["crypto"], r["ts_utc"]): (r["price_usd"], r["pct_change_1h"], r["pct_change_24h"])
        for r in backfill_series(t.chart_payloads, t.symbols).collect()
    }
    assert set(got) == set(want)
    for k, (price, p1, p24) in want.items():
        g = got[k]
        assert g[0] == price
        for a, b in ((g[1], p1), (g[2], p24)):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_market_snapshot_matches_pandas(spark, sf001):
    t = Tables(spark, sf001)
    pdf = t.market_rows.toPandas()
    pdf["crypto"] = pdf["crypto"].map(_clean)
    pdf["price_usd"] = pdf["price_usd"].map(_nan)
    pdf["ts_utc"] = pdf["ts_utc"].dt.tz_localize(None) if pdf["ts_utc"].dt.tz is not None else pdf["ts_utc"]
    hist = pdf.sort_values("seq").groupby(["ts_utc", "crypto"], dropna=False).tail(1)
    hist = hist[hist["ts_utc"].notna() & hist["crypto"].notna()]
    want = {}
    for crypto, g in hist.groupby("crypto"):
        g = g.sort_values("ts_utc")
        g = g[g["ts_utc"] >= g["ts_utc"].max() - pd.Timedelta(hours=72)]
        prices = [_nan(p) for p in g["price_usd"].astype(object)]
        last, prev = prices[-1], (prices[-2] if len(prices) > 1 else None)
        filled, cur = [], None
        for p in prices:
            cur = p if p is not None else cur
            filled.append(cur)
        r = [None] + [
            None if a is None or b is None or b == 0 else a / b - 1 for a, b in zip(filled[1:], filled[:-1])
        ]
        recent = [x for x in r[-12:] if x is not None]
        n_all = sum(x is not None for x in r)
        vol = pd.Series(recent).std() if n_all >= 6 and len(recent) >= 2 else None
        ret = None if last is None or prev is None or prev == 0 else last / prev - 1
        want[crypto] = (g["ts_utc"].iloc[-1].to_pydatetime(), last, ret, vol, len(g))
    got = {
        r["crypto"]: (r["last_ts"], r["last_price"], r["last_return"], r["recent_vol"], r["rows_in_window"])
        for r in market.market_snapshot(merge.upsert_market(t.market_rows)).collect()
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and g[1] == w[1] and g[4] == w[4]
        for a, b in ((g[2], w[2]), (g[3], w[3])):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_ingest_news_rows_match_python(spark, sf001):
    import hashlib
    import re

    from hourcast.plans.news import ingest_news_rows
    from tests.test_sources import _py_feed

    t = Tables(spark, sf001)

    def norm(s):
        return " ".join((s or "").split())

    stored = {norm(r["link"]) for r in t.news_log.select("link").collect() if r["link"] is not None}
    rules = sorted((r["priority"], r["crypto"], r["keyword"]) for r in t.keyword_rules.collect())
    docs = t.feed_payloads.toPandas().drop_duplicates("seq").sort_values("seq")
    seen, want = set(), set()
    for d in docs.itertuples():
        items = _py_feed(d.body)
        if items is None:
            continue
        for pos, (title, link, summary) in enumerate(items[:50]):
            title, link, summary = norm(title), norm(link), norm(summary)
            if link != "":
                if link in stored or link in seen:
                    continue
                seen.add(link)
            text = f"{title} {summary}".lower()
            tag = next(
                (c for _, c, k in rules if re.search(rf"(?<!\w){re.escape(k.lower())}(?!\w)", text)), "ALL"
            )
            ident = hashlib.md5(f"{link}||{title}".encode()).hexdigest()
            ts = d.fetched_at_utc.tz_localize(None) if d.fetched_at_utc.tzinfo else d.fetched_at_utc
            want.add((d.seq, pos, ts.to_pydatetime(), d.source, tag, title, link, ident))
    rows = ingest_news_rows(t.feed_payloads, t.news_log, t.keyword_rules, t.lexicon).collect()
    got = {(r["seq"], r["pos"], r["ts_utc"], r["source"], r["crypto"], r["title"], r["link"], r["id"]) for r in rows}
    assert got == want
    assert all(r["sentiment"] is not None and -1 <= r["sentiment"] <= 1 for r in rows)
