"""Decoders checked against independent parses with Python's json and xml modules."""

import json
import xml.etree.ElementTree as ET

from pyspark.sql import Observation
from pyspark.sql import functions as F

from hourcast.schemas import PAYLOAD
from hourcast.sources import feeds, payloads
from hourcast.sources.tables import Tables

ATOM = "{http://www.w3.org/2005/Atom}"


def _distinct_payloads(t, name):
    pdf = t.read(name).toPandas().drop_duplicates("seq")
    return pdf


def _json_object(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def test_decode_quotes_matches_python_json(spark, sf001):
    t = Tables(spark, sf001)
    symbols = {r["provider_id"]: r["crypto"] for r in t.symbols.collect()}
    want = set()
    for r in _distinct_payloads(t, "quote_payloads").itertuples():
        doc = _json_object(r.body)
        if doc is None or "status" in doc:
            continue
        for pid in dict.fromkeys(p.strip() for p in r.key.split(",")):
            if pid not in symbols:
                continue
            q = doc.get(pid) or {}
            want.add((r.seq, symbols[pid], q.get("usd"), q.get("usd_market_cap")))
    got = {(x["seq"], x["crypto"], x["price_usd"], x["mktcap_usd"]) for x in payloads.decode_quotes(t.quote_payloads, t.symbols).collect()}
    assert got == want


def test_decode_quotes_failures(spark):
    # Made-up payloads for the test, including an error body and a truncated one.
    rows = [
        (1, "api", "bitcoin,ethereum,unlisted", None, '{"bitcoin": {"usd": 1.5}, "ethereum": {"usd": null}}'),
        (2, "api", "bitcoin", None, '{"status": {"error_code": 429}}'),
        (3, "api", "bitcoin", None, '{"bitcoin": {"usd": 2'),
        (4, "api", "bitcoin", None, None),
        (5, "api", "bitcoin", None, "{}"),
    ]
    p = spark.createDataFrame(rows, "seq bigint, source string, key string, fetched_at_utc timestamp, body string")
    s = spark.createDataFrame([("BTC", "bitcoin", "Bitcoin"), ("ETH", "ethereum", "Ether")], "crypto string, provider_id string, name string")
    got = sorted((r["seq"], r["crypto"], r["price_usd"]) for r in payloads.decode_quotes(p, s).collect())
    assert got == [(1, "BTC", 1.5), (1, "ETH", None), (5, "BTC", None)]
    stats = payloads.quote_fetch_stats(p).first()
    fetches = Observation()
    payloads.decode_quotes(p, s, fetches).collect()
    assert fetches.get == {"payloads": stats["payloads"], "failed": stats["failed"]}
    assert (stats["payloads"], stats["failed"]) == (5, 3)


def test_decode_market_chart_matches_python_json(spark, sf001):
    t = Tables(spark, sf001)
    want = {}
    for r in _distinct_payloads(t, "chart_payloads").itertuples():
        doc = _json_object(r.body)
        if doc is None or not isinstance(doc.get("prices"), list):
            continue
        caps = doc.get("market_caps") or []
        for i, (ms, price) in enumerate(doc["prices"]):
            cap = [c[1] for c in caps if c[0] == ms]
            want[(r.seq, i)] = (int(ms), price, cap[-1] if cap else None)
    got = {
        (x["seq"], x["pos"]): (x["ms"], x["price"], x["mktcap"])
        for x in payloads.align_chart_series(t.chart_payloads).collect()
    }
    assert got == want
    assert payloads.decode_market_chart(t.chart_payloads).count() == len(want)


def test_chart_alignment_is_exact_to_the_millisecond(spark):
    # Made-up chart payloads for the test; the second is an error body.
    body = json.dumps(
        {"prices": [[1000, 1.0], [2000, 2.0], [3000, None]],
         "market_caps": [[1000, 10.0], [1000, 11.0], [2001, 20.0]],
         "total_volumes": [[2000, None], [3000, 30.0]]}
    )
    p = spark.createDataFrame([(1, "c", "x", None, body), (2, "c", "y", None, '{"error": "x"}')],
                              "seq bigint, source string, key string, fetched_at_utc timestamp, body string")
    got = [(r["pos"], r["price"], r["mktcap"], r["volume"]) for r in payloads.align_chart_series(p).orderBy("pos").collect()]
    assert got == [(0, 1.0, 11.0, None), (1, 2.0, None, None), (2, None, None, 30.0)]


def _py_feed(body):
    if body is None or body.strip() == "":
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    out = []
    if root.tag == "rss":
        channel = root.find("channel")
        if channel is None:
            return None
        for item in channel.findall("item"):
            out.append(tuple(item.findtext(k) or "" for k in ("title", "link", "description")))
    elif root.tag == f"{ATOM}feed":
        for e in root.findall(f"{ATOM}entry"):
            links = e.findall(f"{ATOM}link")
            pick = [l for l in links if l.get("rel") in (None, "alternate")] or links
            href = (pick[0].get("href") or "") if pick else ""
            summary = e.find(f"{ATOM}summary")
            summary = summary if summary is not None else e.find(f"{ATOM}content")
            out.append((e.findtext(f"{ATOM}title") or "", href, (summary.text or "") if summary is not None else ""))
    else:
        return None
    return out


def test_parse_feeds_matches_python_xml(spark, sf001):
    t = Tables(spark, sf001)
    want, rejected = {}, set()
    for r in _distinct_payloads(t, "feed_payloads").itertuples():
        items = _py_feed(r.body)
        if items is None:
            rejected.add(r.seq)
            continue
        for i, item in enumerate(items):
            want[(r.seq, i)] = item
    got = {(x["seq"], x["pos"]): (x["title"], x["link"], x["summary"]) for x in feeds.parse_feeds(t.feed_payloads).collect()}
    assert got == want
    docs = feeds.parsed_documents(t.feed_payloads)
    assert {r["seq"] for r in docs.where("rejected").collect()} == rejected


def test_parse_feeds_odd_documents(spark):
    # Made-up feed documents for the test: truncated XML, an HTML error page, empty bodies.
    docs = [
        (1, '<?xml version="1.0"?><rss version="2.0"><channel><item><title>  A\t&amp; B </title></item>'
            '<item><link>l2</link><description>&lt;p&gt;x</description></item></channel></rss>'),
        (2, '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>t</title><link rel="self" href="s"/>'
            '<link href="h"/><content>c</content></entry></feed>'),
        (3, "<rss><channel><item><title>cut"),
        (4, "<html><body>503</body></html>"),
        (5, ""),
        (6, None),
        (7, "<rss><channel><title>no items</title></channel></rss>"),
    ]
    p = spark.createDataFrame([(s, "src", "k", None, b) for s, b in docs],
                              "seq bigint, source string, key string, fetched_at_utc timestamp, body string")
    got = [(r["seq"], r["pos"], r["title"], r["link"], r["summary"]) for r in feeds.parse_feeds(p).orderBy("seq", "pos").collect()]
    assert got == [(1, 0, "  A\t& B ", "", ""), (1, 1, "", "l2", "<p>x"), (2, 0, "t", "h", "c")]
    rejected = sorted(r["seq"] for r in feeds.parsed_documents(p).where("rejected").collect())
    assert rejected == [3, 4, 5, 6]


def test_long_charts_match_in_one_pass_over_each_payload(spark):
    """A made-up chart of 60,000 points, whose caps come in reverse with one millisecond given twice."""
    n = 60_000
    prices = [[i * 10, float(i)] for i in range(n)]
    caps = [[i * 10, i + 0.5] for i in reversed(range(0, n, 2))] + [[0, 7.0]]
    body = json.dumps({"prices": prices, "market_caps": caps, "total_volumes": [[5, 1.0]]})
    table = spark.createDataFrame([(1, "api", "coin", None, body)], PAYLOAD)
    points = payloads.align_chart_series(table)
    assert str(points._jdf.queryExecution().executedPlan()).count("Exchange") == 1
    got = points.agg(F.count("*"), F.count("mktcap"), F.sum("mktcap"), F.count("volume")).first()
    assert tuple(got) == (n, n // 2, sum(i + 0.5 for i in range(2, n, 2)) + 7.0, 0)
    assert points.where("ms = 0").first()["mktcap"] == 7.0
