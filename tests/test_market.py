import pandas as pd
import pytest

from hourcast.operators import features, market, merge
from tests.helpers import close, market_rows, rows_of, ts

GAP_SERIES = [(0, 100.0), (1, 110.0), (2, 99.0), (4, 99.0), (5, 108.9), (6, 119.79), (7, 107.811), (8, 107.811)]


def _bars(spark, series=GAP_SERIES, crypto="BTC"):
    return market_rows(spark, [(i + 1, ts(h), crypto, p) for i, (h, p) in enumerate(series)])


def test_features_reach_across_missing_hours(spark):
    bars = market.hourly_bars(merge.upsert_market(_bars(spark)))
    got = rows_of(features.feature_history(bars), ["ts_utc"])
    expected = {
        0: (None, None, None, None),
        1: (0.1, None, None, None),
        2: (-0.1, 103.0, None, None),
        4: (0.0, 102.666667, None, None),
        5: (0.1, 102.3, None, None),
        6: (0.1, 109.23, 106.115, None),
        7: (-0.1, 112.167, 107.416833, 0.098319),
        8: (0.0, 111.804, 107.052, 0.089443),
    }
    assert [r["ts_utc"].hour for r in got] == list(expected)
    for r in got:
        r1, ma3, ma6, vol6 = expected[r["ts_utc"].hour]
        for have, want in ((r["return_1h"], r1), (r["ma_3"], ma3), (r["ma_6"], ma6), (r["vol_6"], vol6)):
            assert close(have, want, 1e-6) if want is not None else have is None
        assert r["return_24h"] is None and r["ma_24"] is None and r["vol_24"] is None


def test_features_match_pandas_rolling_on_real_bars(spark, sf001):
    from hourcast.plans.common import bars as bars_of, tables

    t = tables(spark, sf001)
    got = features.feature_history(bars_of(t)).toPandas().sort_values(["crypto", "ts_utc"])
    frames = []
    for _, g in got.groupby("crypto"):
        p = g["price_usd"]
        r = p / p.shift(1) - 1
        r[p.shift(1) == 0] = float("nan")
        frames.append(
            pd.DataFrame(
                {
                    "return_1h": r,
                    "ma_24": p.rolling(24).mean(),
                    "vol_6": r.rolling(6).std(),
                    "vol_24": r.rolling(24).std(),
                },
                index=g.index,
            )
        )
    want = pd.concat(frames).loc[got.index]
    for c in ["return_1h", "ma_24", "vol_6", "vol_24"]:
        a, b = got[c].astype(float), want[c].astype(float)
        assert (a.isna() == b.isna()).all(), c
        assert ((a - b).abs()[a.notna()] <= 1e-9 * (1 + b.abs()[a.notna()])).all(), c


def test_features_do_not_change_when_later_bars_arrive(spark):
    full = features.feature_history(market.hourly_bars(merge.upsert_market(_bars(spark))))
    early = features.feature_history(market.hourly_bars(merge.upsert_market(_bars(spark, GAP_SERIES[:5]))))
    a = {r["ts_utc"]: r for r in rows_of(full)}
    for r in rows_of(early):
        assert all(close(r[k], a[r["ts_utc"]][k]) for k in r)


def test_live_bar_takes_last_tick_by_time(spark):
    ticks = market_rows(spark, [(1, ts(10, 5), "BTC", 1.0), (2, ts(10, 55), "BTC", 2.0), (3, ts(10, 30), "BTC", 3.0)])
    bars = rows_of(market.hourly_bars(merge.upsert_market(ticks)))
    assert [(b["ts_utc"], b["price_usd"], b["seq"]) for b in bars] == [(ts(10), 2.0, 2)]


def test_null_price_quote_replaces_good_row(spark):
    rows = market_rows(spark, [(1, ts(10), "BTC", 5.0), (2, ts(10), " btc ", None), (2, ts(10), " btc ", None)])
    hist = rows_of(merge.upsert_market(rows))
    assert len(hist) == 1 and hist[0]["price_usd"] is None and hist[0]["crypto"] == "BTC"
    assert market.hourly_bars(merge.upsert_market(rows)).count() == 0


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    from hourcast.sources.tables import Tables

    rows = Tables(spark, sf001).market_rows
    once = merge.upsert_market(rows)
    twice = merge.upsert_market(once.unionByName(rows.limit(500)))
    shuffled = merge.upsert_market(rows.repartition(7, "price_usd"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0


def test_percent_changes_carry_prices_forward(spark):
    series = spark.createDataFrame(
        [("X", ts(h), p) for h, p in enumerate([1.0, None, 2.0, 0.0, 3.0])], "crypto string, ts_utc timestamp, price_usd double"
    )
    got = rows_of(market.percent_changes(series), ["ts_utc"])
    assert [r["pct_change_1h"] for r in got] == [None, 0.0, 100.0, -100.0, None]


def test_realized_returns_cross_segment_edges(spark):
    rows = market_rows(
        spark,
        [(1, ts(10, 0), "A", 1.0), (2, ts(10, 30), "A", 2.0), (3, ts(13, 15), "A", 4.0), (4, ts(13, 20), "A", 0.0),
         (5, ts(14, 0), "A", 5.0), (6, ts(10, 0), "B", 3.0)],
    )
    got = {(r["crypto"], r["ts_utc"]): r["actual_1h_ahead"] for r in rows_of(market.realized_returns(rows))}
    assert got == {
        ("A", ts(10, 0)): 1.0,
        ("A", ts(10, 30)): 1.0,
        ("A", ts(13, 15)): -1.0,
        ("A", ts(13, 20)): None,
        ("A", ts(14, 0)): None,
        ("B", ts(10, 0)): None,
    }


def test_trailing_window_is_inclusive_and_per_asset(spark):
    rows = market_rows(spark, [(1, ts(0), "A", 1.0), (2, ts(4), "A", 1.0), (3, ts(8), "A", None), (4, ts(1), "B", 1.0)])
    with pytest.raises(ValueError):
        market.trailing_window(rows, 4)
    got = rows_of(market.trailing_window(merge.upsert_market(rows), 24), ["crypto", "ts_utc"])
    assert len(got) == 4
    long_rows = market_rows(spark, [(1, ts(0), "A", 1.0), (2, ts(0, day=2), "A", 1.0), (3, ts(1, day=2), "A", 2.0)])
    kept = rows_of(market.trailing_window(long_rows, 24), ["ts_utc"])
    assert [r["seq"] for r in kept] == [2, 3]


def test_market_snapshot_volatility_rules(spark):
    prices = [100.0, 101.0, None, 103.0, 102.0, 104.0, 0.0, 105.0, 106.0]
    rows = market_rows(spark, [(i + 1, ts(i), "A", p) for i, p in enumerate(prices)])
    got = rows_of(market.market_snapshot(merge.upsert_market(rows)))[0]
    assert got["last_price"] == 106.0 and got["rows_in_window"] == 9
    assert close(got["last_return"], 106.0 / 105.0 - 1)
    filled = pd.Series([100.0, 101.0, 101.0, 103.0, 102.0, 104.0, 0.0, 105.0, 106.0])
    r = filled / filled.shift(1) - 1
    r[filled.shift(1) == 0] = float("nan")
    assert close(got["recent_vol"], r.dropna().std())
    few = market_rows(spark, [(i + 1, ts(i), "B", p) for i, p in enumerate([1.0, 2.0, 3.0])])
    assert rows_of(market.market_snapshot(few))[0]["recent_vol"] is None


def test_history_coverage(spark):
    rows = market_rows(spark, [(1, ts(0), "A", 1.0), (2, ts(10, 30), "A", 1.0), (3, None, "A", 1.0)])
    got = rows_of(market.history_coverage(rows))[0]
    assert got["hours_covered"] == 10.5 and got["rows_total"] == 3 and got["rows_in_window"] == 2
    assert got["effective_hours"] == 10


def test_list_assets_sorted_with_default(spark):
    rows = market_rows(spark, [(1, ts(0), " eth", 1.0), (2, ts(0), "BTC", 1.0), (3, ts(0), "ALL", 1.0), (4, ts(0), "", 1.0)])
    assert [(r["crypto"], r["position"]) for r in market.list_assets(rows).collect()] == [("BTC", 1), ("ETH", 2)]
    empty = market_rows(spark, [(1, ts(0), None, 1.0)])
    assert [r["crypto"] for r in market.list_assets(empty).orderBy("position").collect()] == ["BTC", "ETH", "BNB"]


def test_asof_uses_last_bar_not_after_cutoff(spark):
    bars = market.hourly_bars(merge.upsert_market(_bars(spark)))
    snapshot_rows = market_rows(spark, [(99, ts(3, 40), "BTC", 1.0)])
    cutoffs = features.newest_observation_hours(snapshot_rows)
    got = rows_of(features.rows_asof(features.feature_history(bars), cutoffs))
    assert [r["ts_utc"] for r in got] == [ts(2)]


def test_price_comes_from_the_first_known_column(spark):
    from hourcast.operators.conform import resolve_price

    df = spark.createDataFrame([(1.0, 2.0, "A")], "price_usd double, close double, crypto string")
    assert resolve_price(df).first().asDict() == {"price_usd": 2.0, "crypto": "A"}
    assert resolve_price(df.drop("close")).columns == ["price_usd", "crypto"]
    assert resolve_price(df.select("crypto")).columns == ["crypto"]
