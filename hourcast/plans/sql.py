"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes one query's result directly from the landed tables,
registered as views under their table names, with the session time zone set
to UTC. The tests compare the Spark queries with these statements; they are
deliberately written the plain way (windows over whole partitions, no
engineering for scale), as a second, independent statement of the rules.
"""

# White space: Unicode White_Space plus U+001C..U+001F (RE2 syntax).
_WS = r"[\s\x{0B}\x{85}\p{Z}\x{1c}-\x{1f}]"


def _clean(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {t} <> '' THEN upper({t}) END"


def _nn(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


HISTORY_CTE = f"""
history AS (
  SELECT * FROM (
    SELECT seq, ts_utc, {_clean('crypto')} AS crypto, {_nn('price_usd')} AS price_usd,
           {_nn('mktcap_usd')} AS mktcap_usd, {_nn('volume_24h_usd')} AS volume_24h_usd,
           {_nn('pct_change_1h')} AS pct_change_1h, {_nn('pct_change_24h')} AS pct_change_24h,
           source, fetched_at_utc
    FROM market_rows) r
  QUALIFY row_number() OVER (PARTITION BY ts_utc, crypto ORDER BY seq DESC) = 1)"""

BARS_CTE = HISTORY_CTE + """,
bars AS (
  SELECT crypto, h AS ts_utc, price_usd, mktcap_usd, volume_24h_usd, seq FROM (
    SELECT *, date_trunc('hour', ts_utc) AS h FROM history
    WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL AND price_usd IS NOT NULL) b
  QUALIFY row_number() OVER (PARTITION BY crypto, h ORDER BY ts_utc DESC, seq DESC) = 1)"""

FEATURES_CTE = BARS_CTE + """,
ret AS (
  SELECT crypto, ts_utc, price_usd,
    price_usd / nullif(lag(price_usd, 1) OVER w, 0) - 1 AS return_1h,
    price_usd / nullif(lag(price_usd, 24) OVER w, 0) - 1 AS return_24h,
    CASE WHEN count(price_usd) OVER w3 = 3 THEN avg(price_usd) OVER w3 END AS ma_3,
    CASE WHEN count(price_usd) OVER w6 = 6 THEN avg(price_usd) OVER w6 END AS ma_6,
    CASE WHEN count(price_usd) OVER w24 = 24 THEN avg(price_usd) OVER w24 END AS ma_24
  FROM bars
  WINDOW w AS (PARTITION BY crypto ORDER BY ts_utc),
         w3 AS (PARTITION BY crypto ORDER BY ts_utc ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY crypto ORDER BY ts_utc ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w24 AS (PARTITION BY crypto ORDER BY ts_utc ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
feat AS (
  SELECT crypto, ts_utc, price_usd, return_1h, return_24h, ma_3, ma_6, ma_24,
    CASE WHEN count(return_1h) OVER v6 = 6 THEN stddev_samp(return_1h) OVER v6 END AS vol_6,
    CASE WHEN count(return_1h) OVER v24 = 24 THEN stddev_samp(return_1h) OVER v24 END AS vol_24
  FROM ret
  WINDOW v6 AS (PARTITION BY crypto ORDER BY ts_utc ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         v24 AS (PARTITION BY crypto ORDER BY ts_utc ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))"""

PREDICTIONS_CTE = f"""
preds AS (
  SELECT * FROM (
    SELECT seq, ts_utc, {_clean('crypto')} AS crypto, {_nn('yhat')} AS yhat, yhat_type, model_name FROM forecasts) f
  QUALIFY row_number() OVER (PARTITION BY ts_utc, crypto, model_name, yhat_type ORDER BY seq DESC) = 1)"""

REALIZED_CTE = HISTORY_CTE + """,
realized AS (
  SELECT crypto, ts_utc, price_usd, lead(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc) / nullif(price_usd, 0) - 1 AS actual_1h_ahead
  FROM history WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL AND price_usd IS NOT NULL)"""

JOINED_CTE = REALIZED_CTE + "," + PREDICTIONS_CTE + """,
joined AS (
  SELECT p.ts_utc, p.crypto, p.model_name, p.yhat_type, p.yhat, r.actual_1h_ahead
  FROM preds p LEFT JOIN realized r ON p.ts_utc = r.ts_utc AND p.crypto = r.crypto)"""

WINDOWED_CTE = JOINED_CTE + """,
win AS (
  SELECT * FROM (SELECT *, max(ts_utc) OVER (PARTITION BY crypto) AS newest FROM joined
                 WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL) j
  WHERE ts_utc >= newest - INTERVAL 72 HOUR),
evaluated AS (
  SELECT ts_utc, crypto, model_name, yhat_type, yhat, actual_1h_ahead, yhat - actual_1h_ahead AS error,
         (yhat > 0 AND actual_1h_ahead > 0) OR (yhat < 0 AND actual_1h_ahead < 0) AS direction_hit
  FROM win WHERE yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL)"""

ASSETS_CTE = HISTORY_CTE + """,
assets AS (
  SELECT DISTINCT crypto FROM history WHERE crypto IS NOT NULL AND crypto <> 'ALL')"""

NEWS_CTE = f"""
news AS (SELECT DISTINCT ON (seq) seq, ts_utc, source, {_clean('crypto')} AS crypto, title, link,
                {_nn('sentiment')} AS sentiment FROM news_log)"""

VIEW_CTE = f"""
deduped AS (
  SELECT * FROM (SELECT DISTINCT ON (seq) * FROM news_log) d
  WHERE link IS NULL OR link = ''
     OR seq = (SELECT min(seq) FROM news_log n2 WHERE n2.link = d.link)),
view_all AS (SELECT seq, ts_utc, source, {_clean('crypto')} AS crypto, title, link, {_nn('sentiment')} AS sentiment
             FROM deduped)"""


def _tone(count_expr: str, source: str) -> str:
    return f"""
SELECT a.crypto, {count_expr},
  CASE WHEN count(s.sentiment) > 0 THEN avg(s.sentiment) END AS mean_sentiment,
  CASE WHEN count(s.sentiment) > 0 THEN (greatest(least(avg(s.sentiment), 1), -1) + 1) * 50 END AS sentiment_index,
  CASE WHEN count(s.sentiment) = 0 THEN NULL
       WHEN avg(s.sentiment) >= 0.20 THEN 'Positive' WHEN avg(s.sentiment) <= -0.20 THEN 'Negative'
       WHEN avg(s.sentiment) >= 0.05 THEN 'Slightly positive' WHEN avg(s.sentiment) <= -0.05 THEN 'Slightly negative'
       ELSE 'Neutral' END AS bucket,
  CASE WHEN count(s.sentiment) > 0 THEN 100.0 * count(*) FILTER (WHERE s.sentiment > 0.10) / DEN END AS pct_positive,
  CASE WHEN count(s.sentiment) > 0 THEN 100.0 * count(*) FILTER (WHERE s.sentiment BETWEEN -0.10 AND 0.10) / DEN END AS pct_neutral,
  CASE WHEN count(s.sentiment) > 0 THEN 100.0 * count(*) FILTER (WHERE s.sentiment < -0.10) / DEN END AS pct_negative
FROM assets a LEFT JOIN {source} s ON s.crypto = a.crypto OR s.crypto = 'ALL'
GROUP BY a.crypto"""


QUERIES = {
    "normalize_symbols": f"SELECT DISTINCT ON (seq) seq, crypto AS crypto_raw, {_clean('crypto')} AS crypto FROM market_rows",
    "clean_prices": f"""
SELECT * FROM (
  SELECT seq, ts_utc, {_clean('crypto')} AS crypto, {_nn('price_usd')} AS price_usd, {_nn('mktcap_usd')} AS mktcap_usd,
         {_nn('volume_24h_usd')} AS volume_24h_usd, {_nn('pct_change_1h')} AS pct_change_1h,
         {_nn('pct_change_24h')} AS pct_change_24h, source, fetched_at_utc FROM market_rows) r
WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL AND price_usd IS NOT NULL""",
    "upsert_market": f"WITH {HISTORY_CTE} SELECT * FROM history",
    "hourly_bars": f"WITH {BARS_CTE} SELECT * FROM bars",
    "returns": f"WITH {FEATURES_CTE} SELECT crypto, ts_utc, price_usd, return_1h, return_24h FROM feat",
    "moving_averages": f"WITH {FEATURES_CTE} SELECT crypto, ts_utc, price_usd, ma_3, ma_6, ma_24 FROM feat",
    "rolling_volatility": f"WITH {FEATURES_CTE} SELECT crypto, ts_utc, vol_6, vol_24 FROM feat",
    "feature_history": f"WITH {FEATURES_CTE} SELECT * FROM feat",
    "unified_features": f"""WITH {FEATURES_CTE}, {VIEW_CTE}
SELECT f.*, count(v.sentiment) AS n_news, avg(v.sentiment) AS news_tone
FROM feat f LEFT JOIN view_all v ON (v.crypto = f.crypto OR v.crypto = 'ALL') AND v.sentiment IS NOT NULL
  AND v.ts_utc > f.ts_utc - INTERVAL 24 HOUR AND v.ts_utc <= f.ts_utc
GROUP BY ALL""",
    "forward_label": f"""WITH {FEATURES_CTE}
SELECT crypto, ts_utc, return_1h, lead(return_1h) OVER (PARTITION BY crypto ORDER BY ts_utc) AS return_1h_ahead FROM feat""",
    "training_set": f"""WITH {FEATURES_CTE},
lab AS (SELECT *, lead(return_1h) OVER (PARTITION BY crypto ORDER BY ts_utc) AS return_1h_ahead FROM feat)
SELECT ts_utc, crypto, price_usd, return_1h, ma_3, ma_6, vol_6, return_1h_ahead FROM lab
WHERE price_usd IS NOT NULL AND return_1h IS NOT NULL AND ma_3 IS NOT NULL AND ma_6 IS NOT NULL
  AND vol_6 IS NOT NULL AND return_1h_ahead IS NOT NULL""",
    "features_asof": f"""WITH {FEATURES_CTE},
cut AS (
  SELECT crypto, date_trunc('hour', arg_max(ts_utc, seq)) AS cutoff FROM (
    SELECT seq, ts_utc, {_clean('crypto')} AS crypto FROM market_rows) m
  WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL GROUP BY crypto)
SELECT f.* FROM feat f JOIN cut c ON f.crypto = c.crypto AND f.ts_utc <= c.cutoff
QUALIFY row_number() OVER (PARTITION BY f.crypto ORDER BY f.ts_utc DESC) = 1""",
    "latest_per_asset": f"""WITH {HISTORY_CTE}
SELECT * FROM history WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC, seq DESC) = 1""",
    "list_assets": f"""WITH {HISTORY_CTE}
SELECT crypto, CAST(row_number() OVER (ORDER BY crypto) AS INTEGER) AS position
FROM (SELECT DISTINCT crypto FROM history WHERE crypto IS NOT NULL AND crypto <> 'ALL') d""",
    "trailing_window": f"""WITH {HISTORY_CTE}
SELECT seq, ts_utc, crypto, price_usd, mktcap_usd, volume_24h_usd, pct_change_1h, pct_change_24h, source, fetched_at_utc
FROM (SELECT *, max(ts_utc) OVER (PARTITION BY crypto) AS newest FROM history
      WHERE ts_utc IS NOT NULL AND crypto IS NOT NULL) h
WHERE ts_utc >= newest - INTERVAL 72 HOUR""",
    "history_coverage": f"""WITH {HISTORY_CTE},
span AS (SELECT crypto, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS rows_total
         FROM history WHERE crypto IS NOT NULL GROUP BY crypto)
SELECT s.crypto, first_ts, last_ts, epoch(last_ts) / 3600.0 - epoch(first_ts) / 3600.0 AS hours_covered, rows_total,
  (SELECT count(*) FROM history h WHERE h.crypto = s.crypto AND h.ts_utc >= s.last_ts - INTERVAL 72 HOUR) AS rows_in_window,
  CAST(CASE WHEN first_ts IS NULL THEN 72
            ELSE least(72, round_even(epoch(last_ts) / 3600.0 - epoch(first_ts) / 3600.0, 0)) END AS INTEGER) AS effective_hours
FROM span s""",
    "realized_returns": f"WITH {REALIZED_CTE} SELECT * FROM realized",
    "utc_hour": """
SELECT DISTINCT ON (seq) seq, date_trunc('hour', ts_utc) AS hour_utc,
  strftime(date_trunc('hour', ts_utc), '%Y-%m-%dT%H:%M:%SZ') AS hour_text,
  strftime(fetched_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS fetched_text FROM market_rows""",
    "upsert_predictions": f"WITH {PREDICTIONS_CTE} SELECT * FROM preds",
    "join_actuals": f"WITH {JOINED_CTE} SELECT * FROM joined",
    "forecast_errors": f"""WITH {JOINED_CTE}
SELECT ts_utc, crypto, model_name, yhat_type, yhat, actual_1h_ahead, yhat - actual_1h_ahead AS error,
       (yhat > 0 AND actual_1h_ahead > 0) OR (yhat < 0 AND actual_1h_ahead < 0) AS direction_hit
FROM joined WHERE yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL""",
    "evaluate_forecasts": f"WITH {WINDOWED_CTE} SELECT * FROM evaluated",
    "track_record": f"""WITH {WINDOWED_CTE}
SELECT crypto, count(*) AS n_in_window,
  count(*) FILTER (WHERE yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL) AS n_evaluated,
  avg(CASE WHEN (yhat > 0 AND actual_1h_ahead > 0) OR (yhat < 0 AND actual_1h_ahead < 0) THEN 1.0 ELSE 0.0 END)
    FILTER (WHERE yhat IS NOT NULL AND actual_1h_ahead IS NOT NULL) AS hit_rate,
  avg(abs(yhat - actual_1h_ahead)) AS mae
FROM win GROUP BY crypto""",
    "recent_evaluations": f"""WITH {WINDOWED_CTE}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC, model_name ASC NULLS LAST,
                                    yhat_type ASC NULLS LAST) AS INTEGER) AS rank FROM evaluated) e
WHERE rank <= 20""",
    "direction_label": f"""
SELECT DISTINCT ON (seq) seq, {_nn('yhat')} AS yhat,
  CASE WHEN yhat > 0 AND NOT isnan(yhat) THEN 'UP' WHEN yhat < 0 THEN 'DOWN' WHEN yhat = 0 THEN 'FLAT' END AS direction
FROM forecasts""",
    "signal_strength": f"""WITH {FEATURES_CTE}, {PREDICTIONS_CTE}
SELECT p.ts_utc, p.crypto, p.model_name, p.yhat_type, p.yhat, f.vol_6,
  CASE WHEN p.yhat IS NULL OR f.vol_6 IS NULL OR f.vol_6 <= 0 THEN 'Low'
       WHEN abs(p.yhat) / f.vol_6 < 0.25 THEN 'Low' WHEN abs(p.yhat) / f.vol_6 < 0.75 THEN 'Medium' ELSE 'High' END AS strength
FROM preds p JOIN feat f ON p.ts_utc = f.ts_utc AND p.crypto = f.crypto""",
    "sentiment_bucket": f"""WITH {NEWS_CTE}
SELECT seq, sentiment, CASE WHEN sentiment >= 0.20 THEN 'Positive' WHEN sentiment <= -0.20 THEN 'Negative'
  WHEN sentiment >= 0.05 THEN 'Slightly positive' WHEN sentiment <= -0.05 THEN 'Slightly negative'
  WHEN sentiment IS NOT NULL THEN 'Neutral' END AS bucket FROM news""",
    "sentiment_index": f"""WITH {NEWS_CTE}
SELECT seq, sentiment, CASE WHEN sentiment IS NOT NULL THEN (greatest(least(sentiment, 1), -1) + 1) * 50 END
  AS sentiment_index FROM news""",
    "filter_nonzero_sentiment": """
SELECT DISTINCT ON (seq) * FROM news_log WHERE sentiment IS NOT NULL AND NOT isnan(sentiment) AND sentiment <> 0""",
    "dedupe_news": f"WITH {VIEW_CTE} SELECT * FROM deduped",
    "filter_asset": f"WITH {NEWS_CTE} SELECT * FROM news WHERE crypto IN ('BTC', 'ALL')",
    "search_news": """
SELECT DISTINCT ON (seq) * FROM news_log
WHERE regexp_matches(lower(coalesce(title, '')), 'bitcoin|etf') OR regexp_matches(lower(coalesce(source, '')), 'bitcoin|etf')""",
    "news_view": f"WITH {VIEW_CTE} SELECT * FROM view_all WHERE crypto IN ('BTC', 'ALL')",
    "recent_news": f"""WITH {VIEW_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY ts_utc DESC NULLS LAST, seq ASC) AS INTEGER) AS rank
FROM view_all WHERE crypto IN ('BTC', 'ALL') ORDER BY rank LIMIT 120""",
    "news_for_assets": f"""WITH {ASSETS_CTE}, {NEWS_CTE}
SELECT a.crypto AS asset, n.seq, n.crypto, n.sentiment FROM assets a JOIN news n ON n.crypto = a.crypto OR n.crypto = 'ALL'""",
    "sentiment_summary": f"WITH {ASSETS_CTE}, {NEWS_CTE}, scored AS (SELECT * FROM news WHERE sentiment IS NOT NULL)"
    + _tone("count(s.sentiment) AS n_scored", "scored").replace("DEN", "count(s.sentiment)"),
    "filtered_sentiment_summary": f"WITH {ASSETS_CTE}, {VIEW_CTE}"
    + _tone("count(s.seq) AS n_items", "view_all").replace("DEN", "count(s.seq)"),
    "sentiment_histogram": f"""WITH {VIEW_CTE},
s AS (SELECT sentiment FROM view_all WHERE sentiment BETWEEN -1 AND 1),
b AS (SELECT CAST(range AS INTEGER) AS bin, CAST(range - 11 AS DOUBLE) / 10 AS lower, CAST(range - 10 AS DOUBLE) / 10 AS upper
      FROM range(1, 21))
SELECT b.bin, b.lower, b.upper,
  (SELECT count(*) FROM s WHERE s.sentiment >= b.lower AND (s.sentiment < b.upper OR (b.bin = 20 AND s.sentiment = 1))) AS n
FROM b""",
    "split_train_test": f"""WITH {FEATURES_CTE},
lab AS (SELECT *, lead(return_1h) OVER (PARTITION BY crypto ORDER BY ts_utc) AS return_1h_ahead FROM feat)
SELECT crypto, ts_utc,
  ('0x' || substr(md5('42|' || crypto || '|' || strftime(ts_utc, '%Y-%m-%dT%H:%M:%SZ')), 1, 8))::UBIGINT % 100 < 20 AS is_test
FROM lab WHERE price_usd IS NOT NULL AND return_1h IS NOT NULL AND ma_3 IS NOT NULL AND ma_6 IS NOT NULL
  AND vol_6 IS NOT NULL AND return_1h_ahead IS NOT NULL""",
    "run_health": f"""WITH {HISTORY_CTE}, {PREDICTIONS_CTE}
SELECT 'table' AS kind, 'market_history' AS name, (SELECT count(*) FROM history) AS row_count,
       NULL::TIMESTAMPTZ AS last_run_utc, NULL AS status
UNION ALL SELECT 'table', 'predictions_history', (SELECT count(*) FROM preds), NULL, NULL
UNION ALL SELECT 'table', 'news_history', (SELECT count(DISTINCT seq) FROM news_log), NULL, NULL
UNION ALL
SELECT 'stage', stage, n, coalesce(updated_at_utc, ts_utc),
  CASE WHEN ok THEN 'OK' WHEN NOT ok THEN 'FAILED' ELSE 'UPDATED' END
FROM (SELECT *, count(*) OVER (PARTITION BY stage) AS n FROM run_log)
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY seq DESC) = 1""",
}
