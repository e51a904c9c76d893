from hourcast.operators import evaluation
from tests.helpers import close, rows_of, ts

JOINED = "ts_utc timestamp, crypto string, model_name string, yhat_type string, yhat double, actual_1h_ahead double"


def test_errors_hits_and_track_record(spark):
    pairs = [(1.0, 2.0), (-1.0, -2.0), (0.0, 0.0), (1.0, -1.0), (1.0, None)]
    rows = [(ts(i), "BTC", "m", "r", y, a) for i, (y, a) in enumerate(pairs)]
    df = spark.createDataFrame(rows, JOINED)
    errs = rows_of(evaluation.forecast_errors(df), ["ts_utc"])
    assert [r["direction_hit"] for r in errs] == [True, True, False, False]
    rec = evaluation.track_record(df).first()
    assert (rec["n_in_window"], rec["n_evaluated"]) == (5, 4) and close(rec["hit_rate"], 0.5) and close(rec["mae"], 1.0)


def test_window_anchor_includes_unevaluated_forecasts(spark):
    rows = [(ts(0), "A", "m", "r", 1.0, 1.0), (ts(0, day=5), "A", "m", "r", 1.0, None)]
    df = spark.createDataFrame(rows, JOINED)
    assert evaluation.evaluate_forecasts(df, 72).count() == 0
    rec = evaluation.track_record(df, 72).first()
    assert rec["n_in_window"] == 1 and rec["n_evaluated"] == 0 and rec["hit_rate"] is None


def test_recent_evaluations_top_twenty(spark):
    rows = [(ts(i % 24, day=1 + i // 24), "A", "m", "r", 1.0, 1.0) for i in range(30)]
    rows += [(ts(0), "B", "m", "r", 1.0, 1.0)]
    ev = evaluation.forecast_errors(spark.createDataFrame(rows, JOINED))
    got = rows_of(evaluation.recent_evaluations(ev), ["crypto", "rank"])
    assert [r["rank"] for r in got if r["crypto"] == "A"] == list(range(1, 21))
    assert len([r for r in got if r["crypto"] == "B"]) == 1
    a = [r for r in got if r["crypto"] == "A"]
    assert a[0]["ts_utc"] > a[-1]["ts_utc"]


def test_model_track_record_splits_pooled_counts(spark):
    rows = [(ts(0), "A", "m1", "r", 1.0, 2.0), (ts(1), "A", "m2", "r", -1.0, 2.0), (ts(2), "A", "m2", "r", 1.0, None)]
    df = spark.createDataFrame(rows, JOINED)
    per = {r["model_name"]: r for r in evaluation.track_record(df, by=("crypto", "model_name")).collect()}
    assert (per["m1"]["n_evaluated"], per["m1"]["hit_rate"]) == (1, 1.0)
    assert (per["m2"]["n_in_window"], per["m2"]["n_evaluated"], per["m2"]["hit_rate"]) == (2, 1, 0.0)
    pooled = evaluation.track_record(df).first()
    assert pooled["n_in_window"] == 3 and pooled["n_evaluated"] == 2


def test_source_counts(spark):
    from hourcast.sources.feeds import count_rejected, parsed_documents
    from hourcast.sources.payloads import quote_fetch_stats

    # Made-up landed payloads: one good, one rate-limited, one truncated, one repeated.
    ddl = "seq bigint, source string, key string, fetched_at_utc timestamp, body string"
    q = spark.createDataFrame(
        [(1, "api", "x", None, '{"x": {"usd": 1}}'), (2, "api", "x", None, '{"status": {}}'),
         (3, "api", "x", None, '{"x": '), (1, "api", "x", None, '{"x": {"usd": 1}}')], ddl)
    r = quote_fetch_stats(q).first()
    assert (r["payloads"], r["failed"]) == (3, 2)
    f = spark.createDataFrame([(1, "feed", "k", None, "<rss><channel></channel></rss>"), (2, "feed", "k", None, "<html/>")], ddl)
    r = count_rejected(parsed_documents(f)).first()
    assert (r["documents"], r["rejected"]) == (2, 1)
