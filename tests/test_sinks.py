import os

from hourcast.operators import market, merge
from hourcast.schemas import MARKET_COLUMNS, NEWS, NEWS_COLUMNS
from hourcast.sources.csv import detect_separator, scan_csv
from hourcast.sources.sinks import append_log, read_dates, upsert_partitioned, write_snapshot
from tests.helpers import NEWS_DDL, market_rows, ts


def test_upsert_rewrites_only_touched_dates_and_replays_cleanly(spark, scratch):
    path = f"{scratch}/history"
    first = market_rows(spark, [(1, ts(0, day=1), "A", 1.0), (2, ts(0, day=2), "A", 2.0)])
    upsert_partitioned(merge.upsert_market(first), path, ["ts_utc", "crypto"])
    day1 = [f for f in os.listdir(f"{path}/date=2025-01-01") if f.endswith(".parquet")]
    batch = merge.upsert_market(market_rows(spark, [(3, ts(0, day=2), "A", None), (4, ts(5, day=2), "A", 4.0)]))
    upsert_partitioned(batch, path, ["ts_utc", "crypto"])
    once = sorted(tuple(r) for r in spark.read.parquet(path).select(*MARKET_COLUMNS).collect())
    upsert_partitioned(batch, path, ["ts_utc", "crypto"])
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select(*MARKET_COLUMNS).collect())
    assert [(r[0], r[3]) for r in once] == [(1, 1.0), (3, None), (4, 4.0)]
    assert once == twice
    assert [f for f in os.listdir(f"{path}/date=2025-01-01") if f.endswith(".parquet")] == day1


def test_reads_of_touched_dates_skip_all_others(spark, scratch):
    path = f"{scratch}/history"
    rows = merge.upsert_market(market_rows(spark, [(d, ts(0, day=d), "A", float(d)) for d in range(1, 9)] + [(9, None, "A", 9.0)]))
    touched = upsert_partitioned(rows, path, ["ts_utc", "crypto"])
    assert len(touched) == 9 and None in touched
    # A made-up broken file in a date that later batches do not touch.
    with open(f"{path}/date=2025-01-01/part-broken.parquet", "w") as file:
        file.write("not a table")
    late = merge.upsert_market(market_rows(spark, [(10, ts(1, day=8), "A", 1.0), (11, ts(0, day=3), "A", None), (12, None, "A", 2.0)]))
    assert sorted(map(str, upsert_partitioned(late, path, ["ts_utc", "crypto"]))) == ["2025-01-03", "2025-01-08", "None"]
    schema = spark.read.parquet(f"{path}/date=2025-01-08").schema.add("date", "date")
    part = read_dates(spark, path, schema, [ts(0, day=3).date(), ts(0, day=8).date(), None])
    assert sorted(r["seq"] for r in part.collect()) == [8, 10, 11, 12]
    plan = part.where("date IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("PushedFilters")[0]
    assert ">= 2025-01-03" in filters and "<= 2025-01-08" in filters


def test_snapshot_replaces_and_keeps_schema_when_empty(spark, scratch):
    path = f"{scratch}/latest"
    rows = market_rows(spark, [(1, ts(0), "A", 1.0), (2, ts(1), "B", 2.0)])
    write_snapshot(market.latest_per_asset(rows), path)
    write_snapshot(market.latest_per_asset(rows.where("seq = 1")), path)
    assert [r["crypto"] for r in spark.read.parquet(path).collect()] == ["A"]
    write_snapshot(rows.limit(0), path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == MARKET_COLUMNS


def test_append_log_partitions_by_utc_date(spark, scratch):
    path = f"{scratch}/news"
    df = spark.createDataFrame([(1, ts(0), "s", "A", "t", "l", 0.1), (2, None, "s", "A", "t", "l", 0.1)], NEWS_DDL)
    assert append_log(df.where("seq = 1"), path, NEWS_COLUMNS)
    assert not append_log(df.limit(0), path, NEWS_COLUMNS)
    assert append_log(df.where("seq = 2"), path, NEWS_COLUMNS)
    assert append_log(df.where("seq = 1"), path, NEWS_COLUMNS)
    back = spark.read.parquet(path)
    assert back.columns == [*NEWS_COLUMNS, "date"]
    assert sorted((r["seq"], str(r["date"])) for r in back.collect()) == [(1, "2025-01-01"), (1, "2025-01-01"), (2, "None")]


def test_scan_csv_tolerates_exports(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    # Made-up rows for the test: reordered header, ';' separator, quoted fields, both time formats.
    text = (
        'sentiment;link;title;crypto;source;ts_utc;seq\n'
        'NaN;"";"He said ""hi""; twice";BTC;Desk;2025-09-01T00:19:13Z;1\n'
        '0.5;;"two\nlines";;Desk;2025-09-01 00:19:13+00:00;2\n'
        'bad;x;t;ETH;Desk;not a time;3\n'
    )
    with open(f"{scratch}/news.csv", "w") as fh:
        fh.write(text)
    with open(f"{scratch}/empty.csv", "w"):
        pass
    rows = {r["seq"]: r for r in scan_csv(spark, f"{scratch}/news.csv", NEWS).collect()}
    assert rows[1]["sentiment"] is None and rows[1]["link"] == "" and rows[1]["title"] == 'He said "hi"; twice'
    assert rows[2]["link"] is None and rows[2]["title"] == "two\nlines" and rows[2]["crypto"] is None
    assert rows[1]["ts_utc"] == rows[2]["ts_utc"] == ts(0, 19, 13).replace(year=2025, month=9, day=1)
    assert rows[3]["ts_utc"] is None and rows[3]["sentiment"] is None
    assert scan_csv(spark, f"{scratch}/empty.csv", NEWS).count() == 0
    assert scan_csv(spark, f"{scratch}/missing.csv", NEWS).columns == NEWS_COLUMNS
    assert detect_separator("a;b;c") == ";" and detect_separator("a,b") == ","
