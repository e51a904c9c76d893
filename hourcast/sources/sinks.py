"""Table sinks: snapshots, append-only logs and keyed upserts into date-partitioned tables.

Plain Parquet has no MERGE. An upsert therefore reads only the partitions that
the batch touches, merges them with the batch, writes the merged partitions to
a staging folder of its own, and swaps them in with a dynamic partition
overwrite; untouched partitions are never rewritten. One writer per table is
assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import utc_date
from hourcast.operators.merge import keep_last
from hourcast.schemas import RUN_LOG
from hourcast.session import path_exists, remove_own_folder


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``; an empty batch leaves an empty table with its schema."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The Parquet table at ``path``; a typed empty table when it does not exist yet."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    return reader.parquet(path)


def append_log(df: DataFrame, path: str, columns: Sequence[str], ts_col: str = "ts_utc") -> bool:
    """Append rows in a fixed column order to a log partitioned by the UTC date of ``ts_col``.

    Existing partitions are never touched; an empty batch writes no files.
    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    out = df.select(*columns, utc_date(ts_col).alias("date"))
    out.write.mode("append").partitionBy("date").parquet(path)
    return True


def replace_dated(df: DataFrame, path: str, sort_within: Sequence[str] | None = None) -> DataFrame:
    """Replace the whole table at ``path`` by ``df``, partitioned by the UTC date of ``ts_utc``; returns it read back."""
    dated = df.withColumn("date", utc_date("ts_utc"))
    write_dates(dated, path, sort_within, mode="static")
    return df.sparkSession.read.schema(dated.schema).parquet(path).select(*df.columns)


def write_dates(df: DataFrame, path: str, sort_within: Sequence[str] | None = None, mode: str = "dynamic") -> None:
    """Replace the ``date`` partitions that ``df`` has rows for (mode static: all); several tasks write a large date."""
    rows = df.hint("rebalance", F.col("date"))
    if sort_within:
        rows = rows.sortWithinPartitions("date", *sort_within)
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("date").parquet(path)


def on_dates(dates: Iterable[dt.date | None]) -> Column:
    """True for rows whose ``date`` is one of ``dates``; as literals, so that a scan skips all other partitions."""
    known = sorted({d for d in dates if d is not None})
    found = F.col("date").between(known[0], known[-1]) & F.col("date").isin(known) if known else F.lit(False)
    return found | F.col("date").isNull() if None in dates else found


def upsert_partitioned(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    ts_col: str = "ts_utc",
    order: str = "seq",
    sort_within: Sequence[str] | None = None,
) -> list[dt.date | None]:
    """Merge ``batch`` into the date-partitioned table at ``path``; the greatest ``order`` wins per key.

    Only the dates the batch touches are read and rewritten; a table that does
    not exist yet is written once. Replaying a batch changes nothing. Returns the
    touched dates, one per calendar day; rows without a time belong to the date ``None``.
    """
    spark = batch.sparkSession
    cols = [c for c in batch.columns if c != "date"]
    staged = batch.select(*cols, utc_date(ts_col).alias("date")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [row["date"] for row in staged.select("date").distinct().collect()]
        if not dates:
            return dates
        if not path_exists(spark, path):
            write_dates(keep_last(staged, [*keys], order), path, sort_within)
            return dates
        existing = read_dates(spark, path, staged.schema, dates)
        merged = keep_last(existing.unionByName(staged), [*keys], order)
        stage_dir = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
        write_dates(merged, stage_dir)
        write_dates(spark.read.schema(staged.schema).parquet(stage_dir), path, sort_within)
        remove_own_folder(spark, stage_dir)
        return dates
    finally:
        staged.unpersist()


def read_dates(spark: SparkSession, path: str, schema: T.StructType | str, dates: Iterable[dt.date | None]) -> DataFrame:
    """The rows of some dates of a date-partitioned table; other partitions are not read."""
    return spark.read.schema(schema).parquet(path).where(on_dates(dates))


def append_run_record(spark: SparkSession, path: str, stage: str, ok: bool | None, **fields) -> None:
    """Append one status record to the run log (an append-only table)."""
    now = dt.datetime.now(dt.timezone.utc)
    record = {f.name: None for f in RUN_LOG.fields}
    record.update(seq=time.time_ns() // 1000, stage=stage, ok=ok, updated_at_utc=now)
    record.update({k: v for k, v in fields.items() if k in record})
    df = spark.createDataFrame([tuple(record[f.name] for f in RUN_LOG.fields)], RUN_LOG)
    df.write.mode("append").parquet(path)
