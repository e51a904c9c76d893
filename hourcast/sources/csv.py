"""Reading text-file exports into typed rows.

The separator is detected from the header line; columns bind by header name,
never by position; every value is read as text and cast with ``try_cast``,
so an unreadable value becomes null instead of failing the file. No types are
inferred. A missing or empty file gives a typed empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import nan_to_null
from hourcast.operators.conform import parse_time

# Stand-in for a quoted empty field while parsing, so that '' and null differ.
_EMPTY = "\u0001"
SEPARATORS = [",", ";", "\t", "|"]


def detect_separator(header: str) -> str:
    """The candidate separator that occurs most often in the header line (',' on ties)."""
    counts = {s: header.count(s) for s in SEPARATORS}
    best = max(SEPARATORS, key=lambda s: (counts[s], s == ","))
    return best if counts[best] > 0 else ","


def _header_line(spark: SparkSession, path: str) -> str | None:
    try:
        first = spark.read.text(path).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return first[0][0] if first else None


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of a CSV export with a header; missing, empty or header-only files give no rows."""
    empty = spark.createDataFrame([], schema)
    header = _header_line(spark, path)
    if header is None or header.strip() == "":
        return empty
    raw = (
        spark.read.option("header", True)
        .option("sep", detect_separator(header))
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", _EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    present = {c.strip().lstrip("﻿"): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{present[f.name]}`")
        text = F.when(text == _EMPTY, F.lit("")).otherwise(text)
        if isinstance(f.dataType, T.TimestampType):
            value = F.when(F.trim(text) != "", parse_time(F.trim(text)))
        elif isinstance(f.dataType, T.StringType):
            value = text
        elif isinstance(f.dataType, T.DoubleType):
            value = nan_to_null(F.expr(f"try_cast(nullif(trim(`{present[f.name]}`), '{_EMPTY}') AS double)"))
        else:
            value = F.expr(f"try_cast(nullif(trim(`{present[f.name]}`), '{_EMPTY}') AS {f.dataType.simpleString()})")
        cols.append(value.alias(f.name))
    return raw.select(*cols)
