"""Access to the landed tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.conform import resolve_price
from hourcast.schemas import PAYLOAD


class Tables:
    """Lazy readers for the tables under ``data_dir``: ``Tables(spark, d).market_rows``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """A landed table; payload tables are read with their declared schema.

        Market rows may have their price under any of its usual names.
        """
        reader = self.spark.read.schema(PAYLOAD) if name.endswith("_payloads") else self.spark.read
        table = reader.parquet(self.path(name))
        return resolve_price(table) if name == "market_rows" else table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a dimension table that is known to be small, after proving it.

    Reads at most ``max_rows + 1`` rows; a larger table raises instead of
    flooding the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a small dimension table")
    return rows

