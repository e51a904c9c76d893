"""Locations of the tables that the jobs maintain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourcast.session import new_run_dir


@dataclass(frozen=True)
class Store:
    """Folder layout of one deployment: one sub-folder per stored table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def market_history(self) -> str:
        return self.path("market_history")

    @property
    def market_latest(self) -> str:
        return self.path("market_latest")

    @property
    def features_latest(self) -> str:
        return self.path("features_latest")

    @property
    def predictions_latest(self) -> str:
        return self.path("predictions_latest")

    @property
    def predictions_history(self) -> str:
        return self.path("predictions_history")

    @property
    def news_latest(self) -> str:
        return self.path("news_latest")

    @property
    def news_history(self) -> str:
        return self.path("news_history")

    @property
    def run_log(self) -> str:
        return self.path("run_log")

    @property
    def models(self) -> str:
        return self.path("models")


def run_store(spark: SparkSession, name: str) -> Store:
    """A fresh store under the shared folder, for one run of a table-level entry point."""
    return Store(new_run_dir(spark, name))


def stored_history(spark: SparkSession, store: Store) -> DataFrame:
    """The merged market history kept by the ingest jobs and streams (date-partitioned).

    Reports can start from this table instead of re-merging the landed rows;
    filters on ``date`` prune partitions.
    """
    from hourcast.schemas import MARKET_COLUMNS

    return spark.read.parquet(store.market_history).select(*MARKET_COLUMNS, "date")
