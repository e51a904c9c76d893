"""Intermediate tables of a job, kept in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read the
table again instead of repeating the job from its start.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hourcast.session import new_run_dir, remove_own_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for one run of one job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._written: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back; its shuffle files are freed."""
        path = f"{self.root}/{len(self._written)}"
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(FREE_SHUFFLES)
            else:
                self.spark.conf.set(FREE_SHUFFLES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written[len(self._written)] = path
        table._workspace_path = path
        return table

    def keep_each(self, parts: Iterable[DataFrame], schema: str) -> DataFrame:
        """Write tables one by one, each before the next is asked for, and return them as one table."""
        paths = [self.keep(part)._workspace_path for part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this workspace wrote and nothing will read again."""
        path = getattr(table, "_workspace_path", None)
        if path in self._written.values():
            remove_own_folder(self.spark, path)
