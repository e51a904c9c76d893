"""Pairs within hash buckets, without ever holding or emitting a whole large bucket.

Buckets beyond ``CELL_ROWS`` rows are cut into parts, and each pair of parts is a
bucket of its own, so that the work spreads over tasks. A task compares rows in
numpy and returns what its links add up to, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import Workspace

CELL_ROWS = 2048


def split_buckets(postings: DataFrame, item: str, work: Workspace) -> DataFrame:
    """``postings`` in bucket order, with large buckets cut up; adds ``side``.

    Rows of a pair of different parts have side 1 and 2 and are only compared
    across; rows with side 0 are compared with all of their bucket.
    """
    large = work.keep(
        postings.groupBy("bucket")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > CELL_ROWS)
        .select("bucket", F.ceil(F.col("rows") / CELL_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64(item), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            F.xxhash64("bucket", F.least("part", other), F.greatest("part", other)).alias("bucket"),
            F.when(F.col("part") == other, 0).when(F.col("part") < other, 1).otherwise(2).alias("side"),
        ),
    )
    others = [c for c in postings.columns if c != "bucket"]
    marked = postings.join(large, "bucket", "left")
    whole = F.array(F.struct(F.col("bucket"), F.lit(0).alias("side")))
    return (
        marked.withColumn("part", part)
        .select(*others, F.inline(F.when(F.col("parts").isNull(), whole).otherwise(cells)))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def whole_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that each one ends with a bucket's last row; lone rows are left out."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        ends = np.flatnonzero(frame["bucket"].to_numpy() != frame["bucket"].iat[-1])
        cut = ends[-1] + 1 if len(ends) else 0
        if cut or (rest and rest[-1]["bucket"].iat[-1] != frame["bucket"].iat[0]):
            yield from _shared(pd.concat([*rest, frame.iloc[:cut]]))
            rest = []
        rest.append(frame.iloc[cut:])
    if rest:
        yield from _shared(pd.concat(rest))


def _shared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    bucket = rows["bucket"].to_numpy()
    same = bucket[1:] == bucket[:-1]
    keep = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    if keep.any():
        yield rows[keep].reset_index(drop=True)


def each_bucket(work_on: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work_on`` for ``mapInPandas`` over sorted buckets: it gets batches of whole buckets."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(frames):
            yield work_on(rows)

    return run


def in_buckets(bucket: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows to compare; rows are in bucket order."""
    left, shift = np.arange(len(bucket)), 0
    while len(left):
        shift += 1
        left = left[left + shift < len(bucket)]
        left = left[bucket[left + shift] == bucket[left]]
        across = (side[left] == 0) | (side[left] != side[left + shift])
        yield left[across], left[across] + shift


class Links:
    """Links between rows of a batch, kept as a forest of smallest row numbers."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            if not len(a):
                return
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(further := self.root[self.root], self.root):
                self.root = further

    def spanning(self, nodes: np.ndarray) -> pd.DataFrame:
        """One link for each linked row, to its group's first row; as many links as rows at most."""
        linked = (self.root != np.arange(len(self.root))) & (nodes != nodes[self.root])
        return pd.DataFrame({"a": nodes[linked], "b": nodes[self.root[linked]]}).drop_duplicates()
