"""Group vectors around centroids, exactly, without measuring every distance in every round.

A vector remembers in which round it was last compared with all centroids and how
far the second nearest was then. Since all past centroids are kept, that bound is
loosened only by how far each centroid lies from where it was in that round, not by
the sum of its steps in between. Vectors whose own centroid is nearer than the
loosened bound stay; the others are compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.matrices import matrix, products, whole_numbers
from hourcast.llm.work import Workspace

# Distances of whole numbers are exact; only their roots are rounded.
ROUNDING = 1e-9
STATE = "vec_id bigint, vector array<int>, cluster int, distance bigint, compared int, second double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * products(vectors, centroids) + (centroids**2).sum(axis=1)


def displacement(history: list[np.ndarray]) -> np.ndarray:
    """By round and cluster: the furthest that any other centroid lies from its place in that round."""
    moved = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(axis=2, dtype=float))
    others = np.where(np.eye(moved.shape[1], dtype=bool), 0, moved[:, None, :])
    return others.max(axis=2)


def assign(history: list[np.ndarray]):
    """Move vectors to their nearest centroid of the latest round."""
    now, centroids, moved = len(history) - 1, history[-1], displacement(history)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"])
            cluster, compared, second = (batch[c].to_numpy().copy() for c in ("cluster", "compared", "second"))
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            bound = second - moved[compared, cluster]
            open_ = np.flatnonzero(np.sqrt(distance) * (1 + ROUNDING) + ROUNDING >= bound * (1 - ROUNDING))
            if len(open_):
                all_ = squared_distances(vectors[open_], centroids)
                cluster[open_] = all_.argmin(axis=1)
                distance[open_] = all_.min(axis=1)
                all_ = all_.astype(float)
                all_[np.arange(len(open_)), cluster[open_]] = np.inf
                second[open_] = np.sqrt(all_.min(axis=1))
                compared[open_] = now
            columns = [batch["vec_id"], batch["vector"], *map(pa.array, (cluster, distance, compared, second))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "distance", "compared", "second"])

    return nearest


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the rounded-down mean of their vectors; those without vectors stay."""
    sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"sum_{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [s // count for s in total]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    work: Workspace,
    first: Column,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable row, and the final centroids.

    Components become whole numbers, ``floor(scale * x)``, so that results are exact.
    The rows with the smallest ``first`` are the starting centroids, in that order;
    with fewer rows than ``clusters``, there are fewer centroids, and none for no rows.
    In each round every vector joins its nearest centroid, the one with the smaller
    number of equally near ones, and centroids move to the mean of their vectors.
    ``distance`` is squared. Rows are left out whose vector has not exactly
    ``dimensions`` components, or a null, non-finite or immense one. Rows that repeat
    an id or a vector each count.
    """
    usable = vectors.where(F.size(vector) == dimensions).select(
        F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(F.col(vector), scale).alias("vector"), first.alias("first")
    )
    usable = usable.where("vector is not null")
    start = usable.orderBy(F.col("first").asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        return work.spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dimensions), np.int64)
    history = [np.array([r.vector for r in start], np.int64)]
    # Nothing is known yet: a bound of zero makes the first round compare all.
    state = usable.selectExpr("vec_id", "vector", "0 as cluster", "0L as distance", "0 as compared", "0D as second")
    for left in range(rounds, -1, -1):
        before, state = state, work.keep(state.mapInArrow(assign(history), STATE))
        work.drop(before)
        if left:
            history.append(_means(state, history[-1]))
    return state.select("vec_id", "cluster", "distance"), history[-1]
