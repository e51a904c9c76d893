"""Exact search for the vectors with the highest inner products.

Every block of candidates becomes a ball tree. A query descends into the ball first
whose vectors could score higher, and leaves out balls that can't reach the score of
its current k-th match. That score is shared: matches found in one block count in the
next, and all tasks start from the k-th scores in a first sample of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.matrices import matrix, products, whole_numbers
from hourcast.llm.topk import LOWEST, BestMatches
from hourcast.llm.work import Workspace

LEAF_ROWS = 256
FIRST_ROWS = 4096
QUERIES_AT_ONCE = 20_000
QUERIES_A_STEP = 1000
ROUNDING = 1e-9
MATCHES = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Nested balls around the rows of a matrix; each ball is halved along its longest extent."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.balls = self._split(vectors, order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]

    def _split(self, vectors: np.ndarray, order: np.ndarray, start: int, end: int) -> tuple:
        """``(start, end, centre, radius, halves)`` for the rows from ``start`` to ``end``, which it puts in order."""
        own = vectors[order[start:end]].astype(float)
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        if end - start <= LEAF_ROWS:
            return start, end, centre, away.max(), ()
        far = own[away.argmax()]
        along = own @ (own[np.linalg.norm(own - far, axis=1).argmax()] - far)
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(along, middle)]
        halves = self._split(vectors, order, start, start + middle), self._split(vectors, order, start + middle, end)
        return start, end, centre, away.max(), halves

    def search(self, ids: np.ndarray, queries: np.ndarray, best: BestMatches) -> None:
        """Offer ``best`` every row that may be among a query's matches; rows with the query's own id are none."""
        lengths = np.linalg.norm(queries, axis=1)

        def bound(ball: tuple, rows: np.ndarray) -> np.ndarray:
            """The highest inner product that the ball's rows could have."""
            _, _, centre, radius, _ = ball
            return queries[rows] @ centre + lengths[rows] * (radius + ROUNDING * (1 + np.linalg.norm(centre)))

        def visit(ball: tuple, rows: np.ndarray, highest: np.ndarray) -> None:
            rows = rows[highest >= best.needed(rows)]
            if not len(rows):
                return
            start, end, _, _, halves = ball
            if not halves:
                scores = products(queries[rows], self.vectors[start:end])
                scores[ids[rows, None] == self.ids[start:end]] = LOWEST
                best.offer(rows, scores, self.ids[start:end])
                return
            left, right = halves
            of_left, of_right = bound(left, rows), bound(right, rows)
            first = of_left >= of_right
            visit(left, rows[first], of_left[first])
            visit(right, rows[~first], of_right[~first])
            visit(right, rows[first], of_right[first])
            visit(left, rows[~first], of_left[~first])

        for at in range(0, len(ids), QUERIES_A_STEP):
            rows = np.arange(at, min(at + QUERIES_A_STEP, len(ids)))
            visit(self.balls, rows, bound(self.balls, rows))


def _collected(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table that is known to be small."""
    rows = table.toArrow()
    return rows["vec_id"].to_numpy(), matrix(rows["vector"].combine_chunks())


def _as_wide(vectors: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or filled up with zeros to ``width``: what lies beyond meets no component."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _search(ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray | None = None):
    """The best matches of all queries among a task's candidates."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(ids), k, floor)
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch["vector"])
                BallTree(batch["vec_id"].to_numpy(), vectors).search(ids, _as_wide(queries, vectors.shape[1]), best)
        query, vec_id, score = best.found()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids[query], vec_id, score))), names=["query_id", "vec_id", "score"])

    return search


def highest_products(
    candidates: DataFrame,
    queries: DataFrame,
    work: Workspace,
    k: int = 10,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the highest inner products for each query.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact; equal
    scores rank by ascending id. A candidate with the query's own id is no match. Fewer
    than ``k`` candidates are all returned. Vectors that are null or empty, have no id, or
    hold a null, non-finite or immense component take no part. Missing components of
    shorter vectors count as zero. Query rows that repeat an id count as one query, with
    the smallest vector; each candidate row counts. Queries go to all tasks in blocks of
    a bounded number, so candidates are never shuffled.
    """

    def usable(table: DataFrame) -> DataFrame:
        whole = table.select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(F.col(vector), scale).alias("vector"))
        return whole.where("vec_id is not null and vector is not null")

    rows = work.keep(usable(candidates))
    asked = work.keep(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    ids, sample = _collected(rows.limit(FIRST_ROWS))
    blocks = -(-asked.count() // QUERIES_AT_ONCE) if len(ids) else 0
    first_rows = BallTree(ids, sample) if blocks else None

    def matches() -> Iterator[DataFrame]:
        for block in range(blocks):
            ids, wanted = _collected(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            first = BestMatches(len(ids), k)
            first_rows.search(ids, _as_wide(wanted, sample.shape[1]), first)
            yield rows.mapInArrow(_search(ids, wanted, k, first.scores[:, -1]), MATCHES)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = work.keep_each(matches(), MATCHES).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
