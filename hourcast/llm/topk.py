"""The best matches of many queries, kept while their candidates pass by in blocks."""

from __future__ import annotations

import numpy as np

LOWEST = np.iinfo(np.int64).min
LAST_ID = np.iinfo(np.int64).max


class BestMatches:
    """For each query the ``k`` highest scores so far; of equal scores, those with smaller ids.

    ``floor`` holds scores that ``k`` candidates of each query are known to reach.
    """

    def __init__(self, queries: int, k: int, floor: np.ndarray | None = None):
        self.scores = np.full((queries, k), LOWEST)
        self.ids = np.full((queries, k), LAST_ID)
        self.floor = np.full(queries, LOWEST) if floor is None else floor

    def needed(self, queries: np.ndarray | int) -> np.ndarray:
        """The score below which a candidate can't be among the best."""
        return np.maximum(self.scores[queries, -1], self.floor[queries])

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates with the given ids: a row of scores for each query."""
        useful = (scores >= self.needed(queries)[:, None]) & (scores > LOWEST)
        some = useful.any(axis=1)
        queries, scores = queries[some], np.where(useful[some], scores[some], LOWEST)
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))])
        first = np.lexsort((ids, -np.maximum(scores, LOWEST + 1)), axis=1)[:, :k]
        self.scores[queries] = np.take_along_axis(scores, first, axis=1)
        self.ids[queries] = np.take_along_axis(ids, first, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of all matches kept."""
        query, place = np.nonzero(self.scores > LOWEST)
        return query, self.ids[query, place], self.scores[query, place]
