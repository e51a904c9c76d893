"""Rank documents for short queries by the weighted terms they share, exactly.

A document is a vector of impacts, one for each term that some query asks for. Documents
are ordered by the length of that vector and searched in buckets of similar length. By the
Cauchy-Schwarz inequality, no document of a bucket scores higher for a query than its
longest vector times that of the query, so short buckets are passed over. Inside a bucket,
the highest impact of each term bounds what the terms can add: documents without any of
the stronger terms are left out. What remains is scored exactly in whole numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from hourcast.llm.topk import BestMatches
from hourcast.llm.work import Workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
QUERY_TERMS_AT_ONCE = 500_000
FIRST_DOCUMENTS = 20_000
ROUNDING = 1e-9
COUNTS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
MATCHES = "item_id bigint, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[str]:
    """Runs of letters, digits and signs beyond ASCII, with A to Z lower-cased."""
    return TERM.findall((text or "").translate(LOWER))


@F.pandas_udf(ArrayType(StringType()))
def distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(set(terms_of(t))))


def _count_terms(numbers: dict[str, int]):
    """The length of each text in terms, and how often it has each of the numbered terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                own = [(numbers[t], c) for t, c in Counter(words).items() if t in numbers]
                terms += [t for t, _ in own]
                counts += [c for _, c in own]
                lengths.append(len(words))
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"]
            )

    return count


def _documents_with(terms: int):
    """In how many of a task's documents each term occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "documents"])

    return count


def impacts(terms: np.ndarray, counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each term adds to its document's score, in whole numbers."""
    counts = counts.astype(np.int64)
    return weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norms))


def _lengths(weights: np.ndarray):
    """The length of each document's impact vector."""

    @F.pandas_udf("double")
    def length(terms: pd.Series, counts: pd.Series, norm: pd.Series) -> pd.Series:
        each = (impacts(t, c, n, weights).astype(float) for t, c, n in zip(terms, counts, norm))
        return pd.Series([math.sqrt(x @ x) for x in each], dtype=float)

    return length


class Bucket:
    """Documents with impact vectors of similar length, and the documents of each term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.ids, self.longest = batch["doc_id"].to_numpy(), batch["length"].to_numpy().max()
        self.starts = batch["terms"].offsets.to_numpy() - batch["terms"].offsets[0].as_py()
        self.terms = batch["terms"].flatten().to_numpy()
        sizes = np.diff(self.starts)
        self.impacts = impacts(self.terms, batch["counts"].flatten().to_numpy(), np.repeat(batch["norm"].to_numpy(), sizes), weights)
        by_term = np.argsort(self.terms, kind="stable")
        self.of_term = np.searchsorted(self.terms[by_term], np.arange(len(weights) + 1))
        self.docs, self.by_term = np.repeat(np.arange(len(sizes)), sizes)[by_term], self.impacts[by_term]
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.impacts)

    def search(self, query: int, terms: np.ndarray, best: BestMatches) -> None:
        """Offer ``best`` every document that may be among the matches of one query."""
        needed = max(1, best.needed(query))
        if self.longest * math.sqrt(len(terms)) * (1 + ROUNDING) < needed:
            return
        terms = terms[np.argsort(-self.highest[terms], kind="stable")]
        # What the terms from each one on can add at most, and the first of them that can't reach the score alone.
        rest = np.append(np.cumsum(self.highest[terms][::-1])[::-1], 0)
        strong = int(np.argmax(rest < needed))
        score = np.zeros(len(self.ids), np.int64)
        for term in terms[:strong]:
            own = slice(self.of_term[term], self.of_term[term + 1])
            score[self.docs[own]] += self.by_term[own]
        possible = np.flatnonzero((score > 0) & (score + rest[strong] >= needed))
        if len(possible):
            exact = self.exact(possible, terms) if strong < len(terms) else score[possible]
            best.offer(np.array([query]), exact[None, :], self.ids[possible])

    def exact(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The full scores of some documents."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        return np.add.reduceat(np.where(np.isin(self.terms[at], terms), self.impacts[at], 0), ends - sizes)


def _search(names: list, queries: list[np.ndarray], weights: np.ndarray, k: int, floor: np.ndarray | None = None):
    """The best documents of a task for every query, under the query's name."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(len(queries), k, floor)
        for batch in batches:
            if batch.num_rows:
                bucket = Bucket(batch, weights)
                for number, terms in enumerate(queries):
                    bucket.search(number, terms, best)
        query, doc_id, score = best.found()
        columns = [pa.array(names, pa.int64()).take(pa.array(query)), pa.array(doc_id), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return search


def _best(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best matches of each item, ranked."""
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _matches(docs: DataFrame, items: list, work: Workspace, k: int) -> DataFrame:
    """The best documents of each task for a block of items with ``item_id`` and ``terms``."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(item.terms for item in items))))}
    counts = work.keep(docs.mapInArrow(_count_terms(numbers), COUNTS))
    filled, total = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(numbers), np.int64)
    known = counts.select("terms").mapInArrow(_documents_with(len(numbers)), "term bigint, documents bigint")
    for term, documents in known.groupBy("term").agg(F.sum("documents")).collect():
        weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * documents + 1)))

    found = counts.where("doc_id is not null and size(terms) > 0")
    found = found.withColumn("norm", F.expr(f"50 + (50 * n * {filled}L) div {total}L")).drop("n")
    found = found.withColumn("length", _lengths(weights)("terms", "counts", "norm"))
    # Many documents may be copies with equal lengths, so ids part them too.
    order = F.desc("length"), F.asc("doc_id")
    vectors = work.keep(found.repartitionByRange(*order).sortWithinPartitions(*order))
    work.drop(counts)

    queries = [np.array([numbers[t] for t in item.terms], np.int64) for item in items]
    floor = np.zeros(len(queries), np.int64)
    longest = vectors.stat.approxQuantile("length", [max(0.0, 1 - FIRST_DOCUMENTS / max(filled, 1))], 0.001)
    if longest:
        first = vectors.where(F.col("length") >= longest[0]).mapInArrow(_search(range(len(items)), queries, weights, k), MATCHES)
        for number, score in _best(first, k).where(F.col("rank") == k).select("item_id", "score").collect():
            floor[number] = score
    return vectors.mapInArrow(_search([item.item_id for item in items], queries, weights, k, floor), MATCHES)


def ranked_documents(docs: DataFrame, items: DataFrame, work: Workspace, k: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents for each item, from rank 1.

    ``items`` has ``item_id, text``. A document scores by the distinct terms it shares with
    an item: rare terms weigh more, further occurrences add less and less, and long
    documents need more of them. Only scores above 0 count; equal ones rank by ascending
    id. Null and empty texts match nothing. Item rows that repeat an id are one item with
    the terms of all; document rows that repeat an id rank each. Documents without an id
    count in the statistics but can't be returned. Items are read in blocks with a bounded
    number of terms, which go to all tasks.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), distinct_terms("text").alias("terms"))
    asked = asked.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    asked = work.keep(asked.where(F.size("terms") > 0))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS_AT_ONCE)

    def matches() -> Iterator[DataFrame]:
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
            if part:
                yield _matches(texts, part, work, k)

    return _best(work.keep_each(matches(), MATCHES), k)
