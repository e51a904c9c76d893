"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each hash table cuts space with its own hyperplanes; vectors on the same side of
all of them share a bucket and are compared exactly. The number of planes grows
with the logarithm of the table, which keeps buckets small, and the number of
tables follows from it so that a pair at the threshold is missed at most once in
``1 / MISSED``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.buckets import Links, each_bucket, in_buckets, split_buckets
from hourcast.llm.components import component_ids
from hourcast.llm.work import Workspace

MISSED = 0.005
BUCKET_ROWS = 16
PLANES = (8, 30)
PAIRS_AT_ONCE = 1 << 14


def hash_tables(vectors: int, min_cosine: float) -> tuple[int, int]:
    """How many tables, and how many planes in each, for that many distinct vectors."""
    planes = min(max(math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)), PLANES[0]), PLANES[1])
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return (1 if together >= 1 else math.ceil(math.log(MISSED) / math.log(1 - together))), planes


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(tables: int, planes: int, seed: int):
    """The bucket numbers of a vector in each table."""

    @F.pandas_udf("array<int>")
    def codes(vectors: pd.Series) -> pd.Series:
        result = pd.Series([None] * len(vectors), dtype=object)
        lengths = vectors.map(len)
        for length, same in vectors.groupby(lengths):
            normals = np.random.default_rng([seed, length]).normal(size=(length, tables * planes))
            above = np.stack(same).astype(float) @ normals > 0
            numbers = above.reshape(-1, tables, planes) @ (1 << np.arange(planes))
            for i, row in zip(same.index, numbers.astype(np.int32)):
                result[i] = row
        return result

    return codes


def _compare(min_cosine: float):
    """Verify the pairs of a batch of buckets; returns link counts and a spanning set of links per vector."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, copies, table = (rows[c].to_numpy() for c in ("node", "copies", "hash_table"))
        codes = np.stack(rows["codes"])
        lengths = rows["vector"].map(len).to_numpy()
        vectors = np.zeros((len(rows), lengths.max()))
        for length in np.unique(lengths):
            vectors[lengths == length, :length] = np.stack(rows["vector"][lengths == length])
        norms = np.linalg.norm(vectors, axis=1)
        found, counts = Links(len(rows)), np.zeros(len(rows), np.int64)
        for left, right in in_buckets(rows["bucket"].to_numpy(), rows["side"].to_numpy()):
            for at in range(0, len(left), PAIRS_AT_ONCE):
                a, b = left[at : at + PAIRS_AT_ONCE], right[at : at + PAIRS_AT_ONCE]
                close = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= min_cosine
                a, b = a[close], b[close]
                # A pair that shares several buckets counts in the first of them only.
                first = (codes[a] == codes[b]).argmax(axis=1) == table[a]
                a, b = a[first], b[first]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                found.add(a, b)
        linked = counts > 0
        frame = pd.DataFrame({"a": nodes[linked], "b": nodes[found.root[linked]], "links": counts[linked]})
        return frame.groupby(["a", "b"], as_index=False).sum()

    return compare


def near_vectors(
    vectors: DataFrame, work: Workspace, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.9, seed: int = 3
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors link at a cosine of ``min_cosine`` or more, computed in double
    precision, if they have equally many components. Equal vectors are compared
    once and count as often as they occur. Vectors that are null, empty, zero or
    hold null or non-finite components have no links. ``component_id`` is the
    smallest id reachable over links; ``kept`` marks that row. Rows that repeat
    an id link by their own vectors only; a group without ids has a null component.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    whole = rows.where(usable(F.col("vector")))
    distinct = work.keep(
        whole.groupBy("vector")
        .agg(F.min("vec_id").alias("smallest_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tables, planes = hash_tables(distinct.count(), min_cosine)
    postings = distinct.withColumn("codes", _codes(tables, planes, seed)("vector")).select(
        "node", "copies", "vector", "codes", F.posexplode("codes").alias("hash_table", "code")
    )
    bucket = F.xxhash64("hash_table", "code", F.size("vector"))
    buckets = split_buckets(postings.select("*", bucket.alias("bucket")).drop("code"), "node", work)
    found = work.keep(buckets.mapInPandas(each_bucket(_compare(min_cosine)), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = component_ids(distinct.select("node", "smallest_id"), found.select("a", "b"), work)

    members = whole.join(distinct, "vector").select("vec_id", "node", "copies")
    linked = members.join(links, "node", "left").join(groups, "node").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
