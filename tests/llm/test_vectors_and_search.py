"""Clusters, inner products and lexical ranking against brute force on small and odd rows."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hourcast.llm import clusters, products, queries, search

VECTORS = "vec_id long, embedding array<float>, cluster string, score int"


def embeddings(spark, count=700, width=64, seed=5):
    """Made-up vectors around a few centres, with exact copies and rows that can't be used."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = []
    for i in range(count):
        centre = centres[min(8, int(rng.expovariate(0.6)))]
        rows.append((i, [c / 8 + rng.gauss(0, 0.04) for c in centre], "x", i))
    rows += [(count + i, rows[i % 3][1], "copy", 0) for i in range(60)]
    nan, infinity = float("nan"), float("inf")
    odd = [None, [], [1.0] * (width - 1), [nan] * width, [infinity] + [0.0] * (width - 1), [None] + [0.5] * (width - 1), [3e30] * width]
    rows += [(10_000 + i, v, None, None) for i, v in enumerate(odd)]
    rows += [(11_000, [0.0] * width, "zero", 1), (7, rows[7][1], "repeated", 7)]
    return spark.createDataFrame(rows, VECTORS)


def whole(df, scale, width=None):
    usable = []
    for r in df.collect():
        v = r.embedding
        if v and None not in v and all(abs(x) < 1e6 for x in v) and width in (None, len(v)):
            usable.append((r.vec_id, tuple(math.floor(scale * x) for x in v)))
    return usable


def plain_clusters(rows, k, rounds):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in rows[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in range(len(centroids)):
            mine = [v for (_, v), c in zip(rows, own) if c == i]
            if mine:
                centroids[i] = tuple(sum(x) // len(mine) for x in zip(*mine))
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("rounds", [0, 3, 9])
def test_clusters_equal_plain_rounds(spark, work, rounds):
    table = embeddings(spark)
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    got, centroids = clusters.cluster_vectors(table, work, first, rounds=rounds)
    want, final = plain_clusters(whole(table, 64, 64), 16, rounds)
    assert sorted(map(tuple, got.collect())) == want
    assert [tuple(c) for c in centroids.tolist()] == final


def test_a_bound_spares_most_comparisons_once_centroids_rest(spark):
    import numpy as np
    import pyarrow as pa

    centres = np.array([[0, 0], [1000, 0], [0, 1000]])
    rows = np.random.default_rng(1).integers(-50, 50, (300, 2)) + np.repeat(centres, 100, axis=0)
    names = ["vec_id", "vector", "cluster", "distance", "compared", "second"]
    zeros = [pa.array(np.zeros(300, t)) for t in (np.int32, np.int64, np.int32, float)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(rows.tolist(), pa.list_(pa.int32())), *zeros], names=names)
    for history in ([centres], [centres, centres + 30], [centres, centres + 30, centres + 1]):
        (batch,) = clusters.assign(history)([batch])
        assert set(batch["compared"].to_pylist()) == {0}
        assert batch["cluster"].to_pylist() == [0] * 100 + [1] * 100 + [2] * 100


def test_clusters_of_few_or_no_rows(spark, work):
    table = embeddings(spark)
    for part, count in ((table.where("vec_id < 3"), 3), (table.where("vec_id = 10000"), 0), (table.limit(0), 0)):
        got, centroids = clusters.cluster_vectors(part, work, F.col("vec_id"))
        assert got.count() == len(centroids) == count


def plain_products(candidates, asked, k):
    want = []
    for i, q in sorted(asked):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in candidates if j != i)
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return want


def test_highest_products_equal_brute_force(spark, work, monkeypatch):
    monkeypatch.setattr(products, "LEAF_ROWS", 8)
    monkeypatch.setattr(products, "FIRST_ROWS", 40)
    monkeypatch.setattr(products, "QUERIES_AT_ONCE", 30)
    table = embeddings(spark)
    asked = table.where("vec_id % 10 = 0")
    got = products.highest_products(table.repartition(5), asked, work, k=10)
    assert sorted(map(tuple, got.collect())) == plain_products(whole(table, 1024), whole(asked, 1024), 10)


def test_products_of_large_numbers_are_exact():
    import numpy as np

    from hourcast.llm.matrices import products as exact

    a = np.random.default_rng(2).integers(-(1 << 26), 1 << 26, (5, 64))
    assert exact(a, a).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in a.tolist()] for r in a.tolist()]


def test_products_with_fewer_candidates_than_asked_for(spark, work):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [1.0, 5.0]), (None, [9.0]), (2, None)], "vec_id long, embedding array<float>")
    got = products.highest_products(table, table, work)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 1024 * 1024), (1, 1, 0, 1024 * 1024), (1, 2, 0, 1024 * 1024)]
    assert products.highest_products(table.limit(0), table.limit(0), work).count() == 0
    assert products.highest_products(table.limit(0), table, work).count() == 0


def plain_ranking(docs, items, k=50):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    docs = [(i, terms(t)) for i, t in docs]
    n = sum(1 for _, t in docs if t)
    total = sum(len(t) for _, t in docs)
    want, asked = [], {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in docs) + 1))) for t in wanted}
        found = []
        for i, d in docs:
            m = 50 + 50 * len(d) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * d.count(t) // (1000 * d.count(t) + 20 * m)) for t in wanted if t in d)
            if score > 0 and i is not None:
                found.append((-score, i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(want, key=str)


def test_ranking_equals_brute_force(spark, work, docs_of, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS_AT_ONCE", 60)
    monkeypatch.setattr(search, "FIRST_DOCUMENTS", 30)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(120)] + ["Été", "naïve", "中文", "2024"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [(i, rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(vocabulary, weights, k=int(rng.lognormvariate(3, 1))))) for i in range(300)]
    texts += [(400 + i, texts[i % 2][1]) for i in range(80)]
    texts += [(900, None), (901, ""), (902, "?! _"), (903, "w1 " * 30_000), (904, "W3"), (904, "W3"), (None, "w5 w90")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 25])))) for i in range(25)]
    items += [(50, None), (51, ""), (52, "unheard"), (3, "w3 w4"), (None, "w90 w7"), (53, "w1"), (54, "w1")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = search.ranked_documents(docs_of(texts).repartition(6), asked, work, k=20)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(texts, items, 20)
    assert search.ranked_documents(docs_of(texts).limit(0), asked, work).count() == 0
    assert search.ranked_documents(docs_of(texts), asked.limit(0), work).count() == 0


def test_registered_jobs_on_stored_tables(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want, centroids = plain_clusters(whole(table, 64, 64), 16, 3)
    got = queries.embedding_clusters(spark, sf001).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for *_, d in want)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    got = queries.embedding_matches(spark, sf001).collect()
    assert sorted(map(tuple, got)) == plain_products(whole(table, 1024), whole(table.where("vec_id % 100 = 0"), 1024), 10)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = queries.benchmark_rankings(spark, sf001).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking(docs, items[:40])
