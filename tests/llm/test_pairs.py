"""Near-duplicate operators against brute force over all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hourcast.llm import buckets, simhash, vectors
from hourcast.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark, work):
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, (100, 90), (100, 95), (90, 100), (7, 7), (200, None), (301, 300), (302, 300), (303, 302)]
    want = smallest_reachable(range(400), [x for x in links if None not in x])
    got = connected_components(spark.createDataFrame(links, "x long, y long"), work)
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "x long, y long"), work).count() == 0


def test_any_four_positions_contain_an_indexed_triple():
    triples = [set(t) for t in simhash.byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def plain_fingerprint(text):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def made_up_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "two words", "ÉTÉ was it", "été was it"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 60, 300, 2000]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    return texts


@pytest.mark.parametrize("cell_rows", [2048, 3])
def test_fingerprint_groups_equal_all_pairs(docs_of, work, monkeypatch, cell_rows):
    monkeypatch.setattr(buckets, "CELL_ROWS", cell_rows)
    texts = dict(enumerate(made_up_texts()))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable(texts, links)
    got = simhash.near_duplicates(docs_of(texts.items()), work).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want


def test_one_document_of_each_group_stays(docs_of, work):
    one, two, three, four = "same text here now", "another one entirely, yes", "a third of its own kind", "nobody gave this one an id"
    rows = [(5, one), (2, one.title()), (9, two), (None, one), (None, four), (None, four), (2, one.title())]
    # An id that repeats with another text: dropping it there must not drop it here.
    rows += [(9, one), (9, three), (12, three), (12, None), (13, " ")]
    docs = docs_of(rows)
    kept = simhash.first_of_each_group(docs, work)
    assert kept.columns == docs.columns
    want = [(2, one.title()), (9, two), (9, three), (12, None), (None, four)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert simhash.first_of_each_group(docs_of([]), work).count() == 0


@pytest.mark.parametrize("cell_rows", [2048, 5])
def test_vector_links_equal_all_pairs(spark, work, monkeypatch, cell_rows):
    monkeypatch.setattr(buckets, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.12).astype(np.float32).tolist()) for i in range(240)]
    rows += [(300 + i, rows[0][1]) for i in range(12)]
    rows += [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan"), *rows[0][1][1:]]), (404, [None, *rows[0][1][1:]]), (405, [1.0, 2.0]), (406, [2.0, 4.0])]
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [
        (a, b)
        for a, b in combinations(good, 2)
        if len(good[a]) == len(good[b]) and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.9
    ]
    count = {i: sum(i in x for x in links) for i, _ in rows}
    want = smallest_reachable([i for i, _ in rows], links)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: r for r in vectors.near_vectors(df, work).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values()) / sum(count.values())
    assert 0.98 <= found <= 1 and all(got[i].n_links <= count[i] for i in count)
    assert sum(got[i].component_id == want[i] for i in got) >= 0.98 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vectors.near_vectors(df.where(F.lit(False)), work).count() == 0


def test_vectors_with_repeated_and_missing_ids_link_on_their_own(spark, work):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (1, [0.0, 1.0]), (3, [0.0, 3.0]), (3, [0.1, 3.0]), (None, [-1.0, 0.0]), (None, [-2.0, 0.1]), (4, [-1.0, -0.1])]
    got = vectors.near_vectors(spark.createDataFrame([*rows, (None, [1.0, -1.0])], "vec_id long, embedding array<double>"), work)
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got.collect()), key=str)
    want = [(1, 1, 1, True), (2, 1, 1, False), (1, 2, 1, True), (3, 2, 1, False), (3, 2, 1, False)]
    want += [(None, 2, 4, False), (None, 2, 4, False), (4, 2, 4, True), (None, 0, None, True)]
    assert found == sorted(want, key=str)
