"""Source mixing and sharding."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourcast.llm import mixing, shards


def fill_step_by_step(sizes, weights, epochs):
    """Clamp and reshare until nothing is above its cap."""
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if level * weights[s] > epochs * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in open_sources}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_sources -= over
    return target


@pytest.fixture()
def rows():
    sources = {"a": 400, "b": 30, None: 5, "": 60, "c": 700, "tiny": 1}
    return [(s, i, (i * 37) % 90) for s, n in sources.items() for i in range(n)]


def test_mix_meets_targets(spark, work, rows):
    docs = spark.createDataFrame(rows, "source string, id long, size long").withColumn("target", F.lit("clash"))
    weights = {"a": 1, "b": 3, None: 2, "": 1, "c": 1, "tiny": 5}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    drawn = mixing.draw(1, F.col("id"))
    rates = mixing.mixing_rates(docs.select("source", "size", drawn.alias("draw")), table, work, 3.0)
    got = mixing.with_copies(docs, rates, drawn).collect()
    sizes = Counter()
    for s, _, n in rows:
        sizes[s] += n
    want, taken = fill_step_by_step(sizes, weights, 3.0), Counter()
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - want[s]) <= 90 for s in want)
    again = mixing.with_copies(docs.repartition(7), rates, drawn)
    assert sorted((r.id, r.source or "~", r.copies) for r in again.collect()) == sorted((r.id, r.source or "~", r.copies) for r in got)
    assert mixing.with_copies(docs.where("id < 0"), rates, drawn).count() == 0


def test_every_shard_matches_the_mixture(spark, rows):
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "source string, id long, size long").withColumn("slot", F.lit("clash"))
    got = shards.interleave(docs, 7, ["id"]).collect()
    slots, mixture = {}, Counter()
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        mixture[r.source, r.shard] += 1
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert sum(counts) == len(rows) + 2 and max(counts) - min(counts) <= 1
    for source in {s for s, _, _ in rows}:
        each = [mixture[source, k] for k in range(7)]
        assert max(each) - min(each) <= 2
    assert shards.interleave(docs.where("id < 0"), 7, ["id"]).count() == 0


def test_slices_of_a_large_source_are_counted_exactly(spark):
    docs = spark.range(20_000).select("id", F.when(F.col("id") < 9_001, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("source"))
    got = shards.interleave(docs, 3, ["id"]).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert sorted((r.shard, r.n, r.slots, r.last) for r in got.collect()) == [(0, 6667, 6667, 6666), (1, 6667, 6667, 6666), (2, 6666, 6666, 6665)]
