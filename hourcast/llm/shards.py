"""Deal documents into shards that all match the corpus mixture.

Rows of each source are put in a seeded random order and get their fractional
rank in it. Sorted by that rank, the sources interleave in proportion to their
sizes, and equal cuts of the sequence give shards whose row counts differ by at
most one and whose mixture matches the corpus.

No task sorts a whole source or the whole corpus: ranks come from counts per
(source, ticket bucket) and places from counts per slice of the rank interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.keys import bucket_of, group_key, packed, ticket

BUCKET_BITS = 12
SLICES = 4096
# Each source starts an own part of a step late, so that small sources don't all meet at one place.
STEPS = 1024

# Whole-number forms of: the slice of the unit interval that holds the fractional rank
# (rank - late / STEPS) / size, and how many ranks lie in the slices before a given one.
SLICE_OF_RANK = f"((rank * {STEPS} - late) * {SLICES // STEPS}) div size"
RANKS_BEFORE = f"(({{slice}} * size - 1) div {SLICES // STEPS} + late) div {STEPS}"


def _slice_starts(sources: DataFrame) -> DataFrame:
    """``slice, start, total``: rows of all sources in earlier slices and in all, from source sizes alone."""
    small = sources.where(F.col("size") < SLICES).select("size", "late", F.explode(F.expr("sequence(1L, size)")).alias("rank"))
    large = sources.where(F.col("size") >= SLICES).select(
        "size", "late", F.explode(F.expr(f"sequence(0L, {SLICES - 1}L)")).alias("slice")
    )
    counts = small.select(F.expr(SLICE_OF_RANK).alias("slice"), F.lit(1).cast("long").alias("n")).union(
        large.select("slice", F.expr(f"{RANKS_BEFORE.format(slice='(slice + 1)')} - {RANKS_BEFORE.format(slice='slice')}"))
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.groupBy("slice")
        .agg(F.sum("n").alias("n"))
        .select(
            "slice",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
            F.sum("n").over(Window.partitionBy()).alias("total"),
        )
    )


def interleave(docs: DataFrame, shards: int, identity: list[str | Column], source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, … within the shard).

    ``identity`` names what tells rows apart; it decides the seeded order, so
    reruns agree. Rows that are equal in it stay next to each other in their
    source's order. A null source counts as a source. Columns of the input that
    are called ``shard`` or ``slot`` are replaced. Every column travels with its
    row through two shuffles: pass only the ones that the shards need.
    """
    rows = docs.select(
        packed(docs, "shard", "slot").alias("row"),
        group_key(F.col(source)).alias("source_key"),
        ticket(seed, *[F.col(c) if isinstance(c, str) else c for c in identity]).alias("draw"),
    ).withColumn("bucket", bucket_of(F.col("draw"), BUCKET_BITS))

    upto = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("source_key", "bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "source_key",
            "bucket",
            F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"),
            F.sum("n").over(Window.partitionBy("source_key")).alias("size"),
            (F.pmod(ticket(seed, F.col("source_key")), F.lit(STEPS - 1)) + 1).alias("late"),
        )
    )
    sources = buckets.groupBy("source_key").agg(F.first("size").alias("size"), F.first("late").alias("late"))

    in_bucket = Window.partitionBy("source_key", "bucket").orderBy("draw")
    in_slice = Window.partitionBy("slice").orderBy("place", "source_key", "draw")
    return (
        rows.join(buckets, ["source_key", "bucket"])
        .withColumn("rank", F.col("before") + F.row_number().over(in_bucket))
        .withColumn("slice", F.expr(SLICE_OF_RANK))
        .withColumn("place", (F.col("rank") - F.col("late") / STEPS) / F.col("size"))
        .join(_slice_starts(sources), "slice")
        .withColumn("position", F.col("start") + F.row_number().over(in_slice) - 1)
        .withColumn("shard", F.expr(f"(position * {int(shards)}) div total"))
        .select(
            "row.*",
            F.col("shard").cast("int").alias("shard"),
            F.expr(f"position - (shard * total + {int(shards) - 1}) div {int(shards)}").alias("slot"),
        )
    )
