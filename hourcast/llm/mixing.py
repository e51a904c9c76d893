"""Mix document sources to target weights under a cap on repetition.

Targets come from capped water-filling: sources fill in proportion to their
weights, a source stops at ``max_epochs`` times its own size, and what it can't
give is shared among the others by weight. A source then takes every document a
whole number of times and, for the fraction left over, documents in a seeded
random order until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.keys import bucket_of, group_key, packed, ticket
from hourcast.llm.work import Workspace

BUCKET_BITS = 12
RATE_COLUMNS = ["source_size", "target"]


def draw(seed: int, doc_id: Column) -> Column:
    """The ticket that decides which documents a fractional repetition takes."""
    return ticket(seed, doc_id)


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``(…, weight, source_size)``; targets sum to all sizes.

    With sources in order of cap / weight, the level at which source i would
    fill if all before it were capped rises up to the first uncapped source and
    falls after it, so the common water level is the highest of these levels.
    Sources with no or a negative weight get 0.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("_ratio").asc_nulls_first(), "_cap", "_weight")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(F.col("_weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)

    def left(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0.0))

    level = F.try_divide(
        F.sum("source_size").over(everything) - left("_cap"), F.sum("_weight").over(everything) - left("_weight")
    )
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_ratio", F.try_divide("_cap", "_weight"))
        .withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
        .drop("_weight", "_cap", "_ratio", "_level")
    )


def mixing_rates(sizes: DataFrame, weights: DataFrame, work: Workspace, max_epochs: float = 3.0) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    ``sizes`` has ``source, size, draw`` per document and is read three times,
    so pass a written table where sizes are costly. ``weights`` has
    ``source, weight``. The result has ``source_key, source_size, target``,
    ``whole`` (repetitions of every document) and ``last_draw`` (documents with
    a ticket up to it are taken once more; null: none).

    Only the bucket of tickets in which a source reaches its target is put in
    order, so no task sees more than a small part of a large source.
    """
    rows = sizes.select(
        group_key(F.col("source")).alias("source_key"),
        F.coalesce("size", F.lit(0)).alias("size"),
        F.col("draw"),
        bucket_of(F.col("draw"), BUCKET_BITS).alias("bucket"),
    )
    filled = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("size"))
    totals = filled.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.select(group_key(F.col("source")).alias("source_key"), "weight"), "source_key", "left")
    repetitions = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = work.keep(
        water_fill(weighted, max_epochs)
        .withColumn("whole", F.floor(repetitions + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .select("source_key", "source_size", "target", "whole", "rest")
    )

    upto = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        filled.withColumn("before", F.sum("size").over(upto) - F.col("size"))
        .join(targets.select("source_key", "rest"), "source_key")
        .where("rest > 0 AND before < rest AND before + size >= rest")
        .select("source_key", "bucket", "before", "rest")
    )
    in_bucket = Window.partitionBy("source_key").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    same_draw = rows.join(edge, ["source_key", "bucket"]).groupBy("source_key", "bucket", "before", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    reached = (
        same_draw.withColumn("middle", F.col("before") + F.sum("size").over(in_bucket) - F.col("size") / 2)
        .groupBy("source_key")
        .agg(
            F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last_draw"),
            F.min("bucket").alias("bucket"),
        )
    )
    return work.keep(targets.join(reached, "source_key", "left").drop("rest"))


def copies(rates_row: str = "rate", drawn: str = "draw") -> Column:
    """How many times a row is taken, from its source's rate and its ticket."""
    own = bucket_of(F.col(drawn), BUCKET_BITS)
    bucket, last = F.col(f"{rates_row}.bucket"), F.col(f"{rates_row}.last_draw")
    more = (own < bucket) | ((own == bucket) & F.coalesce(F.col(drawn) <= last, F.lit(False)))
    return F.col(f"{rates_row}.whole") + F.when(more, 1).otherwise(0)


def with_copies(docs: DataFrame, rates: DataFrame, drawn: Column, source: str = "source") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    Rows of a null source form a source of their own. Repeated rows draw the
    same ticket and are taken alike. An empty table stays empty.
    """
    rate = rates.select("source_key", F.struct(*[c for c in rates.columns if c != "source_key"]).alias("rate"))
    return (
        docs.select(
            packed(docs, *RATE_COLUMNS, "copies").alias("row"),
            group_key(F.col(source)).alias("source_key"),
            drawn.alias("draw"),
        )
        .join(rate, "source_key")
        .select("row.*", *[f"rate.{c}" for c in RATE_COLUMNS], copies().alias("copies"))
    )
