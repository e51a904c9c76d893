"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes what the one before it kept. ``run`` writes every stage's
result as Parquet in the cluster's shared folder and reads it back, so a lost
executor never sends the job back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import contamination, mixing, shards, simhash, toxicity
from hourcast.llm.keys import word_count
from hourcast.llm.queries import MAX_EPOCHS, MIX_SEED, SHARDS, TOXIC_FROM, held_out, source_weights
from hourcast.llm.work import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, however often its row repeats."""
    return simhash.first_of_each_group(docs, Workspace(spark, "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; those without a text stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.without_leaks(docs, items, Workspace(spark, "benchmark-leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mixture of their sources takes them."""
    work = Workspace(spark, "mix-sources")
    drawn = mixing.draw(MIX_SEED, F.col("doc_id"))
    sizes = work.keep(docs.select("source", word_count(F.col("text")).alias("size"), drawn.alias("draw")))
    rates = mixing.mixing_rates(sizes, source_weights(sizes), work, MAX_EPOCHS)
    taken = mixing.with_copies(docs, rates, drawn)
    return taken.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; every shard matches the mixture."""
    return shards.interleave(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = work.keep(stage(spark, docs, sf_dir))
        if number:
            work.drop(docs)
        docs = kept
    return docs
