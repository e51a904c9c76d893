"""Corpus jobs over a folder of tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm import (
    clusters,
    contamination,
    licenses,
    lines,
    mixing,
    ngrams,
    products,
    quality,
    search,
    shards,
    simhash,
    toxicity,
    vectors,
)
from hourcast.llm.keys import word_count
from hourcast.llm.work import Workspace

SHARDS = 16
MAX_EPOCHS = 3.0
MIX_SEED = 23
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
ASKED_EVERY = 100


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards that match the corpus mixture."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    digest = _table(spark, data_dir, "documents").select(
        "doc_id", "source", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32")
    )
    placed = shards.interleave(digest, SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def source_weights(sources: DataFrame) -> DataFrame:
    """Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, …"""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 1, 2, 3 in turn."""
    work = Workspace(spark, "mix-documents")
    sizes = work.keep(
        _table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.draw(MIX_SEED, F.col("doc_id")).alias("draw")
        )
    )
    rates = mixing.mixing_rates(sizes, source_weights(sizes), work, MAX_EPOCHS)
    return mixing.with_copies(sizes, rates, F.col("draw")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def held_out() -> Column:
    """True for the third of all documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on labels that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    work = Workspace(spark, "document-fingerprints")
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), work)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it contains."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.with_items_found(docs, _table(spark, data_dir, "benchmark"), Workspace(spark, "benchmark-leaks"))
    return found.select("doc_id", F.inline("items_found"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), Workspace(spark, "embedding-groups"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have, and what was removed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs, Workspace(spark, "unique-lines")).select("doc_id", "text", "removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by rules learnt from labels that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return quality.with_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("text_quality").alias("score"),
        F.when(F.col("text_quality") >= GOOD_FROM, 1).otherwise(0).alias("predicted"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is, by word pair counts of the whole corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return ngrams.language_scores(docs, Workspace(spark, "language-scores"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return licenses.with_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"), Workspace(spark, "license-notices"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three rounds from seeded starts."""
    work = Workspace(spark, "embedding-clusters")
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), work, first)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = sum(r.cluster_inertia for r in spread)
    facts = [(r.cluster, r.cluster_inertia, inertia, digests[r.cluster]) for r in spread]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", *named.columns[1:])


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth embedding."""
    vectors_ = _table(spark, data_dir, "embeddings")
    asked = vectors_.where(F.col("vec_id") % ASKED_EVERY == 0)
    return products.highest_products(vectors_, asked, Workspace(spark, "embedding-matches"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share the most telling terms with each benchmark item."""
    items = _table(spark, data_dir, "benchmark")
    return search.ranked_documents(_table(spark, data_dir, "documents"), items, Workspace(spark, "benchmark-rankings"))
