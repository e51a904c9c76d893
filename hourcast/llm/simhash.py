"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints within four differing bits agree
in at least four of their bytes, position by position. The inverted index lists
fingerprints under triples of positional bytes, chosen so that any four shared
positions contain a listed triple; each pair met there is tallied by its shared
positional bytes, kept from four on, and verified by its bit distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.buckets import Links, each_bucket, in_buckets, split_buckets
from hourcast.llm.components import component_ids
from hourcast.llm.keys import packed
from hourcast.llm.work import Workspace

BYTES = 8
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
SHINGLES_AT_ONCE = 1 << 16


def byte_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions contain one of them.

    Four positions over three groups put three in one group, or two in one
    group and one in the next (going round); those triples are listed.
    """
    group = {p: g for g, members in enumerate(GROUPS) for p in members}

    def listed(triple: tuple[int, ...]) -> bool:
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(BYTES), 3) if listed(t)]


def text_fingerprint(text: str | None, words_each: int = 4, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text's word shingles, each weighing one; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_each + 1)
    shingles = map(b" ".join, zip(*[words[i : i + count] for i in range(min(words_each, len(words)))]))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE, None].view(np.uint8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words_each: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of the whole text as a long.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Texts shorter than a shingle hash as one; null and blank texts give 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_each) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def _close_pairs(max_distance: int):
    """Links the fingerprints of one bucket batch; only a spanning set of links leaves the task."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["node"].to_numpy().view(np.uint64)
        found = Links(len(rows))
        for a, b in in_buckets(rows["bucket"].to_numpy(), rows["side"].to_numpy()):
            differing = prints[a] ^ prints[b]
            shared = (differing[:, None].view(np.uint8) == 0).sum(axis=1)
            close = (shared >= BYTES - max_distance) & (np.bitwise_count(differing) <= max_distance)
            found.add(a[close], b[close])
        return found.spanning(rows["node"].to_numpy())

    return links


def fingerprint_groups(prints: DataFrame, work: Workspace, max_distance: int = 4) -> DataFrame:
    """``fingerprint, component, component_id`` for every distinct fingerprint of ``(doc_id, fingerprint)``.

    Fingerprints link at ``max_distance`` (at most 4) or fewer differing bits.
    ``component`` tells groups apart; ``component_id`` is the smallest doc_id in
    the group, null if it has none.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the byte index guarantees distances of up to 4 bits")
    nodes = work.keep(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("smallest_id")))
    masks = [sum(0xFF << (8 * p) for p in triple) for triple in byte_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = nodes.select(
        "node",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("bucket"),
    )
    links = split_buckets(postings, "node", work).mapInPandas(each_bucket(_close_pairs(max_distance)), "a long, b long")
    return component_ids(nodes, links, work).withColumnRenamed("node", "fingerprint")


def near_duplicates(
    docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text", words_each: int = 4, max_distance: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the smallest id that chains of links reach, the row's
    own included. Rows with a null id link like any other; a group without ids
    has a null component. Rows that repeat an id keep a row each and link by
    their own texts only.
    """
    prints = work.keep(
        with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", words_each).drop("text")
    )
    groups = fingerprint_groups(prints, work, max_distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, work: Workspace, words_each: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``, null ids last.

    Rows that share an id are told apart by their texts; of rows that are equal
    in both, one stays. Columns stay as they are.
    """
    keys = ["id_key", "text_key"]
    keyed = [F.coalesce("doc_id", F.lit(-1)).alias("id_key"), F.xxhash64("text").alias("text_key")]
    prints = work.keep(with_fingerprints(docs.select("doc_id", "text", *keyed), "text", words_each).drop("text"))
    groups = fingerprint_groups(prints, work, max_distance).select("fingerprint", "component")
    rows = work.keep(
        prints.join(groups, "fingerprint").groupBy("component", *keys).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *keys)
    first = work.keep(rows.groupBy("component").agg(F.min(place).alias("first")))
    marked = work.keep(
        rows.join(first, "component")
        .select(*keys, "copies", place.eqNullSafe(F.col("first")).alias("stays"))
        .where("NOT stays OR copies > 1")
    )
    whole = docs.select(packed(docs).alias("row"), *keyed)
    single = whole.join(marked, keys, "left_anti")
    repeated = whole.join(marked.where("stays"), keys, "left_semi").dropDuplicates(keys)
    return single.union(repeated).select("row.*")
