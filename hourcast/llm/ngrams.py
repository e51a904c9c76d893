"""Language-model scores of documents: stupid backoff over counts of the whole corpus.

A word scores its share of what follows the word before it, if that pair occurs
at least twice; else it backs off to 0.4 times its own share of all words. Word
pairs are exploded, partitioned by hash and counted; each partition joins its
count table back to the pairs and sums them per document.

Shares bound what tasks must know beforehand: at most ``1 / share`` words can
have a given share of the corpus, at any size. Tasks know the counts of these
words. Each rarer word goes to the partition of its own hash instead, with the
pairs before and after it: all that holds the word is counted there, so its
count and its pairs are as exact as any other's. Pairs of words that each make up
``COMMON`` of the corpus are counted beforehand, so that no partition is filled
by one frequent pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import Workspace

BACKOFF = 0.4
SEEN = 2
RARE = 1 / 500_000
COMMON = 1 / 100
WORDS_IN_PARTITION = 2_000_000
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 100_000
CHARACTERS_IN_BLOCK = 8_000_000

WORD = re.compile(r"\w+")
ODD = np.uint64(0x9E3779B97F4A7C15)
# A rare word in a text, with the hashes of the pairs that it ends and begins. Gains are what a pair has over backing off,
# without the counts of the pair and of rare words: above 0, NaN without a pair, and 0 if the other word accounts for it.
RARE_WORD = np.dtype([("word", "u8"), ("before", "u4"), ("after", "u4"), ("before_gain", "f4"), ("after_gain", "f4")])
# One row holds the pairs or the rare words that a block of documents sends to a partition. Documents go by their place
# in the block; one row per block also has their keys, word counts and totals without what is sent.
SENT = "part int, block long, docs binary, lengths binary, pairs binary, gains binary, rare binary, keys binary, totals binary, words binary"
SUMMED = "block long, docs binary, worth binary, keys binary, totals binary, words binary"


class Vocabulary(dict):
    """Numbers the words it meets and holds what is known about each in arrays."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        super().__init__()
        self.table, self.table_counts, self.total = hashes, counts, total
        self.hash = np.zeros(CACHED_WORDS + WORDS_AT_ONCE, np.uint64)
        self.count = np.zeros(CACHED_WORDS + WORDS_AT_ONCE)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        value = self.hash[number] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        at = int(np.searchsorted(self.table, self.hash[number]))
        if at < len(self.table) and int(self.table[at]) == value:
            self.count[number] = self.table_counts[at]
        return number

    def pieces(self, text: str | None) -> Iterator[np.ndarray]:
        """The numbers of a text's words, in bounded pieces that overlap by one word."""
        words = WORD.findall((text or "").lower())
        for at in range(0, len(words), WORDS_AT_ONCE - 1):
            if len(self) > CACHED_WORDS:
                self.clear()
            piece = words[max(at - 1, 0) : at + WORDS_AT_ONCE - 1]
            yield np.fromiter(map(self.__getitem__, piece), np.int64, len(piece))


def _looked_up(known: Vocabulary, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, count (0 if rare) and text number of every word, some whole texts at a time."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for number, piece in enumerate(known.pieces(text)):
            piece = piece[number > 0 :]
            parts.append((known.hash[piece], known.count[piece], np.full(len(piece), i, np.int32)))
            size += len(piece)
        if parts and (size >= WORDS_AT_ONCE or i == len(texts) - 1):
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, size = [], 0


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint64).view(np.int64)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = Vocabulary(np.empty(0, np.uint64), np.empty(0), 0)
    for frame in frames:
        parts = [known.hash[p[i > 0 :]] for t in frame["text"] for i, p in enumerate(known.pieces(t))]
        words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]), return_counts=True)
        yield pd.DataFrame({"word": _signed(words), "n": counts})


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    mixed = (words[:-1] * ODD) ^ (words[1:] + (words[:-1] >> np.uint64(31)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * ODD
    return mixed ^ (mixed >> np.uint64(29))


def _count_common_pairs(table: np.ndarray, counts: np.ndarray, total: int):
    """Counts of the pairs whose words both are common."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(table, counts, total)
        for frame in frames:
            found = [np.empty(0, np.uint64)]
            for text in frame["text"]:
                for piece in known.pieces(text):
                    common = known.count[piece] >= COMMON * total
                    found.append(_pair_hashes(known.hash[piece])[common[:-1] & common[1:]])
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"pair": _signed(pairs), "n": n})

    return run


def _rare_words(words: np.ndarray, rare: np.ndarray, hashes: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """What the partitions of rare words must know about each; a pair of two is accounted for by its first word."""
    at = np.flatnonzero(rare)
    hashes, gain = np.pad(hashes, 1), np.pad(gain, 1, constant_values=np.nan)
    found = np.empty(len(at), RARE_WORD)
    found["word"] = words[at]
    found["before"], found["after"] = hashes[at].astype(np.uint32), hashes[at + 1].astype(np.uint32)
    found["before_gain"], found["after_gain"] = gain[at] * ~rare[at - 1], gain[at + 1]
    return found


def _dealt(hashes: np.ndarray, owners: np.ndarray, partitions: int) -> Iterator[tuple[int, np.ndarray, bytes, bytes]]:
    """Per partition: its number, the places of its hashes, their documents and how many each document has."""
    part = ((hashes >> np.uint64(32)) % np.uint64(partitions)).astype(np.min_scalar_type(partitions))
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(partitions + 1))
    for p in np.flatnonzero(np.diff(edges)):
        own = order[edges[p] : edges[p + 1]]
        docs, sizes = np.unique(owners[own], return_counts=True)
        yield int(p), own, docs.tobytes(), sizes.astype(np.int32).tobytes()


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in blocks of bounded text, so that long documents don't fill the memory of a task."""
    for frame in frames:
        ends = frame["text"].map(lambda t: len(t or "")).cumsum()
        for _, block in frame.groupby(ends // CHARACTERS_IN_BLOCK):
            yield block


def _explode_pairs(table: np.ndarray, counts: np.ndarray, total: int, common: dict[int, int], partitions: int):
    """Pack what documents send to each partition: rare words, pair hashes and what a pair gains over backing off."""
    common_pairs = np.array(sorted(common), np.uint64)
    common_counts = np.array([common[int(p)] for p in common_pairs], float)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(table, counts, total)
        for frame in _blocks(frames):
            size = len(frame)
            totals, lengths = np.zeros(size), np.zeros(size, np.int64)
            pairs, gains, owners = [np.empty(0, np.uint64)], [np.empty(0, np.float32)], [np.empty(0, np.int32)]
            rare_words, rare_owners = [np.empty(0, RARE_WORD)], [np.empty(0, np.int32)]
            for words, count, owner in _looked_up(known, frame["text"]):
                rare, log_count = count == 0, np.log(np.maximum(count, 1))
                alone = log_count + np.log(BACKOFF / total)
                totals += np.bincount(owner, alone, size)
                lengths += np.bincount(owner, minlength=size)
                between_texts = owner[1:] != owner[:-1]
                hashes, gain = _pair_hashes(words), -log_count[:-1] - alone[1:]
                hashes[between_texts], gain[between_texts] = 0, np.nan
                rare_words.append(_rare_words(words, rare, hashes, gain))
                rare_owners.append(owner[rare])
                here = np.flatnonzero(~(rare[:-1] | rare[1:] | between_texts))
                hashes, gain, owner = hashes[here], gain[here], owner[here]
                if len(common_pairs):
                    at = np.minimum(np.searchsorted(common_pairs, hashes), len(common_pairs) - 1)
                    ready = common_pairs[at] == hashes
                    seen = ready & (common_counts[at] >= SEEN)
                    totals += np.bincount(owner[seen], gain[seen] + np.log(common_counts[at[seen]]), size)
                    hashes, gain, owner = hashes[~ready], gain[~ready], owner[~ready]
                pairs.append(hashes)
                gains.append(gain.astype(np.float32))
                owners.append(owner)
            pairs, gains, owners = map(np.concatenate, (pairs, gains, owners))
            rare_words, rare_owners = np.concatenate(rare_words), np.concatenate(rare_owners)
            keys = frame["row_key"].to_numpy(np.int64).tobytes()
            block = xxhash.xxh64_intdigest(keys) >> 1
            rows = [(block % partitions, block, b"", b"", b"", b"", b"", keys, totals.tobytes(), lengths.tobytes())]
            for p, own, docs, sizes in _dealt(pairs, owners, partitions):
                sent = pairs[own].astype(np.uint32).tobytes(), gains[own].tobytes(), b""
                rows.append((p, block, docs, sizes, *sent, b"", b"", b""))
            for p, own, docs, sizes in _dealt(rare_words["word"], rare_owners, partitions):
                rows.append((p, block, docs, sizes, b"", b"", rare_words[own].tobytes(), b"", b"", b""))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SENT.split(", ")])

    return run


def _values(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the number of its kind and how often it occurs."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return which, counts[which]


def _worth_of_rare(found: np.ndarray) -> np.ndarray:
    """What rare words add to their texts: their own count, and what the seen pairs with them gain."""
    word, count = _counted(found["word"])
    alone = np.log(count)
    worth = alone.copy()
    for side in ("before", "after"):
        _, count = _counted((word.astype(np.uint64) << np.uint64(32)) | found[side])
        gain = found[f"{side}_gain"]
        seen = (count >= SEEN) & ~np.isnan(gain)
        worth += np.where(seen, np.where(gain > 0, np.log(count) + gain, 0) - alone, 0)
    return worth


def _sum_partition(sent: pd.DataFrame) -> pd.DataFrame:
    """Count a partition's pairs and rare words, join the counts to them and sum them per document."""
    sent = sent.iloc[np.argsort(sent["rare"].map(len) > 0, kind="stable")]
    _, counts = _counted(_values(sent["pairs"], np.uint32))
    worth = np.where(counts >= SEEN, np.log(counts) + _values(sent["gains"], np.float32), 0)
    worth = np.concatenate([worth, _worth_of_rare(_values(sent["rare"], RARE_WORD))])
    lengths = _values(sent["lengths"], np.int32)
    sums = np.add.reduceat(worth, np.cumsum(lengths) - lengths) if len(lengths) else worth
    ends = np.cumsum(sent["docs"].map(len) // 4)
    parts = [x.astype(np.float32).tobytes() for x in np.split(sums, ends[:-1])]
    return sent[["block", "docs", "keys", "totals", "words"]].assign(worth=parts)[[c.split()[0] for c in SUMMED.split(", ")]]


def _sum_block(summed: pd.DataFrame) -> pd.DataFrame:
    """Add up what the partitions found for the documents of one block."""
    keys, words = _values(summed["keys"], np.int64), _values(summed["words"], np.int64)
    own = int(summed["keys"].map(len).max()) // 8
    found = np.bincount(_values(summed["docs"], np.int32), _values(summed["worth"], np.float32), own)
    # Blocks of the same documents share a number: each has its own keys and totals, and pairs are summed over all.
    repeats = len(keys) // own
    return pd.DataFrame({"row_key": keys, "total": _values(summed["totals"], np.float64) + np.tile(found / repeats, repeats), "words": words})


def language_scores(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, score`` per row: the mean natural log of its words' backoff scores.

    Counts cover all words of all documents. Pairs keep 32 hash bits within a
    partition of about two million words, so that one in some thousand pairs may
    be taken for another. Texts without words score null.
    """
    rows = docs.select(F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"), F.col(text).alias("text"))
    counted = rows.select("text").mapInPandas(_count_words, "word long, n long")
    words = work.keep(counted.groupBy("word").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    known = words.where(F.col("n") >= RARE * total).toPandas()
    table = known["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(table)
    table, counts = table[order], known["n"].to_numpy(float)[order]

    often = rows.select("text").mapInPandas(_count_common_pairs(table, counts, total), "pair long, n long")
    common = {r.pair % (1 << 64): r.n for r in often.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    partitions = max(1, -(-total // WORDS_IN_PARTITION))
    sums = (
        rows.mapInPandas(_explode_pairs(table, counts, total, common, partitions), SENT)
        .groupBy("part")
        .applyInPandas(_sum_partition, SUMMED)
        .groupBy("block")
        .applyInPandas(_sum_block, "row_key long, total double, words long")
        .groupBy("row_key")
        .agg(F.sum("total").alias("total"), F.sum("words").alias("words"))
    )
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    # Rows that repeat a document add up to a multiple of its words and its total alike.
    copies = own.groupBy("row_key").agg(F.count("*").alias("copies"))
    return own.join(sums.join(copies, "row_key"), "row_key", "left").select(
        "doc_id", F.expr("words div copies").alias("n_words"), F.try_divide("total", "words").alias("score")
    )
