"""Find benchmark items inside documents.

Test items are short and documents can be long, so a document's own MinHash says
nothing about one passage. Items are therefore partitioned by size, and for each
size class documents are read in overlapping windows of twice that size: an item
that a document contains lies whole in one window and makes up a good part of
it. Windows that share a minimum with an item's signature are candidates, which
are verified by exact containment of the item's word shingles in the document.
Items too short for a shingle are looked up by their whole word sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.keys import packed
from hourcast.llm.work import Workspace

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# An item of more than half a window's stride in shingles has a Jaccard similarity of at least 0.19
# with the window that holds 80% of it, and is missed by all of so many hashes once in 25,000 times.
HASHES = 48
SMALLEST_WINDOW = 8
# Items of up to so many shingles must be held whole, so they are looked up by their first shingle.
FEW_SHINGLES = 4
ITEMS_AT_ONCE = 20_000
CACHED_WORDS = 500_000
SHINGLES_AT_ONCE = 1 << 14

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POSITION_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MATCHES = "array<struct<item_id: bigint, containment: double>>"


class WordHashes(dict):
    """Word to 64-bit hash; forgets all words when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """A hash for each word, letter case and punctuation aside."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of up to five words; none if there are fewer words than that."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = sum(words[i : i + count] * f for i, f in enumerate(POSITION_FACTORS[:length]))
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def block_minima(shingles: np.ndarray, size: int) -> np.ndarray:
    """For each hash function, the smallest value in every block of ``size`` shingles."""
    blocks = []
    step = max(size, SHINGLES_AT_ONCE // size * size)
    for at in range(0, len(shingles), step):
        part = shingles[at : at + step]
        short = -len(part) % size
        part = np.concatenate([part, np.repeat(part[-1:], short)])
        blocks.append((part[:, None] * FACTORS).reshape(-1, size, HASHES).min(axis=1))
    return np.concatenate(blocks)


class ItemIndex:
    """MinHash signatures of a block of items by size class, and their exact shingle sets.

    Items of fewer than ``fewest_words`` words are left out.
    """

    def __init__(self, ids: list[int | None], texts: list[str | None], fewest_words: int = 1):
        known = WordHashes()
        words = [word_hashes(t, known) for t in texts]
        words = [w if len(w) >= fewest_words else w[:0] for w in words]
        self.sets = [np.unique(run_hashes(w)) for w in words]
        self.ids = ids
        phrases: dict[int, list[tuple[int, int]]] = {}
        for i, w in enumerate(words):
            if 0 < len(w) < SHINGLE_WORDS:
                phrases.setdefault(len(w), []).append((i, run_hashes(w, len(w))[0]))
        self.phrases = {
            length: (np.array([i for i, _ in found]), np.array([h for _, h in found], np.uint64))
            for length, found in phrases.items()
        }
        few = [i for i, shingles in enumerate(self.sets) if 0 < len(shingles) <= FEW_SHINGLES]
        few.sort(key=lambda i: self.sets[i][0])
        self.few, self.first = np.array(few, np.int64), np.array([self.sets[i][0] for i in few], np.uint64)
        classes: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.sets):
            if len(shingles) > FEW_SHINGLES:
                size = max(SMALLEST_WINDOW, 1 << int(len(shingles) - 1).bit_length())
                classes.setdefault(size, []).append(i)
        self.classes = {}
        for size, members in sorted(classes.items()):
            minima = np.stack([(self.sets[i][:, None] * FACTORS).min(axis=0) for i in members])
            order = np.argsort(minima.ravel(), kind="stable")
            seen = np.zeros(1 << 16, bool)
            seen[(minima.ravel() >> self._coarse(minima)).astype(np.int64)] = True
            self.classes[size] = (
                minima.ravel()[order],
                np.repeat(members, HASHES)[order],
                self._coarse(minima),
                seen,
            )

    @staticmethod
    def _coarse(minima: np.ndarray) -> np.uint64:
        """A shift that spreads minima, which are small values, over 16 bits."""
        return np.uint64(max(0, int(minima.max()).bit_length() - 16))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        found = set(self.few[np.isin(self.first, shingles)].tolist()) if len(self.few) else set()
        minima, at = None, 0
        for size, (values, members, shift, seen) in self.classes.items():
            if minima is None:
                minima, at = block_minima(shingles, size), size
            while at < size:
                if len(minima) % 2:
                    minima = np.concatenate([minima, minima[-1:]])
                minima, at = np.minimum(minima[::2], minima[1::2]), at * 2
            windows = np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima
            windows = windows.ravel()
            coarse = windows >> shift
            windows = windows[coarse < len(seen)]
            windows = np.unique(windows[seen[(windows >> shift).astype(np.int64)]])
            first, last = np.searchsorted(values, windows), np.searchsorted(values, windows, side="right")
            for a, b in zip(first[last > first], last[last > first]):
                found.update(members[a:b].tolist())
        return found

    def matches(self, text: str | None, known: WordHashes) -> list[dict]:
        """Items of which at least 80% of the shingles, or all of fewer than five words, occur in the text."""
        words = word_hashes(text, known)
        found = []
        for length, (members, hashes) in self.phrases.items():
            held = members[np.isin(hashes, run_hashes(words, length))]
            found += [{"item_id": self.ids[i], "containment": 1.0} for i in held]
        shingles = run_hashes(words)
        candidates = sorted(self.candidates(shingles)) if len(shingles) else []
        if candidates:
            present = np.unique(shingles)
            shares = [np.isin(self.sets[i], present, assume_unique=True).mean() for i in candidates]
            found += [
                {"item_id": self.ids[i], "containment": float(s)} for i, s in zip(candidates, shares) if s >= MIN_CONTAINMENT
            ]
        return found


def _search(index: ItemIndex, text: Column) -> Column:
    known = WordHashes()

    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.matches(t, known) for t in texts], dtype=object)

    # Else the optimizer would search once more for the filter on the result.
    return search.asNondeterministic()(text)


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _blocks(items: DataFrame, fewest_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes of a bounded number of items each; a block is collected when it is asked for."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r.item_id for r in part], [r.text for r in part], fewest_words)


def texts_with_items(texts: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """``digest, block, items_found`` of the texts that contain items; ``texts`` has one column.

    The matches of a block are written before the next one is collected, so no
    task ever holds more than one block, and texts are never shuffled.
    """
    texts = texts.toDF("searched")

    def searched():
        for block, index in enumerate(_blocks(items)):
            found = texts.select("searched", _search(index, F.col("searched")).alias("items_found"))
            yield found.where(F.size("items_found") > 0).select(
                _digest(F.col("searched")).alias("digest"), F.lit(block).alias("block"), "items_found"
            )

    return work.keep_each(searched(), f"digest string, block int, items_found {MATCHES}")


def with_items_found(docs: DataFrame, items: DataFrame, work: Workspace, text: str = "text") -> DataFrame:
    """``docs`` with ``items_found``: each item that the whole text contains, with its containment.

    ``items`` has ``item_id, text``. Items of fewer than five words must occur as
    a whole; items without words match nothing; items that repeat are each
    reported. Null and empty texts contain nothing. Rows that repeat a text get
    the same result.
    """
    found = texts_with_items(docs.select(F.col(text)), items, work)
    # Copies of a text bring the same matches, of which one list a block is enough.
    found = found.groupBy("digest", "block").agg(F.first("items_found").alias("items_found"))
    found = found.groupBy("digest").agg(F.flatten(F.collect_list("items_found")).alias("items_found"))
    rows = docs.select(packed(docs, "items_found").alias("row"), _digest(F.col(text)).alias("digest"))
    nothing = F.expr(f"cast(array() as {MATCHES})")
    return rows.join(found, "digest", "left").select("row.*", F.coalesce("items_found", nothing).alias("items_found"))


def without_leaks(docs: DataFrame, items: DataFrame, work: Workspace, text: str = "text") -> DataFrame:
    """The documents that contain none of the items; columns stay as they are.

    Items of fewer than five words can't be told from common phrases, so they
    remove nothing. Documents with a null or empty text stay.
    """
    clean = docs.select(packed(docs).alias("row"))
    for block, index in enumerate(_blocks(items, SHINGLE_WORDS)):
        if block:  # the block before is done with once its result is written
            clean = work.keep(clean)
        clean = clean.where(F.size(_search(index, F.col("row")[text])) == 0)
    return clean.select("row.*")
