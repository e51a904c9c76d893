"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, each hashed to an embedding; their
average goes into a linear softmax, so a misspelt or inflected insult shares
most of its vectors with the forms seen in training. One insult makes a long
document toxic, so averages are taken per word and a document scores as its most
toxic word. Embeddings and softmax are trained jointly in numpy on a bounded
sample; tasks then need only one number per n-gram, its embedding's share of the
logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.keys import packed, ticket

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
STEPS = 80
RATE = 0.5
# Bounds of the training sample: labelled rows of each kind, and the characters of their texts together.
MOST_TOXIC = 3_000
MOST_CLEAN = 6_000
MOST_CHARACTERS = 30_000_000
# Texts up to this length come first, since a label says more about each of their words.
SHORT_TEXT = 2_000
CHARACTERS_AT_ONCE = 1 << 20

SPACE = 32
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else SPACE for c in range(256))


@dataclass
class Grams:
    """Hashed n-grams by start position (-1: none of that size), and where words start."""

    buckets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def plain(text: str) -> bytes:
    """Lower-case UTF-8 with ASCII signs turned into spaces."""
    return text.lower().encode("utf-8", "replace").translate(LETTERS)


def word_grams(text: bytes) -> Grams:
    """The n-grams of each word of a ``plain`` text, word edges included."""
    letters = np.frombuffer(b" %b " % text, np.uint8)
    gap = letters == SPACE
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    at = np.arange(len(letters))
    ends = np.minimum.accumulate(np.where(gap, at, len(letters))[::-1])[::-1]
    room = np.append(ends[1:], 0) - at + 1
    hashes, found = letters.astype(np.uint32), []
    for size in range(2, max(GRAM_SIZES) + 1):
        if len(letters) < size:
            break
        hashes = hashes[: len(letters) - size + 1] * np.uint32(0x01000193) ^ letters[size - 1 :]
        if size in GRAM_SIZES:
            spread = (hashes + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            column = np.full(len(letters), -1, np.int32)
            column[: len(spread)] = np.where(room[: len(spread)] >= size, spread, -1)
            found.append(column)
    buckets = np.stack(found, axis=1) if found else np.empty((len(letters), 0), np.int32)
    counts = np.add.reduceat((buckets >= 0).sum(axis=1), starts) if len(starts) else np.empty(0, int)
    return Grams(buckets, starts, np.maximum(counts, 1))


@dataclass
class ToxicityModel:
    """What each n-gram adds to the logit (the last entry stands for no n-gram), and the bias."""

    weights: np.ndarray
    bias: float

    def word_logits(self, text: str) -> np.ndarray:
        grams = word_grams(plain(text))
        if not len(grams.starts):
            return np.empty(0)
        return np.add.reduceat(self.weights[grams.buckets].sum(axis=1), grams.starts) / grams.counts + self.bias

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; 0 without words."""
        highest = -np.inf
        for part in _parts(text or ""):
            highest = max(highest, self.word_logits(part).max(initial=-np.inf))
        return float(1 / (1 + np.exp(-np.clip(highest, -30, 30)))) if np.isfinite(highest) else 0.0


def _parts(text: str):
    """A text in bounded pieces, cut at spaces where there are any."""
    at = 0
    while len(text) - at > CHARACTERS_AT_ONCE:
        cut = text.rfind(" ", at, at + CHARACTERS_AT_ONCE) + 1 or at + CHARACTERS_AT_ONCE
        yield text[at:cut]
        at = cut
    yield text[at:]


def train(texts: list[str], toxic: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax together on texts with labels 0 and 1.

    A document scores as its highest word and teaches through its high-scoring
    words: the insults in a toxic one, the near misses in a clean one.
    """
    number: dict[bytes, int] = {}
    words = [np.fromiter({number.setdefault(w, len(number)) for w in plain(t).split()}, np.int64) for t in texts]
    used = np.array([len(w) > 0 for w in words], bool)
    if not used.any() or len(set(toxic[used])) < 2:
        return ToxicityModel(np.zeros((1 << BUCKET_BITS) + 1, np.float32), 4.0 if used.any() and toxic[used].all() else -4.0)
    words, toxic = [w for w, u in zip(words, used) if u], toxic[used].astype(float)
    tokens, first = np.concatenate(words), np.cumsum([0, *map(len, words[:-1])])
    grams = word_grams(b" ".join(number))
    flat, sizes = np.append(grams.buckets[grams.buckets >= 0], 0), grams.counts
    begin = np.concatenate([[0], np.cumsum(sizes)])

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, ((1 << BUCKET_BITS), DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    bias, moved, turned = 0.0, np.full(len(vectors), 1e-3), 1e-3
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(tokens))))
    for _ in range(STEPS):
        side = softmax[1] - softmax[0]
        share = np.concatenate([[0.0], np.cumsum((vectors @ side)[flat], dtype=np.float64)])
        logits = (share[begin[1:]] - share[begin[:-1]]) / np.maximum(sizes, 1) + bias
        seen = logits[tokens]
        highest = np.maximum.reduceat(seen, first)
        heed = np.exp(seen - highest[owner])
        heed /= np.add.reduceat(heed, first)[owner]
        error = weight * (1 / (1 + np.exp(-highest)) - toxic)
        error_by_word = np.bincount(tokens, heed * error[owner], len(sizes)) / np.maximum(sizes, 1)
        slope = np.bincount(flat[:-1], np.repeat(error_by_word, sizes), len(vectors))
        hit = np.flatnonzero(slope)
        turn = slope[hit] @ vectors[hit]
        moved[hit] += slope[hit] ** 2
        vectors[hit] -= RATE * (slope[hit] / np.sqrt(moved[hit]))[:, None] * side
        turned += float(turn @ turn)
        softmax += np.array([[1], [-1]]) * (0.1 * RATE * turn / np.sqrt(turned)).astype(np.float32)
        bias -= RATE * float(error.mean())
    weights = np.append(vectors @ (softmax[1] - softmax[0]), 0).astype(np.float32)
    return ToxicityModel(weights, bias)


def fit(docs: DataFrame, labels: DataFrame, seed: int = 5) -> ToxicityModel:
    """Train on ``labels`` (``doc_id, toxic``) and the texts of ``docs`` that they mark.

    Reads at most ``MOST_TOXIC`` and ``MOST_CLEAN`` labelled rows, short texts first and
    otherwise in a seeded order, and whole texts until each kind has half of
    ``MOST_CHARACTERS``, at least one. Rows with a null label or text are left out.
    """
    marked = docs.select("doc_id", F.length("text").alias("length")).where("length IS NOT NULL").join(labels.select("doc_id", "toxic"), "doc_id")

    def some(label: int, most: int) -> DataFrame:
        order = [F.col("length") > SHORT_TEXT, ticket(seed, F.col("doc_id")), F.col("doc_id"), F.col("length")]
        chosen = marked.where(F.col("toxic") == label).orderBy(*order).limit(most)
        before = F.sum("length").over(Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
        return chosen.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < MOST_CHARACTERS // 2).select("doc_id", "toxic", "length")

    # Bounded by the two numbers of rows.
    sample = F.broadcast(some(1, MOST_TOXIC).union(some(0, MOST_CLEAN)).distinct())
    texts = docs.select("doc_id", "text", F.length("text").alias("length"))
    rows = texts.join(sample, ["doc_id", "length"]).drop("length").toPandas().sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=int), seed)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that the whole text is toxic.

    Null texts and texts without words score 0.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.select(packed(docs, "toxicity").alias("row"), score(F.col(text)).alias("toxicity")).select("row.*", "toxicity")
