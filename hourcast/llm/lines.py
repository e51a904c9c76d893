"""Remove passages that other documents have already had, line by line and sentence by sentence.

Lines and sentences are normalised and hashed, and digests are grouped over the whole
corpus. The first document that has one keeps it. Single lines repeat by chance or
convention, so only runs of neighbouring repeats with enough words are cut. Sentences
are the same however they are wrapped over lines; lines find lists and verses that have
no sentences.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.keys import packed
from hourcast.llm.work import Workspace

MIN_WORDS = 30
SIGNS = re.compile(r"[\W_]+")
LINE_END = re.compile(r"\n")
# After a closing sign, or where a line without words parts two paragraphs.
SENTENCE_END = re.compile(r"(?<=[.!?…。！？])\s+|\n[\W_]*\n")
SPANS = "array<struct<start: int, end: int, kept_in: bigint>>"
NO_ID = (1 << 63) - 1


def text_units(text: str | None, ends: re.Pattern) -> list[tuple[int, int, int, int]]:
    """Start, end, digest and number of words of each part of a text; case, signs and spacing don't count."""
    text, units, start = text or "", [], 0
    for stop, following in [*(m.span() for m in ends.finditer(text)), (len(text), len(text))]:
        words = SIGNS.sub(" ", text[start:stop].lower()).strip()
        if words:
            digest = xxhash.xxh64_intdigest(words.encode("utf-8", "replace")) - (1 << 63)
            units.append((start, stop, digest, words.count(" ") + 1))
        start = following
    return units


def repeated_runs(text: str | None, kept_in: dict[int, int], doc_id: int, min_words: int) -> list[dict]:
    """Spans of neighbouring lines or sentences that have all occurred before, if they have enough words."""
    spans = []
    for ends in (LINE_END, SENTENCE_END):
        seen, run, words = set(), [], 0
        for start, end, digest, count in [*text_units(text, ends), (0, 0, None, 0)]:
            if digest in kept_in or digest in seen:
                run.append((start, end, count, kept_in.get(digest, doc_id)))
                words += count
                continue
            if run and words >= min_words:
                spans.append((run[0][0], run[-1][1], max(run, key=lambda unit: unit[2])[3]))
            seen.add(digest)
            run, words = [], 0
    merged: list[dict] = []
    for start, end, source in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end, "kept_in": None if source == NO_ID else source})
    return merged


def without_spans(text: str, spans: list) -> str:
    """A text without the given spans and the white space that ended each."""
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : span["start"]])
        at = span["end"] + text[span["end"] : span["end"] + 1].isspace()
    return "".join([*parts, text[at:]]) if at < len(text) else "".join(parts).removesuffix("\n")


def without_repeated_lines(
    docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; adds ``removed``.

    A passage is a run of neighbouring lines, or of neighbouring sentences, of at least
    ``min_words`` words that earlier documents, or earlier parts of the same one, have
    had. Documents rank by id, those without one last. ``removed`` lists the ``start``
    and ``end`` of each cut passage in the original text, in characters, and
    ``kept_in``, the document that keeps its longest part. Documents without repeats stay
    as they are, with an empty list. Rows that repeat an id count as one document. Null
    texts stay null.
    """

    @F.pandas_udf("array<bigint>")
    def digests(texts: pd.Series) -> pd.Series:
        found = ({unit[2] for ends in (LINE_END, SENTENCE_END) for unit in text_units(t, ends)} for t in texts)
        return pd.Series([np.fromiter(x, np.int64, len(x)) for x in found], dtype=object)

    @F.pandas_udf(SPANS)
    def runs(texts: pd.Series, own: pd.Series, repeats: pd.Series, sources: pd.Series) -> pd.Series:
        rows = zip(texts, own, repeats, sources)
        return pd.Series([repeated_runs(t, dict(zip(d, s)), i, min_words) for t, i, d, s in rows], dtype=object)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    row_key = F.xxhash64(rank, F.col(text)).alias("row_key")
    found = work.keep(docs.select(rank.alias("own"), row_key, F.explode(digests(F.col(text))).alias("digest")))
    # Written before the join, so that the join can split the rows of a very common line.
    shared = work.keep(
        found.groupBy("digest").agg(F.min("own").alias("kept_in"), F.max("own").alias("last")).where("kept_in < last").drop("last")
    )
    repeats = (
        found.join(shared, "digest")
        .where("own > kept_in")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("digest", "kept_in")).alias("repeats"))
    )
    rows = docs.select(packed(docs, text, "removed").alias("row"), F.col(text).alias("text"), row_key, rank.alias("own"))
    nothing = F.expr("cast(array() as array<bigint>)")
    found_in = [F.coalesce(F.col("repeats")[c], nothing) for c in ("digest", "kept_in")]
    return (
        rows.join(repeats, "row_key", "left")
        .withColumn("removed", runs("text", "own", *found_in))
        .select("row.*", cut("text", "removed").alias(text), "removed")
    )
