"""License notices in texts, by phrases and by an exact set-similarity join with templates.

A text meets a template where a stretch of it, at most twice as long as the template, holds
at least 80% of the template's words; line ends don't matter. Texts are cut into overlapping
blocks, so that every such stretch lies whole in one of them. Words are put in one global
order, rarest first. A block with a match must then share a word of the template's short
prefix, so blocks join with prefixes only; size and the position of the first shared word
rule out most of the rest, and the stretches of the survivors are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything but letters and digits, once upper-case ASCII is gone.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_CONTAINMENT = 0.8
# A match may be this many times as long as its template.
STRETCH = 2
# The template table is broadcast; this many distinct words bound its size.
MOST_TEMPLATE_WORDS = 5_000

# Phrases that name a license wherever they occur.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Customary wording of license notices and headers, by label.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved",
    "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
    " compliance with the License",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-header": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0",
    "gpl-3.0-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License as published by the Free Software Foundation",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files, to deal in the Software without restriction",
}


def all_words(text: str) -> list[str]:
    """The words of a template, split as document texts are."""
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.translate(str.maketrans(UPPER, LOWER))).split()


def template_words(text: str) -> list[str]:
    """The distinct words of a template."""
    return list(dict.fromkeys(all_words(text)))


def plain(text: Column) -> Column:
    """Lower-case words with single spaces between them."""
    return F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS, " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, n_words: Column) -> Column:
    """For each phrase, how often its words stand in a row, and the first and last place, counted from 0."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    places = []
    for phrase, label in PHRASES.items():
        around = F.split(joined, f"(?<= ){phrase}(?= )")
        places.append(
            F.struct(
                F.lit(label).alias("label"),
                (F.size(around) - 1).cast("long").alias("n"),
                (_spaces(F.element_at(around, 1)) - 1).alias("first"),
                (n_words - _spaces(F.element_at(around, -1)) + 1 - len(phrase.split())).alias("last"),
            )
        )
    return F.filter(F.array(*places), lambda p: p.n > 0)


def _matches(blocks: DataFrame, templates: dict[str, str]) -> DataFrame:
    """``row_key, template, containment`` for each block and template at or over the threshold."""
    frequency = {r.word: r.n for r in blocks.select(F.explode(F.array_distinct("block")).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    sets = {name: template_words(text) for name, text in templates.items()}
    order = sorted({w for words in sets.values() for w in words}, key=lambda w: (frequency.get(w, 0), w))
    prefixes = []
    for name, words in sets.items():
        words, needed = sorted(words, key=order.index), math.ceil(MIN_CONTAINMENT * len(words))
        prefixes += [(w, name, i, needed, STRETCH * len(all_words(templates[name])), words) for i, w in enumerate(words[: len(words) - needed + 1])]
    spark = blocks.sparkSession
    prefix = spark.createDataFrame(prefixes, "word string, template string, place int, needed int, longest int, words array<string>")

    shared = F.size(F.array_intersect("ordered", "words"))
    rest = F.least(F.size("words") - F.col("place"), F.size("ordered") - F.col("at"))
    candidates = (
        blocks.select("row_key", "block", F.array_intersect(F.array(*map(F.lit, order)), "block").alias("ordered"))
        .select("row_key", "block", "ordered", F.posexplode("ordered").alias("at", "word"))
        .join(F.broadcast(prefix), "word")
        .where((F.size("ordered") >= F.col("needed")) & (rest >= F.col("needed")))
        .where(shared >= F.col("needed"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("longest") + 1, F.lit(1)))
    held = F.transform(starts, lambda at: F.size(F.array_intersect(F.slice("block", at, F.col("longest")), "words")))
    most = candidates.select("row_key", "template", "needed", "words", F.array_max(held).alias("most"))
    return most.where("most >= needed").select("row_key", "template", (F.col("most") / F.size("words")).alias("containment"))


def with_licenses(
    docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """Per row of ``docs``: its id and the licenses that its whole text names.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the phrases; ``labels``, which adds the templates that the text meets; and
    ``score``, 1 with a phrase, else the highest containment of a template, or 0.
    Null texts count as empty. Rows that repeat a document get the same result.
    """
    vocabulary = sorted({w for t in templates.values() for w in template_words(t)})
    if len(vocabulary) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates may have {MOST_TEMPLATE_WORDS} distinct words together")
    words = F.filter(F.split("plain", " "), lambda w: w != "")
    known = F.array(*map(F.lit, vocabulary))
    # Other words only keep their places. A block is twice as long as the longest match, and the next one starts at its middle.
    places = F.transform("words", lambda w: F.when(F.array_contains(known, w), w).otherwise(""))
    step = STRETCH * max((len(all_words(t)) for t in templates.values()), default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("known"), F.lit(1)), F.lit(step))
    runs = F.filter(F.transform(starts, lambda at: F.slice("known", at, 2 * step)), lambda run: F.exists(run, lambda w: w != ""))
    digest = work.keep(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"), plain(F.col(text)).alias("plain"))
        .select("doc_id", "row_key", "plain", words.alias("words"))
        .select("doc_id", "row_key", "plain", "words", places.alias("known"), F.size("words").cast("long").alias("n_words"))
        .select(
            "doc_id",
            "row_key",
            "n_words",
            F.when(F.contains("plain", F.lit("license")), phrase_places(F.col("words"), F.col("n_words"))).alias("places"),
            runs.alias("blocks"),
        )
    )
    found = _matches(digest.select("row_key", F.explode("blocks").alias("block")), templates).groupBy("row_key").agg(
        F.collect_set("template").alias("templates"), F.max("containment").alias("containment")
    )
    places = F.coalesce("places", F.expr("cast(array() as array<struct<label: string, n: bigint, first: bigint, last: bigint>>)"))
    return (
        digest.withColumn("places", places)
        .join(found, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p.n).alias("n_base"),
            F.array_min("places.first").alias("first_word"),
            F.array_max("places.last").alias("last_word"),
            F.array_join(F.array_sort("places.label"), ",").alias("base_labels"),
            F.array_join(
                F.array_sort(F.array_union("places.label", F.coalesce("templates", F.expr("cast(array() as array<string>)")))), ","
            ).alias("labels"),
            F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )
