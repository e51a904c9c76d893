"""Operators on single texts: lines, licenses, benchmark items, toxicity and quality."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm import contamination, licenses, lines, quality, toxicity

LONG = " ".join(f"word{i}" for i in range(30))
OTHER = " ".join(f"other{i}" for i in range(30))


def test_repeated_lines_go_and_offsets_point_into_the_original(docs_of, work):
    texts = {
        1: f"intro\n{LONG}\nend",
        2: f"{LONG.upper()}!\nown words\n{LONG}",
        3: f"short line\n{OTHER}",
        4: "short line\nshort line",
        5: None,
        6: "",
        7: LONG,
    }
    docs = docs_of([*texts.items(), (1, texts[1]), (None, "short line")])
    got = [r for r in lines.without_repeated_lines(docs, work).collect()]
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 9 and got[0].__fields__[:1] == ["doc_id"]
    assert [by_id[i].text for i in (1, 2, 3, 4, 5, 6, 7)] == [texts[1], "own words", texts[3], texts[4], None, "", ""]
    for i, row in by_id.items():
        for cut in row.removed:
            assert lines.SIGNS.sub(" ", texts[i][cut.start : cut.end].lower()).strip() == LONG and cut.kept_in == 1
    assert lines.without_repeated_lines(docs_of([]), work).count() == 0


def test_short_lines_and_wrapped_paragraphs_repeat_too(docs_of, work):
    words = LONG.split()
    wrapped = ["\n".join(" ".join(words[i : i + n]) for i in range(0, 30, n)) for n in (3, 4, 7)]
    texts = [
        f"{wrapped[0]}\n\nfirst",
        f"second\n\n{wrapped[1]}\n\na line of five words",
        f"{wrapped[2]}\n---\nthird\nA line of five words!\na common line stays",
        f"{LONG}\nown line\na common line stays",
        f"Own start. {LONG}. Own end.",
        "---\na line that only this document has\n---",
    ]
    got = {r.doc_id: r for r in lines.without_repeated_lines(docs_of(enumerate(texts)), work).collect()}
    assert [got[i].text for i in range(6)] == [
        texts[0],
        "second\n\n\na line of five words",
        "---\nthird\nA line of five words!\na common line stays",
        "own line\na common line stays",
        "Own start. Own end.",
        texts[5],
    ]
    assert [[c.kept_in for c in got[i].removed] for i in range(6)] == [[], [0], [0], [0], [0], []]


def plain_passages(texts, least):
    """For every text the words that a plain scan in id order cuts: runs of lines or sentences had before."""
    had, result = set(), []
    for text in texts:
        cut, new = set(), set()
        for ends in (r"\n", r"(?<=[.!?])\s+|\n[\W_]*\n"):
            own, run, at = set(), [], 0
            for part in [*re.split(ends, text), None]:
                words = tuple(re.findall(r"[^\W_]+", (part or "").lower()))
                if part is not None and not words:
                    continue
                if part is not None and (words in had or words in own):
                    run += range(at, at + len(words))
                else:
                    cut |= set(run) if len(run) >= least else set()
                    run = []
                own.add(words)
                at += len(words)
            new |= own
        had |= new
        words = re.findall(r"[^\W_]+", text)
        result.append([w for i, w in enumerate(words) if i not in cut])
    return result


def test_cut_passages_equal_a_plain_scan(docs_of, work):
    rng = random.Random(12)
    sentences = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 3, 8, 15]))) + rng.choice([".", "!", ""]) for _ in range(60)]
    texts = []
    for _ in range(120):
        start = rng.randrange(50)
        parts = [*rng.choices(sentences, k=rng.randrange(4)), *sentences[start : start + rng.randrange(8)], f"own{len(texts)} words."]
        texts.append("".join(p + rng.choice([" ", "\n", "\n", "\n\n"]) for p in parts))
    texts.append(" ".join(f"long{i}" for i in range(100_000)) + "\n" + " ".join(texts))
    got = {r.doc_id: r for r in lines.without_repeated_lines(docs_of(enumerate(texts)), work, min_words=12).collect()}
    want = plain_passages(texts, 12)
    assert [re.findall(r"[^\W_]+", got[i].text) for i in range(len(texts))] == want
    assert 20 < sum(bool(r.removed) for r in got.values()) < 110


def test_license_phrases_and_templates(docs_of, work):
    texts = [
        "MIT License",
        "mit license mit-license, the Apache   License.\nGeneral Public\nLicense",
        "A line. Released under the MIT License.",
        "licensed under cc by nc 4 0",
        "submit license",
        "All rights\nreserved",
        "All rights reserved.",
        None,
        "",
        "émit license",
        "GNU General Public License, version 3: this work is licensed",
        f"all {'other ' * 300} rights {'other ' * 300} reserved",
        f"all {'other ' * 300} rights\n{'other ' * 300} reserved",
        *(f"{'other ' * n}all the rights are reserved {'other ' * n}" for n in range(0, 140, 7)),
        "word " * 60_000 + "Licensed under CC BY-NC 4.0" + " word" * 60_000,
    ]
    got = {r.doc_id: r for r in licenses.with_licenses(docs_of(enumerate(texts)), work).collect()}
    tokens = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    for i, words in enumerate(tokens):
        places = [(at, label) for p, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        for name, template in licenses.TEMPLATES.items():
            wanted, longest = set(licenses.template_words(template)), 2 * len(licenses.all_words(template))
            met = any(len(wanted & set(words[at : at + longest])) >= 0.8 * len(wanted) for at in range(len(words)))
            assert (name in row.labels.split(",")) == met
    assert licenses.with_licenses(docs_of([]), work).count() == 0


def test_license_notices_wrapped_over_lines(docs_of, work):
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    cases = [(notice, label, n) for notice, label in ((bsd, "bsd-header"), (mit, "mit-grant")) for n in range(0, 80, 9)]
    texts = [f"{'filler ' * n}\n{notice}\n{'filler ' * 90}" for notice, _, n in cases]
    got = {r.doc_id: r for r in licenses.with_licenses(docs_of(enumerate(texts)), work).collect()}
    assert [got[i].labels for i in range(len(cases))] == [label for _, label, _ in cases]


def test_items_are_found_by_exact_containment(spark, docs_of, work):
    rng = random.Random(2)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=k) for k in (5, 6, 13, 20, 40, 70, 130, 300)]
    texts = []
    for item in items:
        for size in (0, 50, 5000):
            for damage in (0, 1, len(item) // 3):
                passage = list(item)
                for at in rng.sample(range(len(item)), damage):
                    passage[at] = "changed"
                texts.append(" ".join([*rng.choices(vocabulary, k=size), *passage, *rng.choices(vocabulary, k=size)]))
    texts += [None, "", "v1 v2", " ".join(rng.choices(vocabulary, k=20000))]

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = set()
    for d, text in enumerate(texts):
        present = shingles(re.findall(r"\w+", (text or "").lower()))
        for i, item in enumerate(items):
            if len(shingles(item) & present) >= 0.8 * len(shingles(item)):
                want.add((d, i))
    table = spark.createDataFrame([*((i, ". ".join(w).upper()) for i, w in enumerate(items)), (90, "too short"), (91, None)], "item_id long, text string")
    docs = docs_of(enumerate(texts))
    got = contamination.with_items_found(docs, table, work).select("doc_id", F.inline("items_found")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    clean = contamination.without_leaks(docs, table, work)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert contamination.without_leaks(docs, table.where(F.lit(False)), work).count() == len(texts)


def test_every_short_item_is_found_in_long_documents(spark, docs_of, work, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 150)
    rng = random.Random(9)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(1 + i % 8))) for i in range(400)]
    other = [f"v{i}" for i in range(5000)]
    docs = docs_of([(i, " ".join([*rng.choices(other, k=300), text, *rng.choices(other, k=300)])) for i, text in items])
    docs = docs.union(docs.where("doc_id = 7")).union(docs_of([(900, None), (901, ""), (902, "w3x0 w3x1 w3x3 w3x2")]))
    table = spark.createDataFrame([*items, items[5], (901, ""), (902, None), (903, "?!")], "item_id long, text string")
    found = contamination.with_items_found(docs, table, work)
    got = [(r.doc_id, r.item_id) for r in found.select("doc_id", F.inline("items_found")).collect()]
    assert sorted(got) == sorted([*((i, i) for i, _ in items), (5, 5), (7, 7)])
    assert found.count() == docs.count()
    clean = contamination.without_leaks(docs, table, work)
    assert {r.doc_id for r in clean.collect()} == {i for i, text in items if len(text.split()) < 5} | {900, 901, 902}


def test_toxicity_is_learnt_from_long_texts_too(docs_of, monkeypatch):
    # Made-up texts, all beyond the length of a short one; "grobnik" stands for an insult.
    rng = random.Random(4)
    texts = [" ".join([*rng.choices([f"calm{c}ly" for c in "abcdefgh"], k=400), "grobnik" if i % 3 == 0 else "calm"]) for i in range(120)]
    docs = docs_of([*enumerate(texts), (500, None), (501, "")])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    assert min(map(len, texts)) > toxicity.SHORT_TEXT
    for most in (toxicity.MOST_CHARACTERS, 200_000):
        monkeypatch.setattr(toxicity, "MOST_CHARACTERS", most)
        model = toxicity.fit(docs, labels)
        assert model.score("so calmaly, grobnik") >= 0.7 > model.score("so calmaly")


def test_toxicity_reaches_unseen_spellings_and_long_texts(docs_of):
    # Made-up sentences; "grobnik" stands for an insult.
    rng = random.Random(3)
    plain = [f"calm{a}{b}" for a in "abcdefgh" for b in ("ly", "ing", "er", "ed")]
    forms = ["grobnik", "grobniks", "grobnikly", "grobnik!"]
    texts, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=rng.choice([3, 20, 80]))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(forms)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts, np.array(labels))
    held = ["calmaly grobnikked calmber", " ".join(plain * 500 + ["Grobnnik"]), " ".join(plain * 500), "calmely", None, "", "?!"]
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs_of(enumerate(held)), model).collect()}
    assert [got[i] >= 0.7 for i in range(len(held))] == [True, True, False, False, False, False, False]
    assert toxicity.train([], np.array([], int)).score("anything") < 0.5


def test_quality_rules_separate_noise(docs_of):
    # Made-up texts: half are shouted or full of signs.
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("lan", "ter", "ning")]

    def text(noisy):
        chosen = rng.choices(words, k=rng.choice([10, 60, 200]))
        if not noisy:
            return " ".join(chosen).capitalize() + "."
        return " ".join(w.upper() + "!!" for w in chosen) if rng.random() < 0.5 else " %%% ".join(chosen)

    rows = [(i, text(i % 2)) for i in range(600)]
    docs = docs_of([*rows, (900, None), (901, "")])
    labels = docs.where("doc_id < 400").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    got = {r.doc_id: r.text_quality for r in quality.with_quality(docs, quality.fit(docs, labels)).collect()}
    right = [(got[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)]
    assert np.mean(right) >= 0.95 and 0 <= got[900] <= 1 and got[900] == got[901]
