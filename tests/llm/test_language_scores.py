import math
import re
from collections import Counter

import pytest

from hourcast.llm.ngrams import BACKOFF, language_scores


def brute_force(texts):
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    ones, twos = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    total = sum(ones.values())

    def score(before, word):
        if before and twos[before, word] >= 2:
            return twos[before, word] / ones[before]
        return BACKOFF * ones[word] / total

    return [sum(math.log(score(b, w)) for b, w in zip([None, *ws], ws)) / len(ws) if ws else None for ws in words]


def test_scores_equal_counting_by_hand(spark, docs_of, work):
    texts = ["the cat sat on the mat", "The cat sat.", "a rare wording entirely", "the the the the", None, "", "  ?! ", "the cat sat on the mat"]
    texts += [f"word{i % 7} follows word{i % 5} and word{i}" for i in range(60)]
    rows = [*enumerate(texts), (0, texts[0])]
    got = language_scores(docs_of(rows), work).collect()
    assert len(got) == len(rows)
    want = brute_force([t for _, t in rows])
    for row in got:
        assert (row.score is None) == (want[row.doc_id] is None)
        if row.score is not None:
            assert row.score == pytest.approx(want[row.doc_id], abs=1e-4)
            assert row.n_words == len(re.findall(r"\w+", texts[row.doc_id]))


def test_rare_words_of_a_large_corpus_keep_their_counts(docs_of, work):
    usual = " ".join(f"usual{i * i % 97}" for i in range(4000))
    texts = [
        "seldom heard usual1 seldom heard",
        "usual4 seldom heard",
        "twice twice twice",
        "once",
        "usual1 usual4 never",
        "usual9 seldom",
        "heard usual1 twice",
        *[usual] * 450,
    ]
    want = brute_force(texts)
    got = language_scores(docs_of(enumerate(texts)), work).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.score == pytest.approx(want[row.doc_id], abs=1e-4)


def test_empty_table(docs_of, work):
    assert language_scores(docs_of([]), work).count() == 0
