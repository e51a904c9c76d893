"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics suggest conjunctions such as "over 3% signs
and short lines"; a lasso logistic regression keeps the few that help and weighs
them. The rules compile into one Spark expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.keys import WORD_GAP, packed, ticket

# Bound of the training sample in labelled rows of each kind; only their statistics are collected.
MOST_EACH = 8_000
TREES = 24
DEPTH = 3
SMALLEST_LEAF = 5
CUTS = 24
PENALTY = 0.001
STEPS = 600

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = "#$%&*|<>{}[]@=~^+\\_/"
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, WORD_GAP), F.split(text, "\n")

    def share(letters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, letters, ""))) / length

    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": F.length(text) / F.size(words),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": F.size(words) / F.size(lines),
        "upper": share(UPPER),
        "signs": share(SIGNS),
        "marks": share("!?"),
        "stops": share(".,;:"),
        "digits": share("0123456789"),
    }


def _holds(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([(values[name] > cut) == above for name, above, cut in rule])


def _tree_rules(values: dict[str, np.ndarray], target: np.ndarray, names: list[str], path: Rule = ()) -> list[Rule]:
    """The path to every node below ``path`` of a tree grown on these rows."""
    if len(path) == DEPTH or len(target) < 2 * SMALLEST_LEAF or target.min() == target.max():
        return []
    best = (0.0, "", 0.0)
    total, mean = len(target), target.mean()
    for name in names:
        column = values[name]
        for cut in np.unique(np.quantile(column, np.linspace(0.01, 0.99, CUTS))):
            above = column > cut
            high = int(above.sum())
            if SMALLEST_LEAF <= high <= total - SMALLEST_LEAF:
                gain = high * total / (total - high) * (target[above].mean() - mean) ** 2
                best = max(best, (gain, name, float(cut)))
    if not best[0]:
        return []
    _, name, cut = best
    rules = []
    for above in (True, False):
        side, node = (values[name] > cut) == above, (*path, (name, above, cut))
        rules += [node, *_tree_rules({n: v[side] for n, v in values.items()}, target[side], names, node)]
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic of the bias and the weights of the rules that hold."""

    rules: list[tuple[Rule, float]]
    bias: float

    def score(self, values: dict[str, Column]) -> Column:
        """The ensemble as a Spark expression over statistic columns."""

        def part(rule: Rule, weight: float) -> Column:
            tests = [values[name] > cut if above else values[name] <= cut for name, above, cut in rule]
            return F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)

        total = reduce(Column.__add__, [part(r, w) for r, w in self.rules], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def train(values: dict[str, np.ndarray], good: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Grow trees on random parts of rows and statistics, then weigh their rules by lasso."""
    if not len(good) or good.min() == good.max():
        return RuleEnsemble([], 4.0 if len(good) and good[0] else -4.0 if len(good) else 0.0)
    random, rules = np.random.default_rng(seed), {}
    kinds = [np.flatnonzero(good == k) for k in (0, 1)]
    for _ in range(TREES):
        rows = np.concatenate([random.choice(k, min(len(k), 1500)) for k in kinds])
        names = sorted(random.choice(sorted(values), 6, replace=False))
        part = {n: v[rows] for n, v in values.items()}
        rules |= dict.fromkeys(_tree_rules(part, good[rows].astype(float), names))
    holds = np.stack([_holds(r, values) for r in rules], axis=1).astype(float)
    weight = np.where(good == 1, 0.5 / (good == 1).mean(), 0.5 / (good == 0).mean()) / len(good)
    # Accelerated proximal gradient steps; the bias, the last column, isn't penalised.
    design = np.column_stack([holds, np.ones(len(good))])
    step = 4 / np.linalg.eigvalsh((design * weight[:, None]).T @ design)[-1]
    now = ahead = np.zeros(design.shape[1])
    for i in range(1, STEPS + 1):
        error = weight * (1 / (1 + np.exp(-np.clip(design @ ahead, -30, 30))) - good)
        moved = ahead - step * (design.T @ error)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * PENALTY, 0)
        now, ahead = moved, moved + (i - 1) / (i + 2) * (moved - now)
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, now) if w], float(now[-1]))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> RuleEnsemble:
    """Train on ``labels`` (``doc_id, quality``), at most ``MOST_EACH`` rows of each kind in a seeded order."""

    def some(label: int) -> DataFrame:
        order = ticket(seed, F.col("doc_id"))
        return labels.where(F.col("quality") == label).select("doc_id", "quality").orderBy(order, "doc_id").limit(MOST_EACH)

    sample = F.broadcast(some(0).union(some(1)))
    statistics = text_statistics(F.col("text"))
    rows = (
        docs.select("doc_id", "text").join(sample, "doc_id").select(
            "doc_id", "quality", *[c.alias(n) for n, c in statistics.items()]
        )
    ).toPandas().sort_values(["doc_id", *statistics])
    return train({n: rows[n].to_numpy() for n in statistics}, rows["quality"].to_numpy(dtype=int), seed)


def with_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """``docs`` with ``text_quality``, the probability (0 to 1) that a text is good; null texts score as empty ones."""
    statistics = text_statistics(F.col(text))
    return (
        docs.select(packed(docs, "text_quality").alias("row"), *[c.alias(n) for n, c in statistics.items()])
        .select("row", model.score({n: F.col(n) for n in statistics}).alias("text_quality"))
        .select("row.*", "text_quality")
    )
