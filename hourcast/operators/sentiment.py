"""Lexicon-based tone scoring of short texts, as a Spark job.

The scorer follows the rule set of Hutto and Gilbert's VADER (ICWSM 2014):
each lexicon word contributes its valence, adjusted by capitals, degree words
and negations among the three preceding tokens and by a contrastive "but";
exclamation and question marks amplify the total, which is then squashed as
``s / sqrt(s^2 + alpha)`` into [-1, 1]. The word list is a table argument.

Context is gathered per token inside each row, the tokens are exploded and
joined to the lexicon, and per-text sums are aggregated. A small lexicon is
broadcast by Spark's own size estimate, and sums then combine on the map side,
since all tokens of a text sit in one partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Degree words that raise or lower the intensity of the next sentiment word
# (a short list of common English intensifiers and dampeners).
BOOSTERS_UP = [
    "absolutely", "completely", "deeply", "enormously", "especially", "extremely", "greatly",
    "highly", "hugely", "incredibly", "more", "most", "particularly", "purely", "quite",
    "really", "remarkably", "so", "strongly", "substantially", "thoroughly", "totally",
    "tremendously", "unbelievably", "very",
]
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "less", "little", "marginally", "occasionally", "partly",
    "scarcely", "slightly", "somewhat",
]
# Negation words that flip the sign of a following sentiment word.
NEGATIONS = [
    "ain't", "aren't", "cannot", "can't", "couldn't", "didn't", "doesn't", "don't", "hasn't",
    "haven't", "isn't", "neither", "never", "no", "nobody", "none", "nor", "not", "nothing",
    "nowhere", "shouldn't", "wasn't", "weren't", "without", "won't", "wouldn't",
]
# Characters stripped from token edges before lookup.
_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


@dataclass(frozen=True)
class ToneRules:
    """Weights of the context rules (the published VADER constants by default)."""

    booster: float = 0.293
    caps: float = 0.733
    negation: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    question: float = 0.18
    max_question_boost: float = 0.96
    alpha: float = 15.0
    boosters_up: list = field(default_factory=lambda: list(BOOSTERS_UP))
    boosters_down: list = field(default_factory=lambda: list(BOOSTERS_DOWN))
    negations: list = field(default_factory=lambda: list(NEGATIONS))


def _strip_edges(t: Column) -> Column:
    stripped = F.regexp_replace(t, f"^{_PUNCT}+|{_PUNCT}+$", "")
    return F.when(F.length(stripped) <= 2, t).otherwise(stripped)


def _is_shouting(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def score_texts(texts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame, rules: ToneRules = ToneRules()) -> DataFrame:
    """Tone of ``text_col`` per key: keys plus ``sentiment`` in [-1, 1].

    A text with no lexicon word scores 0; a null or blank text scores null.
    One pass: tokens with their context are exploded (texts without tokens keep
    one empty row), left-joined to the lexicon and summed per key.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda t: t != "")
    prepared = texts.select(
        *keys,
        F.transform(words, _strip_edges).alias("_w"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("_ex"),
        (F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))).alias("_q"),
        (F.trim(text) == "").alias("_blank"),
    )
    n_shout = F.size(F.filter("_w", _is_shouting))
    prepared = prepared.withColumns(
        {"_lw": F.transform("_w", F.lower), "_cap_diff": (n_shout > 0) & (n_shout < F.size("_w"))}
    )

    # The k-th previous token of every position, as arrays aligned with the
    # tokens; building them with slice keeps the per-text work linear.
    def shifted(k):
        pad = F.array_repeat(F.lit(None).cast("string"), k)
        return F.slice(F.concat(pad, F.col("_lw")), 1, F.size("_lw"))

    prepared = prepared.select(
        *keys, "_ex", "_q", "_blank", "_cap_diff", "_w",
        F.array_position("_lw", "but").alias("_but"),
        F.arrays_zip(
            F.col("_w").alias("w"),
            F.col("_lw").alias("token"),
            shifted(1).alias("p1"),
            shifted(2).alias("p2"),
            shifted(3).alias("p3"),
        ).alias("_z"),
    )
    tokens = prepared.select(
        *keys, "_cap_diff", "_but", "_ex", "_q", "_blank", F.posexplode_outer("_z").alias("_i", "_t")
    ).select(
        *keys,
        "_cap_diff",
        "_but",
        "_ex",
        "_q",
        "_blank",
        (F.col("_i") + 1).alias("n"),
        F.col("_t.token").alias("token"),
        F.col("_t.w").alias("w"),
        F.col("_t.p1").alias("p1"),
        F.col("_t.p2").alias("p2"),
        F.col("_t.p3").alias("p3"),
    )
    lex = lexicon.select(F.lower("token").alias("token"), F.col("valence").cast("double").alias("_val"))
    hits = tokens.join(lex, "token", "left")

    # valence = (base + capitals + degree words) * negations * contrast; each
    # part is its own term, so the expression stays linear in size.
    base = F.col("_val")
    sign = F.when(base < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    caps = F.when(F.col("_cap_diff") & _is_shouting(F.col("w")), sign * rules.caps).otherwise(F.lit(0.0))
    up, down = rules.boosters_up, rules.boosters_down
    boosts = F.lit(0.0)
    for k, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
        p = F.col(f"p{k}")
        step = F.when(p.isin(up), F.lit(rules.booster)).when(p.isin(down), F.lit(-rules.booster)).otherwise(F.lit(0.0))
        boosts = boosts + step * damp
    negation = F.lit(1.0)
    for k in (1, 2, 3):
        p = F.col(f"p{k}")
        negation = negation * F.when(p.isin(rules.negations) | p.contains("n't"), F.lit(rules.negation)).otherwise(
            F.lit(1.0)
        )
    but = F.col("_but")
    contrast = (
        F.when((but > 0) & (F.col("n") < but), F.lit(rules.before_but))
        .when((but > 0) & (F.col("n") > but), F.lit(rules.after_but))
        .otherwise(F.lit(1.0))
    )
    # Only lexicon words carry valence; the rest of the tokens skip the rules.
    v = F.when(base.isNotNull(), (base + caps + boosts * sign) * negation * contrast)
    sums = hits.groupBy(*keys).agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("_sum"),
        F.max("_ex").alias("_ex"),
        F.max("_q").alias("_q"),
        F.max(F.col("_blank").cast("int")).alias("_blank"),
    )
    s = F.col("_sum")
    amp = F.least(F.col("_ex"), F.lit(rules.max_exclamations)) * rules.exclamation + F.when(
        F.col("_q") > 1,
        F.when(F.col("_q") <= 3, F.col("_q") * rules.question).otherwise(F.lit(rules.max_question_boost)),
    ).otherwise(0.0)
    s = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s)
    compound = F.greatest(F.least(s / F.sqrt(s * s + rules.alpha), F.lit(1.0)), F.lit(-1.0))
    return sums.select(*keys, F.when(F.col("_blank") == 0, F.round(compound, 4)).alias("sentiment"))


def score_sentiment(entries: DataFrame, lexicon: DataFrame, rules: ToneRules = ToneRules()) -> DataFrame:
    """Tone of feed entries from ``title + '. ' + summary``: seq, pos, sentiment."""
    texts = entries.select("seq", "pos", F.concat(F.col("title"), F.lit(". "), F.col("summary")).alias("_t"))
    return score_texts(texts, ["seq", "pos"], "_t", lexicon, rules)
