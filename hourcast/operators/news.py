"""Feed entries and stored news: capping, normalising, tagging, new links and views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null, normalize_text, stable_id
from hourcast.operators.merge import dedupe_news, distinct_landings, keep_first

_WORD = r"[\p{L}\p{N}_]+"
# A keyword matches only where it is not glued to a letter, digit or underscore.
_WORD_EDGE = r"[^\p{L}\p{N}_]"


def cap_per_source(entries: DataFrame, n: int = 50) -> DataFrame:
    """Keep the first ``n`` entries (pos < n) of each fetched document."""
    return entries.where(F.col("pos") < n)


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Collapse white space in title, link and summary; null becomes ''."""
    return entries.withColumns({c: normalize_text(c) for c in ("title", "link", "summary")})


def _words(text: Column) -> Column:
    """The distinct words of a text, and '' for keywords that have none."""
    return F.array_distinct(F.array_append(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lit("")))


def keyword_rules(rules: DataFrame) -> DataFrame:
    """Usable rules with the words of their keyword ('' only without any) and a whole-word pattern."""
    keyword = F.lower("keyword")
    quoted = F.concat(F.lit("\\Q"), F.replace(keyword, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    words = F.regexp_extract_all(keyword, F.lit(_WORD), F.lit(0))
    rule = F.struct("priority", F.col("crypto").alias("tag"), F.concat(F.lit(f"(^|{_WORD_EDGE})"), quoted, F.lit(f"($|{_WORD_EDGE})")).alias("pattern"))
    return rules.where("crypto IS NOT NULL AND keyword IS NOT NULL AND keyword <> ''").select(
        rule.alias("_rule"), F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))).alias("_words")
    )


def rules_by_rarest_word(rules: DataFrame, words: DataFrame) -> DataFrame:
    """``_word, _rule``: each usable rule under the word of its keyword that is in the fewest rows of ``words``."""
    split = keyword_rules(rules).select("_rule", F.explode("_words").alias("_word"))
    used = words.join(split.select("_word").distinct(), "_word").groupBy("_word").agg(F.count("*").alias("_n"))
    by_use = F.struct(F.coalesce("_n", F.lit(0)), "_word")
    return split.join(used, "_word", "left").groupBy("_rule").agg(F.min_by("_word", by_use).alias("_word"))


def tag_asset(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``crypto``, the asset of the lowest-priority rule whose keyword is in the title or summary, else ALL.

    The words of the entries, without their texts, join an index of the rules by the
    rarest word of each keyword. So any number of rules works, and an entry is searched
    only for the few keywords whose rarest word it has.
    """
    text = F.lower(F.concat(F.col("title"), F.lit(" "), F.col("summary")))
    words = entries.select("seq", "pos", F.explode(_words(text)).alias("_word"))
    possible = words.join(rules_by_rarest_word(rules, words), "_word").groupBy("seq", "pos").agg(F.collect_set("_rule").alias("_rules"))
    found = F.array_min(F.filter("_rules", lambda rule: F.regexp_like(text, rule["pattern"])))
    return entries.join(possible, ["seq", "pos"], "left").select(
        *[entries[c] for c in entries.columns if c != "crypto"], F.coalesce(found["tag"], F.lit("ALL")).alias("crypto")
    )


def with_stable_id(entries: DataFrame) -> DataFrame:
    """Add ``id``, the MD5 hex of link, '||' and title."""
    return entries.withColumn("id", stable_id("link", "title"))


def stored_links(news: DataFrame) -> DataFrame:
    """Distinct normalised non-null links of the stored news history."""
    return news.where(F.col("link").isNotNull()).select(normalize_text("link").alias("link")).distinct()


def new_links(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Entries whose link is not known and first in (seq, pos) order; '' links always pass.

    Being stored is a property of the link, so the first entry per link is
    chosen before the known-link check: the min_by combines map-side, and the
    anti join then shuffles one row per distinct link, however often a link
    repeats. The empty link never enters either step, so it cannot become a
    hot key.
    """
    cols = entries.columns
    linked = entries.where(F.col("link") != "")
    first = keep_first(linked, ["link"], F.struct("seq", "pos")).select(*cols)
    fresh = first.join(known.select("link"), "link", "left_anti").select(*cols)
    return fresh.unionByName(entries.where(F.col("link") == "").select(*cols))


def clean_news(news: DataFrame) -> DataFrame:
    """Stored news with clean asset tags and NaN scores as null."""
    return news.withColumn("crypto", clean_symbol("crypto")).withColumn("sentiment", nan_to_null("sentiment"))


def filter_asset(news: DataFrame, asset: str | None = "BTC") -> DataFrame:
    """Rows of one asset plus the untagged ALL rows (input tags already clean)."""
    if asset is None:
        return news
    target = asset.strip().upper()
    return news.where(F.col("crypto").isin(target, "ALL"))


def filter_nonzero_sentiment(news: DataFrame) -> DataFrame:
    """Drop rows whose score is null, NaN, 0 or -0."""
    s = nan_to_null("sentiment")
    return news.where(s.isNotNull() & (s != 0))


def search_news(news: DataFrame, q: str | None = "Bitcoin|ETF", literal: bool = False) -> DataFrame:
    """Rows whose lower-cased title or source contains ``q`` (regex, or literal text)."""
    query = (q or "").strip().lower()
    if query == "":
        return news
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    source = F.lower(F.coalesce(F.col("source"), F.lit("")))
    if literal:
        return news.where(title.contains(query) | source.contains(query))
    return news.where(title.rlike(query) | source.rlike(query))


def news_view(
    news: DataFrame,
    asset: str | None = "BTC",
    nonzero_only: bool = False,
    q: str | None = "",
    literal: bool = False,
) -> DataFrame:
    """The report's news table: dedupe first, then clean tags, asset, score and search filters."""
    view = clean_news(dedupe_news(news))
    view = filter_asset(view, asset)
    if nonzero_only:
        view = filter_nonzero_sentiment(view)
    return search_news(view, q, literal)


def news_for_assets(news: DataFrame, assets: DataFrame) -> DataFrame:
    """Each listed asset's own tagged rows plus every ALL row, once per listed asset.

    The ALL rows are replicated by design (the output asks for them per asset):
    every asset is listed under its own tag and under ALL, and news join by tag.
    A few news rows become many, so the news are dealt to all shuffle partitions,
    which Spark would otherwise merge by their small size, and only the assets are broadcast.
    Summaries should not go through this product: see
    :func:`hourcast.operators.reports.sentiment_summary`.
    """
    parts = int(news.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = news.select("seq", "crypto", "sentiment").repartition(parts, "seq")
    rows = distinct_landings(dealt).select(
        "seq", clean_symbol("crypto").alias("crypto"), nan_to_null("sentiment").alias("sentiment")
    )
    tags = F.array_distinct(F.array(F.col("crypto"), F.lit("ALL")))
    listed = assets.select(F.col("crypto").alias("asset"), F.explode(tags).alias("crypto"))
    return rows.join(F.broadcast(listed), "crypto").select("asset", "seq", "crypto", "sentiment")
