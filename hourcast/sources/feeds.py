"""Parsing of landed RSS 2.0 and Atom feed documents with Spark's XML reader.

The root element decides the format; each document is parsed once with the
matching declared schema. A null, empty, truncated or foreign document (an
HTML error page, say) is rejected and counted, never repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RSS_SCHEMA = (
    "channel struct<item: array<struct<title:string, link:string, description:string>>>, "
    "_corrupt_record string"
)
ATOM_SCHEMA = (
    "entry array<struct<title:string, link:array<struct<_href:string, _rel:string>>, "
    "summary:string, content:string>>, _corrupt_record string"
)
# Keep text exactly as written; entities are still resolved.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

_ROOT = r"^\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--[\s\S]*?-->\s*)*(?:<!DOCTYPE[^>]*>\s*)?<([A-Za-z_][\w:.-]*)"


def root_element(body) -> Column:
    """Name of the document's root element, '' when there is none."""
    return F.regexp_extract(F.coalesce(body, F.lit("")), _ROOT, 1)


def _atom_link(links) -> Column:
    preferred = F.filter(links, lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate"))
    return F.coalesce(
        F.try_element_at(preferred, F.lit(1))["_href"], F.try_element_at(links, F.lit(1))["_href"]
    )


def parsed_documents(payloads: DataFrame) -> DataFrame:
    """Distinct documents with ``rejected`` and their entries as an array of structs."""
    docs = payloads.dropDuplicates(["seq"]).select(
        "seq", "source", "fetched_at_utc", "body", root_element(F.col("body")).alias("_root")
    )
    rss = F.from_xml("body", RSS_SCHEMA, XML_OPTIONS)
    atom = F.from_xml("body", ATOM_SCHEMA, XML_OPTIONS)
    docs = docs.select(
        "seq",
        "source",
        "fetched_at_utc",
        "_root",
        F.when(F.col("_root") == "rss", rss).alias("_rss"),
        F.when(F.col("_root") == "feed", atom).alias("_atom"),
    )
    rss_items = F.transform(
        F.col("_rss.channel.item"),
        lambda i: F.struct(i["title"].alias("title"), i["link"].alias("link"), i["description"].alias("summary")),
    )
    atom_items = F.transform(
        F.col("_atom.entry"),
        lambda e: F.struct(
            e["title"].alias("title"),
            _atom_link(e["link"]).alias("link"),
            F.coalesce(e["summary"], e["content"]).alias("summary"),
        ),
    )
    rejected = (
        (F.col("_root") == "rss") & (F.col("_rss").isNull() | F.col("_rss._corrupt_record").isNotNull() | F.col("_rss.channel").isNull())
    ) | (
        (F.col("_root") == "feed") & (F.col("_atom").isNull() | F.col("_atom._corrupt_record").isNotNull())
    ) | ~F.col("_root").isin("rss", "feed")
    return docs.select(
        "seq",
        "source",
        "fetched_at_utc",
        rejected.alias("rejected"),
        F.when(~rejected, F.when(F.col("_root") == "rss", rss_items).otherwise(atom_items)).alias("_items"),
    )


def entries_of(docs: DataFrame) -> DataFrame:
    """Entry rows of :func:`parsed_documents` output (rejected documents give none)."""
    # Rejected documents have no items. A filter on documents would move below the parse and repeat it,
    # so documents without entries leave after the outer explode.
    exploded = docs.select("seq", "source", "fetched_at_utc", F.posexplode_outer("_items").alias("pos", "_e"))
    entries = exploded.where(F.col("pos").isNotNull())
    return entries.select(
        "seq",
        "source",
        "fetched_at_utc",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("_e.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("_e.link"), F.lit("")).alias("link"),
        F.coalesce(F.col("_e.summary"), F.lit("")).alias("summary"),
    )


def parse_feeds(payloads: DataFrame) -> DataFrame:
    """One row per feed entry: seq, source, fetched_at_utc, pos, title, link, summary.

    Entries are numbered from 0 in document order; a missing element gives ''.
    """
    return entries_of(parsed_documents(payloads))


def count_rejected(docs: DataFrame) -> DataFrame:
    """Per feed source: parsed documents and those rejected among them."""
    return docs.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("rejected").alias("rejected")
    )
