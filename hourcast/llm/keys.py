"""Row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"


def packed(df: DataFrame, *replaced: str) -> Column:
    """All columns of ``df`` in one struct, so that working columns can't clash with them.

    Columns named in ``replaced`` are left out; the operator returns its own under these names.
    """
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in replaced])


def group_key(column: Column) -> Column:
    """A key that is never null and keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def ticket(seed: int, *columns: Column) -> Column:
    """A seeded pseudo-random long per row; equal rows draw equal tickets."""
    return F.xxhash64(F.lit(seed), *columns)


def bucket_of(draw: Column, bits: int) -> Column:
    """The leading ``bits`` of a ticket, 0 for the lowest unsigned values."""
    return F.shiftrightunsigned(draw, 64 - bits)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    parts = F.split(text, WORD_GAP)
    edges = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    return F.coalesce(F.greatest(F.size(parts) - edges, F.lit(0)), F.lit(0)).cast("long")
