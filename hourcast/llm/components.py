"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest neighbour it sees, first for the
larger neighbours of each node and then for the smaller ones, so long chains
shrink by a constant factor a round. Rounds only join and aggregate link rows:
no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import Workspace


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.join(low, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node, component`` for every node that a smaller node is reachable from.

    ``links`` has two integer id columns; order, repeats and self-links do not
    matter, and links with a null end are ignored. ``component`` is the smallest
    id reachable. Nodes that are their component's smallest are not listed, so
    callers fill them in with ``coalesce(component, id)``.
    """
    a, b = links.columns[:2]
    links = work.keep(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    state = _state(links)
    while state[0]:
        shorter = work.keep(_small_star(_large_star(links)))
        work.drop(links)
        links, before, state = shorter, state, _state(shorter)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def component_ids(nodes: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``node, component, component_id`` per row of ``nodes``, which has ``node, smallest_id``.

    Nodes are unique. Several nodes may have the same id, which doesn't link them,
    and an id may be null. ``component_id`` is the smallest id in the node's
    component, null if it has none.
    """
    placed = nodes.join(connected_components(links, work), "node", "left").select(
        "node", "smallest_id", F.coalesce("component", "node").alias("component")
    )
    # Written first, so that the join can split a component that holds much of the table.
    smallest = work.keep(placed.groupBy("component").agg(F.min("smallest_id").alias("component_id")))
    return placed.join(smallest, "component").select("node", "component", "component_id")
