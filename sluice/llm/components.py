"""Connected components of a graph given as a DataFrame of links, by alternating star contraction.

Every round replaces links by links to a smaller neighbour until each node
points straight at the smallest node of its component. Each round is two
grouped minima and their joins, so no node's neighbours are ever gathered in
one row, and its result is checkpointed in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PARTS = 64  # tasks that one group's rows are dealt over


def with_group(rows: DataFrame, key: str, spread_by: str, /, **totals: tuple[Callable[[str], Column], str]) -> DataFrame:
    """The rows with aggregates over all rows of the same ``key``, as a window would add them.

    A group of any size is dealt over ``PARTS`` tasks by the column ``spread_by``.
    ``totals`` maps a new column to (function, column); the function must also
    put partial results together, as a minimum or a sum does. ``rows`` are read
    twice. Rows without a key are left out.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    parts = dealt.groupBy(key, "part").agg(*(of(column).alias(name) for name, (of, column) in totals.items()))
    whole = parts.groupBy(key).agg(*(of(name).alias(name) for name, (of, _) in totals.items()))
    return dealt.join(parts.select(key, "part").join(whole, key), [key, "part"]).drop("part")


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links (a > b): every neighbour of a node is linked to the node's smallest neighbour (or itself)."""
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(flipped) if larger_only else links
    hop = with_group(near, "a", "b", least=(F.min, "b")).withColumn("least", F.least("a", "least"))
    if larger_only:
        out = hop.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = hop.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.groupBy("a").agg(F.min("b").alias("b"))
        )
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of longs to one row per linked node: ``node`` and ``root``, the smallest node it reaches.

    Loops, repeated links and either direction are fine; links with a null end
    are ignored. Nodes without links don't appear.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    state = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        state = _towards_smallest(_towards_smallest(state, True), False).checkpoint()
    roots = state.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
