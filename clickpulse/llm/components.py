"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, nulls and self-links do not matter. Returns ``node`` and
    ``component`` for each node other than the smallest of its component.

    Every round hangs the neighbours of a node on the smallest of them, once
    over all neighbours and once over the smaller ones, until only stars are
    left; the number of rounds grows with the logarithm of the longest path.
    The work per round is joins and pre-aggregated minima over the links, so a
    node with very many links is split by the adaptive skew join. Each round is
    written to the shared checkpoint folder, which ends its lineage.
    """
    links = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _fingerprint(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)))
        new_state = _fingerprint(links)
        if new_state == state:
            break
        state = new_state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal when a round changed nothing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    return hung.distinct()
