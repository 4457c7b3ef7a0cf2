"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.session import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_least_neighbour(both), "a").where("b > a") \
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = _least_neighbour(links)
    return links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
        .unionByName(least.withColumnRenamed("least", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link to a smaller one.

    ``links`` has two columns of node ids. Links of a node to itself and those
    with a null don't count. Nodes missing from the result are the smallest of
    their components. Two star operations repeat until the links stay the
    same; each round shortens paths several times over. Rounds are written to
    the shared folder, which ends their lineage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = materialize(_small_star(_large_star(links).distinct()).distinct(), "links")
