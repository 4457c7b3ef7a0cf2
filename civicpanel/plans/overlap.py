"""Connected clusters of ZIPs and counties that share addresses.

The overlap table is a bipartite graph (ZIP nodes, county nodes, one edge
per overlap row). Components are found by alternating min-label propagation
expressed as joins and grouped minimums: each round gives every county the
smallest label among its ZIPs and every ZIP the smallest label among its
counties; each ZIP then also takes its label's own label (pointer jumping),
which shortens long chains geometrically. Each round's labels are written to
the shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.session import materialize


def zip_labels(edges: DataFrame) -> DataFrame:
    """(zip, label): the smallest ZIP text in each ZIP's component."""
    labels = materialize(edges.select("zip", F.col("zip").alias("label")).distinct(), "overlap-labels")
    while True:  # labels only ever fall, so this ends
        county = edges.join(labels, "zip").groupBy("county_fips").agg(F.min("label").alias("label"))
        nxt = edges.join(county, "county_fips").groupBy("zip").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a ZIP of the same component whose
        # own label is never larger, so taking it shortens long chains.
        hop = nxt.select(F.col("zip").alias("label"), F.col("label").alias("hop"))
        nxt = nxt.join(hop, "label", "left").select(
            "zip", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
        nxt = materialize(nxt, "overlap-labels")
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "zip") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels


def overlap_components(overlap: DataFrame) -> DataFrame:
    """One row per ZIP or county node with its component and the component's size."""
    edges = overlap.select("zip", "county_fips").distinct()
    zl = zip_labels(edges)
    cl = edges.join(zl, "zip").groupBy("county_fips").agg(F.min("label").alias("component"))
    nodes = zl.select(F.col("zip").alias("node"), F.lit("zip").alias("kind"), F.col("label").alias("component")) \
        .unionByName(cl.select(F.col("county_fips").alias("node"), F.lit("county").alias("kind"), "component"))
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("kind") == "zip").alias("zips"),
        F.count_if(F.col("kind") == "county").alias("counties"),
        F.count_distinct(F.when(F.col("kind") == "county", F.substring("node", 1, 2))).alias("states"))
    return nodes.join(sizes, "component").select(
        "node", "kind", "component", F.col("zips").cast("bigint"), F.col("counties").cast("bigint"),
        F.col("states").cast("bigint"))
