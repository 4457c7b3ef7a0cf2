"""Bringing together items that share a signature, in tasks of bounded size.

Each item has one home, the signature that most others share with it. Homes
connected by signatures become one if they are small enough together. Larger
ones stay apart, and homes too large for a task are dealt over chunks. Two
items of different chunks that share a signature meet in the later chunk: the
item of the other visits it, and many visitors are dealt over blocks. So any two items
with a common signature stand in the same task once, as two owners or as an
owner and a visitor, however many signatures they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.components import connected_components
from civicpanel.session import materialize


def shared_signatures(parts: DataFrame) -> DataFrame:
    """(item, signature, held_by) of the signatures that more than one item holds; ``parts``: (item, signature)."""
    often = parts.groupBy("signature").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    return materialize(parts.join(often, "signature"), "shared-signatures")


def homes(shared: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """(item, size, home, chunk); chunks hold a total size of about ``most``. ``sizes``: (item, size)."""
    found = materialize(shared.groupBy("item").agg(F.max(F.struct("held_by", "signature"))["signature"].alias("own"))
                        .join(sizes, "item"), "first-homes")
    places = shared.join(found, "item").select("signature", "own").distinct()
    links = places.join(places.groupBy("signature").agg(F.min("own").alias("least")), "signature").select("own", "least").distinct()
    joined = connected_components(links)
    found = found.join(joined, F.col("own") == F.col("node"), "left").withColumn("joined", F.coalesce("component", "own"))
    total = found.groupBy("joined").agg(F.sum("size").alias("total"))
    found = found.join(total, "joined").select("item", "size", F.when(F.col("total") <= most, F.col("joined"))
                                               .otherwise(F.col("own")).alias("home"))
    chunks = found.groupBy("home").agg(F.ceil(F.sum("size") / most).alias("chunks"))
    return materialize(found.join(chunks, "home").withColumn("chunk", F.pmod(F.xxhash64("item"), "chunks")).drop("chunks"), "homes")


def tasks(shared: DataFrame, homes: DataFrame, most: int) -> DataFrame:
    """(item, home, chunk, block, visits): the items of every task, a task being one (home, chunk, block)."""
    sent = shared.select("signature", "item").join(homes, "item")
    places = sent.select("signature", F.col("home").alias("to_home"), F.col("chunk").alias("to_chunk")).distinct()
    visitors = sent.join(places, "signature").where(F.struct("home", "chunk") < F.struct("to_home", "to_chunk")) \
        .select("item", "size", F.col("to_home").alias("home"), F.col("to_chunk").alias("chunk")).distinct()
    blocks = visitors.groupBy("home", "chunk").agg(F.ceil(F.sum("size") / most).alias("blocks"))
    visitors = visitors.join(blocks, ["home", "chunk"]).select(
        "item", "home", "chunk", F.pmod(F.xxhash64("item"), "blocks").alias("block"), F.lit(True).alias("visits"))
    owners = homes.join(blocks, ["home", "chunk"], "left").select(
        "item", "home", "chunk", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"),
        F.lit(False).alias("visits"))
    return owners.unionByName(visitors)
