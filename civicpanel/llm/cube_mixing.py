"""Mixing sources to target weights by balanced sampling.

Every document of a source is wanted equally often: the source's target
divided by its words. The whole part of that number gives copies outright;
the rest is a probability, and the cube method turns the probabilities of
all documents into 0 or 1. It keeps moving three undecided documents along
the one direction that changes neither their expected words nor their
expected number, until one of them is decided. Large documents go first; what rounding
the last two of them adds to the words or takes away is made up for by the
chances of the smaller ones. Each block of a source does so on its own; the
two small documents that it leaves undecided go on to the next level, until two
are left in the whole source. These land where the source's words come
nearest to the expected total.

Documents that share source and doc_id are decided together. Texts that are
null or without words have size 0 and never count towards a target. The
draws depend on ``seed``, the sources and the doc_ids alone, so reruns agree.
"""

from __future__ import annotations

import itertools
import random
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_ROWS = 10_000


def word_count(text):
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, n_docs, target) from rows of (source, size).

    Sources in code-point order, null last, get the weights in turn and share
    the total size by them. A target stops at ``most_repeats`` times its
    source's size and the excess goes to the others by weight: all uncapped
    targets are one level times their weight, found by capping the sources
    with the least size per weight first. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - most_repeats * earlier("source_size")) \
        / (F.sum("weight").over(everything) - earlier("weight"))
    return totals.withColumn("level", level).select(
        "source", "source_size", "n_docs",
        F.least(most_repeats * F.col("source_size").cast("double"), F.max("level").over(everything) * F.col("weight"))
        .alias("target"))


def fly(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """The flight: chances become 0 or 1, except for two at most.

    The sum of the chances and the sum of chance times size stay as they are.
    """
    chances, undecided = list(chances), []
    for unit in range(len(sizes)):
        if not 0 < chances[unit] < 1:
            continue
        undecided.append(unit)
        if len(undecided) < 3:
            continue
        a, b, c = undecided
        way = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(way):
            way = (1, -1, 0)
        moves = [(u, w) for u, w in zip(undecided, way) if w]
        ahead = min((1 - chances[u]) / w if w > 0 else chances[u] / -w for u, w in moves)
        back = min(chances[u] / w if w > 0 else (1 - chances[u]) / -w for u, w in moves)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for u, w in moves:
            moved = chances[u] + step * w
            chances[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        undecided = [u for u in undecided if 0 < chances[u] < 1]
    return chances


def settle(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """Decide all units but two at most; ``sizes`` must fall, and the last two are small.

    Flights tend to leave the largest units open. So a few of the largest fly
    first, then as many again and so on. What is left open of each group is
    drawn, and the difference in size is spread over all units that remain.
    """
    chances, begin = list(chances), 0
    while (end := begin + max(4, begin)) < len(sizes):
        flown, owed = fly(sizes[begin:end], chances[begin:end], draw), 0.0
        for i, chance in enumerate(flown):
            if 0 < chance < 1:
                flown[i] = float(draw.random() < chance)
                owed += (chance - flown[i]) * sizes[begin + i]
        chances[begin:end], begin = flown, end
        rest = sum(sizes[i] for i in range(begin, len(sizes)) if 0 < chances[i] < 1)
        if rest:
            chances[begin:] = [min(1.0, max(0.0, p + owed / rest)) if 0 < p < 1 else p for p in chances[begin:]]
    chances[begin:] = fly(sizes[begin:], chances[begin:], draw)
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Decide the last undecided units so that the chosen sizes come nearest to their expected total."""
    rest = [u for u, p in enumerate(chances) if 0 < p < 1]
    expected = sum(chances[u] * sizes[u] for u in rest), sum(chances[u] for u in rest)
    best = min(itertools.product((0.0, 1.0), repeat=len(rest)), default=(), key=lambda taken: (
        abs(sum(t * sizes[u] for t, u in zip(taken, rest)) - expected[0]), abs(sum(taken) - expected[1]), taken))
    chances = list(chances)
    for unit, taken in zip(rest, best):
        chances[unit] = taken
    return chances


def _level(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One flight in each (source, block); a source of one block lands."""

    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        source, block, blocks = (rows.column(c)[0].as_py() for c in ("source", "block", "blocks"))
        draw = random.Random(zlib.crc32(repr((seed, level, source, block)).encode()))
        sizes = rows.column("size").to_pylist()
        chances = settle(sizes, rows.column("chance").to_pylist(), draw)
        decided = pa.array(land(sizes, chances) if blocks == 1 else chances, pa.float64())
        return rows.set_column(rows.column_names.index("chance"), "chance", decided)

    units = units.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("blocks")))
    return units.groupBy("source", "block").applyInArrow(decide, units.schema).drop("block")


def mix_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
               seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, text and source; further columns are ignored.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = materialize(source_targets(sizes, weights, most_repeats), "mix-targets")
    wanted = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most_repeats)))
    units = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")) \
        .join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))) \
        .select("source", "doc_id", "size", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("chance"),
                F.ceil(F.col("n_docs") / BLOCK_ROWS).alias("blocks"))
    decided, level = [], 0
    most = targets.agg(F.max(F.ceil(F.col("n_docs") / BLOCK_ROWS))).first()[0] or 0
    while most:
        units = materialize(_level(units, level, seed), "mix-level")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(units.where(~open_))
        units = units.where(open_).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_ROWS))
        most, level = (0 if most == 1 else -(-2 * most // BLOCK_ROWS)), level + 1
    copies = decided[0] if decided else units
    for part in decided[1:]:
        copies = copies.unionByName(part)
    copies = copies.select(F.col("source").alias("named"), F.col("doc_id").alias("id"),
                           (F.col("whole") + F.col("chance")).cast("int").alias("copies"))
    return sizes.join(copies, F.col("source").eqNullSafe(F.col("named")) & F.col("doc_id").eqNullSafe(F.col("id"))) \
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                  seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns kept."""
    copies = mix_shares(docs, weights, most_repeats, seed).where("copies > 0") \
        .select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), "copies").distinct()
    taken = docs.join(copies.withColumnRenamed("copies", "__copies"),
                      docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[docs[c] for c in docs.columns])
