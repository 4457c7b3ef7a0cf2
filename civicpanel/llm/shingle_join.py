"""Documents linked by the Jaccard similarity of their word shingles.

The join finds the components of documents whose shingle sets share at least
``percent`` of their union. Equal sets are taken as one first.

*Sketches.* A set's smallest shingle hashes are a sample of it; small sets are
taken whole. Similar sets share a good part of their samples: ``sketch_size``
gives a number that fewer than one in 10^9 similar pairs fall short of.

*Rare hashes.* If two samples share at least n hashes and each leaves out its
n - 1 most frequent ones, they still share one. So documents only meet over
the rarer hashes of their samples. Passages that many documents hold have
frequent hashes and bring nothing together, while near copies share all of
theirs. Documents that share a rare hash belong together, in tasks whose size
is bounded; the others have no similar document and are done.

*Token-group matrix.* In each task, documents with similar shingles stand in
small groups, and the matrix holds which shingles occur in which group. A
document's shingles found in a group's union bound its overlap with any
member; only groups that reach the needed overlap are opened and compared
exactly. Documents already connected aren't compared again.

Texts that are null or have no words have no shingles and no links. Rows
without a doc_id come back with a null component. Rows that share a doc_id are one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm import meetings
from civicpanel.llm.batches import small_batches
from civicpanel.llm.components import connected_components
from civicpanel.llm.hashing import mix
from civicpanel.llm.shingles import shingle_sets
from civicpanel.session import materialize

GROUP_SIZE = 32
TASK_SHINGLES = 1_000_000


def sketch_size(percent: int) -> tuple[int, int]:
    """Length of a sketch, and how many of its hashes a similar set's sketch must hold.

    At least a third must; fewer than that agree by chance in one of 10^9 similar pairs.
    """
    p, size = percent / 100, 3
    while sum(math.comb(size, k) * p**k * (1 - p) ** (size - k) for k in range(size // 3)) > 1e-9:
        size += 3
    return size, size // 3


def _lists(hashes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An array of lists of the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), hashes.view(np.int64))


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges begin..end-1, one range after the other."""
    lengths = ends - begins
    return np.arange(lengths.sum()) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)


def set_sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, high, low, sketch); high and low identify the set.

    Sets that may be similar to one no longer than a sketch are kept whole.
    """
    length, _ = sketch_size(percent)
    whole = -(-100 * length // percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, starts = shingle_sets(batch.column("text"), width)
            sizes = np.diff(starts)
            digests = np.zeros((2, len(sizes)), np.uint64)
            for digest, salt in zip(digests, (1, 2)):
                np.add.at(digest, np.repeat(np.arange(len(sizes)), sizes), mix(shingles + np.uint64(salt)))
            held = np.where(sizes <= whole, sizes, length)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes), pa.array(digests[0].view(np.int64)),
                pa.array(digests[1].view(np.int64)), _lists(shingles[_ranges(starts[:-1], starts[:-1] + held)], held),
            ], ["doc_id", "n_shingles", "high", "low", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, high bigint, low bigint, sketch array<bigint>")


def rare_hashes(sketches: DataFrame, percent: int) -> DataFrame:
    """(item, signature, held_by): the hashes over which the sets in ``sketches`` (item, n_shingles, sketch) must meet."""
    length, least = sketch_size(percent)
    shared = meetings.shared_signatures(sketches.select("item", "n_shingles", F.explode("sketch").alias("signature")))
    n = F.min("n_shingles")
    common = F.when(n <= length, F.ceil(n * percent / 100)).otherwise(least)
    rarest = shared.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("held_by", "signature"))).alias("hashes"), common.alias("common")) \
        .select("item", F.explode(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - F.col("common") + 1, F.lit(0)).cast("int"))).alias("h"))
    return meetings.shared_signatures(rarest.select("item", "h.signature"))


def shingles_of(texts: DataFrame, width: int) -> DataFrame:
    """(item, shingles) of the texts in ``texts`` (item, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, starts = shingle_sets(batch.column("text"), width)
            yield pa.record_batch([batch.column("item"), _lists(shingles, np.diff(starts))], ["item", "shingles"])

    return texts.mapInArrow(hashed, "item bigint, shingles array<bigint>")


def linked_labels(ids: np.ndarray, shingles: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id that links lead to from it among these sets.

    Set i holds the sorted distinct shingles[starts[i]:starts[i + 1]].
    """
    labels, sizes = ids.copy(), np.diff(starts)
    _, token, held_by = np.unique(shingles, return_inverse=True, return_counts=True)
    # A set's overlap with all others together must suffice, or it has no link.
    shared = held_by[token] > 1
    found = np.bincount(np.repeat(np.arange(len(ids)), sizes)[shared], minlength=len(ids))
    alive = np.flatnonzero((100 * found >= percent * sizes) & (sizes > 0))
    if len(alive) < 2:
        return labels
    ends = np.cumsum(found)
    token, begins = token[shared], ends - found
    # Hash order makes a set's first shingles a sample that similar sets tend to share.
    alive = alive[np.lexsort((token[np.minimum(begins[alive] + 1, ends[alive] - 1)], token[begins[alive]]))]
    group = np.arange(len(alive)) // GROUP_SIZE
    groups = int(group[-1]) + 1
    tokens_of = token[_ranges(begins[alive], ends[alive])]
    matrix = np.unique(tokens_of * groups + np.repeat(group, found[alive]))  # the filled cells, by shingle
    row = np.searchsorted(matrix, np.arange(int(token.max()) + 2) * groups)
    matrix %= groups
    mine = np.zeros(len(row), bool)
    for at, one in enumerate(alive):
        own = token[begins[one]:ends[one]]
        bound = np.bincount(matrix[_ranges(row[own], row[own + 1])], minlength=groups)
        opened = 100 * bound >= percent * sizes[one]
        rest = alive[at + 1:][opened[group[at + 1:]]]
        rest = rest[(labels[rest] != labels[one]) & (100 * np.minimum(sizes[rest], sizes[one])
                                                     >= percent * np.maximum(sizes[rest], sizes[one]))]
        if not len(rest):
            continue
        mine[own] = True
        hits = np.concatenate([[0], np.cumsum(mine[token[_ranges(begins[rest], ends[rest])]])])
        mine[own] = False
        last = np.cumsum(found[rest])
        overlap = hits[last] - hits[last - found[rest]]
        linked = rest[100 * overlap >= percent * (sizes[rest] + sizes[one] - overlap)]
        if len(linked):
            joined = np.unique(np.append(labels[linked], labels[one]))
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    ``docs`` needs doc_id and text; further columns are ignored.
    component_id is the smallest doc_id that links lead to, the document's own included.
    """
    sketched = materialize(set_sketches(docs, width, percent), "sketches")
    same = ["n_shingles", "high", "low"]
    valid = sketched.where("n_shingles > 0 and doc_id is not null")
    copies = materialize(valid.groupBy(*same).agg(F.min("doc_id").alias("item"), F.any_value("sketch").alias("sketch")), "equal-sets")
    shared = rare_hashes(copies, percent)
    homes = meetings.homes(shared, copies.select("item", F.col("n_shingles").alias("size")), TASK_SHINGLES)
    # Likely documents and tasks grow with the corpus, so they aren't broadcast even where they would still fit.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("item"), "text").join(homes.select("item").distinct().hint("merge"), "item")
    sets = materialize(shingles_of(texts, width), "likely-sets")

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, held = rows.column("item").to_numpy(), rows.column("shingles").combine_chunks()
        shingles = held.flatten().to_numpy().view(np.uint64)
        starts = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
        labels = linked_labels(ids, shingles, starts, percent)
        moved = labels != ids
        return pa.table({"item": ids[moved], "label": labels[moved]})

    links = sets.select("item", "shingles").join(meetings.tasks(shared, homes, TASK_SHINGLES).hint("merge"), "item") \
        .groupBy("home", "chunk", "block").applyInArrow(link, "item bigint, label bigint")
    found = connected_components(links)
    of_set = copies.join(found, F.col("item") == F.col("node"), "left").select(
        *same, F.coalesce("component", "item").alias("component"))
    return sketched.join(of_set, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose component has no smaller doc_id; all columns kept.

    Rows without a doc_id stay, and so do all rows of a doc_id that stays.
    """
    similar = materialize(shingle_components(docs, width, percent).where("doc_id > component_id").select("doc_id").distinct(),
                          "similar")
    return docs.join(similar, "doc_id", "left_anti").select(*docs.columns)
