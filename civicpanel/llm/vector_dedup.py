"""Near-duplicate embeddings by random-hyperplane hashing.

A vector's hash in one table says on which side of some random hyperplanes
it lies. Two vectors at an angle a agree on a hyperplane with probability
1 - a / pi; there are as many tables as it takes for a pair at the threshold
to share a bucket in at least one with probability ``recall``, and closer
pairs are found more surely. The number of hyperplanes per table grows with
the logarithm of the number of vectors, so buckets of unrelated vectors stay
small. Vectors that share a bucket are compared by their exact cosine in
double precision.

Only vectors with equal labels are compared. A vector is valid if it has a
label and is neither null, nor zero, nor holds a null or a non-finite
component; others have no links. Equal vectors are taken as one and counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm import meetings
from civicpanel.llm.components import connected_components
from civicpanel.llm.hashing import mix
from civicpanel.session import materialize

TASK_VECTORS = 2048
ROWS_AT_ONCE = 2048


def table_shape(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables."""
    planes = max(12, math.ceil(math.log2(max(2, vectors))))
    shared = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - shared))


def same_length_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for the valid vectors of each length."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = flat[starts[rows, None] + np.arange(length)] + 0.0  # -0.0 counts as 0.0
        valid = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        yield rows[valid], matrix[valid]


def sign_hashes(vectors: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """(vec_id, label, high, low, hashes): high and low identify a valid vector; the others have nulls."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(begin, ROWS_AT_ONCE)
                valid, digests = np.zeros(len(batch), bool), np.zeros((2, len(batch)), np.int64)
                hashes = np.zeros((len(batch), tables), np.int64)
                for rows, matrix in same_length_vectors(batch.column("embedding")):
                    normals = np.random.default_rng([seed, matrix.shape[1]]).standard_normal((matrix.shape[1], tables * planes))
                    sides = (matrix @ normals > 0).reshape(len(rows), tables, planes)
                    hashes[rows] = sides @ (1 << np.arange(planes)) + (np.arange(tables) << planes)
                    bits, place = matrix.view(np.uint64), np.arange(1, matrix.shape[1] + 1, dtype=np.uint64)
                    for digest, salt in zip(digests, (1, 2)):
                        digest[rows] = mix(mix(bits + mix(place * np.uint64(salt))).sum(axis=1)).view(np.int64)
                    valid[rows] = True
                yield pa.record_batch([
                    batch.column("vec_id"), batch.column("label"), pa.array(digests[0], mask=~valid),
                    pa.array(digests[1], mask=~valid), pa.array(list(hashes), pa.list_(pa.int64())),
                ], ["vec_id", "label", "high", "low", "hashes"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding").mapInArrow(
        sign, f"vec_id bigint, label {label}, high bigint, low bigint, hashes array<bigint>")


def least_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each id, the smallest one that it reaches over a matrix of links."""
    labels, unseen = ids.copy(), np.ones(len(ids), bool)
    for first in np.argsort(ids):
        reached = np.array([first]) if unseen[first] else np.zeros(0, int)
        while len(reached):
            unseen[reached], labels[reached] = False, ids[first]
            reached = np.flatnonzero(linked[reached].any(axis=0) & unseen)
    return labels


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, seed: int = 0) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id, embedding and label; further columns are
    ignored. n_links counts the other vectors linked directly, copies
    included; component_id is the smallest vec_id that links lead to, the own
    one included; the vectors that have it as vec_id are kept.
    """
    planes, tables = table_shape(vectors.count(), threshold, recall)
    signed = materialize(sign_hashes(vectors, planes, tables, seed), "sign-hashes")
    same = ["label", "high", "low"]
    valid = signed.where("label is not null and high is not null and vec_id is not null")
    classes = materialize(valid.groupBy(*same).agg(
        F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies"), F.any_value("hashes").alias("hashes")), "equal-vectors")
    shared = meetings.shared_signatures(classes.select("item", "label", F.explode("hashes").alias("hash")).select(
        "item", F.xxhash64("label", "hash").alias("signature")))
    homes = meetings.homes(shared, classes.select("item", F.lit(1).alias("size")), TASK_VECTORS)

    def compare(rows: pa.Table) -> pa.Table:
        ids, copies, visits = (rows.column(c).to_numpy() for c in ("item", "copies", "visits"))
        first_block = rows.column("block")[0].as_py() == 0
        found, linked = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(ids)), bool)
        for at, matrix in same_length_vectors(rows.column("embedding").combine_chunks()):
            lengths = np.sqrt((matrix * matrix).sum(axis=1))
            for some in np.array_split(np.arange(len(at)), -(-len(at) // 256)):
                near = matrix[some] @ matrix.T / (lengths[some, None] * lengths) >= threshold
                near[np.arange(len(some)), some] = False
                linked[np.ix_(at[some], at)] = near
                # Two owners are counted in the first block alone, two visitors where one of them is at home.
                counted = near & (visits[at[some], None] != visits[at] if not first_block else ~(visits[at[some], None] & visits[at]))
                found[at[some]] += counted @ copies[at]
        labels = least_linked(ids, linked)
        told = (found > 0) | (labels != ids)
        return pa.table({"item": ids[told], "found": found[told], "label": labels[told]})

    embeddings = vectors.select(F.col("vec_id").cast("bigint").alias("item"), "embedding").dropDuplicates(["item"]) \
        .join(classes.select("item", "copies"), "item")
    partial = materialize(embeddings.join(meetings.tasks(shared, homes, TASK_VECTORS), "item").groupBy("home", "chunk", "block")
                          .applyInArrow(compare, "item bigint, found bigint, label bigint"), "vector-links")
    components = connected_components(partial.select("item", "label"))
    links = partial.groupBy("item").agg(F.sum("found").alias("found"))
    of_class = classes.join(links, "item", "left").join(components, F.col("item") == F.col("node"), "left").select(
        *same, (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component"))
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return signed.select("vec_id", *same).join(of_class, same, "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"))
