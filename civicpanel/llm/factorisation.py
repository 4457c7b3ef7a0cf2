"""Document quality by a factorisation machine.

A document's features are its distinct hashed words, statistics of its
structure and its stored length. The machine gives each feature a weight and
a short vector; the score adds the weights and the inner products of all
pairs of vectors. By the identity

    sum over i < j of <v_i, v_j> x_i x_j = ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2

this takes time in proportion to the features, not to their pairs.

The machine is fitted on at most ``sample`` labelled documents, those with
the smallest hash of their doc_id, in a single task. Every document is
scored. Null texts count as empty; these have structure features alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import small_batches
from civicpanel.llm.hashing import text_buffer
from civicpanel.llm.shingles import shingle_sets, word_hashes

WORD_FEATURES = 1 << 16
FACTORS = 8
SAMPLE = 20_000
STRUCTURE = ("words", "characters", "stored characters", "distinct words", "repeated neighbours", "letters", "capitals", "digits",
             "punctuation", "symbols", "lines", "bytes beyond ASCII")
_CLASSES = [
    [*range(65, 91), *range(97, 123)], [*range(65, 91)], [*range(48, 58)], [*b".,;:!?'\"()-"], [*b"#*$%&|<>{}[]=_~^\\/@+"], [10],
    [*range(128, 256)],
]


class Features(NamedTuple):
    """Sparse features of documents: document i has index[starts[i]:starts[i + 1]] and the values there."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray
    structure: np.ndarray


def document_features(texts: pa.Array, stored_length: np.ndarray) -> Features:
    """``stored_length``: a character count from the documents' metadata, or 0."""
    data, offsets = text_buffer(texts)
    words, first = word_hashes(texts)
    distinct, starts = shingle_sets(texts, 1)
    n_words, size = np.diff(first), np.diff(offsets)

    def count(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    repeats = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    per_word = [np.diff(starts), count(repeats, first)]
    per_byte = [count(np.isin(data, c), offsets) for c in _CLASSES]
    structure = np.stack([np.log1p(n_words), np.log1p(size), np.log1p(np.maximum(stored_length, 0)),
                          *[x / np.maximum(n_words, 1) for x in per_word], *[x / np.maximum(size, 1) for x in per_byte]], axis=1)
    each = np.repeat(1 / np.sqrt(np.maximum(np.diff(starts), 1)), np.diff(starts))
    return Features((distinct % np.uint64(WORD_FEATURES)).astype(np.int64), each, starts, structure)


class FactorisationMachine:
    """Scores documents by their features; word features come first, then structure."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray, seed: int = 0):
        n = WORD_FEATURES + len(middle)
        self.middle, self.spread = middle, np.where(spread > 0, spread, 1.0)
        self.bias, self.weights = 0.0, np.zeros(n)
        self.vectors = 0.05 * np.random.default_rng(seed).standard_normal((n, FACTORS))

    def _sparse(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, feature, value) of words and standardised structure together."""
        n, k = f.structure.shape
        scaled = np.clip((f.structure - self.middle) / self.spread, -5, 5) / np.sqrt(k)
        return (np.concatenate([np.repeat(np.arange(n), np.diff(f.starts)), np.repeat(np.arange(n), k)]),
                np.concatenate([f.index, np.tile(WORD_FEATURES + np.arange(k), n)]), np.concatenate([f.value, scaled.ravel()]))

    def _sums(self, doc, feature, value, n) -> tuple[np.ndarray, np.ndarray]:
        part = self.vectors[feature] * value[:, None]
        add = lambda x: np.stack([np.bincount(doc, c, n) for c in x.T], axis=1)
        sums = add(part)
        pairs = (sums**2 - add(part**2)).sum(axis=1) / 2
        return self.bias + np.bincount(doc, self.weights[feature] * value, n) + pairs, sums

    def scores(self, f: Features) -> np.ndarray:
        """Probability of label 1 for each document."""
        margin, _ = self._sums(*self._sparse(f), len(f.structure))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, batches: list[tuple[Features, np.ndarray]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Minimise the logistic loss by gradient steps scaled per feature."""
        seen_weights, seen_vectors, seen_bias = np.full(len(self.weights), 1e-6), np.full(self.vectors.shape, 1e-6), 1e-6
        prepared = [(*self._sparse(f), y) for f, y in batches]
        for _ in range(rounds):
            for doc, feature, value, y in prepared:
                margin, sums = self._sums(doc, feature, value, len(y))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
                scaled = error[doc] * value
                slope = np.bincount(feature, scaled, len(self.weights)) + decay * self.weights / len(prepared)
                seen_weights += slope**2
                pull = scaled[:, None] * (sums[doc] - self.vectors[feature] * value[:, None])
                slopes = np.stack([np.bincount(feature, c, len(self.weights)) for c in pull.T], axis=1)
                slopes += decay * self.vectors / len(prepared)
                seen_vectors += slopes**2
                self.weights -= rate * slope / np.sqrt(seen_weights)
                self.vectors -= rate / 2 * slopes / np.sqrt(seen_vectors)
                seen_bias += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen_bias)


def _stored_length(docs: DataFrame) -> Column:
    return F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)) if "n_chars" in docs.columns else F.lit(0.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> FactorisationMachine | None:
    """Fit on the labelled documents of ``labels`` (doc_id and a column of 0 and 1); None without any."""
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("y")) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text", _stored_length(docs).alias("length")).join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            f = document_features(batch.column("text"), batch.column("length").to_numpy())
            yield pa.record_batch([
                batch.column("doc_id").cast(pa.string()), batch.column("y"),
                pa.ListArray.from_arrays(f.starts.astype(np.int32), f.index.astype(np.int32)), pa.array(list(f.structure))],
                ["id", "y", "words", "structure"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(held).sort_by("id")
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        structure = np.stack(table.column("structure").to_numpy())
        model, groups = FactorisationMachine(structure.mean(axis=0), structure.std(axis=0)), []
        for begin in range(0, len(table), 256):
            held = table.column("words").slice(begin, 256).combine_chunks()
            sizes = held.value_lengths().to_numpy()
            groups.append((Features(held.flatten().to_numpy().astype(np.int64), np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes),
                                    np.concatenate([[0], np.cumsum(sizes)]), structure[begin:begin + 256]),
                           table.column("y").slice(begin, 256).to_numpy()))
        model.fit(groups)
        yield pa.record_batch([pa.array([pickle.dumps(model)])], ["model"])

    features = rows.mapInArrow(extract, "id string, y double, words array<int>, structure array<double>")
    found = features.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found.model) if found else None


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; without a model every score is 0.5.

    ``docs`` needs doc_id and text and may have n_chars; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            f = document_features(batch.column("text"), batch.column("length").to_numpy())
            scores = shared.value.scores(f) if shared.value else np.full(len(batch), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", _stored_length(docs).alias("length")) \
        .mapInArrow(score, "doc_id bigint, score double")
