"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary text.

A model's probability of a word grows with the number of different words it
follows in the class's documents, less a discount. What the discount frees is
shared out by a backoff distribution over the words of both classes, in which
counts stop at ``RARE``: it says how likely an expression is where the class
has too few of its own. Rare expressions are thus about equally likely in both
models.

After a given word, a model goes by how often the class has the two in a row,
less a discount. What is freed goes to the runs of both classes together, and
what these free to the class's single words. Runs seen fewer than ``OFTEN``
times say nothing of their own, so their share is freed as well.

A document's evidence is its toxic less its ordinary log-likelihood per word.
The part of the word alone and that of the word before it are taken apart;
differences up to ``NOISE`` in either, which frequent words of one language or
topic reach by chance, count as none.

Counts cover all labelled documents but one in ``CALIBRATION`` (by a hash of
the doc_id). Those set the scale from evidence to probability, ``SAMPLE`` of
them at most. Words are runs of letters and digits, known by 64-bit hashes.
Texts without words and nulls have no evidence, which gives them a low score.

The evidence of words and runs is a table that grows with the labelled text
and stays in Spark. Most words have the evidence of an unseen word and are left
out of it. So are the common ones, each at least one in ``COMMON`` words of the
labelled text, of which there can't be many: they are looked up where a document
is read, so that a word of every document makes no rows. A bitmap of ``SLOTS``
hash slots tells which other words and runs of a document may be in the table;
only those are joined to it, so a shared slot costs a row more and changes no score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import small_batches
from civicpanel.llm.shingles import word_hashes
from civicpanel.session import materialize

SLOTS = 1 << 24
BUCKET = 1 << 15  # bits in one of Spark's bitmaps
DISCOUNT = 0.75
RARE = 10
OFTEN = 5
NOISE = 3.0
TURN = 21  # bits by which a run's first word is turned, so that the order of the two matters
COMMON = 1 << 18
UNSEEN = 4  # words yet to come for each word known, which share in the backoff distribution
CALIBRATION = 5
SAMPLE = 20_000
LEAST_LENGTH = 10
_BETWEEN = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


@dataclass
class ToxicityModel:
    """``evidence``: (word, evidence) with what a word, run or word before another adds to ``unseen``, the evidence of a word not in the table.

    ``common`` has the same of the common ones, as two arrays in ascending order of the words; they aren't in ``evidence``.
    """

    evidence: DataFrame
    unseen: float
    slots: np.ndarray
    common: tuple[np.ndarray, np.ndarray]
    slope: float = 1.0
    level: float = 0.0

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> None:
        """Fit a logistic curve from evidence to probability by Newton's method."""
        scale = (evidence.std() if len(evidence) else 0.0) or 1.0
        x, w = np.stack([np.ones(len(evidence)), evidence / scale], axis=1), np.zeros(2)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            step = np.linalg.solve(bend, x.T @ (p - toxic) + 0.01 * w)
            w -= step / max(1.0, np.abs(step).max())
        self.level, self.slope = float(w[0]), float(w[1] / scale)


def words_before(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The word before each word, 0 for the first of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    before[starts[:-1][np.diff(starts) > 0]] = 0
    return before


def followed_words(labelled: DataFrame) -> DataFrame:
    """(word, before, ordinary, toxic, ordinary_times, toxic_times) of all words and frequent runs; ``labelled``: (text, toxic).

    A word by itself has no ``before``, and 0 stands for a text's start; ``ordinary`` and ``toxic`` tell how many
    different words it follows in either class. For a run of two words all
    counts are the times it occurs.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, starts = word_hashes(batch.column("text"), _BETWEEN)
            before, toxic = words_before(words, starts), np.repeat(batch.column("toxic").to_numpy(), np.diff(starts))
            order = np.lexsort((before, words))
            word, before, toxic = words[order], before[order], toxic[order].astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])])[:len(word)])
            of_toxic = np.diff(np.concatenate([[0], np.cumsum(toxic)])[np.append(first, len(word))])
            yield pa.record_batch([
                pa.array(word[first].view(np.int64)), pa.array(before[first].view(np.int64)),
                pa.array(np.diff(np.append(first, len(word))) - of_toxic), pa.array(of_toxic)], ["word", "before", "ordinary", "toxic"])

    found = materialize(labelled.mapInArrow(runs, "word bigint, before bigint, ordinary bigint, toxic bigint")
                        .groupBy("word", "before").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "word-runs")
    alone = found.groupBy("word").agg(*[f(F.col(c)).alias(c + name) for name, f in (
        ("", lambda c: F.count_if(c > 0)), ("_times", F.sum)) for c in ("ordinary", "toxic")])
    often = found.where(F.col("ordinary") + F.col("toxic") >= OFTEN)
    return alone.withColumn("before", F.lit(None).cast("bigint")).unionByName(
        often.withColumns({"ordinary_times": F.col("ordinary"), "toxic_times": F.col("toxic")}))


def above_noise(gap: Column) -> Column:
    return F.signum(gap) * F.greatest(F.abs(gap) - NOISE, F.lit(0.0))


def word_evidence(follows: DataFrame) -> tuple[DataFrame, float]:
    """The table (word, evidence, common) of all words and runs, and the evidence of unseen words."""
    alone = follows.where("before IS NULL")
    times = F.col("ordinary_times") + F.col("toxic_times")
    backoff = F.least(F.col("ordinary") + F.col("toxic"), F.lit(RARE)) + 0.5
    sums = alone.agg(F.sum(backoff + 0.5 * UNSEEN).alias("backoff"), *[f(c).alias(f"{n}_{c}") for c in ("ordinary", "toxic") for n, f in (
        ("kinds", F.sum), ("freed", lambda c: F.sum(F.least(F.col(c), F.lit(DISCOUNT)))))], F.sum(times).alias("times")).first().asDict()
    whole = sums["backoff"] or 0.5
    kinds = {c: max(sums[f"kinds_{c}"] or 0, 1) for c in ("ordinary", "toxic")}
    freed = {c: max(sums[f"freed_{c}"] or 0, DISCOUNT) / whole for c in kinds}

    def likelihood(c: str) -> Column:
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + freed[c] * backoff) / kinds[c]

    gap_unseen = math.log(freed["toxic"] / kinds["toxic"]) - math.log(freed["ordinary"] / kinds["ordinary"])
    unseen = math.copysign(max(abs(gap_unseen) - NOISE, 0), gap_unseen)
    words = alone.select("word", (above_noise(F.log(likelihood("toxic")) - F.log(likelihood("ordinary"))) - unseen).alias("evidence"), times.alias("times"))
    single = alone.select("word", *[likelihood(c).alias(f"{c}_alone") for c in kinds])
    known = words.unionByName(run_evidence(follows, single)).where("evidence != 0")
    return known.select("word", "evidence", (F.col("times") * COMMON >= (sums["times"] or 0)).alias("common")), unseen


def run_evidence(follows: DataFrame, single: DataFrame) -> DataFrame:
    """(word, evidence, times): what the word before adds, by run and, for words that don't form a frequent run with it, by that word.

    ``single`` has the likelihoods of words by themselves, as ordinary_alone and toxic_alone.
    """
    classes = ("ordinary", "toxic")
    counts = {c: F.col(c) for c in classes} | {"both": F.col("ordinary") + F.col("toxic")}
    kept = {c: F.greatest(n - DISCOUNT, F.lit(0.0)) for c, n in counts.items()}
    runs = follows.where("before != 0").select("word", "before", *classes)
    times = follows.where("before IS NULL").select(F.col("word").alias("before"), *[F.col(f"{c}_times") for c in classes],
                                                   (F.col("ordinary_times") + F.col("toxic_times")).alias("both_times"))
    # Every word of a text is followed by another or by the text's end, so it comes before something each time it occurs.
    contexts = runs.groupBy("before").agg(*[F.sum(k).alias(f"{c}_kept") for c, k in kept.items()]).join(times.hint("merge"), "before") \
        .select("before", *[F.greatest(f"{c}_times", F.lit(DISCOUNT)).alias(f"{c}_times") for c in counts],
                *[F.greatest(F.col(f"{c}_times") - F.col(f"{c}_kept"), F.lit(DISCOUNT)).alias(f"{c}_freed") for c in counts])
    other = above_noise(F.log(F.col("toxic_freed") / F.col("toxic_times")) - F.log(F.col("ordinary_freed") / F.col("ordinary_times")))

    def after(c: str) -> Column:
        """The likelihood of the run's second word after its first."""
        shared = (kept["both"] + F.col("both_freed") * F.col(f"{c}_alone")) / F.col("both_times")
        return (kept[c] + F.col(f"{c}_freed") * shared) / F.col(f"{c}_times")

    gap = F.log(after("toxic") / F.col("toxic_alone")) - F.log(after("ordinary") / F.col("ordinary_alone"))
    turned = F.shiftleft("before", TURN).bitwiseOR(F.shiftrightunsigned("before", 64 - TURN))
    return runs.join(contexts.hint("merge"), "before").join(single.hint("merge"), "word") \
        .select(F.col("word").bitwiseXOR(turned).alias("word"), (above_noise(gap) - other).alias("evidence"), counts["both"].alias("times")) \
        .unionByName(contexts.select(F.bitwise_not("before").alias("word"), other.alias("evidence"), F.col("both_times").alias("times")))


def run_keys(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``run_evidence`` gives to runs and to words before others, and the place of each one's second word."""
    before = words_before(words, starts)
    place = np.flatnonzero(before)
    before = before[place]
    turned = before << np.uint64(TURN) | before >> np.uint64(64 - TURN)
    return np.concatenate([words[place] ^ turned, ~before]), np.tile(place, 2)


def used_slots(evidence: DataFrame) -> np.ndarray:
    """For each slot, whether a word of the table is in it."""
    slot = F.col("word").bitwiseAND(F.lit(SLOTS - 1)) + 1
    maps = evidence.groupBy(F.bitmap_bucket_number(slot).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    used = np.zeros((SLOTS // BUCKET, BUCKET // 8), np.uint8)
    for row in maps:
        used[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return used.ravel()


def in_slots(keys: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Whether each key's slot is one of the used ones."""
    slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
    return (used[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def common_evidence(keys: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is a common one, and its evidence (0 for others)."""
    words, evidence = common
    if not len(words):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    place = np.minimum(np.searchsorted(words, keys), len(words) - 1)
    found = words[place] == keys
    return found, np.where(found, evidence[place], 0.0)


def likely_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, text) without most documents that ``known`` doesn't name, so that their texts needn't be shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(used_slots(known.select(F.xxhash64("doc_id").alias("word"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_slots(batch.column("slot").to_numpy().view(np.uint64), shared.value)
            yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    rows = docs.select("doc_id", "text")
    return rows.withColumn("slot", F.xxhash64("doc_id")).mapInArrow(search, rows.schema)


def weigh_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(name, evidence): the evidence per word of every row of ``docs``, which has the columns name and text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.slots, model.common))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, common = shared.value
        for batch in small_batches(batches):
            words, starts = word_hashes(batch.column("text"), _BETWEEN)
            runs, place = run_keys(words, starts)
            keys = np.concatenate([words, runs])
            text = np.repeat(np.arange(len(batch)), np.diff(starts))[np.concatenate([np.arange(len(words)), place])]
            is_common, evidence = common_evidence(keys, common)
            of_common = np.bincount(text, evidence, len(batch))
            chosen = np.flatnonzero(in_slots(keys, slots) & ~is_common)
            text = text[chosen]
            order = np.lexsort((keys[chosen], text))
            word, text = keys[chosen][order], text[order]
            first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[:len(word)])
            times = np.diff(np.append(first, len(word)))
            ends = np.searchsorted(text[first], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch([
                batch.column("name"), pa.array(np.diff(starts).astype(np.int64)), pa.array(of_common),
                pa.ListArray.from_arrays(ends, pa.array(word[first].view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["name", "n_words", "common", "words", "times"])

    found = materialize(docs.select(F.col("name").cast("bigint").alias("name"), "text").mapInArrow(
        search, "name bigint, n_words bigint, common double, words array<bigint>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "known-words")
    # The table grows with the labelled text, so it isn't broadcast even where it would still fit.
    sums = found.select("row", F.explode(F.arrays_zip("words", "times")).alias("at")).select("row", F.col("at.words").alias("word"), "at.times") \
        .join(model.evidence.hint("merge"), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("evidence")).alias("above"))
    return found.select("row", "name", "n_words", "common").join(sums.hint("merge"), "row", "left").select("name", (
        (F.col("common") + F.coalesce("above", F.lit(0.0)) + F.col("n_words") * model.unseen) / F.greatest("n_words", F.lit(LEAST_LENGTH))).alias("evidence"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on the documents of ``labels`` (doc_id and a column of 0 and 1)."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    # Labels grow with the documents, so they aren't broadcast even where they would still fit.
    learned = known.where(~aside)
    labelled = likely_labelled(docs, learned).join(learned.hint("merge"), "doc_id").select("text", "toxic")
    evidence, unseen = word_evidence(materialize(followed_words(labelled), "followed-words"))
    evidence = materialize(evidence, "word-evidence")
    common = evidence.where("common").select("word", "evidence").toArrow()
    words = common.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    others = evidence.where("NOT common").select("word", "evidence")
    model = ToxicityModel(others, unseen, used_slots(others), (words[order], common.column("evidence").to_numpy()[order]))
    chosen = F.broadcast(known.where(aside).orderBy(F.xxhash64("doc_id", F.lit("scale")), "doc_id").limit(SAMPLE))
    points = weigh_documents(docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("toxic").alias("name"), "text"), model).toArrow()
    model.calibrate(points.column("evidence").to_numpy(), points.column("name").to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, which needs doc_id and text; further columns are ignored."""
    margin = F.greatest(F.least(F.lit(model.level) + F.lit(model.slope) * F.col("evidence"), F.lit(30.0)), F.lit(-30.0))
    return weigh_documents(docs.select(F.col("doc_id").alias("name"), "text"), model) \
        .select(F.col("name").alias("doc_id"), (1 / (1 + F.exp(-margin))).alias("score"))
