"""Held-out accuracy of the quality and toxicity models on made-up texts, and odd inputs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicpanel.llm import toxicity
from civicpanel.llm.factorisation import FactorisationMachine, document_features, fit_quality_model, score_quality
from civicpanel.llm.toxicity import fit_toxicity_model, followed_words, score_toxicity

SCHEMA = "doc_id long, text string, n_chars long, score double"


def prose(draw, n):
    return " ".join("".join(draw.choice("abcdefghijk") for _ in range(draw.randrange(1, 4))) for _ in range(n))


def made_up_corpus(spark, spoil):
    """600 documents, a third of them spoilt, and labels for all."""
    draw, rows, labels = random.Random(4), [], []
    for i in range(600):
        text, bad = prose(draw, draw.randrange(20, 200)), i % 3 == 0
        rows.append((i, spoil(draw, text) if bad else text, len(text), None))
        labels.append((i, int(bad), "x"))
    odd = [(-1, None, None, None), (-2, "", 0, None), (-3, "a", 1, None), (None, "a b", 3, None), (5, rows[5][1], rows[5][2], None)]
    return spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels + [(-2, None, "x"), (9999, 1, "x")], "doc_id long, y int, text string")


def separated(rows, threshold):
    """Share of held-out documents on the right side of the threshold."""
    held = [(r.score >= threshold, r.doc_id % 3 == 0) for r in rows if r.doc_id is not None and r.doc_id >= 400]
    return sum(a == b for a, b in held) / len(held)


def test_quality_model_on_held_out_documents(spark):
    docs, labels = made_up_corpus(spark, lambda draw, t: t.replace(" ", " | ") if draw.random() < 0.5 else " ".join([t[:5]] * 50))
    rows = score_quality(docs, fit_quality_model(docs, labels.where("doc_id < 400"), "y")).collect()
    assert len(rows) == 605 and all(0 <= r.score <= 1 for r in rows)
    assert separated(rows, 0.5) > 0.97


def test_toxicity_model_on_held_out_documents(spark):
    insult = lambda draw, text: " ".join(w if draw.random() > 0.05 else draw.choice(["Vermin!", "wretch,"]) for w in text.split()) + " wretch"
    docs, labels = made_up_corpus(spark, insult)
    rows = score_toxicity(docs, fit_toxicity_model(docs, labels.where("doc_id < 400"), "y")).collect()
    assert len(rows) == 605 and all(0 <= r.score <= 1 for r in rows)
    assert separated(rows, 0.5) > 0.97
    assert all(r.score < 0.5 for r in rows if r.doc_id in (-1, -2, -3))


def test_toxicity_model_knows_runs_of_words(spark):
    """Made-up texts of the same words, in which only the word before tells toxic from ordinary."""
    draw, rows = random.Random(5), []
    for i in range(600):
        runs = ["get lost", "shut up"] if i % 3 == 0 else ["get up", "shut lost"]
        rows.append((i, " ".join(f"{prose(draw, 3)} {run}" for run in draw.choices(runs, k=20)), 0, None))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, y int")
    assert separated(score_toxicity(docs, fit_toxicity_model(docs, labels, "y")).collect(), 0.5) > 0.97


def test_common_words_need_no_join(spark, monkeypatch):
    """Scores are the same whether a word is looked up where it is read or joined; common ones aren't in the joined table."""
    docs, labels = made_up_corpus(spark, lambda draw, text: f"{text} wretch wretch")
    found = []
    for common in (0, 300, 1 << 18):
        monkeypatch.setattr(toxicity, "COMMON", common)
        model = fit_toxicity_model(docs, labels.where("doc_id < 400"), "y")
        found.append((model.evidence.count(), len(model.common[0]), sorted((str(r.doc_id), r.score) for r in score_toxicity(docs, model).collect())))
    assert found[0][1] == found[2][0] == 0 < min(found[1][:2])
    for joined, looked_up, scores in found[1:]:
        assert joined + looked_up == found[0][0]
        assert [s for _, s in scores] == pytest.approx([s for _, s in found[0][2]])


def test_words_keep_their_own_counts_in_a_large_vocabulary(spark):
    """Made-up labelled text of over two million different words: none shares its count with another."""
    rows = spark.range(0, 2200, numPartitions=8).select(
        F.expr("array_join(transform(sequence(id * 1000, id * 1000 + 999), x -> 'w' || x), ' ')").alias("text"), F.lit(0).alias("toxic"))
    assert followed_words(rows).count() == 2_200_000


def test_pairs_in_linear_time_equal_all_pairs():
    features = document_features(pa.array(["a b c d", "", None, "a A | x"]), np.array([7.0, 0, 0, 7]))
    model = FactorisationMachine(features.structure.mean(axis=0), features.structure.std(axis=0), seed=1)
    doc, feature, value = model._sparse(features)
    for i, score in enumerate(model.scores(features)):
        parts = [model.vectors[f] * v for d, f, v in zip(doc, feature, value) if d == i]
        margin = sum(parts[a] @ parts[b] for a in range(len(parts)) for b in range(a))
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_without_labels_or_documents(spark):
    docs, labels = spark.createDataFrame([(1, "a b", 3, None)], SCHEMA), spark.createDataFrame([], "doc_id long, y int")
    assert [r.score for r in score_quality(docs, fit_quality_model(docs, labels, "y")).collect()] == [0.5]
    assert score_toxicity(docs, fit_toxicity_model(docs, labels, "y")).count() == 1
    assert score_toxicity(docs.limit(0), fit_toxicity_model(docs.limit(0), labels, "y")).count() == 0
