import random

import numpy as np
import pyarrow as pa
import pytest

from civicpanel.llm import shingle_join
from civicpanel.llm.shingles import shingle_sets


def plain_set(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ")
    words = [w for w in words if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_components(texts, width, percent):
    """Compare every two documents."""
    sets = {i: plain_set(t, width) for i, t in texts.items()}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_texts(seed, n=260):
    """Families of copies with more and more changed words, unrelated texts, and odd ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 5)))
    passage = [word() for _ in range(40)]
    texts, bases = {}, [[word() for _ in range(draw.choice([5, 11, 40, 150, 400]))] for _ in range(12)]
    for i in range(n):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5, 9, 20])):
            words[draw.randrange(len(words))] = word()
        if draw.random() < 0.2:
            words = [word() for _ in range(60)] + passage
        texts[10 * i + 3] = draw.choice([" ", "\n", "\t "]).join(words)
    odd = [None, "", " \n", "One", "one", "two words", "Two  words", "É é", "é é", "x" * 3000, "a " * 3000]
    return texts | {i - 50: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_sets_have_the_right_sizes_and_overlaps(width):
    texts = list(made_up_texts(9, 60).values())
    shingles, starts = shingle_sets(pa.array(texts), width)
    own = [set(shingles[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    plain = [plain_set(t, width) for t in texts]
    assert [len(s) for s in own] == [len(s) for s in plain]
    assert all(len(own[i] & own[j]) == len(plain[i] & plain[j]) for i in range(len(texts)) for j in range(i))


@pytest.mark.parametrize("width, percent, task_shingles", [(3, 90, 1_000_000), (3, 90, 2_000), (5, 80, 1_000_000), (2, 60, 3_000)])
def test_components_equal_brute_force(spark, monkeypatch, width, percent, task_shingles):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task_shingles)
    texts = made_up_texts(percent + width)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()],
                                 "doc_id long, text string, n_shingles int, signature string")
    rows = shingle_join.shingle_components(docs, width, percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, width, percent)


def test_one_task_equals_brute_force():
    texts = made_up_texts(4, 400)
    ids = np.array(sorted(texts))
    shingles, starts = shingle_sets(pa.array([texts[i] for i in ids]), 3)
    labels = shingle_join.linked_labels(ids, shingles, starts, 90)
    assert dict(zip(ids.tolist(), labels.tolist())) == {i: c for i, (_, c) in brute_components(texts, 3, 90).items()}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d")], schema)
    got = sorted(map(tuple, shingle_join.shingle_components(docs, 3, 90).collect()), key=str)
    assert got == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (None, 2, None)]
    assert shingle_join.shingle_components(spark.createDataFrame([], schema)).count() == 0


def test_one_document_of_each_component_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "s"), (1, "A b c d e f", None), (7, None, "s")],
                                 "doc_id long, text string, source string")
    assert sorted(map(tuple, shingle_join.drop_similar(docs).collect())) == [(1, "A b c d e f", None), (7, None, "s")]
