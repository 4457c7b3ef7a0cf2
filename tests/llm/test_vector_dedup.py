import math

import numpy as np
import pytest

from civicpanel.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, found string"


def brute_links(rows, threshold):
    """Compare every two vectors."""
    vectors = {i: (np.array(e, np.float32).astype(float), l) for i, e, l, _ in rows
               if e and l is not None and None not in e and np.isfinite(e).all() and np.any(e)}
    label, links = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    for a, (x, own) in vectors.items():
        for b, (y, other) in vectors.items():
            if a < b and own == other and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    return {i: (links[i], label[i], label[i] == i) for i in label}


def made_up_vectors():
    rng, rows = np.random.default_rng(3), []
    for label in (1, 2):
        for spread in (0.0, 0.02, 0.03, 0.04):
            middle = rng.standard_normal(32)
            rows += [(middle + spread * math.sqrt(32) * rng.standard_normal(32), label) for _ in range(30)]
        rows += [(rng.standard_normal(32), label) for _ in range(60)]
    rows = [(7 * i + 2, [float(np.float32(v)) for v in e], l, "x") for i, (e, l) in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] * 32, [math.inf] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]]
    return rows + [(-i - 1, e, 1, None) for i, e in enumerate(odd)] + [(10_000, rows[0][1], None, None)]


@pytest.mark.parametrize("task_vectors", [2048, 16])
def test_links_equal_brute_force(spark, monkeypatch, task_vectors):
    monkeypatch.setattr(vector_dedup, "TASK_VECTORS", task_vectors)
    rows = made_up_vectors()
    got = {r.vec_id: tuple(r)[1:] for r in vector_dedup.similar_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, recall=0.999999).collect()}
    assert got == brute_links(rows, 0.93)


def test_tables_reach_the_recall():
    rng, threshold = np.random.default_rng(5), 0.93
    planes, tables = vector_dedup.table_shape(10**6, threshold, 0.95)
    normals, found = rng.standard_normal((64, planes * tables)), 0
    for _ in range(1500):
        x, y = rng.standard_normal((2, 64))
        x, y = x / np.linalg.norm(x), y - x * (x @ y) / (x @ x)
        y = threshold * x + math.sqrt(1 - threshold**2) * y / np.linalg.norm(y)
        found += ((x @ normals > 0) == (y @ normals > 0)).reshape(tables, planes).all(axis=1).any()
    assert found / 1500 > 0.92


@pytest.mark.parametrize("rows, expected", [
    ([], []), ([(None, [1.0, 1.0], 1, None), (5, [1.0, 1.0], 1, None)], [(5, 0, 5, True), (None, 0, None, True)]),
])
def test_small_inputs(spark, rows, expected):
    got = vector_dedup.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected
