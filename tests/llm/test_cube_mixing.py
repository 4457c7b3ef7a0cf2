import random

import pytest
from pyspark.sql import functions as F

from civicpanel.llm import cube_mixing


def shared_out(sizes, weights, most):
    """Targets by repeated resharing, as a person would do it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target | {s: most * sizes[s] for s in capped}
        capped |= above


def test_flight_keeps_words_and_number():
    draw = random.Random(3)
    sizes = [draw.randrange(1, 500) for _ in range(400)] + [7] * 50
    before = [0.37] * len(sizes)
    after = cube_mixing.fly(sizes, before, draw)
    assert sum(0 < p < 1 for p in after) <= 2
    assert sum(after) == pytest.approx(sum(before))
    assert sum(p * s for p, s in zip(after, sizes)) == pytest.approx(sum(p * s for p, s in zip(before, sizes)))


def test_few_large_documents_do_not_spoil_the_total():
    """Made-up sizes with a long tail: the total ends within 1 % of what is expected."""
    for seed in range(20):
        draw = random.Random(seed)
        sizes = sorted((int(draw.paretovariate(1.5) * 20) for _ in range(500)), reverse=True)
        chances = cube_mixing.settle(sizes, [0.6] * 500, draw)
        taken = cube_mixing.land(sizes, chances)
        assert set(taken) == {0.0, 1.0}
        assert abs(sum(t * s for t, s in zip(taken, sizes)) - 0.6 * sum(sizes)) < 0.01 * sum(sizes)


def test_every_document_is_equally_likely():
    sizes, taken = sorted([5, 9, 2, 7, 7, 3] * 10, reverse=True), [0] * 60
    for seed in range(3000):
        draw = random.Random(seed)
        chances = cube_mixing.land(sizes, cube_mixing.settle(sizes, [0.4] * 60, draw))
        taken = [t + p for t, p in zip(taken, chances)]
    assert all(abs(t / 3000 - 0.4) < 0.12 for t in taken[:-2])  # the last two land where the total comes out best


def made_up_documents(spark):
    rows = []
    draw = random.Random(1)
    for source, n in (("b", 900), ("a", 300), (None, 40), ("é", 200), ("Z", 5)):
        rows += [(len(rows) + i, "word " * draw.randrange(0, 60), source, "x") for i in range(n)]
    return spark.createDataFrame(rows + [(5000, None, "b", "x"), (0, rows[0][1], "b", "x")],
                                 "doc_id long, text string, source string, copies string")


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_mix_reaches_the_targets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cube_mixing, "BLOCK_ROWS", block_rows)
    docs = made_up_documents(spark)
    rows = cube_mixing.mix_shares(docs).collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    expected = shared_out(sizes, cube_mixing.WEIGHTS, cube_mixing.MOST_REPEATS)
    for source, target in expected.items():
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 60
        assert all(0 <= r.copies <= cube_mixing.MOST_REPEATS for r in own)
    again = cube_mixing.mix_shares(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_are_repeated_rows(spark):
    docs = made_up_documents(spark)
    shares = cube_mixing.mix_shares(docs)
    mixed = cube_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == shares.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "", "a"), (2, "one", "b")]])
def test_small_inputs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert cube_mixing.mix_shares(docs).count() == len(rows)
