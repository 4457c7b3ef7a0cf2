import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from civicpanel.llm import weighted_fingerprints


def true_likeness(one, other):
    """Sum of smaller by sum of larger word counts."""
    one, other = (Counter(t.lower().split()) for t in (one, other))
    return sum((one & other).values()) / sum((one | other).values())


def made_up_pairs(n):
    draw = random.Random(9)
    for _ in range(n):
        words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(draw.randrange(5, 300))]
        cut = draw.randrange(len(words))
        yield " ".join(words), " ".join(words[:cut] + [f"v{draw.randrange(50)}" for _ in range(draw.randrange(80))] + words[cut:cut + 3] * 2)


def test_agreement_estimates_the_weighted_jaccard_similarity():
    pairs = list(made_up_pairs(400))
    one, other = (np.array([list(bytes.fromhex(f)) for f in weighted_fingerprints.fingerprints_of(pa.array(side), 256)]).reshape(400, 256, 2)
                  for side in zip(*pairs))
    error = (one == other).all(axis=2).mean(axis=1) - [true_likeness(*p) for p in pairs]
    assert abs(error.mean()) < 0.01 and error.std() < 0.04 and abs(error).max() < 0.15


def test_gamma_quantiles():
    values = weighted_fingerprints.gamma_quantiles(4096)
    assert abs(values.mean() - 2) < 0.01 and abs(values.var() - 2) < 0.05 and (np.diff(values) > 0).all()


def test_columns_are_signed_alike(spark):
    long = "many words " * 200_000
    rows = [(1, "Same text", "same  text"), (2, None, ""), (3, "a b", "c d"), (4, long, long + "more"), (5, " \n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    signed = docs.select("doc_id", weighted_fingerprints.fingerprints(F.col("text"), F.col("other")).alias("f")) \
        .select("doc_id", "f", weighted_fingerprints.likeness(F.col("f")[0], F.col("f")[1]).alias("like"))
    got = {r.doc_id: r for r in signed.collect()}
    assert [got[i].like for i in (1, 2, 3, 5)] == [1.0, 1.0, 0.0, 0.0] and got[4].like > 0.9
    assert got[2].f[0] == got[5].f[0] and all(len(f) == 400 for r in got.values() for f in r.f)
    assert signed.where("false").count() == 0
