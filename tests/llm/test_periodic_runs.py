import hashlib
import random

import pytest

from civicpanel.llm import periodic_runs


def brute_lyndon(letters):
    """Length of the longest Lyndon word from each place: one smaller than all its proper ends."""
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))
    n = len(letters)
    return [max(j - i for j in range(i + 1, n + 1) if is_lyndon(letters[i:j])) for i in range(n)]


def brute_runs(words, least_length, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = any(s <= start and start + length <= s + l for s, l, _ in found)  # a smaller period holds there too
            if end > start and length >= max(least_length, least_periods * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        letters = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(15))]
        letters = [sorted(set(letters)).index(x) for x in letters]
        assert periodic_runs.lyndon_lengths(letters) == brute_lyndon(letters)


def made_up_texts():
    """Small vocabularies repeat by chance; longer passages are repeated on purpose."""
    draw, texts = random.Random(2), []
    for _ in range(200):
        words = [draw.choice("ab"[:draw.choice([1, 2])] + "c" * draw.randrange(2)) for _ in range(draw.randrange(60))]
        texts.append("".join(w + draw.choice([" ", "\n", "\t  "]) for w in words))
    menu = [f"w{i}" for i in range(9)]
    texts += [" ".join(["start", *menu * 5, "w0", "end", *menu * 4]), " ".join(menu * 4), " ".join(menu * 4 + menu[:-1]) + " x", "A a " * 9]
    return [*texts, "", " \n ", None, "one"]


@pytest.mark.parametrize("least_length, least_periods", [(6, 4), (2, 2), (7, 3)])
def test_runs_equal_brute_force(spark, least_length, least_periods):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs, least_length, least_periods).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(str.maketrans("\n\t\v\f\r", "     ")).split(" ") if w]
        runs = brute_runs(words, least_length, least_periods)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "so " * 6 + "it goes " * 4), (2, "no run here"), (2, None)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, periodic_runs.run_digests(docs).collect()), key=lambda r: (r[0], r[-1] == sha(""))) == [
        (1, 2, 6, 8, 2, 4000, sha("0,6,1\n6,8,2\n"), sha("so it goes")),
        (2, 0, None, None, None, None, sha(""), sha("no run here")), (2, 0, None, None, None, None, sha(""), sha(""))]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
