import random
import re

import pytest

from civicpanel.llm.line_frequency import clean_documents, judge_documents

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def plain_statistics(text):
    """The base numbers by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside), failed)


def made_up_texts():
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "a b c a b c", "x\x0by\x85z \U0001f600é#|", "a b\n\na b\n a b\na b", "w " * 5000]
    for _ in range(60):
        few = draw.choice(["ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"])
        texts.append("".join(draw.choice(few) + draw.choice([" ", " ", " ", "", "\n", " \n ", " & "]) for _ in range(draw.randrange(200))))
    return texts


def test_base_numbers_equal_plain_loops(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: tuple(r[n] for n in NAMES) for r in judge_documents(docs).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def prose(draw, n):
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up rows: a menu in 30 unlike documents, documents that are little else, and copies of one document."""
    draw, menu = random.Random(8), prose(random.Random(7), 60)
    rows = [(i, f"{menu.upper()}\n{prose(draw, 90)}", "site", None) for i in range(30)]
    rows += [(100 + i, f"{menu}\n{prose(draw, 5)}", "site", None) for i in range(3)]
    rows += [(200 + i, f"{menu}\n{prose(draw, 5)}", "other", None) for i in range(3)]
    copied = "\n".join(prose(draw, 40) for _ in range(4))
    rows += [(300 + i, copied, "site", None) for i in range(50)]
    rows += [(400 + i, copied.replace(copied[i * 14:i * 14 + 6], "edited"), None, None) for i in range(40)]
    return rows + [(300, copied, "site", None), (None, copied, "site", None)]


SCHEMA = "doc_id long, text string, source string, kept string"


def test_only_documents_of_common_lines_are_rejected(spark, corpus):
    rows = judge_documents(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert len(rows) == len(corpus)
    assert {r.doc_id for r in rows if not r.kept} == {100, 101, 102}
    assert {r.doc_id for r in rows if r.removed_words} == {*range(30), 100, 101, 102}


def test_cleaned_documents_lose_the_common_lines(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = clean_documents(docs)
    assert got.columns == docs.columns
    rows = [tuple(r) for r in got.collect()]
    expected = [(i, t.split("\n")[1] if i is not None and i < 30 else t, s, k) for i, t, s, k in corpus if i not in (100, 101, 102)]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_menus_of_several_lines_on_a_large_host(spark):
    """Made-up pages of few different words: a menu of six lines in 3000 pages, and 1000 near copies of one page."""
    draw = random.Random(5)
    known = [prose(draw, 1) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(known) for _ in range(n))
    menu = [text(12) for _ in range(6)]
    rows = [(i, "\n".join([*menu[:3], text(30), text(30), *menu[3:]]), "site", None) for i in range(3000)]
    page = [text(30) for _ in range(8)]
    for i in range(1000):
        lines = [line.split() for line in page]
        for _ in range(6):
            draw.choice(lines)[draw.randrange(30)] = prose(draw, 1)
        rows.append((5000 + i, "\n".join(map(" ".join, lines)), "site", None))
    removed = {r.doc_id: r.removed_words for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert removed == {i: 72 if i < 3000 else 0 for i, *_ in rows}


def plain_verdicts(rows, most_documents=20, least_left=0.3):
    """Which documents keep enough words, by plain counts over all runs of three words."""
    runs_of = lambda line: {tuple(line.split()[i:i + 3]) for i in range(len(line.split()) - 2)}
    kept = {}
    for host in {r[2] for r in rows}:
        docs = {i: text.split("\n") for i, text, h, _ in rows if h == host}
        often = {line for lines in docs.values() for line in lines if sum(line in other for other in docs.values()) >= most_documents}
        held = {i: set().union(*map(runs_of, lines)) for i, lines in docs.items()}
        rest = {i: [line for line in lines if line not in often] for i, lines in docs.items()}
        weight = {}
        for i in docs:
            own = set().union(*map(runs_of, rest[i])) if rest[i] else set()
            counts = sorted(sum(run in other for other in held.values()) for run in own)
            weight[i] = 1 / (counts[len(counts) - 1 - len(counts) // 8] if len(own) >= 4 else sum(rest[i] == other for other in rest.values()))
        removed = {line for line in often if round(sum(weight[i] for i in docs if line in docs[i]), 6) >= most_documents}
        for i, lines in docs.items():
            words = [len(line.split()) for line in lines]
            left = sum(n for n, line in zip(words, lines) if line not in removed)
            kept[i] = sum(words) >= 50 and left >= least_left * sum(words)
    return kept


def test_verdicts_equal_plain_counts(spark):
    """Made-up hosts: pages with a few words of their own under a menu, menus alone, near copies, and longer pages."""
    draw = random.Random(11)
    menu, notice = prose(draw, 60), prose(draw, 55)
    rows = [(i, f"{menu}\n{prose(draw, 5)}", "shop", None) for i in range(200)]
    rows += [(1000 + i, f"{menu}\n{notice}", "shop", None) for i in range(60)]
    rows += [(2000 + i, f"{notice}\n{prose(draw, 4)}", "blog", None) for i in range(19)]
    rows += [(3000 + i, f"{notice}\n{prose(draw, 70)}", "news", None) for i in range(40)]
    page = [prose(draw, 20) for _ in range(5)]
    for i in range(80):
        lines = [line.split() for line in page]
        lines[draw.randrange(5)][draw.randrange(20)] = "edited" + prose(draw, 1)
        rows.append((4000 + i, "\n".join(map(" ".join, lines)), "copies", None))
    got = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_verdicts(rows)
    assert not any(got[i] for i in range(200)) and all(got[i] for i in got if i >= 2000)


def test_each_host_judges_its_own_rows(spark, corpus):
    stub = corpus[30]
    got = clean_documents(spark.createDataFrame([*corpus, (stub[0], stub[1], "other", "x")], SCHEMA)).where("doc_id = 100").collect()
    assert [(r.source, r.text) for r in got] == [("other", stub[1])]


def test_empty_table(spark):
    assert clean_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_without_python(spark, corpus):
    plan = judge_documents(spark.createDataFrame(corpus, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
