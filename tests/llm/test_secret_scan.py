import hashlib
import random
import re

import pytest

from civicpanel.llm.secret_scan import RULES, remove_secrets, secret_digests, trigram_query

# All credentials here are made up for the test.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
PARTS = ["password=", "Token : ", "secret\"='", "api_key:", "APIKEY = ", "abc", "abcdefgh1", "x=y", "AKIA", "AKIAABCDEFGH2345", "AKIA0",
         "0123456789abcdef" * 2, "deadbeef", " ", " ", "\n", "é", "\U0001f600", "ſecret=", "ghp_" + "a1" * 18, "http://me:pass99@x.org",
         "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890ab", "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9, "AIza" + "k" * 35]


def plain_spans(text):
    """Base spans by Python's own matching: all matches first, short ones dropped afterwards."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def made_up_texts():
    draw = random.Random(6)
    fixed = [None, "", "password", "secret=token=abcdefgh", "password=token:abcdefghij", "token=short token=longenough", "a" * 3000]
    return fixed + ["".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 30))) for _ in range(150)]


def test_base_spans_equal_plain_matching(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    rows = {r.doc_id: r for r in secret_digests(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans, names = plain_spans(text), ("assign", "access", "hex")
        listed = [f"{names[k]}:{a}:{b}" for a, k, b in spans]
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(k == n for _, k, _ in spans) for n in range(3))
        assert rows[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in rows[i].spans.split(",") if s.split(":")[0] in names] == listed


def test_index_misses_no_rule(spark):
    """Every rule finds in single documents what its expression finds without the index."""
    docs = spark.createDataFrame([(i, f"ab {t} cd") for i, t in enumerate(PARTS)], "doc_id long, text string")
    for row in secret_digests(docs).collect():
        plain = {r.kind for r in RULES if (m := re.search(r.pattern, f"ab {PARTS[row.doc_id]} cd", re.ASCII)) and len(m[r.group]) >= r.least}
        assert {s.split(":")[0] for s in row.spans.split(",") if s} == plain


@pytest.mark.parametrize("pattern, clauses", [
    ("abcd", {"abc bcd"}), ("(abc|xyz)+q", {"abc", "xyz"}), ("ab?cd", {"abc bcd", "acd"}), ("a[0-9]+bcd", {"bcd"}),
    ("[a-z]+", {""}), ("(abc)?", {""}), ("(abc){2}", {"abc bca cab"}), ("(?i:ABC)|x.*", {""}),
])
def test_queries(pattern, clauses):
    assert trigram_query(pattern) == {frozenset(c.split()) for c in clauses}


def test_secrets_are_replaced(spark):
    rows = [(1, "é password=abcdefgh1 end", 5), (2, None, 5), (3, "none", 5), (None, "token=" + "0f" * 20, 5), (1, "AKIAABCDEFGH2345", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_spans int")
    got = {tuple(r) for r in remove_secrets(docs).collect()}
    assert got == {(1, "é [secret] end", 5), (2, None, 5), (3, "none", 5), (None, "[secret]", 5), (1, "[secret]", 5)}


def test_empty_table(spark):
    assert secret_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
