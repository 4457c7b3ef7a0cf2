import random
import re

import pytest

from civicpanel.llm.url_filter import SOFT_LIMIT, UrlRule, default_terms, judge_urls, term_automaton, term_hits

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]

CASES = [  # url, host, path, rule, verdict
    ("http://a.Example.COM/en/x?q#f", "a.example.com", "/en/x", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com", "example.com", "", None, "allow"),
    ("https://example.org?x=http://b.com/", "example.org", "", None, "allow"),
    ("https://example.org/porn/1", "example.org", "/porn/1", None, "block"),
    ("https://example.org/popcornporno9/1", "example.org", "/popcornporno9/1", None, "allow"),
    ("https://casino.example.org/bonus", "casino.example.org", "/bonus", None, "block"),
    ("https://casino.example.org/casino", "casino.example.org", "/casino", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("x\ny://ÀB.com/a\nb", "Àb.com", "/a\nb", "com/", "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "kept out") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: c[1:] for i, c in enumerate(CASES)}


@pytest.mark.parametrize("url, hits", [
    ("http://x.org/porn-porn", (2, 0, 0)), ("http://x.org/nude_nude", (0, 1, 2)), ("porn", (1, 0, 0)), ("", (0, 0, 0)),
])
def test_hits_count_between_boundaries(url, hits):
    assert term_hits(term_automaton(("porn",), {"nude": 2}), url) == hits


def test_hits_equal_a_plain_search_for_each_term():
    strict, soft = default_terms()
    automaton, rng = term_automaton(strict, soft), random.Random(3)
    parts = [*strict, *soft, "shop", "ü", "7", "s", "x"]
    found = 0
    for _ in range(500):
        url = "".join(rng.choice(parts) + rng.choice(["", "-", "/", ".", "_", "%20"]) for _ in range(8))
        plain = {t: len(re.findall(rf"(?<![^\W_]){t}(?=[\W_]|$)", url)) for t in [*strict, *soft]}
        hit = [t for t in soft if plain[t]]
        found += len(hit)
        assert term_hits(automaton, url) == (sum(plain[t] for t in strict), len(hit), sum(soft[t] for t in hit))
    assert found > 500


def test_no_term_is_listed_twice_and_one_soft_term_never_blocks():
    strict, soft = default_terms()
    assert len(set(strict)) == len(strict) and not set(strict) & soft.keys()
    assert max(soft.values()) < SOFT_LIMIT
    assert all(t == t.lower() for t in [*strict, *soft])


@pytest.mark.parametrize("path, verdict", [  # made-up addresses
    ("cheap-pills/order", "block"), ("free-bets", "block"), ("casino/win", "block"), ("sportwetten-gratis", "block"),
    ("sexo/citas", "block"), ("paris-sportifs/gratuit", "block"), ("scommesse/bonus", "block"), ("apostas/bonus", "block"),
    ("sex-education", "allow"), ("history-of-gambling", "allow"), ("free-software", "allow"), ("essex/adults", "allow"),
    ("kostenlos/kurse", "allow"), ("credit-union/loans", "allow"), ("rencontres-scientifiques", "allow"),
])
def test_addresses_of_each_topic(spark, path, verdict):
    pages = spark.createDataFrame([(1, f"https://a.example.org/{path}")], "page_id long, url string")
    assert judge_urls(pages, []).first().verdict == verdict


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
