"""Judging page addresses by host rules and a weighted vocabulary.

An Aho-Corasick automaton finds the terms of a vocabulary in the lower-cased
address. A term counts where neither a letter nor a digit stands next to it.
One strict term blocks an address; soft terms block it when the weights of
the distinct ones found reach ``SOFT_LIMIT``. Rules for hosts and paths go
before the vocabulary. The default vocabulary is ``url_terms.csv``: words of
six languages, as addresses spell them.

Each row is judged by itself, so repeated rows get equal verdicts, and of
rules that fit equally long parts of an address the last one in the list wins.
An address that is null or has no ``://`` has an empty host and path and no
rule; a null one is allowed.
"""

from __future__ import annotations

import csv
import string
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFT_LIMIT = 3


class UrlRule(NamedTuple):
    """Applies to a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. ``rules`` is a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # a later, longer rule goes first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def default_terms() -> tuple[tuple[str, ...], dict[str, int]]:
    """Strict terms, and soft terms with their weights."""
    strict, soft = [], {}
    with (files("civicpanel.llm") / "url_terms.csv").open(encoding="utf-8") as file:
        for row in csv.DictReader(file):
            if row["weight"] == "strict":
                strict += row["terms"].split()
            else:
                soft |= dict.fromkeys(row["terms"].split(), int(row["weight"]))
    return tuple(strict), soft


def term_automaton(strict: tuple[str, ...], soft: dict[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in strict:
        automaton.add_word(term, (term, 0))
    for term, weight in soft.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def term_hits(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int, int]:
    """Numbers of strict and of distinct soft terms, and the weight of the latter."""
    text, strict, soft = url.lower(), 0, {}
    for last, (term, weight) in automaton.iter(text):
        begin, end = last - len(term), last + 1
        if (begin < 0 or not text[begin].isalnum()) and (end == len(text) or not text[end].isalnum()):
            if weight:
                soft[term] = weight
            else:
                strict += 1
    return strict, len(soft), sum(soft.values())


def judge_urls(pages: DataFrame, rules: list[UrlRule], strict: tuple[str, ...] | None = None,
               soft: dict[str, int] | None = None, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, strict_hits, soft_hits, soft_weight.

    ``pages`` needs page_id and url; further columns are ignored. Terms are in
    lower case; those not given come from the default vocabulary.
    """
    known_strict, known_soft = default_terms()
    strict, soft = known_strict if strict is None else strict, known_soft if soft is None else soft

    @F.pandas_udf("strict_hits int, soft_hits int, soft_weight int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = term_automaton(strict, soft)
        for urls in batches:
            yield pd.DataFrame([term_hits(automaton, u or "") for u in urls],
                               columns=["strict_hits", "soft_hits", "soft_weight"], dtype="int32")

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          hits("url").alias("hits"))
    blocked = (F.col("hits.strict_hits") > 0) | (F.col("hits.soft_weight") >= soft_limit)
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                         "hits.strict_hits", "hits.soft_hits", "hits.soft_weight")
