"""Finding and removing secrets in texts with an inverted index of trigrams.

Each rule's regular expression implies a Boolean query over trigrams: a text
can only match if it holds all trigrams of at least one clause. The index has
a posting (trigram, doc_id) for each trigram of these queries that a text
holds in lower case. Intersecting postings by clause gives each rule's
candidate documents, and the expression itself runs on these alone. Rules
without a mandatory trigram run on every text.

Positions are code points, ends exclusive. Null texts hold nothing. Rows that
share a doc_id share candidates, and each is verified on its own text.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import itertools
import re
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.columns import let


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("login", r"://[A-Za-z0-9._-]+:[^\s:/@]{4,}@"),
)
RULES = BASE_RULES + MORE_RULES
MOST_STRINGS = 32

# A query is a set of clauses, each a set of trigrams; a text passes with all trigrams of one clause.
ANY_TEXT = frozenset({frozenset()})


def _either(queries) -> frozenset:
    clauses = set().union(*queries)
    return frozenset(c for c in clauses if not any(other < c for other in clauses))


def _both(a: frozenset, b: frozenset) -> frozenset:
    return _either([{x | y for x in a for y in b}])


def _of_strings(strings: set[str]) -> frozenset:
    return _either([{frozenset(s[i:i + 3] for i in range(len(s) - 2))} for s in strings])


def _strings(op, value) -> set[str] | None:
    """All strings that a small part of an expression matches, in lower case, or None if they are many."""
    if op is kinds.LITERAL:
        return {chr(value).lower()}
    if op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is kinds.IN and all(o in (kinds.LITERAL, kinds.RANGE) for o, _ in value):
        found = set()
        for o, v in value:
            found |= {chr(v).lower()} if o is kinds.LITERAL else {chr(c).lower() for c in range(v[0], min(v[1], v[0] + 99) + 1)}
        return found if len(found) <= MOST_STRINGS // 4 else None
    if op is kinds.SUBPATTERN:
        return _sequence_strings(value[3])
    if op is kinds.BRANCH:
        branches = [_sequence_strings(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if op is kinds.MAX_REPEAT and value[0] == value[1] or op is kinds.MAX_REPEAT and value[1] == 1:
        once = _sequence_strings(value[2])
        if once is not None and len(once) ** int(value[1]) <= MOST_STRINGS:
            return {"".join(p) for n in range(value[0], int(value[1]) + 1) for p in itertools.product(once, repeat=n)}
    return None


def _sequence_strings(items) -> set[str] | None:
    strings = {""}
    for op, value in items:
        own = _strings(op, value)
        if own is None or len(own) * len(strings) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in own}
    return strings


def _query(items) -> frozenset:
    query, strings = ANY_TEXT, {""}
    for op, value in items:
        own = _strings(op, value)
        if own is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
            continue
        query, strings = _both(query, _of_strings(strings)), own or {""}
        if own is None and op is kinds.SUBPATTERN:
            query = _both(query, _query(value[3]))
        elif own is None and op is kinds.BRANCH:
            query = _both(query, _either([_query(b) for b in value[1]]))
        elif own is None and op is kinds.MAX_REPEAT and value[0] > 0:
            query = _both(query, _query(value[2]))
    return _both(query, _of_strings(strings))


def trigram_query(pattern: str) -> frozenset:
    """Clauses of lower-case trigrams; every text that ``pattern`` matches holds all of at least one clause."""
    return _query(parser.parse(pattern, re.ASCII))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams."""
    held = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda x: F.contains(t, x)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(id, kinds): documents whose postings satisfy the query of at least one rule that has one."""
    terms = [(r.kind, n, len(clause), t) for r in rules if frozenset() not in (query := trigram_query(r.pattern))
             for n, clause in enumerate(sorted(map(sorted, query))) for t in clause]
    table = F.broadcast(docs.sparkSession.createDataFrame(terms, "kind string, clause int, needed int, trigram string"))
    index = trigram_index(docs, sorted({t for *_, t in terms})).distinct()
    return index.join(table, "trigram").groupBy("doc_id", "kind", "clause", "needed").agg(F.count(F.lit(1)).alias("found")) \
        .where("found = needed").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """An array of (start, place, kind, end) of a rule's secrets, from the lengths of matches and of the texts between."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    found = F.arrays_zip(F.split(text, rule.pattern).alias("before"), matches.alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= max(1, rule.least), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, column: str = "secret_spans") -> DataFrame:
    """``docs`` with the secrets in a new column: (start, place, kind, end) by start, then by the order of the rules.

    ``docs`` needs doc_id and text. An older column of the new one's name goes.
    """
    scanned = {r.kind for r in rules if frozenset() in trigram_query(r.pattern)}
    joined = docs.join(candidates(docs, rules).select(F.col("id").alias("__id"), F.col("kinds").alias("__kinds")),
                       docs["doc_id"].eqNullSafe(F.col("__id")), "left")
    text = F.coalesce(docs["text"], F.lit(""))
    spans = [rule_spans(text if r.kind in scanned else F.when(F.array_contains("__kinds", r.kind), text).otherwise(""), r, i)
             for i, r in enumerate(rules)]
    return joined.select(*[docs[c] for c in docs.columns if c != column], F.sort_array(F.concat(*spans)).alias(column))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the number of secrets by base rule, a digest of their spans, and all spans as text."""
    base = [r.kind for r in BASE_RULES]
    found = find_secrets(docs.select("doc_id", "text"))
    own = F.filter("secret_spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *[F.size(F.filter("secret_spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(span_list(own), 256).alias("base_sha256"), span_list(F.col("secret_spans")).alias("spans"))


def remove_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``; overlapping secrets get one."""
    found = find_secrets(docs, column="__spans")
    text = F.col("text")

    def replace(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, piece).otherwise(state["text"]).alias("text"))

    cleaned = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                          lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("__spans") > 0, cleaned).otherwise(text)).select(*docs.columns)
