"""Quality rules: repetition inside a document, and lines that many documents of a host share.

A document fails the base rules with under ``LEAST_WORDS`` words, or when
over half its words lie in three-word runs that it repeats.

Lines that a host puts into many unlike documents are boilerplate: licences,
menus, notices. Lines are normalised (lower case, digits as 0, single
spaces), hashed and counted over the host's documents. Copies and near copies
of one document must not make its own lines look like boilerplate, so they
count as about one document. They are told by what a document holds besides
its frequent lines: a sample of the three-word runs there is looked up in the
host's other documents. A near copy's changed lines still share runs with the
other copies, and a page's own text under a common menu does not. A document
whose runs stand in n documents counts as 1/n. Where the text besides frequent
lines is too short for such runs, the n documents with the same rest count as
1/n each, so pages with a few words of their own under a menu all count, and
all documents without a rest count as one. A line is removed if it
stands in at least ``most_documents`` documents counted in this way. A
document that keeps less than ``least_left`` of its words is rejected.

Null texts count as texts without words; a null host is a host of its own.
Repeated rows are judged alike. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.columns import SPACES, let, total, words
from civicpanel.session import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3
LINE_RUNS = 5
OWN_RUNS = 32
LEAST_OWN_RUNS = 4
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(hashes: Column) -> Column:
    """Number of words inside runs of three that occur twice or more, the first occurrence included.

    Runs are sorted by hash, so that equal ones are neighbours; the places of
    equal ones, in text order, each cover three words less what the next covers.
    """
    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.struct(
            F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]).alias("run"), i.alias("at")))

    def repeated(r: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(r, i)["run"] == x["run"], F.lit(False))
        return F.sort_array(F.transform(F.filter(r, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(p: Column) -> Column:
        return total(F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))
                                 .cast("bigint")))

    return let(hashes, lambda h: F.when(F.size(h) >= WINDOW, let(F.sort_array(runs(h)), lambda r: let(repeated(r), covered)))
               .otherwise(F.lit(0).cast("bigint")))


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, with digits as 0 and single spaces."""
    return F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), SPACES, " ")), r"\d", "0"))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def document_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, host, digest of the text, the base numbers, and its lines (key, words, runs)."""

    def sampled_runs(hashes: Column, i: Column) -> Column:
        """The smallest hashes of the runs that begin in line i; the last ones end in the next line."""
        reach = F.concat(F.get(hashes, i), F.slice(F.coalesce(F.get(hashes, i + 1), F.array().cast("array<bigint>")), 1, WINDOW - 1))
        return let(reach, lambda h: F.when(F.size(h) >= WINDOW, F.slice(F.sort_array(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda k: F.xxhash64(*[F.get(h, k + j) for j in range(WINDOW)])))), 1, LINE_RUNS))
                   .otherwise(F.array().cast("array<bigint>")))

    def numbers(lines: Column, split: Column, hashes: Column) -> Column:
        return F.struct(
            total(F.transform(split, lambda w: F.size(w).cast("bigint"))).alias("n_words"),
            F.length(F.array_join(F.flatten(split), "")).cast("bigint").alias("word_chars"),
            repeated_words(F.flatten(hashes)).alias("n_repeat_words"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            F.transform(lines, lambda line, i: F.struct(
                line_key(line).alias("key"), F.size(F.get(split, i)).alias("words"),
                sampled_runs(hashes, i).alias("runs"))).alias("lines"))

    text = F.coalesce("text", F.lit(""))
    found = let(lines_with_words(text), lambda lines: let(F.transform(lines, words), lambda split: let(
        F.transform(split, lambda w: F.transform(w, lambda x: F.xxhash64(x))), lambda hashes: numbers(lines, split, hashes))))
    return docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("digest"),
                       F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), found.alias("found")) \
        .select("doc_id", "host", "digest", "n_symbols", "found.*")


def frequent_lines(statistics: DataFrame, most_documents: int) -> DataFrame:
    """(place, row, key, words) of the lines that many of a host's documents hold, alike or not; place is host and line."""
    # Counts are written before they are joined, here and below: joins of two plain shuffles can split a line that stands
    # in a large part of all documents. They grow with the input, so they aren't broadcast even where they would fit.
    keys = F.array_distinct(F.transform("lines", lambda x: x["key"]))
    often = materialize(statistics.select("host", F.explode(keys).alias("key")).groupBy(F.xxhash64("host", "key").alias("place"))
                        .agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= most_documents).select("place"), "line-counts")
    return statistics.select("row", "host", F.explode("lines").alias("line")) \
        .select(F.xxhash64("host", "line.key").alias("place"), "row", "line.key", "line.words").join(often.hint("merge"), "place")


def document_weights(statistics: DataFrame, frequent: DataFrame) -> DataFrame:
    """(row, weight) of the documents with frequent lines: 1/n if n documents share the text besides these lines.

    An eighth of the sampled runs may be common expressions, so n is the
    largest number of documents for a run after leaving out that many. With
    hardly any runs, the lines of the rest stand for them as a whole.
    """
    def runs(lines: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(lines, lambda x: x["runs"])))

    common = frequent.groupBy("row").agg(F.collect_set("key").alias("common"))
    rest = F.filter("lines", lambda x: ~F.array_contains("common", x["key"]))
    own = let(F.slice(F.sort_array(runs(rest)), 1, OWN_RUNS), lambda r: F.when(F.size(r) >= LEAST_OWN_RUNS, r).otherwise(
        F.array(F.xxhash64(F.lit("rest"), F.transform(rest, lambda x: x["key"])))))
    others = F.array_except(runs(F.filter("lines", lambda x: F.array_contains("common", x["key"]))), F.col("own"))
    held = statistics.select("row", "host", "lines").join(common.hint("merge"), "row").withColumn("own", own).select("row", "host", F.explode(F.concat(
        F.transform("own", lambda x: F.struct(x.alias("run"), F.lit(True).alias("own"))),
        F.transform(others, lambda x: F.struct(x.alias("run"), F.lit(False).alias("own"))))).alias("at")) \
        .select("row", F.xxhash64("host", "at.run").alias("run"), "at.own")
    held = materialize(held, "document-runs")
    shared = materialize(held.groupBy("run").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"), "run-counts")
    n = F.size("found")
    return held.where("own").select("row", "run").join(shared.hint("merge"), "run", "left") \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.coalesce("documents", F.lit(1)))).alias("found")) \
        .select("row", (1 / F.get("found", n - 1 - F.floor(n / 8).cast("int"))).alias("weight"))


def boilerplate_lines(statistics: DataFrame, frequent: DataFrame, most_documents: int) -> DataFrame:
    """The places of the frequent lines that enough unlike documents hold."""
    return materialize(frequent.select("row", "place").distinct().join(document_weights(statistics, frequent), "row")
                       .groupBy("place").agg(F.round(F.sum("weight"), 6).alias("unlike"))
                       .where(F.col("unlike") >= most_documents).select("place"), "boilerplate-lines")


def judge_documents(docs: DataFrame, host: str = "source", most_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: doc_id, host, digest, the base numbers, base_failed, removed_words, removed_lines, kept.

    ``docs`` needs doc_id, text and the column named by ``host``; further
    columns are ignored. removed_lines holds the keys of removed lines.
    """
    statistics = materialize(document_statistics(docs, host).withColumn("row", F.monotonically_increasing_id()), "line-statistics")
    frequent = materialize(frequent_lines(statistics, most_documents), "frequent-lines")
    removed = frequent.join(boilerplate_lines(statistics, frequent, most_documents).hint("merge"), "place") \
        .groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_set("key").alias("removed_lines"))
    n = F.col("n_words")
    judged = statistics.join(removed, "row", "left").withColumns({
        "removed_words": F.coalesce("removed_words", F.lit(0).cast("bigint")),
        "base_failed": (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n)})
    kept = ~F.col("base_failed") & (n - F.col("removed_words") >= least_left * n)
    return judged.select("doc_id", "host", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "removed_words", "removed_lines", kept.alias("kept"))


def clean_documents(docs: DataFrame, host: str = "source", most_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """The kept rows of ``docs`` with all columns, their texts without the removed lines."""
    kept = judge_documents(docs, host, most_documents, least_left).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("host").alias("__host"), F.col("digest").alias("__digest"),
        F.col("removed_lines").alias("__lines")).dropDuplicates(["__id", "__host", "__digest"])
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__lines", line_key(x))), "\n")
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & docs[host].eqNullSafe(F.col("__host"))
    return docs.join(kept, same & (F.xxhash64(docs["text"]) == F.col("__digest"))) \
        .select(*[F.when(F.col("__lines").isNull(), docs["text"]).otherwise(left).alias(c) if c == "text" else docs[c]
                  for c in docs.columns])
