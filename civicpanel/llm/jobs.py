"""Corpus jobs by name: each takes (spark, data_dir) and returns a DataFrame.

They apply this package's operators to the whole tables ``documents``,
``pages`` and ``embeddings`` of a data folder. The folder of tokenizer files
comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm import (
    byte_bpe,
    cube_mixing,
    factorisation,
    line_frequency,
    secret_scan,
    shingle_join,
    token_store,
    toxicity,
    url_filter,
    vector_dedup,
    whitening,
)
from civicpanel.session import work_path
from civicpanel.sources.tables import Tables

END_OF_DOCUMENT = 2
URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The part of a fixed split that a document belongs to: the CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and sum them up.

    Columns: doc_id, start (ids of all documents before it), n_tokens with
    the end id, and ids_crc32 of the ids as little-endian 32-bit integers.
    """
    path = work_path(spark, "token-files", uuid.uuid4().hex)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_store.write_token_files(Tables(spark, data_dir).documents, path, file.read(), END_OF_DOCUMENT)
    return token_store.stored_checksums(token_store.read_token_files(spark, path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes from each document.

    Columns: doc_id, size (words), source_size and target of its source, and
    taken (words times copies).
    """
    shares = cube_mixing.mix_shares(Tables(spark, data_dir).documents)
    return shares.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned
    32-bit integers) and decoded_sha256, both lower-case hexadecimal.
    """
    bpe = byte_bpe.ByteBpe.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip_digests(Tables(spark, data_dir).documents, bpe)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page address by ``URL_RULES``, else by the vocabulary of terms."""
    return url_filter.judge_urls(Tables(spark, data_dir).pages, URL_RULES)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return shingle_join.shingle_components(Tables(spark, data_dir).documents, width=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and boilerplate of every document, and whether the quality rules keep it."""
    return line_frequency.judge_documents(Tables(spark, data_dir).documents).drop("host", "digest", "removed_lines")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, digest and places of the secrets in every document."""
    return secret_scan.secret_digests(Tables(spark, data_dir).documents)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_dedup.similar_vectors(Tables(spark, data_dir).embeddings)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, with the fit's measures."""
    return whitening.whiten(Tables(spark, data_dir).embeddings, components=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.3).

    Labels of fold 0 of 5 are held out and never learned from.
    """
    tables = Tables(spark, data_dir)
    docs = tables.documents.select("doc_id", "text", "n_chars")
    model = factorisation.fit_quality_model(docs, tables.labels.where(fold(5) != 0))
    return factorisation.score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.7).

    Labels of fold 1 of 3 are held out and never learned from.
    """
    tables = Tables(spark, data_dir)
    model = toxicity.fit_toxicity_model(tables.documents, tables.labels.where(fold(3) != 1))
    return toxicity.score_toxicity(tables.documents, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
