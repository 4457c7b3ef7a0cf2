"""Turns raw documents into token ids for training: filter, deduplicate, remove secrets, mix, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of their input. ``run`` applies them to the table
``documents`` of a data folder and writes each result to the shared
checkpoint folder, from which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm import byte_bpe, cube_mixing, line_frequency, secret_scan, shingle_join
from civicpanel.llm.jobs import tokenizer_file
from civicpanel.session import materialize
from civicpanel.sources.tables import Tables


def _with_new_length(docs: DataFrame) -> DataFrame:
    """Bring the stored length in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repetitive, short and boilerplate documents, and boilerplate lines from the others."""
    return _with_new_length(line_frequency.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one of smallest doc_id, of each group that shares 80 % of its five-word shingles."""
    return shingle_join.drop_similar(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return _with_new_length(secret_scan.remove_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources' words come near their target shares; repeats are repeated rows."""
    return cube_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): token ids as little-endian 32-bit integers."""
    bpe = byte_bpe.ByteBpe.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, bpe).select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = Tables(spark, data_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
