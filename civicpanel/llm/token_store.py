"""Files of token ids in Simple-8b words.

A 64-bit word holds a 4-bit selector and 60 payload bits, which the selector
splits into equal fields: 60 ids of 1 bit, 30 of 2 bits and so on to one id
of 60 bits. Each word takes as many of the next ids as fit. An id of more
than 60 bits is an escape: the word holds its position in the document's list
of escaped ids. Words are independent of each other and each block of
``BLOCK`` ids starts a new word whose position is stored, so readers decode
whole arrays of words at once and may start inside a document.

A token file is a Parquet file with one row per document, in ascending
doc_id order over the files of a folder:

    shard           number of the file; files are ordered by it
    doc_id
    start_in_shard  ids of the documents before it in the file
    n_ids
    words           the little-endian 64-bit words
    block_words     position of each block's first word
    escapes         ids of more than 60 bits
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from civicpanel.llm.batches import small_batches
from civicpanel.llm.pretokens import PieceEncoder

BLOCK = 1024
TEXT_BYTES = 8_000_000  # encoded at once; larger batches repeat more of their words
ID_BYTES = 2_000_000  # packed at once, which takes many times their size in memory
SPACED_BREAK = re.compile(r"(?<!\S)\n|\n(?!\S)")
FIELDS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])  # by selector; the last is the escape
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = len(FIELDS) - 1
FILE_SCHEMA = ("shard int, doc_id bigint, start_in_shard bigint, n_ids bigint, words binary, "
               "block_words array<int>, escapes array<bigint>")


def _selectors(ids: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For a word that starts at each id, the selector that takes the most ids; ``left``: ids to the block's end."""
    narrowest = np.zeros(len(ids), np.uint8)
    for bits in BITS[:ESCAPE]:
        narrowest += ids >= np.uint64(1 << int(bits))
    chosen, widest, held = np.full(len(ids), ESCAPE, np.uint8), narrowest.copy(), 1
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(FIELDS[selector])  # widest: the widest id among the next ``held``
        if (more := count - held) and more < len(ids):
            widest[:-more] = np.maximum(widest[:-more], widest[more:])
        held = count
        chosen[(widest <= selector) & (left >= count)] = selector
    return chosen


def pack(ids: np.ndarray, starts: np.ndarray) -> list[tuple[bytes, np.ndarray, np.ndarray]]:
    """Words, block positions and escapes of each document; document i holds ids[starts[i]:starts[i + 1]]."""
    ids = ids.astype(np.uint64)
    blocks = -(-np.diff(starts) // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    doc = np.repeat(np.arange(len(blocks)), blocks)
    begin = starts[doc] + BLOCK * (np.arange(len(doc)) - first_block[doc])
    end = np.minimum(begin + BLOCK, starts[doc + 1])
    selectors = _selectors(ids, np.repeat(end, end - begin) - np.arange(len(ids)))

    starts_word, at, stop = np.zeros(len(ids), bool), begin, end
    while len(at):  # every block goes on by one word
        starts_word[at] = True
        at = at + FIELDS[selectors[at]]
        at, stop = at[at < stop], stop[at < stop]
    word_at = np.flatnonzero(starts_word)
    selector = selectors[word_at].astype(np.int64)
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(ESCAPE):
        rows, fields = np.flatnonzero(selector == s), np.arange(FIELDS[s])
        shifted = ids[word_at[rows, None] + fields] << (fields * BITS[s]).astype(np.uint64)
        words[rows] |= np.bitwise_or.reduce(shifted, axis=1)

    first_word, first_of_block = np.searchsorted(word_at, starts), np.searchsorted(word_at, begin)
    escaped = np.flatnonzero(selector == ESCAPE)
    first_escape = np.searchsorted(escaped, first_word)
    words[escaped] |= (np.arange(len(escaped)) - np.repeat(first_escape[:-1], np.diff(first_escape))).astype(np.uint64)
    return [(words[a:b].astype("<u8").tobytes(), (first_of_block[c:d] - a).astype(np.int32), ids[word_at[escaped[e:f]]])
            for a, b, c, d, e, f in zip(first_word, first_word[1:], first_block, first_block[1:],
                                        first_escape, first_escape[1:])]


def unpack(words: bytes, escapes: np.ndarray | None = None) -> np.ndarray:
    """The ids in some words of a document, any block's first word onwards."""
    packed = np.frombuffer(words, "<u8")
    selector = (packed >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(FIELDS[selector])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        rows, fields = np.flatnonzero(selector == s), np.arange(FIELDS[s])
        values = packed[rows, None] >> (fields * BITS[s]).astype(np.uint64) & np.uint64((1 << int(BITS[s])) - 1)
        if s == ESCAPE:
            values = np.asarray(escapes, np.uint64)[values.astype(np.int64)]
        ids[(ends - FIELDS[selector])[rows, None] + fields] = values
    return ids


class LibraryTokenizer:
    """A tokenizer file of the tokenizers library, loaded on first use in each process.

    The strings of special tokens in a text count as plain text. With the
    plain byte-level pre-tokenizer, a word and the marks after it are always
    separate pre-tokens, as is a line break between two other characters.
    There the model encodes words and marks directly, and each distinct word
    once, whatever follows it.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json, self.tokenizer, self.encoder = tokenizer_json, None, PieceEncoder(self.encode_pieces)
        settings = json.loads(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        self.by_words = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                         and not settings.get("normalizer") and all(t["special"] for t in settings.get("added_tokens", [])))

    def load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer_json)["model"]
        if settings.pop("type", None) == "BPE":  # words come once, so the model's own memory of words only costs time
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in settings.pop("merges")]
            self.tokenizer.model = BPE(merges=merges, cache_capacity=0, **{k: v for k, v in settings.items() if v is not None})
        self.model = self.tokenizer.model
        letters = sorted(ByteLevel.alphabet())  # bytes without a visible character have one beyond the 256th, in order
        shifted = iter([x for x in letters if ord(x) > 255])
        self.byte_letters = "".join(chr(b) if chr(b) in letters else next(shifted) for b in range(256))

    def encode_pre_tokens(self, texts: list[str]) -> dict[str, bytes]:
        """Ids of pre-tokens, none of which is a line break."""
        letters = "\n".join(texts).encode().decode("latin-1").translate(self.byte_letters).split(self.byte_letters[10])
        ids, ends = [], [0]
        for tokens in map(self.model.tokenize, letters):
            ids += [t.id for t in tokens]
            ends.append(4 * len(ids))
        packed = np.array(ids, "<u4").tobytes()
        return {text: packed[a:b] for text, a, b in zip(texts, ends, ends[1:])}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            self.load()
        found: dict[str, bytes] = {"": b""}
        lines = {x: x.split("\n") for x in pieces if "\n" in x and not SPACED_BREAK.search(x)} if self.by_words else {}
        parts = list({"\n"}.union(pieces, *lines.values()) - lines.keys())
        if self.by_words:
            words = [x.rstrip(string.punctuation) for x in parts]
            split = [(x, w, x[len(w):]) for x, w in zip(parts, words) if w.removeprefix(" ").isalpha()]
            pre_tokens = {w for _, w, _ in split}.union([marks for _, _, marks in split])
            found |= self.encode_pre_tokens(list(pre_tokens - found.keys()))
            found |= {x: found[w] + found[marks] for x, w, marks in split if marks}
        rest = [x for x in parts if x not in found]
        for part, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            ids = encoding.ids
            found[part] = struct.pack(f"<{len(ids)}I", *ids)
        found |= {x: found["\n"].join([found[line] for line in held]) for x, held in lines.items()}
        return [found[x] for x in pieces]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode each text, append ``end_id`` and write all ids below ``path``.

    ``docs`` needs doc_id and text; further columns are ignored. A null text
    is empty. Rows without a doc_id come first; rows that share one follow
    each other. Spark commits a task's file only when it is complete, so a
    lost executor leaves no part of one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LibraryTokenizer(tokenizer_json))
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=TEXT_BYTES):
            ids = shared.value.encoder.encode(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.large_binary())], ["doc_id", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        for batch in small_batches(encoded(batches), "ids", ID_BYTES):
            ids = [x + end for x in batch.column("ids").to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            words, blocks, escapes = zip(*pack(np.frombuffer(b"".join(ids), "<u4"), starts))
            yield pa.record_batch([
                pa.array([shard] * len(ids), pa.int32()), batch.column("doc_id"), pa.array(written + starts[:-1]),
                pa.array(np.diff(starts)), pa.array(words, pa.binary()), pa.array(blocks, pa.list_(pa.int32())),
                pa.array([x.astype(np.int64) for x in escapes], pa.list_(pa.int64())),
            ], ["shard", "doc_id", "start_in_shard", "n_ids", "words", "block_words", "escapes"])
            written += int(starts[-1])

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder of token files, with ``start``: the ids of all documents before each one."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("start_in_shard"))


def stored_checksums(stored: DataFrame) -> DataFrame:
    """Decode stored documents: doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "words"):
            sizes, words = batch.column("n_ids").to_numpy(), batch.column("words").to_pylist()
            escapes = batch.column("escapes")
            if len(escapes.flatten()):  # their positions count from the start of each document
                ids = np.concatenate([unpack(w, e) for w, e in zip(words, escapes.to_pylist())])
            else:
                ids = unpack(b"".join(words))
            ids, ends = ids.astype("<u4"), np.cumsum(sizes)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("start"), batch.column("n_ids"),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "start", "n_ids", "words", "escapes").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
