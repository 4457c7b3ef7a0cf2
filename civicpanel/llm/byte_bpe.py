"""Byte-level BPE encoding and decoding by a rank file.

Texts are split by the tokenizer's pattern, and each match is encoded in two
tiers. A minimal perfect hash over the vocabulary resolves matches that are
tokens themselves. The others start as single bytes in a linked list, and a
heap yields the adjacent pair of lowest rank, leftmost first, until no
adjacent pair is a token.

Null and empty texts have no ids. Any text decodes to its own UTF-8 bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from civicpanel.llm.batches import small_batches
from civicpanel.llm.hashing import mix, string_hashes
from civicpanel.llm.pretokens import PieceEncoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 4


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: key i of n has a slot of its own in 0..n-1.

    Keys fall into small buckets. The largest buckets first, each gets the
    first seed that sends all its keys to free slots; a bucket of one key
    takes a free slot directly, stored as a negative seed.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.seeds = np.zeros(self.size // KEYS_PER_BUCKET + 1, np.int64)
        bucket = (keys % np.uint64(len(self.seeds))).astype(np.int64)
        counts, order = np.bincount(bucket, minlength=len(self.seeds)), np.argsort(bucket, kind="stable")
        begins = np.cumsum(counts) - counts
        free, owner = np.ones(self.size, bool), np.zeros(self.size, np.int64)
        for held in range(counts.max(initial=0), 1, -1):
            waiting, seed = np.flatnonzero(counts == held), 0
            while len(waiting):
                slots = self._spread(keys[order[begins[waiting, None] + np.arange(held)]], np.array(seed))
                owner[slots] = waiting[:, None]  # of buckets that want one slot, the last written has it
                fits = (free[slots] & (owner[slots] == waiting[:, None])).all(axis=1)
                fits &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                self.seeds[waiting[fits]] = seed
                free[slots[fits]] = False
                waiting, seed = waiting[~fits], seed + 1
        self.seeds[counts == 1] = -1 - np.flatnonzero(free)

    def _spread(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds.astype(np.uint64)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slots of keys; a key outside the set gets the slot of some other key."""
        seeds = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._spread(keys, seeds))


class ByteBpe:
    """Encoder and decoder of one vocabulary: ``tokens[i]`` holds the bytes of id i.

    The ids 0 to 255 must be the single bytes, in any order.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, regex.compile(pattern)
        ranks = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = bytes(ranks[bytes([b])] for b in range(256))
        self.pairs = {(ranks[t[:k]], ranks[t[k:]]): i for t, i in ranks.items()
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.packed = [i.to_bytes(4, "little") for i in range(len(tokens))]
        # Only tokens that are valid UTF-8 can equal a whole match.
        texts = {i: t.decode("utf-8", "ignore") for i, t in enumerate(tokens)}
        texts = {i: t for i, t in texts.items() if t.encode() == tokens[i]}
        words = pa.array(texts.values(), pa.large_string())
        hashes = string_hashes(words)
        self.lookup = PerfectHash(hashes)
        by_slot = np.argsort(self.lookup.slots(hashes))
        self.slot_words, self.slot_ids = words.take(pa.array(by_slot)), np.array(list(texts))[by_slot]
        self.encoder = PieceEncoder(self.encode_pieces)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read lines of a base64 token and its rank; the ranks are 0, 1, 2 and so on."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
        return cls([ranks[i] for i in range(len(ranks))], pattern)

    def whole_tokens(self, matches: pa.Array) -> np.ndarray:
        """First tier: the id of each match that is a token, else -1."""
        slots = self.lookup.slots(string_hashes(matches))
        same = pc.equal(self.slot_words.take(pa.array(slots)), matches.cast(pa.large_string()))
        return np.where(same.to_numpy(zero_copy_only=False), self.slot_ids[slots], -1)

    def merge(self, match: bytes) -> list[int]:
        """Second tier: merge adjacent parts of a match, lowest rank first.

        ``ids[i]`` is the token that starts at byte i, or -1 once it is merged
        into the one before. A heap entry holds a rank and the left part's
        position; it is stale if the two parts there no longer make that rank.
        """
        pair_id, n, ids = self.pairs.get, len(match), list(match.translate(self.byte_ids))
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i, r in enumerate(map(pair_id, zip(ids, ids[1:]))) if r is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), n)
            right = after[left]
            if right == n or pair_id((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = rank, -1
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                if (joined := pair_id((rank, ids[end]))) is not None:
                    heapq.heappush(heap, joined * n + left)
            if left and (joined := pair_id((ids[before[left]], rank))) is not None:
                heapq.heappush(heap, joined * n + before[left])
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        split = [self.pattern.findall(p) for p in pieces]
        matches = list(set().union(*split))
        whole = self.whole_tokens(pa.array(matches, pa.large_string())).tolist() if matches else []
        ids = {m: self.packed[i] if i >= 0 else b"".join([self.packed[j] for j in self.merge(m.encode())])
               for m, i in zip(matches, whole)}
        for s in split:
            yield b"".join(map(ids.__getitem__, s))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """(doc_id, ids): each document's token ids as little-endian 32-bit integers in one binary value.

    ``docs`` needs doc_id and text; further columns are ignored. Repeated rows
    stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = shared.value.encoder.encode(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def round_trip_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode and decode every document: its number of ids, and digests of the ids and the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(shared.value.decode(x)).hexdigest() for x in ids], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_documents(docs, bpe).mapInArrow(
        decode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
