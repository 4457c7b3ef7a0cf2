import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken

from civicpanel.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash, encode_documents, round_trip_digests

ODD_TEXTS = [
    "", " ", "a", "  a", "a  b \n c ", " x \x1c y\x85z", "I'll don't 'S we've", "한글 \U0001f600‍\U0001f9d1 12345 ",
    "ab" * 5000, " " * 3000, "\n\n\n a\t b", "x\x1c\x1d y", "word word word", "ünïcödé straße", "<|endoftext|> end",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(rank_file):
    return ByteBpe.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def public_encoder(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_perfect_hash_gives_each_key_its_own_slot(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    assert sorted(PerfectHash(keys).slots(keys).tolist()) == list(range(n))


def test_ids_equal_the_public_encoder_and_decode_to_the_text(spark, bpe, public_encoder):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(99, None, "x"), (0, ODD_TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs, bpe).collect()
    assert len(got) == len(rows)
    for row in got:
        text = dict((r[0], r[1] or "") for r in rows)[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == public_encoder.encode_ordinary(text)
        assert bpe.decode(row.ids) == text.encode()


def test_digests(spark, bpe, public_encoder):
    docs = spark.createDataFrame([(1, "Some words, twice. Some words."), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in round_trip_digests(docs, bpe).collect()}
    ids = np.array(public_encoder.encode_ordinary("Some words, twice. Some words."), "<u4")
    assert got[1].n_tokens == len(ids)
    assert got[1].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"Some words, twice. Some words.").hexdigest()
    assert (got[2].n_tokens, got[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_empty_table(spark, bpe):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert round_trip_digests(docs, bpe).count() == 0
