import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from civicpanel.llm import pretokens, token_store


def docs_of(rng, kind, n):
    if kind == "bits":
        return rng.integers(0, 2, n)
    if kind == "ids":
        return rng.integers(0, 50_257, n)
    return rng.integers(0, 2**rng.integers(1, 64, n, dtype=np.uint64), n, dtype=np.uint64)


@pytest.mark.parametrize("kind", ["bits", "ids", "any size"])
def test_packed_documents_come_back(kind):
    rng = np.random.default_rng(5)
    docs = [docs_of(rng, kind, n).astype(np.uint64) for n in (0, 1, 59, 60, 61, 1023, 1024, 1025, 5000, 0, 3)]
    starts = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
    packed = token_store.pack(np.concatenate(docs), starts)
    for doc, (words, blocks, escapes) in zip(docs, packed):
        assert token_store.unpack(words, escapes).tolist() == doc.tolist()
        assert len(blocks) == -(-len(doc) // token_store.BLOCK)
        for i, first in enumerate(blocks):  # decoding may start at any block
            assert token_store.unpack(words[8 * first:], escapes).tolist() == doc[i * token_store.BLOCK:].tolist()


def test_small_ids_share_words():
    words, _, _ = token_store.pack(np.ones(120, np.uint64), np.array([0, 120]))[0]
    assert len(words) == 2 * 8


def test_files_keep_order_starts_and_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {7: "the end", 3: None, 5: "", -1: "A line.\nA  second\t line. " * 300, 2**40: "ünï 漢字", 8: "the end"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    with open(path, encoding="utf-8") as file:
        token_store.write_token_files(docs.repartition(3), str(tmp_path / "ids"), file.read(), 2)
    got = token_store.stored_checksums(token_store.read_token_files(spark, str(tmp_path / "ids"))).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(texts)
    for row in sorted(got, key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_and_marks_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a ", " ", "", "don't stop. ok", "x.. y) (z", "ab² ª", " ªb, ß. İi", "漢字。 日本, é", "a'", "it's, we'll!' a_ _",
             "a b, c", "<|endoftext|> a. <|endoftext|>", "５a, Ⅷ.", "ok.)\n\nb, c", "b.\nc. b", "\x00a. \x7f, e\u0301."]
    with open(path, encoding="utf-8") as file:
        encoder = token_store.LibraryTokenizer(file.read()).encoder
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert encoder.encode(texts[::-1]) == want[::-1]


def test_empty_table_gives_no_rows(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        token_store.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"),
                                      file.read(), 2)
    assert token_store.stored_checksums(token_store.read_token_files(spark, str(tmp_path / "ids"))).count() == 0


def test_frequent_pieces_stay_remembered(monkeypatch):
    monkeypatch.setattr(pretokens, "MOST_REMEMBERED", 20)
    asked = []
    encoder = pretokens.PieceEncoder(lambda parts: asked.extend(parts) or [p.encode() for p in parts])
    for i in range(50):
        text = f"start often {i} {i}a {i}b"
        assert encoder.encode([text]) == [text.encode()]
    assert asked.count(" often") == 1 and len(encoder.known) <= 25


def test_encoder_asks_once_for_words_between_any_spaces():
    asked = []
    encoder = pretokens.PieceEncoder(lambda parts: asked.extend(parts) or [p.encode() for p in parts])
    texts = ["one two one", " one  two　 one two ", None, "", "two\n one\x1f two", "one two one"]
    assert encoder.encode(texts) == [(t or "").encode() for t in texts]
    assert encoder.encode(texts[::-1]) == [(t or "").encode() for t in texts[::-1]]
    assert asked.count(" two") == 1 and len(asked) == len(set(asked))


def test_encoder_gives_back_memory_between_texts():
    def resident():
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    encoder = pretokens.PieceEncoder(lambda parts: [p.encode() for p in parts])
    for i in range(3):
        encoder.encode([" ".join(f"{i}w{j % 90_000}" for j in range(n, n + 1000)) for n in range(0, 1_000_000, 1000)])
    held = resident()
    pa.default_memory_pool().release_unused()
    assert held - resident() < 10_000_000
