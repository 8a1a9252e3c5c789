"""Encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from vitrine.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def texts():
    rng = random.Random(1)
    odd = ["", " ", "\n\n  \t x", "don't we'll I'M", "été über ñandú", "日本語のテキスト" * 30, "a" * 5000, "🙂🙃 zero​width nbsp　wide", "<|endoftext|>"]
    odd += ["".join(rng.choices("abcdefgh IJ.,'\néß1234567890#*", k=rng.randint(1, 400))) for _ in range(200)]
    odd += ["".join(rng.choices("thereionandsg", k=n)) for n in (63, 64, 65, 66, 2000, 100_000)]
    return odd + ["word " * 60_000]


def test_ids_equal_those_of_the_library(ranks):
    own = byte_bpe.Encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.WORDS, mergeable_ranks=ranks, special_tokens={})
    table = byte_bpe.pieces(ranks)
    for text in texts():
        ids = library.encode_ordinary(text)
        assert own.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text[:80]
        assert byte_bpe.decode(ids, table) == text.encode()


def test_short_and_long_words_merge_alike(ranks):
    rng = random.Random(2)
    for _ in range(500):
        word = "".join(rng.choices("aeinrsté", k=rng.randint(1, 60))).encode()
        assert byte_bpe.merge_short(word, ranks) == byte_bpe.merge_long(word, ranks)


def test_digests_and_tokens_of_a_table(spark, ranks):
    rows = [(i, t, i) for i, t in enumerate(texts())] + [(None, None, 0), (0, "twice", None), (0, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = byte_bpe.encode_documents(docs, ranks)
    got = sorted(map(tuple, encoded.drop("tokens").collect()), key=str)
    want = []
    for i, text, _ in rows:
        ids = byte_bpe.Encoder(ranks).encode(text or "")
        want.append((i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    table = byte_bpe.pieces(ranks)
    assert all(hashlib.sha256(byte_bpe.decode(r["tokens"], table)).hexdigest() == r["decoded_sha256"] for r in encoded.collect())
    assert byte_bpe.encode_documents(docs.limit(0), ranks, tokens=False).count() == 0


def test_rank_file_lines(tmp_path):
    path = tmp_path / "own.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate([b"a", b"b", b"ab"])))
    assert byte_bpe.merge_short(b"aab", byte_bpe.read_ranks(str(path))) == [0, 2]
