"""Token files hold every document in order, in the promised encodings, and can be read in part."""

import glob
import json
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from vitrine.llm import token_files

END = 1


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A small tokenizer file made for these tests: single letters and two merges."""
    vocab = {c: i for i, c in enumerate("#~abcdefghijklmnopqrstuvwxyz ")} | {"ab": 40, "abc": 41}
    model = {"type": "BPE", "vocab": vocab, "merges": ["a b", "ab c"], "unk_token": "#"}
    special = {"id": 1, "content": "~", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    path = tmp_path_factory.mktemp("vocabulary") / "letters.json"
    path.write_text(json.dumps({"version": "1.0", "added_tokens": [special], "model": model}))
    return str(path)


@pytest.fixture(scope="module")
def texts():
    rows = [(i * 7 % 3000, "abc" * (i % 30) + " wort" * (i % 3)) for i in range(3000)]
    return rows + [(6000, None), (6001, ""), (6002, "abcd " * 30_000), (6003, "a~b"), (6003, "b"), (None, "ab")]


@pytest.fixture(scope="module")
def written(spark, vocabulary, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "ids")
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, tokens string").repartition(5)
    token_files.write_tokens(docs, path, vocabulary, END, row_group_bytes=4_000, page_rows=20)
    return path


def by_hand(vocabulary, texts):
    encoder, start, out = Tokenizer.from_file(vocabulary), 0, {}
    encoder.encode_special_tokens = True
    for key, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encoder.encode(text or "").ids, END]
        out.setdefault(key, []).append((start, ids))
        start += len(ids)
    return out


def test_documents_come_back_in_order(spark, written, vocabulary, texts):
    want = by_hand(vocabulary, texts)
    got = token_files.read_documents(spark, written).collect()
    assert len(got) == len(texts)
    for row in got:
        if len(want[row["doc_id"]]) == 1:
            assert (row["start"], row["tokens"]) == want[row["doc_id"]][0]
        assert row["n_tokens"] == len(row["tokens"])
    places = sorted((r["start"], r["n_tokens"]) for r in got)
    assert [s for s, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    assert sorted(r["tokens"] for r in got if r["doc_id"] == 6003) == sorted(ids for _, ids in want[6003])


def test_checksums_are_of_the_stored_ids(spark, written):
    rows = token_files.read_documents(spark, written)
    got = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in token_files.with_checksum(rows).collect()}
    for r in rows.collect():
        assert got[r["doc_id"], r["start"]] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes())


@pytest.mark.parametrize("first,last", [(0, 1), (100, 2000), (0, 10**9), (777, 778), (5, 5), (10**9, 10**9 + 5)])
def test_spans_equal_slices_of_the_whole(spark, written, first, last):
    everything = token_files.read_documents(spark, written).orderBy("start").collect()
    whole = [t for r in everything for t in r["tokens"]]
    got = token_files.read_span(spark, written, first, last).orderBy("start").collect()
    assert [t for r in got for t in r["tokens"]] == whole[first:last]
    assert not got or got[0]["start"] == first


def test_words_encoded_apart_give_the_ids_of_whole_texts():
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode_special_tokens = True
    words = token_files.WordEncoder(encoder)
    # Made up for the test: odd spaces, combining marks, final sigma, contractions, names of special tokens.
    parts = ["Don't", "ÉTÉ,", "e\u0301te\u0301", "\u0301a", "ΟΔΟΣ", "İki", "ſ", "ß?", "ÀÿÞ!", "x.y", "...", "?!", "a\x1cb", "\u00a0", "\r\n", "\t", "12ab", "日本語", "🎉👍🏽"]
    parts += ["<|endoftext|>", "", " ", "\n", "the", "The,", "THE.", "l’été", "'s", "it's", "a" * 300, "µª", "."]
    parts += ["end.***", "a<|endoftext|>", "x=\u0338", "(a)", "été&&&", "z'", "z.'s", "%%%"]
    rng = random.Random(3)
    for text in [*parts, *[rng.choice(("", " ", "\n")).join(rng.choices(parts, k=12)) for _ in range(3000)]]:
        assert np.frombuffer(words.encode(text), "<i4").tolist() == encoder.encode(text, add_special_tokens=False).ids, repr(text)


def test_frequent_words_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    words = token_files.WordEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    seen, tokenize = [], words.tokenizer.model.tokenize
    words.tokenize = lambda word: seen.append(word) or tokenize(word)
    rare = ["".join(random.Random(i).choices("abcdefgh", k=12)) for i in range(1000)]  # made up for the test
    for word in rare:
        words.encode(f"often {word} often,***")
    assert seen.count("often") == 1 and len(seen) == 1001
    assert len(words) <= 50 and len(words.older) <= 50


def test_layout(written):
    files = glob.glob(os.path.join(written, "tokens", "*.parquet"))
    groups = [g for f in files for m in [pq.ParquetFile(f).metadata] for g in map(m.row_group, range(m.num_row_groups))]
    assert len(files) > 1 and len(groups) > len(files)
    for group in groups:
        columns = {c.path_in_schema.split(".")[0]: c for c in map(group.column, range(group.num_columns))}
        assert "RLE_DICTIONARY" in columns["tokens"].encodings
        assert all("DELTA_BINARY_PACKED" in columns[c].encodings for c in ("doc_id", "offset", "n_tokens"))
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_unused_columns_are_not_read(spark, written):
    plan = token_files.read_documents(spark, written).where("doc_id = 5").select("start")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "n_tokens" in line or "ReadSchema" in line and "doc_id" in line)
    assert "tokens:array" not in scan and "EqualTo(doc_id,5)" in scan


def test_no_documents(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "ids"), vocabulary, END)
    assert token_files.read_documents(spark, str(tmp_path / "ids")).count() == 0
    assert token_files.read_span(spark, str(tmp_path / "ids"), 0, 10).count() == 0
