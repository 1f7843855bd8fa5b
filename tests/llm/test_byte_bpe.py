"""Byte-level tokens against the public encoder for the same rank file."""

import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken

from barwise.llm import byte_bpe

EVERY_CHARACTER = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def plain(ranks):
    pattern = byte_bpe.pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts of rare characters, marks and blanks."""
    rng = random.Random(3)
    alphabet = EVERY_CHARACTER[:3000] + " \n'st" * 200
    mixed = ["".join(rng.choice(alphabet) for _ in range(150)) for _ in range(200)]
    return [None, "", " ", "it's we'LL 'S  x", " \n\n  x ", "a" * 5000, "\x00\x1c\x85", "  　a", "日本語" * 300, EVERY_CHARACTER, *mixed]


def test_each_key_has_a_place_of_its_own():
    for n in (1, 2, 3, 1000):
        keys = [f"key {i}".encode() for i in range(n)]
        assert sorted(byte_bpe.PerfectHash(keys).places(keys)) == list(range(n))
    with pytest.raises(ValueError):
        byte_bpe.PerfectHash([b"same", b"same"])


def test_character_classes_are_the_encoders():
    single = {bytes([i]): i for i in range(256)}
    for mine, theirs in ((byte_bpe.LETTER, r"\p{L}"), (byte_bpe.NUMBER, r"\p{N}"), (byte_bpe.MARK, r"[^\s\p{L}\p{N}]"), (r"\s", r"\s")):
        found = tiktoken.Encoding("class", pat_str=theirs, mergeable_ranks=single, special_tokens={}).encode_ordinary(EVERY_CHARACTER)
        assert "".join(regex.findall(mine, EVERY_CHARACTER, regex.V1)) == bytes(found).decode()


def test_ids_equal_the_encoders(ranks, plain):
    encoder, texts = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks)), odd_texts()
    ids, ends = encoder.encode(texts)
    for text, got in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert got.tolist() == plain.encode_ordinary(text or "")
        assert encoder.decode(got) == (text or "").encode()
    assert len(encoder.encode([])[0]) == 0


def test_a_task_may_forget_what_it_merged(ranks, plain, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_KNOWN", 4)
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks))
    text = " ".join(f"zq{i}xv" for i in range(50)) * 2
    assert encoder.encode([text])[0].tolist() == plain.encode_ordinary(text)


def test_tables_keep_their_other_columns(spark, ranks, plain):
    rows = [(i, t, "kept") for i, t in enumerate(odd_texts()[:9])] + [(None, "twice", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").selectExpr("*", "'clash' as ids")
    lists = byte_bpe.encode_texts(docs, ranks)
    assert lists.columns == ["doc_id", "decoded", "ids"]
    want = sorted((str(i), plain.encode_ordinary(t or "")) for i, t, _ in rows)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in lists.collect()) == want
    packed = byte_bpe.encode_texts(docs, ranks, decode=True, packed=True).collect()
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in packed) == want
    assert sorted(bytes(r["decoded"]) for r in packed) == sorted((t or "").encode() for _, t, _ in rows)


def test_documents_are_digested(spark, plain, tmp_path):
    texts = {1: "The old house stands.", 2: None, 3: "Straße  über\n"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in byte_bpe.document_byte_tokens(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_bpe.document_byte_tokens(spark, str(tmp_path)).count() == 0
