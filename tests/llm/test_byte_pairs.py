"""Byte pairs: ids equal those of the tokenizer's own library, however a text is cut."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coachline.llm import byte_pairs
from coachline.llm.byte_pairs import BytePairs, vocabulary

PIECES = ["a", "the", "ing", " ", "  ", "\n", "\x1c", " ", "'", "'s", "'ll", "1", "22", "!", "é", "漢", "😀", "²", "Ⅷ", "́", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_any_cut_gives_the_same_ids(library):
    ranks, rnd = vocabulary(), random.Random(3)
    coders = [BytePairs(ranks, portion) for portion in (8, 13, 32)]
    for _ in range(1500):
        some = rnd.sample(PIECES, rnd.randint(1, 6))
        text = "".join(rnd.choice(some) * rnd.choice([1, 1, 1, 3, 40]) for _ in range(rnd.choice([3, 10, 60])))
        ids = rnd.choice(coders).encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert coders[0].decode(ids).decode() == text


def test_millions_of_blanks_before_a_word():
    coder = BytePairs(vocabulary())
    blank, word = coder.encode(" ")[0], coder.encode(" x")
    ids = coder.encode(" " * 5_000_000 + "x")
    assert len(ids) == 5_000_000 and (ids[:-1] == blank).all() and ids[-1:].tolist() == word.tolist()


def test_a_marker_may_count_as_text(library):
    coder = BytePairs(vocabulary())
    text = "a <|endoftext|> b"
    assert coder.marker in coder.encode(text)
    plain = coder.encode(text, markers=False)
    assert coder.marker not in plain and coder.decode(plain).decode() == text


def test_documents_short_long_and_repeated(spark, library):
    long = "word " * 9000 + "x" * 140_001 + "'s <|endoftext|>" + "\n" * 70_000 + "é!" * 9000
    texts = [None, "", "a", long, "it's", long]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in byte_pairs.encode_documents(docs).collect())
    ids = {t: library.encode(t or "", add_special_tokens=False).ids for t in texts}
    assert got == sorted((k, ids[t]) for k, t, _ in rows)
    assert byte_pairs.encode_documents(docs.limit(0)).collect() == []


def test_digests_of_documents(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = set()
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        want.add((doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), back))))
    assert {tuple(r) for r in byte_pairs.token_digests(spark, sf0001).collect()} == want
