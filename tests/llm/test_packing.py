"""Packing: exact token round trip, gapless sequences, and few of them."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from coachline.llm import packing


def reference_ids(texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids + [packing.END] for e in known.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_layout(rows, size):
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert all(0 < n <= size for n in at.values())
    return at


def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", " ", "<|endoftext|> it's\r\n\t  12", "a <|endoftext|><|endoftext|>\n b <|endoftext|", "é" * 50, "word " * 9000, "x" * 30_000, " " * 5000, " " * 1_200_000 + "x", "a", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(docs).collect()}
    rows = packing.pack_documents(docs).collect()
    check_layout(rows, packing.SIZE)
    got = {k: [] for k in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id])
        assert r.piece == 0 or r.length == packing.SIZE
        got[r.doc_id] += packed[r.sequence_id][r.offset : r.offset + r.length].tolist()
    assert list(got.values()) == reference_ids(texts)


def test_tightest_fit_matches_a_scan_of_all_sequences():
    rnd = random.Random(4)
    lengths = sorted((rnd.randint(1, 100) for _ in range(3000)), reverse=True)
    open_, rooms = packing.OpenSequences(100), []
    for n in lengths:
        fit = min((r for r in rooms if r >= n), default=None)
        _, offset = open_.place(n)
        assert offset == (0 if fit is None else 100 - fit)
        if fit is None:
            rooms.append(100)
            fit = 100
        rooms[rooms.index(fit)] = fit - n
    assert open_.made == len(rooms)
    assert open_.made <= 11 / 9 * -(-sum(lengths) // 100) + 1  # the proven bound of best fit decreasing


def test_few_sequences_in_several_groups(spark, sf001, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 500)
    rows = packing.packed_documents(spark, sf001).collect()
    at = check_layout(rows, packing.SIZE)
    assert len(at) <= sum(at.values()) / packing.SIZE * 1.02 + 3


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty).collect() == []
