"""Spelling variants equal those of a comparison of all words with all others."""

import random
import re
from collections import Counter

from coachline.llm import spelling


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants(words):
    forms, out = {}, {}
    for word, n in words.items():
        near = [x for x in words if is_near(word, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if near and words[best] >= 2 * n else None
        out[word] = [forms[word], None, n, len(near), words.get(forms[word])]
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word][1] = root
    return {(word, *rest) for word, rest in out.items()}


def counted(texts):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    return {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}


def test_all_pairs_of_made_up_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 500)
    rnd = random.Random(8)
    texts = [None, "", "12 !", "ÉCOLE École école école " * 3, "a" * 300 + " " + "a" * 301 + " " + "a" * 299]
    texts += [texts[-1]] * 3
    for _ in range(40):
        word = "".join(rnd.choice(["on", "ing", "ti", "é", "a", "b", "s"]) for _ in range(rnd.randint(3, 6)))
        for _ in range(12):
            at = rnd.randrange(len(word) + 1)
            other = word[:at] + rnd.choice("abñ") * rnd.randint(0, 1) + word[at + rnd.randint(0, 1) :]
            texts.append(f"{other} " * rnd.choice([1, 3, 4, 9, 30]))
    docs = spark.createDataFrame([(None, t, k) for k, t in enumerate(texts)], "doc_id long, text string, word int")
    for size in (1 << 15, 20):  # with a tiny dictionary, grams are short
        monkeypatch.setattr(spelling, "DICTIONARY", size)
        assert {tuple(r) for r in spelling.document_variants(docs).collect()} == variants(counted(texts))


def test_a_chain_of_forms_ends_at_its_root(spark):
    rows = [("abcde", 1), ("abcdx", 2), ("abcyx", 4), ("abzyx", 8), ("awzyx", 16), ("vwzyx", 32)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r.root for r in got} == {"vwzyx"}
    assert {r.word: r.form for r in got}["abcde"] == "abcdx"


def test_real_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = variants(counted([r.text for r in docs.select("text").collect()]))
    assert {tuple(r) for r in spelling.document_variants(docs).collect()} == want


def test_no_documents(spark):
    assert spelling.document_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
