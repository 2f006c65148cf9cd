"""Word hashes against a split in plain Python, over sliced and odd columns."""

import re

import pyarrow as pa

from coachline.llm import words

TEXTS = ["a b", None, "", "  C\x0bc", "é\x1cé \u00a0x", "x" * 200_000 + " y", "A b", "b"] * 3


def test_equal_words_have_equal_hashes():
    column = pa.array(["skipped", *TEXTS]).slice(1)
    hashes, at = words.WordHasher(words.SPACES)(column)
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in TEXTS]
    assert (at[1:] - at[:-1]).tolist() == [len(x) for x in split]
    seen = dict(zip((w for x in split for w in x), hashes.tolist()))
    assert [seen[w] for x in split for w in x] == hashes.tolist()
    assert len(set(seen.values())) == len(seen)


def test_portions_cover_the_column_in_order():
    column = pa.array(["skipped", *TEXTS]).slice(1)
    parts = list(words.portions(column, 100))
    assert [t for p in parts for t in p.to_pylist()] == TEXTS
    assert len(parts) > 6
    assert list(words.portions(pa.array([], pa.string()))) == []
