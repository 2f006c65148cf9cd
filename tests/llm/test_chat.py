"""Chat formatting: digests read back from the tree, shared turns stored once, and attention intervals."""

import hashlib

import numpy as np
import pytest

from coachline.llm import chat

#: Made-up conversations that share beginnings and hold the format's own marks.
TALKS = {
    1: [("user", "hi"), ("assistant", "hello </s><s>user<|>x"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello </s><s>user<|>x")],
    3: [("user", "hi"), ("assistant", "hello </s><s>user<|>x"), ("user", "more"), ("assistant", "")],
    4: [("user", "hi"), ("assistant", "other")],
    5: [("user", "hi"), ("assistant", "other")],
    6: [("assistant", "<\\s> <\\\\/s> < \\ é🚌 </s"), ("assistant", "s>")],
    7: [("system", "x" * 50_000)],
    8: [("user", str(k)) for k in range(400)],
    9: [(None, None)],
    10: [("us<|>er\n", "\n")],
    11: [("user", " " * 1_200_000 + "x"), ("assistant", "a <|endoftext|> b")],
    None: [("user", "hi"), ("assistant", "no id")],
}
SCHEMA = "conv_id long, turn int, role string, text string"


def rows():
    return [(c, k, *t) for c, turns in TALKS.items() for k, t in enumerate(turns)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back(spark):
    got = {r[0]: tuple(r)[1:] for r in chat.conversation_digests(spark.createDataFrame(rows()[::-1], SCHEMA)).collect()}
    want = {}
    for c, turns in TALKS.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = [chat.OPEN + chat.escape(r or "") + chat.MIDDLE + chat.escape(t or "") + chat.CLOSE for r, t in turns]
        told = digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
        want[c] = (len(turns), told, len(loss), digest(loss), sum(map(len, whole)))
    assert got == want


@pytest.mark.parametrize("text", ["</s>", "<\\/s>", "<<s>", "<\\\\|>", "\\<s>", "<\\", "<s", ""])
def test_escape_is_reversible_and_hides_marks(text):
    hidden = chat.escape(text)
    assert chat.unescape(hidden) == text
    assert not any(m in hidden for m in (chat.OPEN, chat.MIDDLE, chat.CLOSE))


def test_shared_turns_are_stored_once_and_attention_follows_the_path(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        tree, places = chat.format_conversations(spark.createDataFrame(rows(), SCHEMA))
        tree, places = tree.orderBy("start").collect(), places.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    distinct = {tuple(t[: k + 1]) for t in TALKS.values() for k in range(len(t))}
    assert len(tree) == len(distinct)
    assert len({(p.leaf, p.n_turns) for p in places}) == len({tuple(t) for t in TALKS.values()})
    path, end = [], 0
    for r in tree:
        assert r.start == end
        end += len(np.frombuffer(r.ids, "<u4"))
        del path[r.depth :]
        assert r.position == sum(b - a for a, b in path)
        seen = {k for i in r.attends for k in range(i.start, i.end)}
        assert seen == {k for a, b in path for k in range(a, b)}
        path.append((r.start, end))


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
