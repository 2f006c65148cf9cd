"""Spelling variants: rare words that differ from a more frequent one by a single character.

Words are compared through grams of varying length.  A gram is a stretch that
occurs in many words plus one more character, so common stretches give long
grams and rare ones short grams, and no gram stands in very many words.  The
frequent stretches are the dictionary, which has a fixed greatest size.

One inserted, deleted or replaced character affects only the grams that lie over
it.  The gram that ends before that place and the one that starts after it stay, and so do their
distances to both ends of the word.  So for every place of a word, the list of words with the one
gram and the list of words with the other are merged by a join on both, and
what is left is compared character by character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.session import written

ship_with_job(__name__)

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
START, END = "\x02", "\x03"
#: Frequent stretches in the dictionary at most, and the characters of the longest.
DICTIONARY, LONGEST = 1 << 15, 5
#: Distinct entries that a task counts before it passes them on.
HELD = 400_000


def tally(found: Iterator[dict[str, int]], name: str) -> Iterator[pa.RecordBatch]:
    """Add counts up until ``HELD`` entries are known, then pass them on."""
    total: Counter[str] = Counter()
    for counts in found:
        for key, n in counts.items():
            total[key] += n
        if len(total) >= HELD:
            yield pa.record_batch([pa.array(list(total)), pa.array(total.values(), pa.int64())], names=[name, "n"])
            total.clear()
    yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(total.values(), pa.int64())], names=[name, "n"])


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for words of ``shortest`` characters or more that occur ``least`` times or more.

    Words are runs of letters in whole texts, A-Z as a-z; a null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words():
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    own = Counter(LETTERS.findall((text or "").encode().lower().decode()))
                    yield {word: n for word, n in own.items() if len(word) >= shortest}

        return tally(words(), "word")

    counts = docs.select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def count_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stretches():
        for batch in batches:
            for word in batch.column(0).to_pylist():
                s = START + word + END
                yield Counter(s[i : i + n] for n in range(1, LONGEST + 1) for i in range(len(s) - n + 1))

    return tally(stretches(), "stretch")


def frequent_stretches(words: DataFrame) -> frozenset[str]:
    """The ``DICTIONARY`` stretches that occur most often in distinct words."""
    counts = words.select("word").mapInArrow(count_stretches, "stretch string, n long").groupBy("stretch").agg(F.sum("n").alias("n"))
    return frozenset(r.stretch for r in counts.orderBy(F.desc("n"), "stretch").limit(DICTIONARY).collect())


def surroundings(frequent: frozenset[str]):
    """For every place of a word, a hash of the grams on both sides of it, the place and the word's length.

    ``missing`` rows take a character out of the word, the others put one in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest as digest

        for batch in batches:
            keys, missing, rows = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                s = START + word + END
                size = len(s)
                before, after = [""], []
                for at in range(1, size):
                    low = at - 1
                    while low and s[low:at] in frequent:
                        low -= 1
                    before.append(s[low:at])
                for at in range(size):
                    high = at + 1
                    while high < size and s[at:high] in frequent:
                        high += 1
                    after.append(s[at:high])
                keys += [digest(f"{size} {at} {before[at]} {after[at + 1]}") for at in range(1, size - 1)]
                keys += [digest(f"{size + 1} {at} {before[at]} {after[at]}") for at in range(1, size)]
                missing += [True] * (size - 2) + [False] * (size - 1)
                rows += [row] * (2 * size - 3)
            taken = pa.array(rows, pa.int64())
            columns = [pa.array(keys, pa.uint64()).view(pa.int64()), pa.array(missing, pa.bool_())]
            yield pa.record_batch([*columns, *(c.take(taken) for c in batch.columns)], names=["key", "missing", "word", "n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that one inserted, deleted or replaced character tells apart, once each."""
    places = words.select("word", "n").mapInArrow(
        surroundings(frequent_stretches(words)), "key long, missing boolean, word string, n long"
    )
    places = written(places, "word-places")
    other = places.filter("missing").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (
        places.join(other, "key")
        .filter("not missing or word < other")
        .filter(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def follow_to_root(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``forms`` (``word``, ``form``) that starts at a word ends.

    Every round doubles the steps taken, and a form is at least twice as
    frequent as its word, so a few rounds do for any corpus.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now = written(now, "roots")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with the more frequent one it is a variant of.

    ``form`` is the most frequent near word (of equal ones the first in
    code-point order) if it occurs at least twice as often, else null; ``root`` is
    where the chain of forms ends, and the word itself if it has none.
    ``n_near`` counts near words.  ``words`` has distinct words and their counts.
    """
    words = written(words, "words")
    pairs = written(near_words(words), "near-words")
    both = pairs.unionByName(
        pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    )
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("b"), F.first("n").alias("n"))
    usual = -F.col("b.less") >= 2 * F.col("n")
    near = written(
        near.select("word", "n_near", F.when(usual, F.col("b.form")).alias("form"), F.when(usual, -F.col("b.less")).alias("form_n")),
        "forms",
    )
    roots = follow_to_root(near.filter("form is not null"))
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' whole texts."""
    return group_variants(count_words(docs))
