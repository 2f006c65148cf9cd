"""Quality counts against a plain Python count, and the rules on made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from coachline.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    many = Counter(runs)
    repeated = {k + j for k, r in enumerate(runs) if many[r] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
    )


def made_up_texts():
    rnd = random.Random(3)
    texts = [None, "", " ", "a", "a a a", "a a a a", "a b c a b c", "\x0b\x0c x y   \x1c", "x\n\nx\n \n \nx\r\nx\r", "🚌 🚌 é"]
    texts += [" ".join(rnd.choice("abcd") * rnd.randint(1, 3) + rnd.choice(["", "", "#", "\n", "\t"]) for _ in range(n)) for n in (49, 50, 51, 300, 20_000)]
    return texts


def test_counts(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:7] for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert got == {k: expected(t) for k, t in enumerate(texts)}


def test_rules_keep_prose_and_columns(spark):
    rnd = random.Random(5)
    prose = lambda: " ".join("".join(rnd.choice("etaoinshr") for _ in range(rnd.randint(2, 9))) for _ in range(80))
    texts = [prose(), prose().upper(), prose().replace(" ", "### "), "\n".join([prose()] + ["so it goes on"] * 9), "- 12 " * 60, None]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "n_words long, text string, source string")
    kept = quality.of_quality(docs)
    assert kept.columns == docs.columns
    assert [r.n_words for r in kept.collect()] == [0]


def test_order_does_not_change_the_verdict(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    known, names = quality.counts(F.col("text"), quality.words(F.col("text"))), list(quality.RULES)
    one, two = (docs.select(quality.verdict(quality.RULES, x, known).alias("v")).collect() for x in (names, names[::-1]))
    assert one == two


def test_no_documents(spark):
    assert quality.of_quality(spark.createDataFrame([], "text string")).collect() == []
