"""The corpus pipeline: every stage on what the one before it kept."""

import random

import corpus_pipeline
from coachline.session import written


def made_up_corpus():
    """Prose in two alphabets of words, a near copy, junk, a text without letters and a leaked passage."""
    rnd = random.Random(7)
    word = {x: lambda s=s: "".join(rnd.choice(s) for _ in range(rnd.randint(2, 8))) for x, s in (("x", "aeiost"), ("y", "uözkrn"))}
    prose = lambda lang, n=120: [word[lang]() for _ in range(n)]
    texts = [(" ".join(prose(lang)), lang) for lang in "xy" for _ in range(12)]
    leak = prose("x", 30)
    copy = texts[3][0].split()
    copy[60] = "changed"
    texts += [(" ".join(copy), "x"), (" ".join(prose("x") + leak[5:20]), "x"), ("12 34 " * 60, "x"), ("so so " * 80, "x"), (None, "y")]
    rows = [(k, t, lang, "made up", len(t or "")) for k, (t, lang) in enumerate(texts)]
    return rows, " ".join(leak)


def test_stages(spark, tmp_path):
    rows, leak = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone, now = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written(stage(spark, now, str(tmp_path)), name)
        assert after.columns == docs.columns
        left = {r.doc_id for r in after.collect()}
        gone[name] = {r.doc_id for r in now.collect()} - left
        now = after
    assert gone == {
        "known_language": {26, 28},
        "good_quality": {27},
        "without_near_duplicates": {24},
        "without_benchmark_passages": {25},
    }
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(24))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
