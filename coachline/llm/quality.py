"""Quality of texts: counts and a cascade of rules, all as Spark column functions.

Every rule is a condition under which a text is rejected.  Before a run, each
rule's cost and share of rejected rows are measured on a sample, and the rules
are ordered by rejections per unit of cost.  They become one ``CASE`` in which
each count stands where its rule needs it, so a row that a cheap rule rejects
never pays for the dear ones.  The order changes the time a run takes, not its
result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.llm.tables import read
from coachline.session import written

SPACE = r"[ \t-\r]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Runs of characters between spaces, tabs and line ends; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]"))


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return once(F.transform(lines, lambda x: F.xxhash64(x)), lambda k: F.size(k) - F.size(F.array_distinct(k)))


def repeated_words(words_: Column) -> Column:
    """Words inside runs of three words that the text holds twice or more.

    Where hashed runs repeat, they are sorted together with their places; equal
    neighbours give the places, and each place covers three words.
    """
    hashes = F.transform(words_, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        two = F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.struct(a, b))
        three = F.zip_with(two, F.slice(h, F.lit(3), F.size(h)), lambda a, b: F.xxhash64(a, b))
        return F.slice(three, F.lit(1), F.size(h) - 2)

    def repeated(r: Column) -> Column:
        placed = F.array_sort(F.transform(r, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(once(placed, covered))

    def covered(s: Column) -> Column:
        near = F.zip_with(
            s,
            F.slice(s, F.lit(2), F.size(s)),
            lambda a, b: F.when(
                a["run"] == b["run"],
                F.array(a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2),
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.filter(near, lambda x: x.isNotNull()))))

    return F.when(F.size(words_) < 4, 0).otherwise(once(hashes, lambda h: once(runs(h), repeated)))


def counts(text: Column, words_: Column) -> SimpleNamespace:
    """What the rules look at, each an expression over the text and its words."""
    return SimpleNamespace(
        text=text,
        n_words=F.size(words_).cast("long"),
        word_chars=F.length(F.array_join(words_, "")).cast("long"),
        n_symbols=symbols(text).cast("long"),
        n_dup_lines=repeated_lines(text).cast("long"),
        n_repeat_words=repeated_words(words_).cast("long"),
    )


Rule = Callable[[SimpleNamespace], Column]

#: Conditions under which a text is no prose at all, whatever else the rules say.
BASE: dict[str, Rule] = {
    "too few words": lambda c: c.n_words < 50,
    "mostly repeated": lambda c: 100 * c.n_repeat_words > 50 * c.n_words,
}
RULES: dict[str, Rule] = {
    "symbols in every third word": lambda c: 3 * c.n_symbols > c.n_words,
    "repeated lines": lambda c: 2 * c.n_dup_lines > F.size(F.split(c.text, "\n")),
    "words of one or two letters": lambda c: c.word_chars < 2 * c.n_words,
    "words without end": lambda c: c.word_chars > 20 * c.n_words,
    "capitals only": lambda c: F.regexp_count(c.text, F.lit(r"\p{Lu}")) > F.regexp_count(c.text, F.lit(r"\p{Ll}")),
    "few letters": lambda c: 2 * F.regexp_count(c.text, F.lit(r"\p{L}")) < c.word_chars,
}


def cascade(docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = 500) -> list[str]:
    """The rules' names by rejections per second on about ``sample_rows`` rows of ``docs``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=1).withColumn("words", words(F.col("text")))
    sample = written(sample, "quality-sample")
    known = counts(F.col("text"), F.col("words"))

    def seconds(condition: Column) -> float:
        start = time.perf_counter()
        sample.select(condition.alias("x")).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    read_only = F.isnotnull("text") & F.isnotnull("words")
    seconds(read_only)
    least = seconds(read_only)
    conditions = {name: F.coalesce(rule(known), F.lit(False)) for name, rule in rules.items()}
    rejected = sample.select([F.avg(c.cast("double")) for c in conditions.values()]).first()
    worth = {
        name: (share or 0.0) / max(seconds(condition) - least, 1e-3)
        for (name, condition), share in zip(conditions.items(), rejected)
    }
    return sorted(rules, key=lambda name: -worth[name])


def verdict(rules: Mapping[str, Rule], order: list[str], known: SimpleNamespace) -> Column:
    """True when no rule rejects a row; the first that does ends its evaluation."""
    out = F.when(rules[order[0]](known), False)
    for name in order[1:]:
        out = out.when(rules[name](known), False)
    return out.otherwise(True)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document's whole text and whether the quality rules keep it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    known = counts(F.col("text"), F.col("words"))
    counted = docs.withColumn("words", words(F.col("text"))).select("doc_id", "text", *[getattr(known, n).alias(n) for n in names])
    done = SimpleNamespace(text=F.col("text"), **{n: F.col(n) for n in names})
    sound = verdict(BASE, list(BASE), done)
    return counted.select(
        "doc_id", *names, (~sound).alias("base_failed"), (sound & verdict(RULES, cascade(docs, RULES), done)).alias("kept")
    )


def of_quality(docs: DataFrame) -> DataFrame:
    """The documents that every rule keeps, with all their columns; null and empty texts go."""
    rules = BASE | RULES
    order = cascade(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.filter(once(words(text), lambda w: verdict(rules, order, counts(text, w))))
