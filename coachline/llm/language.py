"""The language of a text, by naive Bayes over hashed character n-grams.

Runs of one to three characters of the lower-cased text are hashed into a
fixed number of slots.  Training counts slots per language on Spark; the
matrix of log probabilities (slots times languages) is small and goes to every
task, where a text's score is the sum of the matrix rows its n-grams name.

A text always fits one language best.  Whether it is in that language at all
shows in the mean log probability of its n-grams, beside that of the training texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read

ship_with_job(__name__)

SLOT_BITS = 15
LONGEST = 3
WINDOW = 1 << 18
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
FOUND = "lang_pred string, score double, fit double"
#: Part of the hashes of texts that are picked for training, out of so many.
HASHES = (1 << 63) - 1


def slots(text: str) -> Iterator[np.ndarray]:
    """Slot of every n-gram of a text, a window of it at a time."""
    text = text.lower()
    for low in range(0, len(text), WINDOW):
        part = text[low : low + WINDOW + LONGEST - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        own = min(WINDOW, len(codes))
        key = np.zeros(len(codes), dtype=np.uint32)
        for n in range(LONGEST):
            reach = len(codes) - n
            if reach <= 0:
                break
            key = (key[:reach] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
            yield (key[:own] >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def has_letter(text: str) -> bool:
    return any(c.isalpha() for word in WORD.finditer(text) for c in word[0])


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slot counts of each language among the rows of one task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            mine = counts.setdefault(lang, np.zeros(1 << SLOT_BITS, dtype=np.int64))
            for found in slots(text):
                mine += np.bincount(found, minlength=len(mine))
    for lang, mine in counts.items():
        used = np.flatnonzero(mine)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(mine[used])], names=["lang", "slot", "n"])


class LanguageModel:
    """Languages in sorted order and the log probability of each slot in each of them."""

    def __init__(self, counts: dict[str, np.ndarray], smoothing: float = 0.5):
        self.languages = sorted(counts)
        table = np.array([counts[x] for x in self.languages], dtype=np.float64).reshape(len(counts), 1 << SLOT_BITS)
        seen = table.copy()
        table += smoothing
        self.logs = np.ascontiguousarray(np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32))
        #: The mean log probability of each language's own training texts.
        self.usual = (seen * self.logs.T).sum(axis=1) / np.maximum(seen.sum(axis=1), 1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The best language, its probability among all, and how far the text falls short of that language's usual fit.

        The last is about 0 for ordinary text and below for other text; short
        texts vary more and get an allowance.
        """
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for found in slots(text):
            total += self.logs.take(found, axis=0).sum(axis=0, dtype=np.float64)
            n += len(found)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        fit = total[best] / n - self.usual[best] + 4 / math.sqrt(n)
        return self.languages[best], float(share[best] / share.sum()), float(fit)

    def __call__(self, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [self.predict(x.as_py()) for x in column]
            yield pa.StructArray.from_arrays(
                [pa.array([x[k] for x in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.float64()))],
                names=["lang_pred", "score", "fit"],
            )

    def column(self, text):
        """The struct (``lang_pred``, ``score``, ``fit``) for a text column."""
        return arrow_udf(self.__call__, FOUND, ArrowUDFType.SCALAR_ITER)(text)


def train(labelled: DataFrame, max_rows: int = 20_000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on about ``max_rows`` rows, chosen by a hash of the text; all of them where there are no more.

    Rows without text or language are left out.  Rows that all share one text
    may all be passed over; that is an error, as nothing could be learned.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    n_rows = rows.count()
    share = min(1.0, max_rows / max(1, n_rows))
    picked = rows.filter(F.shiftrightunsigned(F.xxhash64("text"), 1) <= min(HASHES, int(share * HASHES)))
    found = picked.mapInArrow(count_slots, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for row in found.collect():
        counts.setdefault(row.lang, np.zeros(1 << SLOT_BITS))[row.slot] = row.n
    if n_rows and not counts and not rows.filter("text <> ''").isEmpty():
        raise ValueError(f"none of {n_rows} labelled rows was picked for training; raise max_rows")
    return LanguageModel(counts)


def held_out(doc_id: str = "doc_id"):
    """A fixed third of all documents, by id, that training never sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document's whole text and how sure the model is of it.

    ``lang_pred`` is one of the languages seen in training, or ``und`` with
    score 0 for a text that is null or has no letter.
    """
    docs = read(spark, root, "documents")
    model = train(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def in_known_language(docs: DataFrame, model: LanguageModel, least_fit: float = -1.8) -> DataFrame:
    """Documents with letters whose text fits the language that suits it best.

    The default keeps noisy text of a learned language and rejects other languages.
    """
    found = model.column("text")
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["fit"] >= least_fit))
