"""Byte-pair encoding and decoding of texts of any length.

A text is first split into words, numbers, signs and white space, and each of
these is merged on its own.  So a long text may be cut between them, and its
portions are encoded by different tasks.

A single stretch that nothing splits, such as a line of a million letters, is
halved until the parts are small.  Merges may cross a cut, so two encoded halves are
joined by encoding again a window of tokens around the cut.  The window grows until its
first and last token are those that the halves have there: neighbours that are
right in pairs are right as a whole, so from there on nothing can change.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read

ship_with_job(__name__)

#: Marks the end of a text where it stands in one; its id follows the ranks.
MARKER = "<|endoftext|>"
#: Where byte-level BPE splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"""
#: Takes a text as one stretch.
WHOLE = r"[\s\S]++"
#: Places that always lie between two stretches, whatever surrounds them.
BORDER = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])"
#: Characters that are encoded at once.
PORTION = 1 << 16

ENCODED = "doc_id long, ids binary"


def vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a rank file, by default the byte-level BPE in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes with one vocabulary; ids are 32-bit, little-endian."""

    def __init__(self, ranks: dict[bytes, int], portion: int = PORTION):
        import regex
        import tiktoken

        self.marker = max(ranks.values()) + 1
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={MARKER: self.marker})
        self.whole = tiktoken.Encoding("whole", pat_str=WHOLE, mergeable_ranks=ranks, special_tokens={})
        self.last_border, self.stretch = regex.compile("(?r)" + BORDER), regex.compile(SPLIT)
        self.portion = portion

    def cut(self, text: str, markers: bool = True) -> Iterator[tuple[str, bool]]:
        """The text in portions, each with whether nothing splits it; only such ones can be longer than a portion."""
        if markers and len(text) > self.portion and MARKER in text:
            for k, part in enumerate(text.split(MARKER)):
                if k:
                    yield MARKER, False
                yield from self.cut(part)
            return
        low = 0
        while len(text) - low > self.portion:
            border = self.last_border.search(text, low + 1, low + self.portion)
            high = border.start() if border else self.stretch.match(text, low).end()
            yield text[low:high], border is None
            low = high
        yield text[low:], False

    def encode_stretch(self, text: str) -> np.ndarray:
        """The ids of one unsplit stretch, from those of its halves."""
        if len(text) <= self.portion:
            return np.array(self.whole.encode_ordinary(text), "<u4")
        half = len(text) // 2
        return self.join(self.encode_stretch(text[:half]), self.encode_stretch(text[half:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two parts of a stretch as one."""
        size = 4
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            try:
                window = self.decode(np.concatenate([left[a:], right[:b]])).decode()
            except UnicodeDecodeError:  # it starts or ends inside a character
                size *= 2
                continue
            ids = np.array(self.whole.encode_ordinary(window), "<u4")
            if (a == 0 or ids[0] == left[a]) and (b == len(right) or ids[-1] == right[b - 1]):
                return np.concatenate([left[:a], ids, right[b:]])
            size *= 2

    def encode(self, text: str, markers: bool = True) -> np.ndarray:
        """The ids of a text; without ``markers``, an end marker in it is text like any other."""
        if len(text) <= self.portion:
            return np.array(self.encode_portion(text, markers), "<u4")
        parts = [
            self.encode_stretch(part) if unsplit else np.array(self.encode_portion(part, markers), "<u4")
            for part, unsplit in self.cut(text, markers)
        ]
        return np.concatenate(parts)

    def encode_portion(self, text: str, markers: bool = True) -> list[int]:
        return self.split.encode(text, allowed_special="all") if markers else self.split.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.split.decode_bytes(ids.tolist())


def encode_short(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BytePairs(ranks).encode
        for batch in batches:
            ids = pa.array([encode(text or "").tobytes() for text in batch.column(1).to_pylist()], pa.binary())
            yield pa.record_batch([batch.column(0), ids], names=["doc_id", "ids"])

    return run


def deal_out(ranks: dict[bytes, int]):
    """Portions of long texts; an unsplit stretch is halved into portions that share its number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.bool_(), pa.string())
        names = ["doc_id", "digest", "stretch", "part", "unsplit", "text"]
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                digest = hashlib.sha256(text.encode()).digest()
                rows = []
                for k, (portion, unsplit) in enumerate(coder.cut(text)):
                    starts = range(0, max(1, len(portion)), PORTION)
                    rows += [(doc_id, digest, k, n, unsplit, portion[at : at + PORTION]) for n, at in enumerate(starts)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return run


def encode_portions(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        for batch in batches:
            texts = zip(batch["unsplit"].to_pylist(), batch["text"].to_pylist())
            ids = [(coder.encode_stretch(text) if unsplit else coder.encode(text)).tobytes() for unsplit, text in texts]
            yield batch.drop_columns(["unsplit", "text"]).append_column("ids", pa.array(ids, pa.binary()))

    return run


def put_together(ranks: dict[bytes, int]):
    """One document from its portions; equal documents with equal ids come out as often as they went in."""

    def run(table: pa.Table) -> pa.Table:
        coder = BytePairs(ranks)
        stretches: dict[int, dict[int, bytes]] = {}
        copies = 0
        for stretch, part, ids in zip(*(table[c].to_pylist() for c in ("stretch", "part", "ids"))):
            copies += stretch == part == 0
            stretches.setdefault(stretch, {})[part] = ids
        whole = []
        for _, parts in sorted(stretches.items()):
            found = [np.frombuffer(ids, "<u4") for _, ids in sorted(parts.items())]
            while len(found) > 1:
                pairs = [coder.join(a, b) for a, b in zip(found[::2], found[1::2])]
                found = pairs + found[len(pairs) * 2 :]
            whole.append(found[0])
        ids = np.concatenate(whole).tobytes()
        return pa.table({"doc_id": table["doc_id"][:1].to_pylist() * copies, "ids": pa.array([ids] * copies, pa.binary())})

    return run


def encode_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text (32-bit, little-endian); null texts are empty, other columns are ignored.

    Texts of more than ``PORTION`` characters are dealt out in portions, so
    that a very long one keeps several tasks busy.
    """
    ranks = ranks or vocabulary()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.char_length("text") > PORTION, F.lit(False))
    short = rows.filter(~long).mapInArrow(encode_short(ranks), ENCODED)
    portions = rows.filter(long).mapInArrow(
        deal_out(ranks), "doc_id long, digest binary, stretch int, part int, unsplit boolean, text string"
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = portions.repartition(parts, "digest", "stretch", "part").mapInArrow(
        encode_portions(ranks), "doc_id long, digest binary, stretch int, part int, ids binary"
    )
    return short.unionByName(encoded.groupBy("doc_id", "digest").applyInArrow(put_together(ranks), ENCODED))


def digests(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        numbers = [str(n) for n in range(coder.marker + 1)]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in batches:
            sizes, listed, decoded = [], [], []
            for ids in batch.column(1).to_pylist():
                ids = np.frombuffer(ids, "<u4")
                text = coder.decode(ids).decode(errors="replace")
                sizes.append(len(ids))
                listed.append(hashlib.sha256(",".join(map(numbers.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.record_batch(columns, names=names)

    return run


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode them again, and describe both: how many tokens, and digests of ids and text."""
    ranks = vocabulary()
    encoded = encode_documents(read(spark, root, "documents"), ranks)
    return encoded.mapInArrow(digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
