"""Web archives (WARC) written and read by Spark, with a two-level index of their captures.

A record is text (its payload is HTML in UTF-8), so Spark's text writer lays
down archives on any file system it knows: one row per record, closed by the
blank lines that end a record.  Pages whose payload occurred before are stored
as revisits without it.

The index sorts captures by a key that starts with the reversed host, packs
them into compressed blocks, and keeps each block's first key in a small
directory.  A lookup searches the directory, then the block, and reads only
the record's own bytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read
from coachline.session import fresh_dir, written

ship_with_job(__name__)

END = "\r\n\r\n"
#: Payload bytes in an archive, at most. A task that reads archives holds one at a time.
ARCHIVE_BYTES = 128 << 20
#: Pages over this many times the mean size are dealt to archives of their own.
OUTSIZED = 4
LINES_PER_BLOCK = 3000
CAPTURE = (
    "key string, url string, page_id long, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, file string, offset long, length long"
)
FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]


def base32_sha1(value: Column) -> Column:
    """SHA-1 in base 32, from groups of 40 bits written in base 32 digits."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + k, 10), 16, 32), 8, "0") for k in range(0, 40, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """``https://www.Example.org:8080/a?b`` as ``org,example,www:8080)/a?b``, so a domain's pages lie together."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#:]*)(:\d+)?(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.when(url.rlike(parts), F.concat(host, F.regexp_extract(url, parts, 2), F.lit(")"), F.regexp_extract(url, parts, 3))).otherwise(url)


def repeated_payloads(payloads: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload also belongs to a page with a smaller id: (``page_id``, ``refers_to``)."""
    known = payloads.filter(F.col("bytes") >= least_bytes)
    first = known.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    found = known.join(first.filter("n > 1"), ["digest", "bytes"]).filter("page_id <> refers_to")
    return found.select("page_id", "refers_to")


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> str:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the archives' folder.

    Page ids are unique.  A null page is an empty payload; a null url has no
    address line; a page without an id is stored in full.  ``date`` is the
    capture time that all records carry.  Payloads under ``least_bytes`` are
    always stored in full.

    An archive closes after as many pages as fit whatever their sizes, so pages
    stay in the task that read them.  Outsized ones would make that number
    small; they are dealt to archives by their bytes instead.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.select("page_id", base32_sha1(F.col("html")).alias("digest"), F.octet_length("html").cast("long").alias("bytes"))
    payloads = written(payloads, "payloads")
    repeats = written(repeated_payloads(payloads, least_bytes), "revisits")
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), size, F.lit(END))
    again = F.col("refers_to").isNotNull()
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.translate(F.regexp_replace("url", r"[\r\n]+", "%0A"), "\0", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("html"))),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(again, 0).otherwise(size)),
    )
    text = F.concat(lines, F.lit(END), F.col("http"), F.when(again, "").otherwise(F.col("html")))
    folder = fresh_dir(spark, "warc")

    def write(some: DataFrame, most: int) -> None:
        records = some.join(repeats, "page_id", "left").withColumn("http", http).select(text.alias("value"))
        records.write.mode("append").option("lineSep", END).option("maxRecordsPerFile", most).text(folder)

    largest = max(1, OUTSIZED * int(payloads.agg(F.avg("bytes")).first()[0] or 0))
    write(pages.filter(size <= largest), max(1, ARCHIVE_BYTES // largest))
    outsized = payloads.filter(F.col("bytes") > largest).agg(F.sum("bytes")).first()[0]
    if outsized:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write(pages.filter(size > largest).repartition(max(parts, 2 * outsized // ARCHIVE_BYTES), "page_id"), 0)
    return folder


def headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header fields, content, offset and length of each record of an archive."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = headers(archive[at:head])
        end = head + 4 + int(fields["Content-Length"])
        yield fields, archive[head + 4 : end], at, end + 4 - at
        at = end + 4


def page_of(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None


def describe(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in archives:
        for path, content in zip(batch.column(0), batch.column(1)):
            rows = []
            for fields, block, offset, length in records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind = fields["WARC-Type"]
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                size = int(headers(http)["Content-Length"])
                if kind == "response":
                    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                rows.append(
                    (fields.get("WARC-Target-URI"), page_of(fields["WARC-Record-ID"]), kind, size, digest,
                     page_of(fields.get("WARC-Refers-To")), path.as_py(), offset, length)
                )
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=FIELDS[1:])


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in a folder, with its place; digests are of the payloads as read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    found = files.mapInArrow(describe, CAPTURE.removeprefix("key string, "))
    return found.select(F.coalesce(url_key(F.col("url")), F.lit("")).alias("key"), *FIELDS[1:])


def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted captures as compressed blocks of JSON lines, each under its first and last key."""
    held: list[dict] = []
    for batch in chain(batches, [None]):
        held += batch.to_pylist() if batch is not None else []
        while len(held) >= LINES_PER_BLOCK or (batch is None and held):
            part, held = held[:LINES_PER_BLOCK], held[LINES_PER_BLOCK:]
            data = zlib.compress("\n".join(json.dumps(list(x.values())) for x in part).encode())
            yield pa.record_batch(
                [pa.array([part[0]["key"]]), pa.array([part[-1]["key"]]), pa.array([data], pa.binary())],
                names=["first_key", "last_key", "data"],
            )


def open_block(data: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(data).split(b"\n")]


def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0).to_pylist():
            columns = zip(*open_block(data))
            yield pa.record_batch(
                [pa.array(c, pa.int64() if " long" in kind else pa.string()) for c, kind in zip(columns, CAPTURE.split(", "))],
                names=FIELDS,
            )


class CaptureIndex:
    """Captures sorted by url key in compressed blocks, and the directory of the blocks' keys."""

    def __init__(self, found: DataFrame):
        self.spark = found.sparkSession
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = found.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
        blocks = ordered.mapInArrow(compress_blocks, "first_key string, last_key string, data binary")
        self.blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "capture-index")
        self._directory: list | None = None

    def captures(self) -> DataFrame:
        """All captures, read from the blocks."""
        return self.blocks.select("data").mapInArrow(list_blocks, CAPTURE)

    def lookup(self, url: str) -> list[dict]:
        """The captures of a url, oldest page id first."""
        key = self.spark.range(1).select(url_key(F.lit(url))).first()[0]
        if self._directory is None:
            rows = self.blocks.select("first_key", "last_key", "block").collect()
            self._directory = sorted(rows, key=lambda r: (r.first_key, r.last_key, r.block))
        low = bisect_left(self._directory, key, key=lambda r: r.last_key)
        high = bisect_right(self._directory, key, key=lambda r: r.first_key)
        out = []
        for entry in self._directory[low:high]:
            lines = open_block(bytes(self.blocks.filter(F.col("block") == entry.block).first().data))
            keys = [line[0] for line in lines]
            out += [dict(zip(FIELDS, line)) for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
        return sorted(out, key=lambda c: (c["page_id"] is None, c["page_id"]))

    def payload(self, capture: dict) -> str:
        """A response's HTML, by a read of its own bytes in the archive."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()
        (_, block, _, _), *_ = records(data)
        return block.partition(b"\r\n\r\n")[2].decode()


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archives, and list what they hold: full payloads once, revisits after."""
    index = CaptureIndex(captures(spark, write_archives(read(spark, root, "pages"))))
    return index.captures().select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
